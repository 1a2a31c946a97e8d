"""Tests that incrementally merging uploads into stored tables matches a full recompute."""

from collections import Counter
from datetime import timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from roomclime.operators.detail import daily_detail
from roomclime.operators.rollups import hourly_rollup
from roomclime.plans import incremental
from roomclime.plans.live_report import merge_into_report
from roomclime.plans.refresh import refresh_from_readings
from roomclime.plans.report import report_tables
from roomclime.queries import inputs
from roomclime.settings import READING_COLUMNS
from roomclime.sources import store as stores
from roomclime.sources.store import ReservedTableError, Snapshot
from tests.support import (
    assert_same_rows,
    parse_ts,
    make_readings,
    get_physical_plan,
    count_records_read,
    collect_sorted_rows,
)


@pytest.fixture
def history(spark, awkward_dir):
    return inputs.readings(spark, awkward_dir)


@pytest.fixture
def uploads(spark, awkward_dir):
    return inputs.uploads(spark, awkward_dir)


@pytest.fixture
def batches(uploads):
    """Split the uploads into three batches, ignoring arrival order."""
    return [
        uploads.filter(col("upload_id") % 3 == batch_index) for batch_index in range(3)
    ]


@pytest.fixture
def everything(history, uploads):
    return history.union(uploads.select(*READING_COLUMNS))


def read_latest_write(store, table):
    reader = store.spark.read.schema(store.read(table).schema)
    return reader.parquet(store.snapshot().folders(table)[-1])


@pytest.mark.parametrize("order", [(0, 1, 2, 0), (2, 1, 0, 1)])
def test_upsert_keeps_latest_upload_in_any_batch_order(
    store, history, uploads, batches, order
):
    incremental.store_readings(store, history)
    for batch_index in order:
        incremental.upsert_uploads(store, batches[batch_index])

    stored_rows = collect_sorted_rows(history)
    rows_by_arrival = collect_sorted_rows(
        uploads, "received_at", "upload_id", "line_no", *READING_COLUMNS
    )
    latest_by_key = {row[3:5]: row[3:] for row in rows_by_arrival}
    stored_keys = {row[:2] for row in stored_rows}
    expected = [(*row, "stored") for row in stored_rows if row[:2] not in latest_by_key]
    expected += [
        (*row, "updated" if key in stored_keys else "inserted")
        for key, row in latest_by_key.items()
    ]
    assert {row[-1] for row in expected} == {"stored", "updated", "inserted"}
    assert_same_rows(incremental.read_stored_readings(store), expected)
    assert read_latest_write(store, "readings").isEmpty()


def test_hourly_merge_matches_full_rollup_and_is_idempotent(
    store, history, uploads, batches, everything
):
    def count_by_room_hour(df):
        return Counter(
            (room, ts.replace(minute=0, second=0))
            for room, ts in collect_sorted_rows(df, "room", "ts")
        )

    incremental.store_hourly(store, history)
    for batch_index in (1, 1, 0, 2, 0):
        incremental.merge_into_hourly(
            store, batches[batch_index], f"batch {batch_index}"
        )
    merged_df = incremental.read_stored_hourly(store)
    expected_df = hourly_rollup(everything, ["n", "temp", "rh", "temp_min", "temp_max"])
    assert_same_rows(merged_df.drop("n_uploaded"), expected_df)
    upload_counts = collect_sorted_rows(
        merged_df.filter("n_uploaded > 0"), "room", "hour_start", "n_uploaded"
    )
    assert {(room, hour): n for room, hour, n in upload_counts} == count_by_room_hour(
        uploads
    )
    assert read_latest_write(store, "hourly").count() == len(
        count_by_room_hour(batches[2])
    )


def test_batch_is_reapplied_after_table_rebuild(store, history, uploads):
    for _ in range(2):
        incremental.store_hourly(store, history)
        incremental.merge_into_hourly(store, uploads, "all")
    assert (
        incremental.read_stored_hourly(store).agg(F.sum("n_uploaded")).first()[0]
        == uploads.count()
    )


def test_sequential_backfills_match_full_downsampling(
    store, history, batches, everything
):
    incremental.store_detail(store, history, stride=3)
    for batch in batches:
        incremental.backfill_detail(store, history, batch)
        history = history.union(batch.select(*READING_COLUMNS))
    assert_same_rows(store.read("detail").drop("rebuilt"), daily_detail(everything, 3))
    affected_days = {
        (room, ts.date()) for room, ts in collect_sorted_rows(batches[-1], "room", "ts")
    }
    assert (
        set(collect_sorted_rows(read_latest_write(store, "detail"), "room", "day"))
        == affected_days
    )


def test_live_report_seeded_with_history_matches_full_refresh(
    store, history, uploads, everything
):
    for name, readings in (
        ("history", history),
        ("uploads", uploads),
        ("uploads", uploads),
    ):
        merge_into_report(store, readings, name)
    with report_tables(everything) as tables:
        for name, expected_df in tables.items():
            assert_same_rows(store.read(name), expected_df)


def test_live_report_requires_dedicated_store(store, history):
    incremental.store_readings(store, history)
    with pytest.raises(ValueError, match="its own"):
        merge_into_report(store, history, "history")


def test_live_report_rejects_overwrites_to_avoid_stale_aggregates(spark, store):
    rows = [("A", f"2025-03-03 0{hour}:00", 20.0 + hour, 50.0) for hour in range(7)]
    merge_into_report(store, make_readings(spark, rows[:1]), "first")
    with pytest.raises(ReservedTableError, match="live report"):
        refresh_from_readings(make_readings(spark, rows[1:6]), store)
    with pytest.raises(ReservedTableError, match="live report"):
        incremental.store_readings(store, make_readings(spark, rows))
    merge_into_report(store, make_readings(spark, rows[6:]), "second")
    assert collect_sorted_rows(store.read("room_summary"), "n", "temp_max") == [
        (2, 26.0)
    ]
    assert store.read("hourly_rollup").count() == 2


def store_with_detail(store, readings):
    incremental.store_readings(store, readings)
    incremental.store_detail(store, readings)


@pytest.mark.parametrize(
    ("start", "update"),
    [
        (
            incremental.store_readings,
            lambda store, df, _: incremental.upsert_uploads(store, df),
        ),
        (
            store_with_detail,
            lambda store, df, _: incremental.backfill_detail(store, store, df),
        ),
        (incremental.store_hourly, incremental.merge_into_hourly),
        (partial(merge_into_report, batch_name="history"), merge_into_report),
    ],
    ids=["readings", "detail", "hourly", "report"],
)
def test_merge_prunes_partitions_to_affected_rooms_and_months(
    spark, store, monkeypatch, start, update
):
    def make_hourly_uploads(room: str, hours: range):
        rows = [
            (room, parse_ts("2025-01-01") + timedelta(hours=hour), 20.0, 50.0)
            for hour in hours
        ]
        upload_metadata = {
            "received_at": col("ts"),
            "upload_id": lit(1),
            "line_no": lit(1),
        }
        return make_readings(spark, rows).withColumns(upload_metadata)

    def spy_read(self, name, only=None):
        record_counts.append(count_records_read(df := original_read(self, name, only)))
        return df

    # These two rooms hash to different buckets.
    start(
        store,
        make_hourly_uploads("A", range(200 * 24)).union(
            make_hourly_uploads("C", range(200 * 24))
        ),
    )
    original_read = Snapshot.read
    monkeypatch.setattr(Snapshot, "read", spy_read)
    for n_days, n_stored_days in ((1, 31), (110, 120)):
        record_counts = []
        update(
            store, make_hourly_uploads("A", range(0, n_days * 24, 24)), f"{n_days} days"
        )
        assert 0 <= max(record_counts) - n_stored_days * 24 <= n_days + 2


def test_backfill_scans_history_dataframe_once(store, history, uploads, plans_run):
    incremental.store_detail(store, history)
    plans_run.clear()
    incremental.backfill_detail(store, history, uploads)
    assert "".join(plans_run).count("readings.parquet") == 1


def test_merge_on_read_shuffles_only_rows_near_uploads_once(spark, store, monkeypatch):
    def spy_without_superseded(df, *args):
        candidate_counts.append(df.count())
        return original_without_superseded(df, *args)

    timestamps = [parse_ts("2025-01-01") + timedelta(hours=hour) for hour in range(240)]
    rows = [(room, ts, 20.0, 50.0) for room in "AB" for ts in timestamps]
    corrections = [("A", timestamps[hour], 25.0, 50.0) for hour in (3, 5, 200)]
    upload_metadata = {"received_at": col("ts"), "upload_id": lit(1), "line_no": lit(1)}
    incremental.store_readings(store, make_readings(spark, rows))
    incremental.upsert_uploads(
        store, make_readings(spark, corrections).withColumns(upload_metadata)
    )
    candidate_counts = []
    original_without_superseded = stores._without_superseded
    monkeypatch.setattr(stores, "_without_superseded", spy_without_superseded)
    current_df = incremental.read_stored_readings(store)
    assert Counter(collect_sorted_rows(current_df, "temp", "origin")) == {
        (20, "stored"): 477,
        (25, "updated"): 3,
    }
    assert candidate_counts == [4]
    assert "hashpartitioning" not in get_physical_plan(current_df)
