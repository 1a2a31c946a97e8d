"""Test that streaming results match batch results regardless of arrival order or restarts."""

from datetime import date
from functools import partial, partialmethod
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from roomclime.operators import comfort, comparison, extremes, grids, rollups
from roomclime.operators.packing import SERIES_COLUMNS
from roomclime.plans.report import report_tables
from roomclime.queries import inputs
from roomclime.sources.store import Draft
from roomclime.sources.tables import SCHEMAS
from roomclime.streaming import alerts, cards, cutoff, ingest, report, series
from roomclime.streaming.uploads import (
    CheckpointLostError,
    run_available_now,
    read_uploads,
)
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    parse_ts,
    make_readings,
    collect_sorted_rows,
    make_upload_rows,
)


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    return folder


@pytest.fixture
def deliver(spark, inbox, store):
    """Write any given rows to a new inbox file, then run a stream on all available input."""

    def run(build_stream, rows=None):
        if rows is not None:
            file_index = len(list(inbox.iterdir()))
            pq.write_table(
                make_arrow_table(rows, SCHEMAS["upload_rows"]),
                inbox / f"{file_index}.parquet",
            )
        run_available_now(
            spark,
            build_stream(
                read_uploads(spark, str(inbox), "parquet", files_per_batch=1), store
            ),
        )

    return run


@pytest.fixture
def deliver_with_crashes(deliver, awkward_dir, monkeypatch):
    """Deliver the edge-case uploads out of order, crashing after one publish and before another."""
    table = pq.read_table(f"{awkward_dir}/upload_rows.parquet")
    rows = [tuple(row.values()) for row in table.to_pylist()]
    original_publish = Draft.publish

    def failing_publish(draft, batch, publish_first):
        if publish_first:
            original_publish(draft, batch)
        raise InterruptedError("crashed on purpose")

    def run(build_stream):
        deliver(build_stream, rows[0::3])
        for batch_rows, publish_first in ((rows[1::3], True), (rows[2::3], False)):
            with monkeypatch.context() as patch:
                patch.setattr(
                    Draft,
                    "publish",
                    partialmethod(failing_publish, publish_first=publish_first),
                )
                with pytest.raises(StreamingQueryException, match="on purpose"):
                    deliver(build_stream, batch_rows)
            deliver(build_stream)

    return run


@pytest.fixture
def uploads(spark, awkward_dir):
    return inputs.uploads(spark, awkward_dir)


def test_every_line_is_loaded_or_quarantined_exactly_once(
    deliver_with_crashes, store, uploads, awkward_dir
):
    deliver_with_crashes(ingest.ingest_stream)
    assert_same_rows(store.read("readings"), uploads.distinct())
    key_cols = ("upload_id", "line_no")
    processed_keys = collect_sorted_rows(
        store.read("readings"), *key_cols
    ) + collect_sorted_rows(store.read("quarantine"), *key_cols)
    assert_same_rows(
        processed_keys,
        set(
            collect_sorted_rows(
                pq.read_table(f"{awkward_dir}/upload_rows.parquet"), *key_cols
            )
        ),
    )


def test_ingest_stream_reads_csv_uploads(spark, inbox, store):
    # The second data row is intentionally malformed.
    lines = [
        ",".join(field.split()[0] for field in SCHEMAS["upload_rows"].split(",")),
        '7,1,"Sala, ""A""",2025-03-09T02:45:00,9/3/2025 2:30, 21.5 ,50,,n/a,8',
        '7,2,"Sala, ""A""",2025-03-09T02:45:00,yesterday,"21,5",50,,,',
    ]
    (inbox / "upload.csv").write_text("\n".join(lines))
    run_available_now(
        spark, ingest.ingest_stream(read_uploads(spark, str(inbox)), store)
    )
    upload_metadata = ('Sala, "A"', parse_ts("2025-03-09 02:45"))
    assert collect_sorted_rows(store.read("readings")) == [
        (
            7,
            1,
            *upload_metadata,
            parse_ts("2025-03-09 02:30"),
            21.5,
            50.0,
            None,
            None,
            8.0,
        )
    ]
    assert collect_sorted_rows(store.read("quarantine"), "temp_text", "reasons") == [
        ("21,5", "date|temp")
    ]


def test_hourly_stream_matches_batch(deliver_with_crashes, store, uploads):
    deliver_with_crashes(series.hourly_stream)
    assert_same_rows(
        store.read("hourly"), rollups.hourly_rollup(uploads, ["n", *SERIES_COLUMNS])
    )


def test_weekly_stream_matches_batch(deliver_with_crashes, store, uploads):
    deliver_with_crashes(series.weekly_stream)
    assert_same_rows(
        store.read("weekly"), extremes.weekly_extremes(uploads).drop("label")
    )


def test_monthly_comparison_stream_matches_batch(deliver_with_crashes, store, uploads):
    deliver_with_crashes(series.comparison_stream)
    hourly_df = rollups.hourly_rollup(uploads)
    monthly_df = comparison.room_comparison(hourly_df, ["month"]).drop("grain", "label")
    assert_same_rows(store.read("comparison").drop("n_hours"), monthly_df)
    assert (
        store.read("comparison").agg(F.sum("n_hours")).first()[0] == hourly_df.count()
    )


def test_alerts_stream_matches_batch(deliver_with_crashes, store, uploads):
    deliver_with_crashes(alerts.alerts_stream)
    assert_same_rows(alerts.read_current_alerts(store), comfort.comfort_alerts(uploads))


def test_report_stream_matches_batch(deliver_with_crashes, store, uploads):
    deliver_with_crashes(report.report_stream)
    with report_tables(uploads) as tables:
        for name, expected_df in tables.items():
            assert_same_rows(store.read(name), expected_df)
    counts = collect_sorted_rows(
        store.read("dropped_rows"), "version", "n_read", "n_dropped"
    )
    assert {version for version, _, _ in counts} == {1, 2, 3}
    assert sum(n_read - n_dropped for _, n_read, n_dropped in counts) == uploads.count()


def test_report_stream_rejects_changed_settings(deliver):
    deliver(report.report_stream, make_upload_rows(1, "A", "2025-03-01 09:00", "junk"))
    with pytest.raises(ValueError, match="settings"):
        deliver(partial(report.report_stream, stride=2))


def test_missing_checkpoint_fails_instead_of_skipping_batches(deliver, store):
    deliver(
        series.hourly_stream,
        make_upload_rows(1, "A", "2025-03-02", "1/3/2025 8:00,20,50"),
    )
    checkpoint = Path(store.root, "_streams/hourly")
    checkpoint.rename(checkpoint.with_name("mislaid"))
    with pytest.raises(StreamingQueryException, match=CheckpointLostError.__name__):
        deliver(
            series.hourly_stream,
            make_upload_rows(2, "A", "2025-03-02", "1/3/2025 9:00,20,50"),
        )
    assert store.snapshot().version == 1


def test_late_row_merges_adjacent_alerts(deliver, store):
    def get_alert_intervals():
        rows = collect_sorted_rows(
            alerts.read_current_alerts(store), "start_ts", "end_ts", "n"
        )
        return [(f"{start:%H:%M}", f"{end:%H:%M}", n) for start, end, n in rows]

    lines = [
        "1/3/2025 8:00,25,50",
        "1/3/2025 8:10,20,50",
        "1/3/2025 9:00,20,61",
        "1/3/2025 9:30:01,17,50",
    ]
    deliver(alerts.alerts_stream, make_upload_rows(1, "A", "2025-03-01 10:00", *lines))
    assert get_alert_intervals() == [
        ("08:00", "08:00", 1),
        ("09:00", "09:00", 1),
        ("09:30", "09:30", 1),
    ]
    late_lines = ["1/3/2025 8:30,30,50", "1/3/2025 7:30,30,50"]
    deliver(
        alerts.alerts_stream, make_upload_rows(2, "A", "2025-06-01 10:00", *late_lines)
    )
    assert get_alert_intervals() == [("07:30", "09:00", 4), ("09:30", "09:30", 1)]


def test_home_card_reflects_latest_reading(deliver, store):
    def deliver_and_get_card(upload_id, received_at, *lines):
        deliver(
            cards.home_cards_stream,
            make_upload_rows(upload_id, "A", received_at, *lines),
        )
        (card,) = collect_sorted_rows(cards.read_home_cards(store))
        return card[1:]

    latest_ts = parse_ts("2025-03-04 08:00")
    week_start = date(2025, 3, 3)
    initial_card = (latest_ts, 20.15, 55.9, week_start, 20.1, 20.1, 55, 55)
    assert (
        deliver_and_get_card(1, "2025-03-05", "4/3/2025 8:00,20.15,55.9")
        == initial_card
    )
    assert deliver_and_get_card(2, "2025-03-06", "2/3/2025 8:00,40,90") == initial_card
    assert deliver_and_get_card(3, "2025-03-04", "4/3/2025 8:00,25,40") == (
        *initial_card[:4],
        25.0,
        20.1,
        55,
        40,
    )
    assert deliver_and_get_card(4, "2025-03-07", "4/3/2025 8:00,21,50")[:3] == (
        latest_ts,
        21.0,
        50.0,
    )
    assert deliver_and_get_card(5, "2025-03-01", "10/3/2025 0:00,1,2")[3:] == (
        date(2025, 3, 10),
        1,
        1,
        2,
        2,
    )


def test_streamed_hours_are_joined_to_static_typical_day(spark, deliver, store):
    typical_df = grids.typical_day(
        make_readings(spark, [("A", "2024-01-01 08:30", 19.0, 45.0)])
    )
    build_stream = partial(series.day_vs_typical_stream, typical=typical_df)
    deliver(
        build_stream,
        make_upload_rows(
            1, "A", "2025-03-02", "1/3/2025 8:00,20,50", "1/3/2025 9:00,20,50"
        ),
    )
    deliver(build_stream, make_upload_rows(2, "A", "2025-03-02", "1/3/2025 8:59,21,51"))
    assert collect_sorted_rows(store.read("day_vs_typical")) == [
        ("A", parse_ts("2025-03-01 08:00"), 20.5, 50.5, 19.0, 45.0),
        ("A", parse_ts("2025-03-01 09:00"), 20.0, 50.0, None, None),
    ]


def test_cutoff_finalizes_hours_and_stores_late_rows_separately(deliver, store):
    def deliver_and_get_state(upload_id, room, received_at, *lines):
        deliver(
            cutoff.hourly_cutoff_stream,
            make_upload_rows(upload_id, room, received_at, *lines),
        )
        return [
            collect_sorted_rows(store.read(name), "room", "n", "temp")
            for name in ("open_hours", "final_hours")
        ]

    assert deliver_and_get_state(0, "A", "2025-03-01 08:00", "junk") == [[], []]
    assert deliver_and_get_state(1, "A", "2025-03-01 09:00", "1/3/2025 8:30,20,50") == [
        [("A", 1, 20)],
        [],
    ]
    future_dated_row = ("B", 1, 5)
    assert (
        deliver_and_get_state(2, "B", "2025-03-01 10:00", "1/3/2031 8:00,5,50")[1] == []
    )
    state_at_cutoff = deliver_and_get_state(
        3, "A", "2025-03-02 09:00", "1/3/2025 8:00,22,50"
    )
    assert state_at_cutoff == [[("A", 2, 21), future_dated_row], []]
    state_after_cutoff = deliver_and_get_state(
        4, "A", "2025-03-02 09:00:01", "1/3/2025 8:59,99,50"
    )
    assert state_after_cutoff == [[future_dated_row], [("A", 2, 21)]]
    assert collect_sorted_rows(store.read("late_rows"), "upload_id", "temp") == [
        (4, 99.0)
    ]

    state_after_delayed_upload = deliver_and_get_state(
        5, "A", "2025-03-01 12:00", "1/3/2025 8:10,24,50"
    )
    assert state_after_delayed_upload == [[future_dated_row], [("A", 3, 22)]]
    assert collect_sorted_rows(
        cutoff.read_current_hours(store), "room", "n", "temp"
    ) == [("A", 3, 22), future_dated_row]
