"""A report that is updated incrementally, from batches or a stream, without a full refresh.

In addition to the nine report tables, the store holds ``readings``, used to downsample affected
days again, and three partial aggregate tables. The three day-level tables are rewritten for a
batch's affected room-days from ``hour_tallies``. The six room-level tables are rewritten for its
affected rooms from ``period_tallies`` and ``clock_tallies``, which together have about 350 rows per
room and year. These tables must stay consistent, so no other job may write to them.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, hour, make_dt_interval, to_date

from roomclime.functions.calendar import period_start
from roomclime.operators.skew import broadcast_if_small
from roomclime.operators.tallies import hour_tallies, aggregate_by_keys
from roomclime.plans.report import (
    REPORT_TABLES,
    day_tables,
    record_settings,
    report_aggregates,
    read_report_settings,
    room_tables,
)
from roomclime.session import run_concurrently
from roomclime.settings import (
    DEFAULT_BAND,
    DEFAULT_STRIDE,
    READING_COLUMNS,
    ComfortBand,
)
from roomclime.sources.scratch import materialise
from roomclime.sources.store import Batch, Draft, Snapshot, TableStore

_DAY_KEYS = ["room", "day"]

# Partition columns of the state tables that each batch reads.
_PARTITION_COLUMNS = {
    "readings": ["day", "room"],
    "hour_tallies": ["day", "room"],
    "period_tallies": ["room"],
    "clock_tallies": ["room"],
}

# Upsert keys of the day-level tables. The other report tables are upserted by room.
_UPSERT_KEYS = {
    "daily_detail": _DAY_KEYS,
    "day_hour_grid": _DAY_KEYS,
    "hourly_rollup": ["room", "hour_start"],
}


def merge_into_report(
    store: TableStore,
    readings: DataFrame,
    batch_name: str,
    stride: int = DEFAULT_STRIDE,
    band: ComfortBand = DEFAULT_BAND,
) -> None:
    """Merge the readings into the report and publish it. Idempotent per ``batch_name``.

    To bootstrap a streaming report, call this with the stored history and an empty store.
    """
    draft = store.draft()
    batch = Batch(f"report/{batch_name}")
    if not draft.has_applied(batch):
        add_readings(draft, readings, stride, band)
        draft.publish(batch)


def add_readings(
    draft: Draft, readings: DataFrame, stride: int, band: ComfortBand
) -> None:
    """Update all tables in the draft. ``readings`` is evaluated twice, so cache it if expensive."""
    require_live_report(draft, stride, band)
    draft.reserve("a live report", [*REPORT_TABLES, *_PARTITION_COLUMNS])
    for name, columns in _PARTITION_COLUMNS.items():
        draft.partition(name, columns)
    spark = readings.sparkSession
    metrics = report_aggregates(band)
    new_hours = materialise(_with_day(hour_tallies(readings, metrics)))
    affected_days = broadcast_if_small(new_hours.select(*_DAY_KEYS).distinct())
    affected_rooms = broadcast_if_small(affected_days.select("room").distinct())

    def merge_aggregates(
        name: str, bucket_start: Column, affected_keys: DataFrame
    ) -> DataFrame:
        """Merge the new hourly aggregates into an aggregate table and return the affected rows."""
        keys = [*affected_keys.columns, "ts"]
        aggregates = new_hours.withColumn(
            "ts", bucket_start.cast("timestamp_ntz")
        ).select(*keys, *metrics)
        if name in draft:
            aggregates = aggregates.unionByName(draft.read(name, only=affected_keys))
        merged = materialise(aggregate_by_keys(aggregates, keys, metrics))
        draft.upsert(name, merged, affected_keys.columns)
        return merged

    week = period_start("ts", "week")
    month = period_start("ts", "month")
    month_hour_bucket = month.cast("timestamp_ntz") + make_dt_interval(hours=hour("ts"))
    state_updates = [
        partial(draft.append, "readings", _with_day(readings.select(*READING_COLUMNS))),
        partial(merge_aggregates, "hour_tallies", col("ts"), affected_days),
        partial(
            merge_aggregates, "period_tallies", greatest(week, month), affected_rooms
        ),
        partial(merge_aggregates, "clock_tallies", month_hour_bucket, affected_rooms),
    ]
    _, day_hours, periods, month_hours = run_concurrently(spark, state_updates)
    tables = day_tables(draft.read("readings", only=affected_days), day_hours, stride)
    report_updates = [
        partial(draft.upsert, name, df, _UPSERT_KEYS.get(name, ["room"]))
        for name, df in (tables | room_tables(periods, month_hours, band)).items()
    ]
    run_concurrently(spark, report_updates)
    record_settings(draft, stride, band)


def require_live_report(store: Snapshot, stride: int, band: ComfortBand) -> None:
    """Raise ``ValueError`` if the store has different settings or holds another job's tables."""
    if all(name in store for name in _PARTITION_COLUMNS):
        if read_report_settings(store) != (stride, band):
            raise ValueError(
                f"the report was started with other settings: {store.properties}"
            )
    elif "readings" in store or "room_summary" in store:
        raise ValueError(
            "the store holds another job's tables; a live report needs its own"
        )


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", to_date("ts"))
