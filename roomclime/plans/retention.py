"""Data retention: retire old raw readings without changing any value in the report.

Retired readings are replaced by ``retired_hours``, aggregates per room and hour from which eight
report tables can be derived exactly, and ``retired_detail``, their rows of the ninth. For a logger
that writes once a minute, this reduces 60 rows to 13. The trade-off is that the stride and comfort
band are fixed when the history is stored.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from roomclime.functions import figures
from roomclime.functions.calendar import period_start
from roomclime.functions.figures import Metric
from roomclime.operators.detail import daily_detail, count_daily_readings
from roomclime.operators.tallies import hour_tallies, aggregate_by_keys
from roomclime.plans import report
from roomclime.session import run_concurrently
from roomclime.settings import (
    DEFAULT_BAND,
    DEFAULT_STRIDE,
    READING_COLUMNS,
    ComfortBand,
)
from roomclime.sources.store import Draft, Snapshot, TableStore

_RAW = "raw_readings"
_HOURS = "retired_hours"
_DETAIL = "retired_detail"


def store_history(
    store: TableStore,
    readings: DataFrame,
    stride: int = DEFAULT_STRIDE,
    band: ComfortBand = DEFAULT_BAND,
) -> Snapshot:
    """Publish a copy of the valid ``readings`` as the initial history, with nothing retired."""
    draft = _create_draft(store)
    raw = readings.select(*READING_COLUMNS)
    empty_hours = hour_tallies(raw.limit(0), report.report_aggregates(band))
    draft.replace_all(
        {_RAW: raw, _HOURS: empty_hours, _DETAIL: daily_detail(raw.limit(0), stride)}
    )
    report.record_settings(draft, stride, band)
    draft.properties["retired_before"] = date.min.isoformat()
    return draft.publish()


def retire(store: TableStore, cutoff: date) -> Snapshot:
    """Atomically replace readings before ``cutoff`` with hourly aggregates and downsampled detail.

    A cutoff on or before the previous one is a no-op. Raises
    :class:`roomclime.plans.report.ReportCheckError` if the written aggregates' counts do not match
    the readings being retired. On success, the old files appear among the store's unused folders.
    """
    draft = _create_draft(store)
    raw = draft.read(_RAW)
    previous_hours = draft.read(_HOURS)
    if cutoff <= date.fromisoformat(draft.properties["retired_before"]):
        return store.snapshot()
    stride, band = report.read_report_settings(draft)
    is_expired = col("ts") < lit(cutoff).cast("timestamp_ntz")
    expired = raw.filter(is_expired)
    draft.append(_HOURS, hour_tallies(expired, report.report_aggregates(band)))
    _validate_counts(draft.read(_HOURS), previous_hours, expired)
    detail = daily_detail(
        expired, stride, sizes=count_daily_readings(draft.read(_HOURS))
    )
    writes = [
        partial(draft.append, _DETAIL, detail),
        partial(draft.replace, _RAW, raw.filter(~is_expired)),
    ]
    run_concurrently(store.spark, writes)
    draft.properties["retired_before"] = cutoff.isoformat()
    return draft.publish()


@contextmanager
def history_tables(history: Snapshot) -> Iterator[dict[str, DataFrame]]:
    """Yield the nine report tables over retired and raw readings, for use within the context."""
    stride, band = report.read_report_settings(history)
    with report.cached_by_room(_union_retired_and_raw_hours(history, band)) as hours:
        tables = report.day_tables(history.read(_RAW), hours, stride)
        tables["daily_detail"] = tables["daily_detail"].unionByName(
            history.read(_DETAIL)
        )
        yield tables | report.room_tables(hours, hours, band)


def weekly_retention_stats(history: Snapshot) -> DataFrame:
    """Return retired and raw reading counts per room and week, with metrics computed over both."""
    _, band = report.read_report_settings(history)
    metrics = (
        figures.peak_metrics("temp", "rh")
        | figures.sum_count_metrics("temp", "rh")
        | figures.in_band_metrics(band)
    )
    metrics["n_retired"] = Metric(lit(0), F.sum)
    week = period_start("ts", "week").alias("week_start")
    weeks = aggregate_by_keys(
        _union_retired_and_raw_hours(history, band), ["room", week], metrics
    ).select(
        "room",
        "week_start",
        "n_retired",
        (col("n") - col("n_retired")).alias("n_raw"),
        *figures.timestamped_extremes("temp", "rh"),
        figures.mean("temp").alias("temp_avg"),
        figures.mean("rh").alias("rh_avg"),
        *figures.in_band_percentages(),
    )
    return weeks.drop("temp_pct", "rh_pct")


def _create_draft(store: TableStore) -> Draft:
    draft = store.draft()
    # Reserve the report tables too: a report in this store would overwrite the stride and band.
    draft.reserve("a retained history", [_RAW, _HOURS, _DETAIL, *report.REPORT_TABLES])
    return draft


def _union_retired_and_raw_hours(history: Snapshot, band: ComfortBand) -> DataFrame:
    raw = hour_tallies(history.read(_RAW), report.report_aggregates(band))
    retired = history.read(_HOURS).withColumn("n_retired", col("n"))
    return retired.unionByName(raw.withColumn("n_retired", lit(0)))


def _validate_counts(
    hours: DataFrame, previous_hours: DataFrame, expired: DataFrame
) -> None:
    negated_expected = previous_hours.select("room", -col("n")).union(
        expired.select("room", lit(-1))
    )
    count_diffs = (
        hours.select("room", "n")
        .union(negated_expected)
        .groupBy("room")
        .agg(F.sum("n").alias("n"))
    )
    if mismatch := count_diffs.filter("n <> 0").first():
        raise report.ReportCheckError(
            f"the summaries of {mismatch.room!r} miscount its readings"
        )
