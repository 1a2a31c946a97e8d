"""Build, validate and summarise the nine report tables."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import asdict
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from roomclime.functions import figures
from roomclime.functions.aggregates import sum_of_rounded
from roomclime.functions.figures import Metrics
from roomclime.operators import comfort, extremes, grids, rollups
from roomclime.operators.detail import daily_detail, count_daily_readings
from roomclime.operators.tallies import hour_tallies, aggregate_by_keys
from roomclime.session import run_concurrently
from roomclime.settings import DEFAULT_BAND, DEFAULT_STRIDE, MEASURES, ComfortBand
from roomclime.sources.scratch import cached
from roomclime.sources.store import Draft, NotPublishedError, Snapshot

# Maps each report table to the column aggregated in its digest.
REPORT_TABLES = {
    "room_summary": "temp_max",
    "weekly_extremes": "temp_max",
    "monthly_extremes": "temp_max",
    "hourly_rollup": "temp",
    "daily_detail": "temp",
    "day_hour_grid": "temp",
    "month_hour_grid": "temp",
    "typical_day": "temp",
    "comfort_share": "both_pct",
}


class ReportCheckError(RuntimeError):
    """Raised when a written report does not match its readings. The report is not published."""


def report_aggregates(band: ComfortBand) -> Metrics:
    """Return the hourly metrics needed to build every report table except the daily detail."""
    return (
        figures.span()
        | figures.sum_count_metrics(*MEASURES)
        | figures.min_max_metrics("temp", "rh")
        | figures.peak_metrics("temp", "rh")
        | figures.in_band_metrics(band)
    )


@contextmanager
def report_tables(
    readings: DataFrame, stride: int = DEFAULT_STRIDE, band: ComfortBand = DEFAULT_BAND
) -> Iterator[dict[str, DataFrame]]:
    """Yield the nine report tables keyed by name. Write them before the context exits."""
    with cached_by_room(hour_tallies(readings, report_aggregates(band))) as hours:
        # The detail's daily counts trigger the hourly aggregation; build the other plans meanwhile.
        build_day_tables = partial(day_tables, readings, hours, stride)
        build_room_tables = partial(room_tables, hours, hours, band)
        by_day, by_room = run_concurrently(
            readings.sparkSession, [build_day_tables, build_room_tables]
        )
        yield by_day | by_room


def cached_by_room(hours: DataFrame) -> AbstractContextManager[DataFrame]:
    """Cache hourly aggregates, partitioned by room and sorted by time, to avoid later shuffles.

    A room has at most one row per calendar hour, regardless of how many readings it has.
    """
    return cached(hours.repartition("room").sortWithinPartitions("room", "ts"))


def day_tables(
    readings: DataFrame, hours: DataFrame, stride: int
) -> dict[str, DataFrame]:
    """Build the three day-level tables from complete room-days and their hourly aggregates."""
    return {
        "daily_detail": daily_detail(
            readings, stride, sizes=count_daily_readings(hours)
        ),
        "hourly_rollup": hours.select(*rollups.hourly_values(rollups.HOURLY_COLUMNS)),
        "day_hour_grid": grids.day_hour_grid(hours),
    }


def room_tables(
    periods: DataFrame, clock: DataFrame, band: ComfortBand
) -> dict[str, DataFrame]:
    """Build the six room-level tables from two sets of partial aggregates.

    Both must cover each room's full history. No row in ``periods`` may span multiple weeks or
    months, and no row in ``clock`` may span multiple months or hours of the day. Hourly aggregates
    satisfy both constraints.
    """
    return {
        "room_summary": extremes.room_summary(periods),
        "weekly_extremes": extremes.weekly_extremes(periods),
        "monthly_extremes": extremes.monthly_extremes(periods),
        "month_hour_grid": grids.month_hour_grid(clock),
        "typical_day": grids.typical_day(clock),
        "comfort_share": comfort.comfort_share(periods, band),
    }


def read_report_tables(report: Snapshot) -> dict[str, DataFrame]:
    """Read the nine report tables from a snapshot, keyed by name."""
    return {name: report.read(name) for name in REPORT_TABLES}


def read_report_settings(report: Snapshot) -> tuple[int, ComfortBand]:
    """Return the stride and comfort band that a published report was built with."""
    if "stride" not in report.properties:
        raise NotPublishedError(
            "no report has been published yet; run a full refresh first"
        )
    return report.properties["stride"], ComfortBand(**report.properties["band"])


def record_settings(draft: Draft, stride: int, band: ComfortBand) -> None:
    """Save the stride and comfort band in the draft's properties for later updates to reuse."""
    draft.properties.update(stride=stride, band=asdict(band))


def validate_summary(summary: DataFrame, readings: DataFrame) -> None:
    """Raise :class:`ReportCheckError` unless the extremes and counts match the readings."""
    expected = aggregate_by_keys(
        readings, ["room"], figures.count() | figures.min_max_metrics("temp", "rh")
    ).select("room", "n", *figures.card_extremes("temp", "rh"))
    combined = expected.withColumn("side", lit(1)).union(
        summary.select(*expected.columns, lit(-1))
    )
    unmatched = (
        combined.groupBy(*expected.columns)
        .agg(F.sum("side").alias("side"))
        .filter("side <> 0")
    )
    if mismatch := unmatched.first():
        raise ReportCheckError(
            f"the summary of {mismatch.room!r} disagrees with its readings"
        )


def report_sizes(report: Snapshot) -> DataFrame:
    """Return each room's reading count, last date, and weekly, hourly and detail row counts."""
    sizes = report.read("room_summary").select("room", "n", "date_end")
    tables_to_count = {
        "n_weeks": "weekly_extremes",
        "n_hours": "hourly_rollup",
        "n_detail": "daily_detail",
    }
    for column, table in tables_to_count.items():
        sizes = sizes.join(
            report.read(table).groupBy("room").agg(count("*").alias(column)), "room"
        )
    return sizes


def report_digest(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute a fingerprint of a report for comparing two runs.

    Returns one row per room and ``section``, with ``n_rows`` and the ``low``, ``high`` and
    ``total`` of the column specified in ``REPORT_TABLES``.
    """
    sections = [
        tables[name].select(
            "room", lit(name).alias("section"), col(column).alias("value")
        )
        for name, column in REPORT_TABLES.items()
    ]
    return (
        reduce(DataFrame.union, sections)
        .groupBy("room", "section")
        .agg(
            count("*").alias("n_rows"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            sum_of_rounded(col("value"), 2).alias("total"),
        )
    )
