"""Queries for the report pages, covering default views and user selections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from roomclime.functions import figures
from roomclime.operators import (
    comfort,
    comparison,
    detail,
    extremes,
    grids,
    overview,
    picks,
)
from roomclime.operators.tallies import aggregate_by_day, hour_tallies
from roomclime.plans.refresh import publish_page_tables
from roomclime.queries import inputs
from roomclime.settings import DEFAULT_BAND, MEASURES, REQUIRED_MEASURES
from roomclime.sources.scratch import materialise
from roomclime.sources.tables import read_table


def room_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the default view of each room's page using only the published tables."""
    tables = publish_page_tables(
        inputs.readings(spark, data_dir), inputs.create_scratch_store(spark, "page")
    )
    return overview.room_overview(
        tables.read("room_summary"),
        tables.read("weekly_extremes"),
        tables.read("comfort_share"),
    )


def room_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each room's mean temperature and humidity per day, week, month and year."""
    return comparison.room_comparison(inputs.hourly(spark, data_dir))


def rooms_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the comparison series for each selection of rooms on a common time axis."""
    series_df = room_comparison(spark, data_dir)
    return picks.rooms_side_by_side(
        series_df, read_table(spark, data_dir, "compare_picks")
    )


def latest_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extremes for each room's most recent week."""
    return extremes.latest_week(
        extremes.weekly_extremes(inputs.readings(spark, data_dir))
    )


def week_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the week to display for each selected date, with its extremes."""
    weekly_df = extremes.weekly_extremes(inputs.readings(spark, data_dir))
    return picks.week_lookup(weekly_df, read_table(spark, data_dir, "day_picks"))


def period_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the extremes for the week or month at each selected index."""
    daily_df = aggregate_by_day(
        inputs.readings(spark, data_dir), figures.peak_metrics("temp", "rh")
    )
    weekly_df = extremes.weekly_extremes(daily_df)
    monthly_df = extremes.monthly_extremes(daily_df)
    return picks.period_at(
        weekly_df, monthly_df, read_table(spark, data_dir, "period_picks")
    )


def hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly series for each selection's room, measures and zoom range."""
    hourly_df = inputs.hourly(spark, data_dir, MEASURES)
    return picks.hourly_trend(hourly_df, read_table(spark, data_dir, "trend_picks"))


def day_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each room's available days, with the first and last, for the date pickers."""
    return detail.day_catalogue(inputs.readings(spark, data_dir)).drop("n")


def day_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail series for each selected room and day."""
    return _read_selected_detail(spark, data_dir, MEASURES).drop("ts")


def latest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail series for each room's most recent day."""
    return detail.latest_day(inputs.readings(spark, data_dir)).drop("ts")


def day_comfort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute comfort shares per room and day from downsampled readings."""
    return detail.day_comfort(inputs.read_detail_points(spark, data_dir))


def day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly temperature and humidity per room and day from downsampled readings."""
    return detail.day_profile(inputs.read_detail_points(spark, data_dir))


def single_day_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a single-day heat map for each selection as a row of 24 hourly temperatures."""
    selections_df = read_table(spark, data_dir, "day_picks")
    return picks.single_day_grid(_read_selected_detail(spark, data_dir), selections_df)


def day_vs_typical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each selected day's hourly profile with the room's typical day."""
    metrics = figures.count() | figures.sum_count_metrics(*REQUIRED_MEASURES)
    hourly_df = materialise(hour_tallies(inputs.readings(spark, data_dir), metrics))
    return picks.day_vs_typical(
        grids.typical_day(hourly_df),
        _read_selected_detail(spark, data_dir, tallies=hourly_df),
        read_table(spark, data_dir, "day_picks"),
    )


def day_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the displayed week and the daily and all-time comfort shares for each selection."""
    daily_df = materialise(
        aggregate_by_day(
            inputs.readings(spark, data_dir), figures.in_band_metrics(DEFAULT_BAND)
        )
    )
    return picks.day_drilldown(
        detail.day_catalogue(daily_df),
        comfort.comfort_share(daily_df),
        _read_selected_detail(spark, data_dir, tallies=daily_df),
        read_table(spark, data_dir, "day_picks"),
    )


def _read_selected_detail(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = REQUIRED_MEASURES,
    tallies: DataFrame | None = None,
) -> DataFrame:
    readings_df = inputs.readings(spark, data_dir)
    catalogue_df = detail.day_catalogue(readings_df if tallies is None else tallies)
    days_df = picks.filter_selected_days(
        catalogue_df, read_table(spark, data_dir, "day_picks")
    )
    return detail.sample_selected_days(readings_df, days_df, measures=measures)
