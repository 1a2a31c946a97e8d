"""Report tables and their array-packed forms, computed from the stored history."""

from pyspark.sql import DataFrame, SparkSession

from roomclime.functions import figures
from roomclime.operators import (
    comfort,
    detail,
    dimensions,
    extremes,
    grids,
    packing,
    rollups,
)
from roomclime.operators.tallies import hour_tallies
from roomclime.queries import inputs


def room_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each room's all-time extremes, mean humidity, date range and reading count."""
    return extremes.room_summary(inputs.readings(spark, data_dir))


def weekly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each room's weekly min and max temperature and humidity, with their timestamps."""
    return extremes.weekly_extremes(inputs.readings(spark, data_dir))


def monthly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each room's monthly min and max temperature and humidity, with their timestamps."""
    return extremes.monthly_extremes(inputs.readings(spark, data_dir))


def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly means of the five measures per room, with temperature and humidity ranges."""
    return rollups.hourly_rollup(inputs.readings(spark, data_dir))


def daily_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample to every fifth reading per room and day, rounded for the day chart."""
    return detail.daily_detail(inputs.readings(spark, data_dir))


def day_hour_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heat map of each room's mean temperature by day and hour."""
    return grids.day_hour_grid(inputs.readings(spark, data_dir))


def month_hour_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heat map of each room's mean temperature by month and hour, across all years."""
    return grids.month_hour_grid(inputs.readings(spark, data_dir))


def typical_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each room's mean temperature and humidity by hour of day."""
    return grids.typical_day(inputs.readings(spark, data_dir))


def comfort_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each room's readings within the comfort band."""
    return comfort.comfort_share(inputs.readings(spark, data_dir))


def daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each room's daily min, max and mean temperature and humidity."""
    return rollups.daily_stats(inputs.readings(spark, data_dir))


def five_minute_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute tumbling-window means per room, which the detail series approximates."""
    return rollups.five_minute_means(inputs.readings(spark, data_dir))


def hourly_series_packed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each room's hourly series into parallel arrays for the trend chart."""
    return packing.hourly_series_packed(
        inputs.hourly(spark, data_dir, packing.SERIES_COLUMNS)
    )


def heatmap_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each room's day and month heat maps as labelled matrices."""
    hourly_df = hour_tallies(
        inputs.readings(spark, data_dir), figures.sum_count_metrics("temp")
    )
    return packing.heatmap_matrices(
        grids.day_hour_rows(hourly_df), grids.month_hour_rows(hourly_df)
    )


def full_detail_packed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all readings into parallel arrays, with one row per room and day."""
    return packing.detail_packed(
        detail.daily_detail(inputs.readings(spark, data_dir), stride=1)
    )


def full_detail_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all readings into bounded pages, for rooms with too many loggers for one row per day."""
    return packing.detail_pages(
        detail.daily_detail(inputs.readings(spark, data_dir), stride=1)
    )


def calendar_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's calendar keys and display labels for each reading timestamp."""
    return dimensions.calendar_labels(inputs.readings(spark, data_dir))


def rounding_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the report's rounding rules to each logged value to explain last-digit differences."""
    return dimensions.rounding_rules(inputs.readings(spark, data_dir))
