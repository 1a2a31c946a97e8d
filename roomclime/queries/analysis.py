"""Comfort and temperature analytics queries that go beyond the report pages."""

from pyspark.sql import DataFrame, SparkSession

from roomclime.operators import (
    comfort,
    comparison,
    grids,
    outliers,
    rankings,
    rollups,
    sketches,
    weather,
    zones,
)
from roomclime.queries import inputs
from roomclime.sources.tables import read_table


def comfort_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly comfort shares for each room and named comfort band."""
    bands_df = read_table(spark, data_dir, "comfort_bands")
    return comfort.comfort_by_band(inputs.readings(spark, data_dir), bands_df)


def comfort_time_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each room's comfort share, weighted by duration rather than row count."""
    return comfort.comfort_time_weighted(inputs.readings(spark, data_dir))


def degree_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute degree-hours above and below the comfort band per room and month."""
    return comfort.degree_hours(inputs.hourly(spark, data_dir))


def comfort_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contiguous interval that a room spent outside the comfort band."""
    return comfort.comfort_excursions(inputs.readings(spark, data_dir))


def least_comfortable_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten least comfortable rooms per month."""
    return rankings.least_comfortable_rooms(inputs.readings(spark, data_dir))


def extreme_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each room's five warmest, coldest, most humid and driest days."""
    return rankings.extreme_days(rollups.daily_stats(inputs.readings(spark, data_dir)))


def unusual_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours at least two degrees from the baseline for their room, month and hour of day."""
    return outliers.unusual_hours(inputs.readings(spark, data_dir))


def heatmap_median_polish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each room's heat map into day effects, hour-of-day effects and residuals."""
    return outliers.heatmap_median_polish(inputs.readings(spark, data_dir))


def rolling_day_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each room's hourly temperature over a trailing 24-hour window."""
    return rollups.rolling_day_trend(inputs.hourly(spark, data_dir, ["temp"]))


def indoor_outdoor_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each room's daily indoor-outdoor difference over hours with data for both."""
    return weather.indoor_outdoor_gap(inputs.hourly(spark, data_dir))


def outdoor_response_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the strength and lag of each room's response to outdoor temperature."""
    return weather.outdoor_response_fit(inputs.hourly(spark, data_dir, ["temp"]))


def room_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily temperature spread across rooms, with the coldest and warmest room."""
    return comparison.room_spread(inputs.hourly(spark, data_dir, ["temp"]))


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each room's monthly metrics with the same month of the previous year."""
    return comparison.year_over_year(inputs.hourly(spark, data_dir))


def approx_monthly_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each room's monthly range using percentiles, which are robust to single spikes."""
    return sketches.approx_monthly_range(inputs.readings(spark, data_dir))


def climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group rooms into connected components based on the similarity of their typical days."""
    return zones.climate_zones(grids.typical_day_rows(inputs.readings(spark, data_dir)))
