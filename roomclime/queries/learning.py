"""Queries that fit a model to the stored history and return its predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roomclime.models import day_shapes, discomfort, next_day, next_hour, unusual_days
from roomclime.operators import grids
from roomclime.queries import inputs
from roomclime.settings import MEASURES
from roomclime.sources.scratch import materialise, new_scratch_path

# Train/test split: models are trained on days before this date and tested on the rest.
DEFAULT_CUTOFF = date(2025, 1, 1)


def day_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each room's complete days to one of six temperature profile clusters."""
    hourly_df = inputs.hourly(spark, data_dir, ["temp"])
    return day_shapes.cluster_days(
        hourly_df, inputs.create_scratch_store(spark, "day-shapes")
    )


def next_hour_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on the hours before the cutoff and forecast each hour from the cutoff onward."""
    hourly_df = materialise(inputs.hourly(spark, data_dir, ["temp"]))
    model_dir = new_scratch_path(spark, "next-hour-model")
    next_hour.train(hourly_df, cutoff, model_dir)
    return next_hour.forecast(hourly_df, cutoff, model_dir)


def discomfort_risk(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on the days before the cutoff and score discomfort risk for each remaining day."""
    daily_df = materialise(
        discomfort.aggregate_daily_comfort(inputs.readings(spark, data_dir))
    )
    model_dir = new_scratch_path(spark, "discomfort-model")
    discomfort.train(daily_df, cutoff, model_dir)
    return discomfort.score(daily_df, cutoff, model_dir)


def next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each room's next day by hour, with prediction intervals and its typical day."""
    forecast_df = next_day.next_day_forecast(inputs.hourly(spark, data_dir))
    return grids.join_typical_day(
        forecast_df, grids.typical_day(inputs.readings(spark, data_dir))
    )


def unusual_day_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores per room and day over all five measures, with what drives them."""
    return unusual_days.unusual_day_scores(inputs.hourly(spark, data_dir, MEASURES))
