"""Next-hour temperature forecast for each room.

The model predicts the change from the previous hour, using lagged changes and the room's average
change at that time of day. For rooms with little history, it falls back on a daily cycle shared by
all rooms.
"""

import math
from datetime import date

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, cos, count, first, hour, sin, to_date

from roomclime.functions.calendar import HOURS_PER_DAY, epoch_hour
from roomclime.models.linear import clip_symmetric, feature_vector, fit_change_model

# An hourly change of more than this many degrees usually indicates a faulty sensor.
_MAX_CHANGE = 2.0

# Lookback, in logged days, for a room's average change.
_RECENT_DAYS = 28


def train(hourly: DataFrame, cutoff: date, model_dir: str) -> None:
    """Fit the model on hours before ``cutoff`` and save it to the new directory ``model_dir``."""
    examples = _build_examples(hourly.filter(to_date("hour_start") < cutoff))
    fit_change_model(examples, len(_build_features())).save(model_dir)


def forecast(hourly: DataFrame, start: date, model_dir: str) -> DataFrame:
    """Apply the saved model to each hour from ``start`` that follows a logged hour.

    ``predicted`` uses only earlier hours. ``actual`` and ``previous`` are included for evaluation.
    """
    examples = _build_examples(hourly).filter(to_date("hour_start") >= start)
    return (
        LinearRegressionModel.load(model_dir)
        .transform(examples)
        .select(
            "room",
            "hour_start",
            col("temp").alias("actual"),
            "previous",
            (col("previous") + col("prediction")).alias("predicted"),
        )
    )


def _build_examples(hourly: DataFrame) -> DataFrame:
    def lag_hours(name: str, hours: int) -> Column:
        room_window = Window.partitionBy("room").orderBy("number")
        return first(name).over(room_window.rangeBetween(-hours, -hours))

    hour_window = Window.partitionBy("room", "hour").orderBy("number")
    lookback_window = hour_window.rowsBetween(-_RECENT_DAYS, -1)
    return (
        hourly.withColumns(
            {"number": epoch_hour("hour_start"), "hour": hour("hour_start")}
        )
        .withColumn("previous", lag_hours("temp", 1))
        .filter(col("previous").isNotNull())
        .withColumn("label", clip_symmetric(col("temp") - col("previous"), _MAX_CHANGE))
        .withColumns(
            {
                "last_change": lag_hours("label", 1),
                "change_before": lag_hours("label", 2),
                "usual_change": avg("label").over(lookback_window),
                "days_seen": count("label").over(lookback_window),
            }
        )
        .withColumn("features", feature_vector(_build_features()))
    )


def _build_features() -> list[Column]:
    cold_start_weight = 1 / (col("days_seen") + 1)
    angle = col("hour") * (2 * math.pi / HOURS_PER_DAY)
    return [
        col("last_change"),
        col("change_before"),
        col("usual_change") * (1 - cold_start_weight),
        col("last_change") * cold_start_weight,
        sin(angle) * cold_start_weight,
        cos(angle) * cold_start_weight,
    ]
