"""Hourly next-day forecast for each room, with prediction intervals.

The baseline is the last day's level plus the room's recent daily cycle. A regression over all pairs
of consecutive days learns how much of the last day's deviations persists, and how fast the level
reverts to the weekly mean. Intervals are scaled by each room's residuals, then calibrated across
all rooms to reach the target coverage on historical hours.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    hour,
    lead,
    lit,
    max_by,
    median,
    percentile,
    timestamp_add,
    to_date,
    try_divide,
    unix_date,
    when,
)

from roomclime.functions.calendar import HOURS_PER_DAY
from roomclime.functions.rounding import round_scaled
from roomclime.models.linear import clip_symmetric, feature_vector, fit_change_model
from roomclime.operators.grids import pack_hours, unpack_hours
from roomclime.settings import MEAN_DECIMALS, REQUIRED_MEASURES
from roomclime.sources.scratch import materialise

_CYCLE_DAYS = 14
_LEVEL_DAYS = 7

# Deviations beyond these limits, in degrees Celsius and %, are treated as faults and clipped.
_MAX_DEVIATION = {"temp": 10.0, "rh": 30.0}

# A room's own residuals outweigh the pooled error once it has this many hours of them.
_PRIOR_HOURS = 48


def next_day_forecast(hourly: DataFrame, coverage: float = 0.9) -> DataFrame:
    """Forecast ``temp`` and ``rh`` for the day after each room's last day, as 24 rows per room.

    ``<measure>_low`` and ``<measure>_high`` bound a prediction interval with target ``coverage``.
    They are null only if no room has two consecutive days to train on.
    """
    by_room = hourly.repartition("room").withColumns(
        {"day": to_date("hour_start"), "hour": hour("hour_start")}
    )
    daily = materialise(
        pack_hours(by_room, ["room", "day"], REQUIRED_MEASURES)
    ).repartition("room")
    forecasts = [
        _forecast_measure(daily, measure, coverage) for measure in REQUIRED_MEASURES
    ]
    return reduce(
        lambda left, right: left.join(right, ["room", "hour_start"]), forecasts
    )


def _forecast_measure(daily: DataFrame, measure: str, coverage: float) -> DataFrame:
    limit = _MAX_DEVIATION[measure]
    features = _build_features(limit)
    baseline = col("level") + col("cycle")
    hourly = unpack_hours(
        daily.select("room", "day", col(measure).alias("value")), ["value"]
    )
    examples = materialise(_build_examples(hourly, limit)).withColumns(
        {
            "features": feature_vector(features),
            "label": clip_symmetric(col("outcome") - baseline, limit),
        }
    )
    model = fit_change_model(examples.dropna(subset="label"), len(features))

    forecast = baseline + col("prediction")
    margin = col("margin")
    values_by_suffix = {
        "": forecast,
        "_low": forecast - margin,
        "_high": forecast + margin,
    }
    output_cols = [
        round_scaled(
            _clamp_to_valid_range(measure, value), MEAN_DECIMALS[measure]
        ).alias(measure + suffix)
        for suffix, value in values_by_suffix.items()
    ]
    forecast_ts = timestamp_add(
        "HOUR", "hour", date_add("day", 1).cast("timestamp_ntz")
    )
    last_days = _last_days_with_margin(model.transform(examples), coverage)
    return last_days.select("room", forecast_ts.alias("hour_start"), *output_cols)


def _clamp_to_valid_range(measure: str, value: Column) -> Column:
    """Clamp relative humidity to ``[0, 100]``, leaving other measures unchanged."""
    return clip_symmetric(value - 50, 50) + 50 if measure == "rh" else value


def _build_examples(hourly: DataFrame, limit: float) -> DataFrame:
    """Pair each hour's end-of-day model inputs with its value on the next day."""
    day_window = Window.partitionBy("room", "day")
    hour_window = Window.partitionBy("room", "hour").orderBy("day_number")
    cycle_window = hour_window.rowsBetween(1 - _CYCLE_DAYS, 0)
    level_window = hour_window.rangeBetween(1 - _LEVEL_DAYS, 0)

    value, adjusted = col("value"), col("flat")
    centered = clip_symmetric(value - avg(value).over(day_window), limit)
    # Down-weight days with few hours, because their mean is biased by the daily cycle.
    weight = when(
        value.isNotNull(), (count(value).over(day_window) / HOURS_PER_DAY) ** 4
    )
    weighted_sum = F.sum(col("swing") * col("weight")).over(cycle_window)
    last_adjusted = max_by(adjusted, when(adjusted.isNotNull(), col("hour"))).over(
        day_window
    )
    next_day = lead("day").over(hour_window)
    return (
        hourly.withColumns(
            {"swing": centered, "weight": weight, "day_number": unix_date("day")}
        )
        .withColumn("cycle", weighted_sum / F.sum("weight").over(cycle_window))
        .fillna({"cycle": 0.0})
        .withColumn("flat", value - col("cycle"))
        .withColumns(
            {"level": median(adjusted).over(day_window), "last_flat": last_adjusted}
        )
        .withColumns(
            {
                "recent_level": avg("level").over(level_window),
                "outcome": when(
                    next_day == date_add("day", 1), lead(value).over(hour_window)
                ),
                "is_last_day": next_day.isNull(),
            }
        )
        .drop("value", "swing", "weight")
    )


def _build_features(limit: float) -> list[Column]:
    def deviation_from_level(name: str) -> Column:
        return clip_symmetric(col(name) - col("level"), limit)

    day_fraction = col("hour") / HOURS_PER_DAY
    return [
        deviation_from_level("flat"),
        deviation_from_level("last_flat"),
        deviation_from_level("last_flat") * day_fraction,
        deviation_from_level("recent_level") * day_fraction,
    ]


def _last_days_with_margin(predictions: DataFrame, coverage: float) -> DataFrame:
    abs_error = F.abs(col("label") - col("prediction"))
    pooled_mae = lit(predictions.agg(avg(abs_error)).first()[0]).cast("double")
    window = Window.partitionBy("room")
    error_sum = (
        coalesce(F.sum(abs_error).over(window), lit(0.0)) + pooled_mae * _PRIOR_HOURS
    )
    n_hours = count(abs_error).over(window) + _PRIOR_HOURS
    with_mae = predictions.withColumn("usual_error", error_sum / n_hours)
    # Rounding lowers the cardinality of the ratios, which keeps the exact percentile cheap.
    error_ratio = round_scaled(try_divide(abs_error, "usual_error"), 2)
    multiplier = with_mae.agg(percentile(error_ratio, coverage)).first()[0] or 0.0
    return with_mae.filter("is_last_day").withColumn(
        "margin", col("usual_error") * multiplier
    )
