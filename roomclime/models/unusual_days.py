"""Daily anomaly scores for each room, across all five measures.

A room's baseline for a measure has two components: its daily cycle, and the seasonal level of the
surrounding weeks. A day can therefore be anomalous in ``level`` (too warm, too damp) or in
``shape`` (a spike, an open window, a stuck sensor). Both are expressed as robust z-scores per room
and measure, so scores are comparable across rooms and units.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    greatest,
    hour,
    inline,
    lit,
    median,
    percentile,
    rint,
    row_number,
    sqrt,
    struct,
    to_date,
    unix_date,
    when,
)

from roomclime.functions.rounding import round_scaled
from roomclime.settings import MEASURES

# A day's baseline level is the rolling median over this many days on each side.
_SEASON_DAYS = 14

# Logger resolution per measure, also used as the floor for a room's standard deviation.
_RESOLUTION = {"temp": 0.1, "rh": 0.5, "dpt": 0.1, "vpd": 0.01, "abs_hum": 0.05}

# Values are quantized to tenths of their resolution so that sums do not depend on row order.
_STEPS_PER_RESOLUTION = 10

# Prior standard deviation for a room, in quantization steps, and its weight in days of data.
_PRIOR_STDDEV = {"level": 80, "shape": 20}
_PRIOR_DAYS = 4

# Converts a median absolute deviation to a standard deviation, assuming a normal distribution.
_MAD_TO_STDDEV = 1.4826


def unusual_day_scores(hourly: DataFrame) -> DataFrame:
    """Compute an anomaly score per room and day, ignoring missing measures.

    ``score`` is the root mean square of the day's deviations, about 1 for a typical day.
    ``measure``, ``aspect`` and ``deviation`` describe the largest deviation, and ``place`` ranks
    the room's days by descending score.
    """
    deviation = col("deviation")
    hundredths = rint(deviation * 100)
    rank_window = Window.partitionBy("room").orderBy(desc("score"), "day")
    return (
        _compute_deviations(_summarize_days(hourly))
        .unpivot(
            ["room", "day", "measure", "n_hours"],
            ["level", "shape"],
            "aspect",
            "deviation",
        )
        .groupBy("room", "day")
        .agg(
            F.max("n_hours").cast("int").alias("n_hours"),
            round_scaled(sqrt(avg(hundredths * hundredths)) / 100, 3).alias("score"),
            F.max(struct(F.abs(deviation), "measure", "aspect", "deviation")).alias(
                "largest"
            ),
        )
        .select(
            "room",
            "day",
            "n_hours",
            "score",
            row_number().over(rank_window).alias("place"),
            "largest.measure",
            "largest.aspect",
            "largest.deviation",
        )
    )


def _summarize_days(hourly: DataFrame) -> DataFrame:
    """Compute each measure's cycle-adjusted daily mean (``level``) and stddev (``roughness``)."""
    quantized = [
        struct(
            lit(measure).alias("measure"),
            rint(col(measure) / _RESOLUTION[measure] * _STEPS_PER_RESOLUTION).alias(
                "value"
            ),
        )
        for measure in MEASURES
    ]
    value, adjusted = col("value"), col("flat")
    variance = avg(adjusted * adjusted) - avg(adjusted) * avg(adjusted)
    return (
        hourly.repartition("room")
        .withColumns({"day": to_date("hour_start"), "hour": hour("hour_start")})
        .select("room", "day", "hour", inline(array(*quantized)))
        .dropna(subset="value")
        .withColumn("swing", rint(value - avg(value).over(_room_measure_window("day"))))
        .withColumn("flat", value - median("swing").over(_room_measure_window("hour")))
        .groupBy("room", "measure", "day")
        .agg(
            count("*").alias("n_hours"),
            avg(adjusted).alias("level"),
            sqrt(greatest(variance, lit(0.0))).alias("roughness"),
        )
    )


def _compute_deviations(daily: DataFrame) -> DataFrame:
    window = (
        _room_measure_window()
        .orderBy("day_number")
        .rangeBetween(-_SEASON_DAYS, _SEASON_DAYS)
    )
    residual_cols = {
        "level": col("level") - percentile("level", 0.5).over(window),
        "shape": col("roughness") - median("roughness").over(_room_measure_window()),
        # A day in a sparse window dominates its own median, so it cannot inform the spread.
        "has_neighbours": count("*").over(window) >= _PRIOR_DAYS,
    }
    # Floor at zero: following the daily cycle more closely than usual is not an anomaly.
    shape_score = greatest(_robust_z_score("shape"), lit(0.0))
    return (
        daily.withColumn("day_number", unix_date("day"))
        .withColumns(residual_cols)
        .withColumns({"level": _robust_z_score("level"), "shape": shape_score})
    )


def _robust_z_score(aspect: str) -> Column:
    abs_dev = when(col("has_neighbours"), F.abs(aspect))
    mad = median(abs_dev).over(_room_measure_window())
    n_days = count(abs_dev).over(_room_measure_window())
    weighted_stddev = coalesce(mad * _MAD_TO_STDDEV * n_days, lit(0.0))
    stddev = (weighted_stddev + _PRIOR_STDDEV[aspect] * _PRIOR_DAYS) / (
        n_days + _PRIOR_DAYS
    )
    return round_scaled(col(aspect) / greatest(stddev, lit(_STEPS_PER_RESOLUTION)), 2)


def _room_measure_window(*columns: str) -> WindowSpec:
    return Window.partitionBy("room", "measure", *columns)
