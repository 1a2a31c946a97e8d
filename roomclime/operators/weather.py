"""Compare rooms with outdoor conditions, which are stored as one room in the hourly table.

The outdoor series has at most one row per hour, regardless of the number of loggers. It is
broadcast if small enough; otherwise the join shuffles by hour, which is evenly distributed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    rint,
    row_number,
    sequence,
    to_date,
)

from roomclime.functions.calendar import epoch_hour
from roomclime.operators.comparison import bucket_mean
from roomclime.operators.skew import broadcast_if_small
from roomclime.settings import MEAN_DECIMALS, OUTDOOR_ROOM


def indoor_outdoor_gap(
    hourly: DataFrame, outdoor_room: str = OUTDOOR_ROOM
) -> DataFrame:
    """Compare each indoor room with the outdoor series by day, using hours present in both.

    Each gap is the indoor value minus the outdoor value.
    """
    outdoor = hourly.filter(col("room") == outdoor_room).select(
        "hour_start", col("temp").alias("outdoor_temp"), col("rh").alias("outdoor_rh")
    )
    comparison_cols = {
        "indoor_temp": col("temp"),
        "outdoor_temp": col("outdoor_temp"),
        "temp_gap": col("temp") - col("outdoor_temp"),
        "rh_gap": col("rh") - col("outdoor_rh"),
    }
    return (
        hourly.filter(col("room") != outdoor_room)
        .join(broadcast_if_small(outdoor), "hour_start")
        .withColumns(comparison_cols)
        .groupBy("room", to_date("hour_start").alias("day"))
        .agg(
            count("*").cast("int").alias("n_hours"), *map(bucket_mean, comparison_cols)
        )
    )


def outdoor_response_fit(
    hourly: DataFrame,
    outdoor_room: str = OUTDOOR_ROOM,
    max_lag_hours: int = 12,
    min_pairs: int = 24,
) -> DataFrame:
    """Fit a linear regression of each indoor room's temperature on lagged outdoor temperature.

    For each lag, ``indoor = intercept + slope * outdoor`` is fitted by least squares. This requires
    at least ``min_pairs`` hours and nonzero variance in both series. The lag with the highest
    ``r2`` (rounded to six decimals) is returned, with ties going to the shortest lag.
    """
    # Scale to whole hundredths so sums are exact and a constant series has exactly zero variance.
    scale = 10 ** MEAN_DECIMALS["temp"]
    series = hourly.select(
        "room",
        epoch_hour("hour_start").alias("hour"),
        rint(col("temp") * scale).alias("y"),
    )
    lagged_outdoor = (
        series.filter(col("room") == outdoor_room)
        .withColumn("lag_hours", explode(sequence(lit(0), lit(max_lag_hours))))
        .selectExpr("hour + lag_hours as hour", "lag_hours", "y as x")
    )
    moments = (
        series.filter(col("room") != outdoor_room)
        .join(broadcast_if_small(lagged_outdoor), "hour")
        .groupBy("room", "lag_hours")
        .agg(
            count("*").alias("n_pairs"),
            F.sum("x").alias("x"),
            F.sum("y").alias("y"),
            *[_scaled_covariance(*pair).alias(pair) for pair in ("xx", "xy", "yy")],
        )
    )
    slope = col("xy") / col("xx")
    fit_cols = {
        "slope": slope,
        "intercept": (col("y") - slope * col("x")) / (col("n_pairs") * scale),
        "r2": slope * (col("xy") / col("yy")),
    }
    rank_window = Window.partitionBy("room").orderBy(
        F.round("r2", 6).desc(), "lag_hours"
    )
    return (
        moments.filter(
            (col("n_pairs") >= min_pairs) & (col("xx") > 0) & (col("yy") > 0)
        )
        .withColumns(fit_cols)
        .withColumn("place", row_number().over(rank_window))
        .filter("place = 1")
        .select("room", "lag_hours", "n_pairs", *fit_cols)
    )


def _scaled_covariance(x_col: str, y_col: str) -> Column:
    """Return the population covariance of two columns, multiplied by the squared row count."""
    return count("*") * F.sum(col(x_col) * col(y_col)) - F.sum(x_col) * F.sum(y_col)
