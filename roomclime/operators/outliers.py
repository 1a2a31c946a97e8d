"""Outlier detection for room temperatures."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, lit, month, rint, to_date

from roomclime.functions import figures
from roomclime.functions.rounding import round_scaled
from roomclime.operators.grids import HEAT_MAP_DECIMALS
from roomclime.operators.tallies import aggregate_by_keys


def unusual_hours(readings: DataFrame, min_deviation: float = 2.0) -> DataFrame:
    """Return day heat map cells at least ``min_deviation`` degrees from the month heat map.

    The baseline ``usual_temp`` is the room's mean for that hour and month across all years,
    including the day being compared.
    """
    month_hour_window = Window.partitionBy("room", "month", "hour")
    baseline_totals = {
        name: F.sum(name).over(month_hour_window)
        for name in figures.sum_count_metrics("temp")
    }
    mean = figures.mean("temp", HEAT_MAP_DECIMALS)
    deviation = round_scaled(col("temp") - col("usual_temp"), HEAT_MAP_DECIMALS)
    return (
        _aggregate_cells(readings)
        .withColumns({"temp": mean, "month": month("day")})
        .withColumns(baseline_totals)
        .select("room", "day", "hour", "temp", mean.alias("usual_temp"))
        .withColumn("deviation", deviation)
        .filter(F.abs("deviation") >= min_deviation)
    )


def heatmap_median_polish(readings: DataFrame, iterations: int = 4) -> DataFrame:
    """Decompose each non-empty cell of the day heat map using Tukey's median polish.

    ``temp`` is the sum of ``day_effect`` (a warm or cold day), ``hour_effect`` (the daily cycle)
    and the unexplained ``residual``. Each iteration moves the median residual of each day into
    its effect, then does the same for each hour.
    """
    # Work in whole tenths of a degree so that the median's division by two is exact.
    scale = 10**HEAT_MAP_DECIMALS
    # A room has at most 24 cells per day. Repartition by room once so no iteration needs a shuffle.
    cells = (
        _aggregate_cells(readings)
        .select("room", "day", "hour", figures.mean("temp", HEAT_MAP_DECIMALS))
        .repartition("room")
        .withColumns({"day_effect": lit(0.0), "hour_effect": lit(0.0)})
        .withColumn("residual", rint(col("temp") * scale))
    )
    residual = col("residual")
    median = col("median")
    for axis in ("day", "hour") * iterations:
        effect = f"{axis}_effect"
        axis_window = Window.partitionBy("room", axis)
        cells = cells.withColumn("median", F.median(residual).over(axis_window))
        cells = cells.withColumns(
            {effect: col(effect) + median, "residual": residual - median}
        )
    components = ("day_effect", "hour_effect", "residual")
    in_degrees = {name: round_scaled(col(name) / scale, 9) for name in components}
    return cells.withColumns(in_degrees).drop("median")


def _aggregate_cells(readings: DataFrame) -> DataFrame:
    keys = ["room", to_date("ts").alias("day"), hour("ts").alias("hour")]
    return aggregate_by_keys(readings, keys, figures.sum_count_metrics("temp"))
