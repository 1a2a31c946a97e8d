"""Comparisons across rooms and periods.

These views read the hourly table rather than the raw readings: a bucket's value is the unweighted
mean of its rounded hourly means, so every hour has equal weight regardless of logging frequency.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    first,
    inline,
    lit,
    max_by,
    min_by,
    month,
    struct,
    to_date,
    when,
    year,
)

from roomclime.functions.aggregates import mean_of_rounded
from roomclime.functions.calendar import GRAINS, period_start
from roomclime.functions.cases import case_of
from roomclime.functions.labels import bucket_key, bucket_label
from roomclime.functions.rounding import round_scaled

COMPARISON_DECIMALS = 2
SPREAD_PERCENTILES = (10, 50, 90)


def bucket_mean(measure: str) -> Column:
    """Return an aggregate expression that averages a measure's hourly means over a bucket."""
    return mean_of_rounded(col(measure), COMPARISON_DECIMALS).alias(measure)


def room_comparison(hourly: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Average each room's temperature and humidity by day, week, month and year in one pass."""

    def format_by_grain(formatter: Callable[[str, str], Column]) -> Column:
        return case_of("grain", {grain: formatter("start", grain) for grain in grains})

    buckets = [
        struct(
            lit(grain).alias("grain"), period_start("hour_start", grain).alias("start")
        )
        for grain in grains
    ]
    return (
        hourly.select("room", "temp", "rh", inline(array(*buckets)))
        .groupBy("room", "grain", "start")
        .agg(bucket_mean("temp"), bucket_mean("rh"))
        .select(
            "room",
            "grain",
            format_by_grain(bucket_key).alias("bucket_key"),
            format_by_grain(bucket_label).alias("label"),
            "temp",
            "rh",
        )
    )


def year_over_year(hourly: DataFrame) -> DataFrame:
    """Return each room's monthly means and their year-over-year change."""
    month_number = year("month_start") * 12 + month("month_start")
    prior_year_window = (
        Window.partitionBy("room").orderBy("month_number").rangeBetween(-12, -12)
    )

    def yoy_change(measure: str) -> Column:
        difference = col(measure) - first(measure).over(prior_year_window)
        return round_scaled(difference, COMPARISON_DECIMALS).alias(f"{measure}_change")

    return (
        hourly.groupBy("room", period_start("hour_start", "month").alias("month_start"))
        .agg(bucket_mean("temp"), bucket_mean("rh"))
        .withColumn("month_number", month_number)
        .select(
            "room", "month_start", "temp", "rh", yoy_change("temp"), yoy_change("rh")
        )
    )


def room_spread(hourly: DataFrame) -> DataFrame:
    """Return the daily temperature distribution across rooms, with the coldest and warmest room.

    Percentiles are exact (nearest-rank method). They are computed from a daily histogram of rounded
    values, whose size does not grow with the number of rooms. Ties are broken by room name.
    """
    histogram = (
        hourly.groupBy("room", to_date("hour_start").alias("day"))
        .agg(bucket_mean("temp"))
        .groupBy("day", "temp")
        .agg(count("*").alias("rooms"), F.min("room").alias("first_room"))
    )
    day_window = Window.partitionBy("day")
    cumulative_counts = histogram.withColumns(
        {
            "up_to_here": F.sum("rooms").over(day_window.orderBy("temp")),
            "all": F.sum("rooms").over(day_window),
        }
    )

    def percentile(pct: int) -> Column:
        reaches_rank = col("up_to_here") * 100 >= col("all") * pct
        return F.min(when(reaches_rank, col("temp"))).alias(f"temp_p{pct}")

    return cumulative_counts.groupBy("day").agg(
        F.sum("rooms").alias("n_rooms"),
        F.min("temp").alias("temp_min"),
        *map(percentile, SPREAD_PERCENTILES),
        F.max("temp").alias("temp_max"),
        min_by("first_room", "temp").alias("coldest_room"),
        max_by("first_room", "temp").alias("warmest_room"),
    )
