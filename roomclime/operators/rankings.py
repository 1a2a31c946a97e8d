"""Top-N rankings of rooms and days. Each task applies the per-group limit before the shuffle."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, desc, inline, lit, row_number, struct

from roomclime.functions import figures
from roomclime.functions.calendar import period_start
from roomclime.operators.tallies import aggregate_by_keys
from roomclime.settings import DEFAULT_BAND, ComfortBand

# The daily mean each ranking sorts by, and its direction (1 ascending, -1 descending).
_DAY_LISTS = {
    "warmest": ("temp_avg", -1),
    "coldest": ("temp_avg", 1),
    "dampest": ("rh_avg", -1),
    "driest": ("rh_avg", 1),
}


def least_comfortable_rooms(
    readings: DataFrame, band: ComfortBand = DEFAULT_BAND, top_n: int = 10
) -> DataFrame:
    """Rank each month's rooms by lowest comfort percentage, then most readings, then name."""
    month = period_start("ts", "month").alias("month_start")
    rank_window = Window.partitionBy("month_start").orderBy(
        "both_pct", desc("n"), "room"
    )
    return (
        aggregate_by_keys(readings, ["room", month], figures.in_band_metrics(band))
        .select("month_start", "room", "n", *figures.in_band_percentages())
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("month_start", "place", "room", "n", "both_pct")
    )


def extreme_days(daily: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each room's warmest, coldest, dampest and driest days; ties go to the earlier day."""
    entries = [
        struct(
            lit(kind).alias("kind"), col(mean).alias("value"), lit(sign).alias("sign")
        )
        for kind, (mean, sign) in _DAY_LISTS.items()
    ]
    rank_window = Window.partitionBy("room", "kind").orderBy(
        col("value") * col("sign"), "day"
    )
    return (
        daily.select("room", "day", inline(array(*entries)))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("room", "kind", "place", "day", "value")
    )
