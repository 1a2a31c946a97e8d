"""Five-minute, hourly and daily rollups of each room's readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date

from roomclime.functions import figures
from roomclime.functions.aggregates import mean_of_rounded
from roomclime.functions.calendar import HOURS_PER_DAY, epoch_hour, interval_start
from roomclime.functions.figures import Metrics
from roomclime.functions.rounding import round_scaled
from roomclime.operators.tallies import hour_tallies, aggregate_by_keys
from roomclime.settings import MEAN_DECIMALS, MEASURES, OPTIONAL_MEASURES

HOURLY_COLUMNS = (
    "temp",
    "temp_min",
    "temp_max",
    "rh",
    "rh_min",
    "rh_max",
    *OPTIONAL_MEASURES,
)


def hourly_rollup(
    readings: DataFrame, columns: Sequence[str] = HOURLY_COLUMNS
) -> DataFrame:
    """Aggregate readings by room and clock hour into ``room``, ``hour_start`` and ``columns``.

    A column named after a measure holds its mean, ignoring nulls (null if all values are null).
    ``temp_min`` and ``temp_max`` are rounded to two decimals, ``rh_min`` and ``rh_max`` are not,
    and ``n`` counts the readings.
    """
    metrics = figures.count() | figures.min_max_metrics("temp", "rh")
    metrics |= figures.sum_count_metrics(
        *[name for name in columns if name in MEASURES]
    )
    return hour_tallies(readings, metrics).select(*hourly_values(columns))


def hourly_values(columns: Sequence[str]) -> list[Column]:
    """Build the projection from hourly partial aggregates to the :func:`hourly_rollup` schema."""

    def build_column(name: str) -> Column:
        if name in MEASURES:
            return figures.mean(name)
        if name in ("temp_min", "temp_max"):
            return round_scaled(col(name), MEAN_DECIMALS["temp"]).alias(name)
        return col(name)

    return [col("room"), col("ts").alias("hour_start"), *map(build_column, columns)]


def mergeable_hours(
    readings: DataFrame, metrics: Metrics, columns: Sequence[str]
) -> DataFrame:
    """Return :func:`hourly_rollup` rows with the partial aggregates :func:`merge_hours` needs."""
    extra_cols = [name for name in metrics if name not in columns]
    return hour_tallies(readings, metrics).select(*hourly_values(columns), *extra_cols)


def merge_hours(
    hourly: DataFrame, metrics: Metrics, columns: Sequence[str]
) -> DataFrame:
    """Merge :func:`mergeable_hours` rows by room and hour.

    Means are recomputed from exact sums. Rounding is monotonic, so rounded extremes merge safely.
    """
    return mergeable_hours(
        hourly.withColumnRenamed("hour_start", "ts"), metrics, columns
    )


def five_minute_means(readings: DataFrame) -> DataFrame:
    """Average temperature and humidity per room and non-empty, clock-aligned five-minute bucket."""
    bucket = interval_start("ts", 5).alias("bucket_start")
    return aggregate_by_keys(
        readings,
        ["room", bucket],
        figures.count() | figures.sum_count_metrics("temp", "rh"),
    ).select("room", "bucket_start", "n", figures.mean("temp"), figures.mean("rh"))


def daily_stats(readings: DataFrame) -> DataFrame:
    """Compute the minimum, maximum and mean temperature and humidity per room and day."""
    metrics = (
        figures.count()
        | figures.min_max_metrics("temp", "rh")
        | figures.sum_count_metrics("temp", "rh")
    )
    return aggregate_by_keys(
        readings, ["room", to_date("ts").alias("day")], metrics
    ).select(
        "room",
        "day",
        "n",
        "temp_min",
        "temp_max",
        figures.mean("temp").alias("temp_avg"),
        "rh_min",
        "rh_max",
        figures.mean("rh").alias("rh_avg"),
    )


def rolling_day_trend(hourly: DataFrame) -> DataFrame:
    """Compute the trailing 24-hour mean, minimum and maximum of each room's hourly temperatures.

    The window is range-based, so after an outage it holds fewer values rather than older ones.
    """
    window = (
        Window.partitionBy("room")
        .orderBy("hour_number")
        .rangeBetween(1 - HOURS_PER_DAY, 0)
    )
    return hourly.withColumn("hour_number", epoch_hour("hour_start")).select(
        "room",
        "hour_start",
        "temp",
        count("*").over(window).cast("int").alias("n_hours"),
        mean_of_rounded(col("temp"), 2, window).alias("temp_24h"),
        F.min("temp").over(window).alias("low_24h"),
        F.max("temp").over(window).alias("high_24h"),
    )
