"""Hour-of-day means for the two heat maps and the typical day.

Every day, month or room with readings gets all 24 hours, with nulls for missing hours. Days and
months without readings are omitted. Every mean is computed over readings and rounded once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    get,
    map_from_entries,
    month,
    struct,
    to_date,
    transform,
    try_element_at,
)

from roomclime.functions import figures
from roomclime.functions.calendar import hours_of_day
from roomclime.functions.labels import hour_label, month_name
from roomclime.operators.tallies import aggregate_by_keys

HEAT_MAP_DECIMALS = 1


def day_hour_rows(readings: DataFrame) -> DataFrame:
    """Return the day heat map: one row per ``room`` and ``day``, with 24 means in ``temp``."""
    return _heat_map_rows(readings, "day", to_date("ts"))


def month_hour_rows(readings: DataFrame) -> DataFrame:
    """Return the month heat map: one row per ``room`` and ``month_of_year``, across all years."""
    return _heat_map_rows(readings, "month_of_year", month("ts"))


def typical_day_rows(readings: DataFrame) -> DataFrame:
    """Return the typical day: one row per ``room``, with 24 means each in ``temp`` and ``rh``."""
    totals = aggregate_by_keys(
        readings,
        ["room", F.hour("ts").alias("hour")],
        figures.sum_count_metrics("temp", "rh"),
    )
    means = totals.select("room", "hour", figures.mean("temp"), figures.mean("rh"))
    return pack_hours(means, ["room"], ["temp", "rh"])


def day_hour_grid(readings: DataFrame) -> DataFrame:
    """Return the day heat map with one row per cell."""
    return unpack_hours(day_hour_rows(readings), ["temp"])


def month_hour_grid(readings: DataFrame) -> DataFrame:
    """Return the month heat map with one row per cell."""
    label = month_name(col("month_of_year")).alias("month_name")
    cells = unpack_hours(month_hour_rows(readings), ["temp"])
    return cells.select("room", "month_of_year", "hour", label, "temp")


def typical_day(readings: DataFrame) -> DataFrame:
    """Return the typical day with one row per room and hour."""
    label = hour_label(col("hour")).alias("hour_label")
    cells = unpack_hours(typical_day_rows(readings), ["temp", "rh"])
    return cells.select("room", "hour", label, "temp", "rh")


def join_typical_day(hourly: DataFrame, typical: DataFrame) -> DataFrame:
    """Left-join the :func:`typical_day` values on ``room`` and the hour of ``hour_start``.

    ``typical_temp`` and ``typical_rh`` are null if the room has no value for that hour of the day.
    """
    baseline = typical.selectExpr(
        "room", "hour", "temp as typical_temp", "rh as typical_rh"
    )
    with_hour = hourly.withColumn("hour", F.hour("hour_start"))
    return with_hour.join(baseline, ["room", "hour"], "left").drop("hour")


def pack_hours(
    cells: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Collect cells into 24-element arrays per key. Input must be unique by key and ``hour``."""

    def build_hourly_array(name: str) -> Column:
        return transform(
            hours_of_day(), lambda hour: try_element_at("by_hour", hour)[name]
        )

    by_hour = map_from_entries(collect_list(struct("hour", struct(*value_columns))))
    hour_maps = cells.groupBy(*keys).agg(by_hour.alias("by_hour"))
    return hour_maps.select(
        *keys, *[build_hourly_array(name).alias(name) for name in value_columns]
    )


def unpack_hours(df: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Explode 24-element arrays into one row per ``hour``. A null array yields null values."""
    keys = [name for name in df.columns if name not in value_columns]
    exploded = df.withColumn("hour", explode(hours_of_day()))
    return exploded.select(
        *keys, "hour", *[get(name, "hour").alias(name) for name in value_columns]
    )


def _heat_map_rows(readings: DataFrame, key_name: str, key_expr: Column) -> DataFrame:
    keys = ["room", key_expr.alias(key_name), F.hour("ts").alias("hour")]
    totals = aggregate_by_keys(readings, keys, figures.sum_count_metrics("temp"))
    means = totals.select(
        "room", key_name, "hour", figures.mean("temp", HEAT_MAP_DECIMALS)
    )
    return pack_hours(means, ["room", key_name], ["temp"])
