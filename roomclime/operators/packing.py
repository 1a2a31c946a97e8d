"""Pack report tables into the parallel arrays and matrices used by charts.

Arrays are sorted by time and retain nulls, so their elements stay aligned by index.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit

from roomclime.functions.aggregates import collect_sorted_structs
from roomclime.functions.labels import iso_day, iso_minute, month_name
from roomclime.settings import MEASURES, OPTIONAL_MEASURES

SERIES_COLUMNS = ("temp", "temp_min", "temp_max", "rh", *OPTIONAL_MEASURES)

# One page holds exactly one day of data at one reading per minute.
DEFAULT_PAGE_SIZE = 1440


def pack(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    array_exprs: Mapping[str, Column],
) -> DataFrame:
    """Collect each expression into an array per key, sorted by the unique ``order_col``."""
    value_cols = [expr.alias(name) for name, expr in array_exprs.items()]
    packed = df.groupBy(*keys).agg(
        collect_sorted_structs(order_col, *value_cols).alias("rows")
    )
    return packed.select(*keys, *[f"rows.{name}" for name in array_exprs])


def hourly_series_packed(
    hourly: DataFrame, keys: Sequence[str] = ("room",)
) -> DataFrame:
    """Pack the hourly series into one row per room or finer key, with ISO timestamps in ``t``."""
    arrays = {"t": iso_minute("hour_start")} | {
        name: col(name) for name in SERIES_COLUMNS
    }
    return pack(hourly, keys, "hour_start", arrays)


def day_matrices(day_rows: DataFrame, keys: Sequence[str] = ("room",)) -> DataFrame:
    """Build each room's daily heat map: ISO dates in ``row_labels``, 24 values each in ``z``."""
    return pack(day_rows, keys, "day", {"row_labels": iso_day("day"), "z": col("temp")})


def month_matrices(month_rows: DataFrame) -> DataFrame:
    """Build each room's monthly heat map: names in ``row_labels``, 24 values per month in ``z``."""
    arrays = {"row_labels": month_name(col("month_of_year")), "z": col("temp")}
    return pack(month_rows, ["room"], "month_of_year", arrays)


def heatmap_matrices(day_rows: DataFrame, month_rows: DataFrame) -> DataFrame:
    """Union each room's daily and monthly heat maps, labelled by ``kind``."""
    daily = day_matrices(day_rows).withColumn("kind", lit("day"))
    monthly = month_matrices(month_rows).withColumn("kind", lit("month"))
    return daily.union(monthly).select("room", "kind", "row_labels", "z")


def detail_packed(detail: DataFrame) -> DataFrame:
    """Pack detail points into one row per room and day.

    Spark cannot split a row and limits it to 2 GB (about 25 million points). Use
    :func:`detail_pages` for rooms with enough loggers to reach that limit.
    """
    return pack_points(detail, ["room", "day"])


def detail_pages(detail: DataFrame, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Paginate each room and day into rows of up to ``page_size`` points; ``page`` is 0-based."""
    paged = detail.withColumn("page", floor(col("point_no") / page_size))
    return pack_points(paged, ["room", "day", "page"])


def pack_points(detail: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack points into parallel arrays per key. A key must not span multiple rooms or days."""
    return pack(
        detail, keys, "point_no", {name: col(name) for name in ("hm", *MEASURES)}
    )
