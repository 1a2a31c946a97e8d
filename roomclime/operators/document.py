"""Nested room reports that combine the nine report tables into one document for a page to load.

Dates and timestamps are formatted as strings, and absolute humidity is renamed to ``abs``.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    map_from_entries,
    struct,
    to_json,
    transform,
    when,
)

from roomclime.functions.aggregates import collect_sorted_structs
from roomclime.functions.calendar import hours_of_day, period_start
from roomclime.functions.labels import (
    bucket_key,
    day_label,
    hour_label,
    iso_day,
    timestamp_label,
)
from roomclime.operators import packing
from roomclime.operators.extremes import EXTREME_COLUMNS
from roomclime.operators.grids import pack_hours
from roomclime.operators.skew import broadcast_if_small

# One page holds exactly the sampled detail for 31 days at one reading per minute.
POINTS_PER_PAGE = 8928

# Sentinel month value for the sections that span a room's entire history.
ALL_MONTHS = "all"

_ROOM_KEYS = ("room",)
_MONTH_KEYS = ("room", "month")
_PAGE_KEYS = ("room", "month", "page")

# Tables that are split by month, mapped to the column the month is derived from.
_TIME_COLUMNS = {
    "monthly_extremes": "month_start",
    "hourly_rollup": "hour_start",
    "daily_detail": "day",
    "day_hour_grid": "day",
}


def room_reports(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build one ``report`` struct per room from the nine report tables, keyed by name."""
    overall_sections = _build_overall_sections(tables)
    sections = {"summary": overall_sections["summary"]} | _build_period_sections(
        tables, _ROOM_KEYS
    )
    sections |= {
        "daily_detail": _pack_days(tables["daily_detail"], _ROOM_KEYS)
    } | overall_sections
    return _join_sections(sections, _ROOM_KEYS).select(
        "room", struct(*sections).alias("report")
    )


def monthly_reports(
    tables: Mapping[str, DataFrame], points_per_page: int = POINTS_PER_PAGE
) -> DataFrame:
    """Paginate the room reports into bounded-size JSON rows by ``room``, ``month`` and ``page``.

    Month ``all`` holds the summary, comfort, typical day and month heat map. Page 0 of a month such
    as ``2025-03`` holds the other sections for that month, including every full week with readings
    in it. Detail that does not fit on page 0 overflows, in order, onto detail-only pages.
    """
    monthly_tables = {
        name: tables[name].withColumn("month", bucket_key(time_column, "month"))
        for name, time_column in _TIME_COLUMNS.items()
    }
    weeks = monthly_tables["day_hour_grid"].select(
        *_MONTH_KEYS, period_start("day", "week").alias("week_start")
    )
    weeks = weeks.distinct().join(tables["weekly_extremes"], ["room", "week_start"])
    overall_sections = _build_overall_sections(tables)
    period_sections = _build_period_sections(
        monthly_tables | {"weekly_extremes": weeks}, _MONTH_KEYS
    )

    first_pages = _join_sections(period_sections, _MONTH_KEYS).withColumn(
        "page", lit(0)
    )
    detail_pages = _pack_days(
        _assign_pages(monthly_tables["daily_detail"], points_per_page), _PAGE_KEYS
    ).toDF(*_PAGE_KEYS, "daily_detail")
    is_first_page = col("page") == 0
    report = when(is_first_page, _to_json(*period_sections, "daily_detail")).otherwise(
        _to_json("daily_detail")
    )
    monthly_pages = detail_pages.join(
        first_pages.hint("merge"), list(_PAGE_KEYS), "left"
    )
    overall_pages = _join_sections(overall_sections, _ROOM_KEYS).select(
        "room", lit(ALL_MONTHS), lit(0), _to_json(*overall_sections)
    )
    return monthly_pages.select(*_PAGE_KEYS, report.alias("report")).union(
        overall_pages
    )


def _build_overall_sections(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "summary": _nest_columns(_format_summary(tables["room_summary"])),
        "heatmap_month": _nest_columns(
            _build_month_heat_map(tables["month_hour_grid"])
        ),
        "pattern": _nest_columns(_pack_typical_day(tables["typical_day"])),
        "comfort": _nest_columns(tables["comfort_share"]),
    }


def _build_period_sections(
    tables: Mapping[str, DataFrame], keys: Sequence[str]
) -> dict[str, DataFrame]:
    return {
        "weeks": _pack_weeks(tables["weekly_extremes"], keys),
        "months": _pack_periods(tables["monthly_extremes"], keys, "month_start"),
        "hourly": _nest_columns(
            packing.hourly_series_packed(tables["hourly_rollup"], keys), keys
        ),
        "heatmap": _nest_columns(
            _build_day_heat_map(tables["day_hour_grid"], keys), keys
        ),
    }


def _join_sections(sections: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    named_sections = [section.toDF(*keys, name) for name, section in sections.items()]
    # Force a sort-merge join: Spark cannot estimate array lengths and would treat these tables as small.
    return reduce(
        lambda left, right: left.join(right.hint("merge"), list(keys)), named_sections
    )


def _assign_pages(detail: DataFrame, points_per_page: int) -> DataFrame:
    """Assign page numbers from cumulative daily counts to avoid sorting a month in one task."""
    offset = F.sum("count").over(Window.partitionBy(*_MONTH_KEYS).orderBy("day")) - col(
        "count"
    )
    day_offsets = (
        detail.groupBy(*_MONTH_KEYS, "day")
        .count()
        .select("room", "day", offset.alias("before"))
    )
    page = floor((col("before") + col("point_no")) / points_per_page).cast("int")
    return detail.join(broadcast_if_small(day_offsets), ["room", "day"]).withColumn(
        "page", page
    )


def _to_json(*sections: str) -> Column:
    return to_json(struct(*sections), {"ignoreNullFields": "false"})


def _nest_columns(df: DataFrame, keys: Sequence[str] = _ROOM_KEYS) -> DataFrame:
    """Nest all non-key columns in a single ``record`` struct."""
    renamed = df.withColumnRenamed("abs_hum", "abs")
    fields = [name for name in renamed.columns if name not in keys]
    return renamed.select(*keys, struct(*fields).alias("record"))


def _format_summary(summary: DataFrame) -> DataFrame:
    time_labels = {
        name: timestamp_label(name) for name in ("temp_max_when", "temp_min_when")
    }
    date_labels = {name: day_label(name) for name in ("date_start", "date_end")}
    return summary.withColumns(time_labels | date_labels)


def _pack_weeks(weeks: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _pack_periods(
        weeks,
        keys,
        "week_start",
        day_label("week_start").alias("start"),
        day_label("week_end").alias("end"),
        iso_day("week_start").alias("start_iso"),
        iso_day("week_end").alias("end_iso"),
    )


def _pack_periods(
    periods: DataFrame, keys: Sequence[str], order_by: str, *bounds: Column
) -> DataFrame:
    extremes = [
        timestamp_label(name).alias(name) if name.endswith("_when") else name
        for name in EXTREME_COLUMNS
    ]
    record = struct(*extremes, *bounds, "label")
    return packing.pack(periods, keys, order_by, {"periods": record})


def _pack_days(detail: DataFrame, keys: Sequence[str]) -> DataFrame:
    daily_records = _nest_columns(
        packing.pack_points(detail, [*keys, "day"]), [*keys, "day"]
    )
    return daily_records.groupBy(*keys).agg(
        map_from_entries(collect_sorted_structs(iso_day("day"), "record"))
    )


def _build_day_heat_map(grid: DataFrame, keys: Sequence[str]) -> DataFrame:
    matrices = packing.day_matrices(pack_hours(grid, [*keys, "day"], ["temp"]), keys)
    return matrices.select(*keys, col("row_labels").alias("days"), _hour_labels(), "z")


def _build_month_heat_map(grid: DataFrame) -> DataFrame:
    matrices = packing.month_matrices(
        pack_hours(grid, ["room", "month_of_year"], ["temp"])
    )
    return matrices.select(
        "room", col("row_labels").alias("months"), _hour_labels(), "z"
    )


def _pack_typical_day(typical: DataFrame) -> DataFrame:
    return pack_hours(typical, ["room"], ["temp", "rh"]).select(
        "room", _hour_labels(), "temp", "rh"
    )


def _hour_labels() -> Column:
    return transform(hours_of_day(), hour_label).alias("hours")
