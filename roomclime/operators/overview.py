"""Default views for the home page and the room pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat,
    element_at,
    format_string,
    inline,
    lit,
    substring,
    to_date,
)

from roomclime.functions.labels import count_label, day_label, number_label
from roomclime.operators.comparison import bucket_mean
from roomclime.operators.extremes import latest_week

# The subset of the nested report schema that the home page reads.
HOME_PAGE_SCHEMA = """
    struct<
        weeks: array<struct<
            start_iso: date, temp_max: double, temp_min: double, rh_max: bigint, rh_min: bigint>>,
        hourly: struct<t: array<string>, temp: array<double>>>
"""


def home_overview(reports: DataFrame) -> DataFrame:
    """Return each room's monthly mean temperature, with its latest week's extremes on every row.

    ``reports`` must contain ``room`` and a nested ``report`` that covers ``HOME_PAGE_SCHEMA``.
    """
    extreme_columns = ["temp_max", "temp_min", "rh_max", "rh_min"]
    last_week = element_at("report.weeks", -1)
    return (
        reports.select("room", "report.hourly.*", last_week.alias("week"))
        .select("room", "week.*", inline(arrays_zip("t", "temp")))
        .withColumns(
            {"bucket_key": substring("t", 1, 7), "week_start": to_date("start_iso")}
        )
        .groupBy("room", "bucket_key", "week_start", *extreme_columns)
        .agg(bucket_mean("temp"))
        .select("room", "bucket_key", "temp", "week_start", *extreme_columns)
    )


def room_overview(
    summary: DataFrame, weeks: DataFrame, comfort: DataFrame
) -> DataFrame:
    """Return each room's header, latest week's cards, all-time comfort percentages and last day."""

    def format_temperature(name: str) -> Column:
        return concat(number_label(col(name), 1), lit(" °C")).alias(f"{name}_card")

    def format_percentage(name: str) -> Column:
        return format_string("%s%%", name).alias(f"{name}_card")

    start_label = day_label("date_start")
    end_label = day_label("date_end")
    header = format_string(
        "Del %s al %s · %s lecturas", start_label, end_label, count_label("n")
    )
    return (
        summary.select(
            "room", header.alias("header"), col("date_end").alias("last_day")
        )
        .join(latest_week(weeks), "room")
        .join(comfort, "room")
        .select(
            "room",
            "header",
            col("label").alias("week_label"),
            format_temperature("temp_max"),
            format_temperature("temp_min"),
            format_percentage("rh_max"),
            format_percentage("rh_min"),
            "temp_pct",
            "rh_pct",
            "both_pct",
            "last_day",
        )
    )
