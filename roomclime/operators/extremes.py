"""All-time, weekly and monthly temperature and humidity extremes.

Extremes are selected on unrounded values, with ties broken by earliest timestamp. Temperatures are
then rounded to one decimal and humidities truncated to an integer percentage.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, row_number, to_date

from roomclime.functions import figures
from roomclime.functions.calendar import period_start, week_end
from roomclime.functions.figures import Metrics
from roomclime.functions.labels import month_label, week_label
from roomclime.operators.tallies import aggregate_by_keys

EXTREME_COLUMNS = (
    "temp_max",
    "temp_max_when",
    "temp_min",
    "temp_min_when",
    "rh_max",
    "rh_max_when",
    "rh_min",
    "rh_min_when",
)


def summary_aggregates() -> Metrics:
    """Return the metrics that pre-aggregated input to :func:`room_summary` must contain."""
    humidity_metrics = figures.min_max_metrics("rh") | figures.sum_count_metrics("rh")
    return (
        figures.count()
        | figures.span()
        | figures.peak_metrics("temp")
        | humidity_metrics
    )


def room_summary(readings: DataFrame) -> DataFrame:
    """Return each room's all-time extremes, mean humidity, date range and reading count."""
    return aggregate_by_keys(readings, ["room"], summary_aggregates()).select(
        "room",
        *figures.timestamped_extremes("temp"),
        *figures.card_extremes("rh"),
        figures.mean("rh").alias("rh_avg"),
        to_date("start_ts").alias("date_start"),
        to_date("end_ts").alias("date_end"),
        "n",
    )


def weekly_extremes(readings: DataFrame) -> DataFrame:
    """Return timestamped extremes for each room and Monday-to-Sunday week with readings."""
    week = period_start("ts", "week").alias("week_start")
    return aggregate_by_keys(
        readings, ["room", week], figures.peak_metrics("temp", "rh")
    ).select(
        "room",
        "week_start",
        week_end("week_start").alias("week_end"),
        week_label("week_start").alias("label"),
        *figures.timestamped_extremes("temp", "rh"),
    )


def monthly_extremes(readings: DataFrame) -> DataFrame:
    """Return timestamped extremes for each room and year-month with readings."""
    month = period_start("ts", "month").alias("month_start")
    return aggregate_by_keys(
        readings, ["room", month], figures.peak_metrics("temp", "rh")
    ).select(
        "room",
        "month_start",
        month_label("month_start").alias("label"),
        *figures.timestamped_extremes("temp", "rh"),
    )


def latest_week(weeks: DataFrame) -> DataFrame:
    """Return each room's latest row by ``week_start``. The week may differ between rooms."""
    recency_window = Window.partitionBy("room").orderBy(desc("week_start"))
    return (
        weeks.withColumn("age", row_number().over(recency_window))
        .filter("age = 1")
        .drop("age")
    )
