"""Lookup tables that document the report's labels and rounding rules."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, hour, month, to_date

from roomclime.functions import labels
from roomclime.functions.calendar import period_start, week_end
from roomclime.functions.rounding import round_binary, round_scaled, truncate
from roomclime.settings import MEASURES


def calendar_labels(readings: DataFrame) -> DataFrame:
    """Build the time dimension: the report's calendar keys and labels per distinct timestamp."""
    week_start = period_start("ts", "week")
    return (
        readings.select("ts")
        .distinct()
        .withColumns(
            {
                "day": to_date("ts"),
                "hour": hour("ts"),
                "month_of_year": month("ts"),
                "hm": labels.clock("ts"),
                "hour_label": labels.hour_label(hour("ts")),
                "iso_minute": labels.iso_minute("ts"),
                "when_label": labels.timestamp_label("ts"),
                "day_label": labels.day_label("ts"),
                "day_short": labels.day_short("ts"),
                "week_start": week_start,
                "week_end": week_end(week_start),
                "week_label": labels.week_label(week_start),
                "month_key": labels.bucket_key("ts", "month"),
                "month_label": labels.month_label("ts"),
                "month_short": labels.month_short("ts"),
            }
        )
    )


def rounding_rules(readings: DataFrame) -> DataFrame:
    """Apply the report's rounding rules, at one decimal, to each distinct value of each measure.

    ``stored`` is used for cards and detail points, ``scaled`` for hourly ranges, ``label`` for
    formatted numbers and ``whole`` for humidity cards. ``n_label`` is the formatted reading count.
    """
    value = col("value")
    return (
        readings.unpivot([], list(MEASURES), "metric", "value")
        .groupBy("metric", (value + 0.0).alias("value"))
        .count()
        .select(
            "metric",
            "value",
            round_binary(value, 1).alias("stored"),
            round_scaled(value, 1).alias("scaled"),
            labels.number_label(value, 1).alias("label"),
            truncate(value).alias("whole"),
            labels.count_label("count").alias("n_label"),
        )
    )
