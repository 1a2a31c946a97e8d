"""Downsampled detail for the day chart, and the daily views derived from it.

The detail samples every fifth *row* of a day and rounds it. The daily profile and comfort views use
these points, whereas the typical day and all-time comfort use every unrounded reading, so their
results may differ. :func:`detail_sampling_error` quantifies the difference.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    hour,
    to_date,
    when,
)

from roomclime.functions import figures
from roomclime.functions.aggregates import mean_of_rounded
from roomclime.functions.labels import clock, day_label
from roomclime.functions.rounding import nearest_away, round_binary, round_scaled
from roomclime.functions.shares import in_band_conditions, percent
from roomclime.operators.grids import pack_hours, unpack_hours
from roomclime.operators.skew import broadcast_if_small, with_position
from roomclime.operators.tallies import aggregate_by_keys
from roomclime.settings import (
    DEFAULT_BAND,
    DEFAULT_STRIDE,
    DETAIL_DECIMALS,
    MEAN_DECIMALS,
    MEASURES,
    REQUIRED_MEASURES,
    ComfortBand,
)


def reading_order(measures: Sequence[str]) -> list[Column]:
    """Return sort keys that order by timestamp, breaking ties by value for determinism."""
    return [asc_nulls_last(name) for name in ("ts", *measures)]


def daily_detail(
    readings: DataFrame,
    stride: int = DEFAULT_STRIDE,
    measures: Sequence[str] = MEASURES,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Sample and round every ``stride``-th reading per room and day, starting with the first.

    ``point_no`` is the 0-based index within the day and ``hm`` is the time of day. A stride of 1
    keeps every reading. Request only the ``measures`` you need, since all readings are shuffled.
    If available, pass the output of :func:`count_daily_readings` as ``sizes`` to avoid a scan.
    """
    return (
        _with_daily_position(readings, measures, sizes)
        .filter(_is_sampled(stride))
        .select(
            "room",
            "day",
            (col("position") / stride).cast("long").alias("point_no"),
            "ts",
            clock("ts").alias("hm"),
            *[_round_detail_value(measure).alias(measure) for measure in measures],
        )
    )


def count_daily_readings(readings: DataFrame) -> DataFrame:
    """Return the reading count ``n`` per ``room`` and ``day``."""
    return aggregate_by_keys(
        readings, ["room", to_date("ts").alias("day")], figures.count()
    )


def day_catalogue(readings: DataFrame) -> DataFrame:
    """Return daily counts with a ``label`` and the room's ``first_day`` and ``last_day``."""
    room_window = Window.partitionBy("room")
    return count_daily_readings(readings).withColumns(
        {
            "label": day_label("day"),
            "first_day": F.min("day").over(room_window),
            "last_day": F.max("day").over(room_window),
        }
    )


def sample_selected_days(
    readings: DataFrame,
    days: DataFrame,
    stride: int = DEFAULT_STRIDE,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Sample only ``days`` (rows of :func:`count_daily_readings`), without sorting other days."""
    selected_days = broadcast_if_small(days.select("room", "day", "n"))
    with_day = readings.withColumn("day", to_date("ts"))
    return daily_detail(
        with_day.join(selected_days, ["room", "day"], "left_semi"),
        stride,
        measures,
        selected_days,
    )


def latest_day(readings: DataFrame, stride: int = DEFAULT_STRIDE) -> DataFrame:
    """Return the detail for each room's latest day, the default view on its page."""
    return sample_selected_days(
        readings, day_catalogue(readings).filter("day = last_day"), stride
    )


def day_comfort(detail: DataFrame, band: ComfortBand = DEFAULT_BAND) -> DataFrame:
    """Return the daily percentage of points within each comfort range and within both.

    Points with a missing temperature or humidity are excluded.
    """
    n_points = count("*")
    percentages = [
        percent(count_if(condition), n_points, nearest_away).alias(f"{name}_pct")
        for name, condition in in_band_conditions(band).items()
    ]
    complete_points = detail.dropna(subset=list(REQUIRED_MEASURES))
    return complete_points.groupBy("room", "day").agg(
        n_points.alias("n_points"), *percentages
    )


def day_profile_rows(detail: DataFrame) -> DataFrame:
    """Average the points into arrays of 24 hourly ``temp`` and ``rh`` means per room and day."""
    means = [
        mean_of_rounded(col(name), MEAN_DECIMALS[name]).alias(name)
        for name in REQUIRED_MEASURES
    ]
    hourly_means = detail.groupBy("room", "day", hour("ts").alias("hour")).agg(*means)
    return pack_hours(hourly_means, ["room", "day"], REQUIRED_MEASURES)


def day_profile(detail: DataFrame) -> DataFrame:
    """Return hourly means as 24 rows per day. Unsampled hours are null, even with readings."""
    return unpack_hours(day_profile_rows(detail), REQUIRED_MEASURES)


def detail_sampling_error(
    readings: DataFrame, stride: int = DEFAULT_STRIDE, band: ComfortBand = DEFAULT_BAND
) -> DataFrame:
    """Measure the downsampling error for each room and day.

    ``missed_high`` and ``missed_low`` are the differences in degrees between the true and sampled
    extremes. ``full_both_pct`` and ``detail_both_pct`` are the full and sampled comfort percentages.
    """
    sampled_columns = {
        f"point_{name}": when(_is_sampled(stride), _round_detail_value(name))
        for name in REQUIRED_MEASURES
    }
    daily_stats = (
        _with_daily_position(readings, REQUIRED_MEASURES)
        .withColumns(sampled_columns)
        .groupBy("room", "day")
        .agg(
            count("*").alias("n"),
            count("point_temp").alias("n_points"),
            (F.max(_round_detail_value("temp")) - F.max("point_temp")).alias(
                "missed_high"
            ),
            (F.min("point_temp") - F.min(_round_detail_value("temp"))).alias(
                "missed_low"
            ),
            count_if(in_band_conditions(band)["both"]).alias("inside"),
            count_if(in_band_conditions(band, "point_temp", "point_rh")["both"]).alias(
                "points_inside"
            ),
        )
    )
    return daily_stats.select(
        "room",
        "day",
        "n",
        "n_points",
        round_scaled(col("missed_high"), DETAIL_DECIMALS["temp"]).alias("missed_high"),
        round_scaled(col("missed_low"), DETAIL_DECIMALS["temp"]).alias("missed_low"),
        percent(col("inside"), col("n")).alias("full_both_pct"),
        percent(col("points_inside"), col("n_points"), nearest_away).alias(
            "detail_both_pct"
        ),
    )


def _with_daily_position(
    readings: DataFrame, measures: Sequence[str], sizes: DataFrame | None = None
) -> DataFrame:
    # Break timestamp ties on every measure up to and including the last one requested.
    measures = MEASURES[: max(map(MEASURES.index, measures)) + 1]
    with_day = readings.select("room", to_date("ts").alias("day"), "ts", *measures)
    return with_position(with_day, ["room", "day"], reading_order(measures), sizes)


def _is_sampled(stride: int) -> Column:
    if stride < 1:
        raise ValueError(f"the stride must be at least 1, not {stride}")
    return col("position") % stride == 0


def _round_detail_value(measure: str) -> Column:
    return round_binary(col(measure), DETAIL_DECIMALS[measure])
