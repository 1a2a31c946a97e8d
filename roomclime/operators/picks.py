"""Resolve user selections on the report page ("picks") in batch.

Every pick has a unique ``pick_id``. Picks with a null or unknown room return no rows. Many picks
can reference the same room, so all joins from picks to report tables are salted when skewed.
Any ``detail`` input only needs to cover the days returned by :func:`filter_selected_days`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    get,
    inline,
    least,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from roomclime.functions.aggregates import collect_sorted_structs
from roomclime.functions.calendar import GRAINS, HOURS_PER_DAY, period_start
from roomclime.functions.cases import case_of
from roomclime.functions.labels import day_label
from roomclime.operators.detail import day_comfort, day_profile_rows
from roomclime.operators.extremes import EXTREME_COLUMNS
from roomclime.operators.grids import pack_hours, unpack_hours
from roomclime.operators.skew import SaltedJoin
from roomclime.settings import DEFAULT_BAND, MEASURES, REQUIRED_MEASURES, ComfortBand

# Estimated output rows per series pick, used by SaltedJoin to detect skewed rooms.
_POINTS_PER_SERIES = 100


def week_lookup(weeks: DataFrame, day_picks: DataFrame) -> DataFrame:
    """Look up the weekly extremes for each selected date.

    ``resolution`` is ``inside`` if the room has readings in that week. A null date, or one before
    the earliest week, falls back to ``first``. All others, including gaps, fall back to ``last``.
    """
    salted_join = _room_join(day_picks)
    sorted_weeks = collect_sorted_structs("week_start", *EXTREME_COLUMNS)
    room_weeks = weeks.groupBy("room").agg(sorted_weeks.alias("weeks"))
    resolved = _resolve_selected_week(salted_join(day_picks, room_weeks, ["room"]))
    return resolved.select("pick_id", "room", "resolution", "week.*")


def period_at(
    weeks: DataFrame, months: DataFrame, period_picks: DataFrame
) -> DataFrame:
    """Return the extremes of a room's n-th week or month with readings (0-based).

    A null grain defaults to ``week`` and a null index to 0. An index past the end is clamped to
    the last period. Negative indexes and unsupported grains return no rows.
    """

    def collect_periods(df: DataFrame, grain: str) -> DataFrame:
        periods = collect_sorted_structs(
            col(f"{grain}_start").alias("period_start"), *EXTREME_COLUMNS
        )
        return df.groupBy("room").agg(
            lit(grain).alias("grain"), periods.alias("periods")
        )

    picks = period_picks.fillna({"grain": "week", "period_index": 0}).filter(
        "period_index >= 0"
    )
    salted_join = _room_join(picks)
    room_periods = collect_periods(weeks, "week").union(
        collect_periods(months, "month")
    )
    clamped_index = least("period_index", size("periods") - 1)
    return (
        salted_join(picks, room_periods, ["room", "grain"])
        .withColumns({"period_index": clamped_index, "n_periods": size("periods")})
        .withColumn("period", get("periods", "period_index"))
        .select("pick_id", "room", "grain", "period_index", "n_periods", "period.*")
    )


def hourly_trend(
    hourly: DataFrame, trend_picks: DataFrame, band: ComfortBand = DEFAULT_BAND
) -> DataFrame:
    """Return the hourly means of each pick's measures within its inclusive zoom range.

    A null measure list defaults to temperature and humidity, and a null bound is open-ended.
    Temperature rows include the comfort band, which is drawn behind the line.
    """

    def overlaps_zoom(start: str, end: str) -> Column:
        after_start = col("zoom_from").isNull() | (col(end) >= col("zoom_from"))
        return after_start & (col("zoom_to").isNull() | (col(start) <= col("zoom_to")))

    names = coalesce("metric_names", lit(list(REQUIRED_MEASURES)))
    picks = trend_picks.withColumn(
        "metric_names", array_intersect(lit(list(MEASURES)), names)
    )
    salted_join = _room_join(picks, _POINTS_PER_SERIES)
    # Bin the range join by week, so only overlapping weeks are exploded and filtered by hour.
    hours_by_week = hourly.groupBy("room", period_start("hour_start", "week")).agg(
        F.min("hour_start").alias("first_hour"),
        F.max("hour_start").alias("last_hour"),
        collect_list(struct("hour_start", *MEASURES)).alias("hours"),
    )
    metric = col("metric")
    value = case_of("metric", {measure: col(measure) for measure in MEASURES})
    return (
        salted_join(picks, hours_by_week, ["room"])
        .filter(overlaps_zoom("first_hour", "last_hour"))
        .select("pick_id", "metric_names", "zoom_from", "zoom_to", inline("hours"))
        .filter(overlaps_zoom("hour_start", "hour_start"))
        .withColumn("metric", explode("metric_names"))
        .select(
            "pick_id",
            "metric",
            "hour_start",
            value.alias("value"),
            when(metric == "temp", float(band.t_lo)).alias("band_lo"),
            when(metric == "temp", float(band.t_hi)).alias("band_hi"),
        )
    )


def rooms_side_by_side(comparison: DataFrame, compare_picks: DataFrame) -> DataFrame:
    """Align the series of each pick's rooms: one row per bucket in which any of them has a value.

    ``room_values`` follows the pick's room order, including duplicates, with null where a room has
    no value for the bucket. A null metric defaults to temperature and a null grain to ``month``.
    """
    picks = compare_picks.fillna({"metric": "temp", "grain": "month"}).filter(
        col("metric").isin(*REQUIRED_MEASURES) & col("grain").isin(*GRAINS)
    )
    exploded_picks = picks.select(
        "pick_id",
        "metric",
        "grain",
        size("rooms").alias("n_slots"),
        posexplode("rooms").alias("slot", "room"),
    )
    salted_join = _room_join(exploded_picks, _POINTS_PER_SERIES)
    value = when(col("metric") == "temp", col("temp")).otherwise(col("rh"))
    room_indexes = sequence(lit(0), col("n_slots") - 1)
    room_values = transform(
        room_indexes, lambda index: try_element_at("by_slot", index)
    )
    return (
        salted_join(exploded_picks, comparison, ["room", "grain"])
        .groupBy("pick_id", "bucket_key", "n_slots")
        .agg(map_from_entries(collect_list(struct("slot", value))).alias("by_slot"))
        .select("pick_id", "bucket_key", room_values.alias("room_values"))
    )


def filter_selected_days(catalogue: DataFrame, day_picks: DataFrame) -> DataFrame:
    """Return distinct catalogue rows for the selected days. A null date selects the last day."""
    keys = _with_selection_key(day_picks).select("room", "choice").distinct()
    days = _explode_selection_keys(
        catalogue.withColumn("is_last", col("day") == col("last_day"))
    )
    return (
        days.join(keys, ["room", "choice"], "left_semi")
        .select(*catalogue.columns)
        .distinct()
    )


def single_day_grid(detail: DataFrame, day_picks: DataFrame) -> DataFrame:
    """Return 24 hourly temperatures as ``h00`` to ``h23`` for each selected day with data.

    A null date defaults to the room's last day.
    """
    salted_join = _room_join(day_picks)
    is_last = col("day") == F.max("day").over(Window.partitionBy("room"))
    profiles = _explode_selection_keys(
        day_profile_rows(detail).withColumn("is_last", is_last)
    )
    hour_exprs = [f"temp[{hour}] as h{hour:02d}" for hour in range(HOURS_PER_DAY)]
    return (
        salted_join(_with_selection_key(day_picks), profiles, ["room", "choice"])
        .withColumn("label", day_label("day"))
        .selectExpr("pick_id", "room", "day", "label", *hour_exprs)
    )


def day_vs_typical(
    typical: DataFrame, detail: DataFrame, day_picks: DataFrame
) -> DataFrame:
    """Return 24 rows per pick with the room's typical day and, where present, the selected day."""
    salted_join = _room_join(day_picks)
    picks = day_picks.withColumnRenamed("picked_day", "day")
    baseline = pack_hours(typical, ["room"], ["temp", "rh"]).toDF(
        "room", "typical_temp", "typical_rh"
    )
    profiles = day_profile_rows(detail).withColumnsRenamed(
        {"temp": "day_temp", "rh": "day_rh"}
    )
    joined = salted_join(
        salted_join(picks, baseline, ["room"]), profiles, ["room", "day"], "left"
    )
    series_cols = ["typical_temp", "typical_rh", "day_temp", "day_rh"]
    return unpack_hours(joined.select("pick_id", *series_cols), series_cols)


def day_drilldown(
    catalogue: DataFrame,
    comfort: DataFrame,
    detail: DataFrame,
    day_picks: DataFrame,
    band: ComfortBand = DEFAULT_BAND,
) -> DataFrame:
    """Return one row per pick with its resolved week and its daily and all-time comfort.

    The week is resolved as in :func:`week_lookup`. ``comfort`` must use the same ``band``.
    """
    salted_join = _room_join(day_picks)
    picks = day_picks.withColumn("day", col("picked_day"))
    room_summary = (
        catalogue.select("room", period_start("day", "week").alias("week_start"))
        .distinct()
        .groupBy("room")
        .agg(collect_sorted_structs("week_start").alias("weeks"))
        .join(comfort.select("room", col("both_pct").alias("all_both_pct")), "room")
    )
    resolved = _resolve_selected_week(salted_join(picks, room_summary, ["room"]))
    daily_comfort = day_comfort(detail, band)
    return salted_join(resolved, daily_comfort, ["room", "day"], "left").select(
        "pick_id",
        "week.week_start",
        coalesce("n_points", lit(0)).alias("n_points"),
        col("both_pct").alias("day_both_pct"),
        "all_both_pct",
    )


def _room_join(picks: DataFrame, rows_per_pick: int = 1) -> SaltedJoin:
    return SaltedJoin(picks, key="room", identity="pick_id", weight=rows_per_pick)


def _with_selection_key(day_picks: DataFrame) -> DataFrame:
    date = col("picked_day").cast("string")
    return day_picks.withColumn("choice", coalesce(date, lit("last")))


def _explode_selection_keys(days: DataFrame) -> DataFrame:
    """Explode each day by its ``choice`` join keys: its date, plus ``last`` for the last day."""
    date = col("day").cast("string")
    join_keys = when(col("is_last"), array(date, lit("last"))).otherwise(array(date))
    return days.withColumn("choice", explode(join_keys))


def _resolve_selected_week(picks: DataFrame) -> DataFrame:
    """Look up ``picked_day`` in the sorted ``weeks`` array and add ``week`` and ``resolution``."""
    week_starts = col("weeks.week_start")
    day = col("picked_day")
    index = array_position(week_starts, period_start(day, "week")).cast("int")
    found = index > 0
    use_first = day.isNull() | (day < week_starts[0])
    return picks.withColumns(
        {
            "resolution": when(found, "inside")
            .when(use_first, "first")
            .otherwise("last"),
            "week": element_at(
                "weeks", when(found, index).when(use_first, 1).otherwise(-1)
            ),
        }
    )
