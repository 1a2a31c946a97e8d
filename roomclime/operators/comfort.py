"""Comfort band metrics for each room: in-band percentages, excursions and alerts."""

from dataclasses import asdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lead,
    lit,
    make_dt_interval,
    minute,
    pmod,
    sequence,
    timestamp_add,
    to_date,
    unix_date,
    when,
    xxhash64,
)

from roomclime.functions import figures
from roomclime.functions.aggregates import sum_of_rounded
from roomclime.functions.calendar import (
    interval_to_microseconds,
    interval_to_minutes,
    interval_start,
    minute_bit,
    minutes_interval,
    period_start,
)
from roomclime.functions.figures import Metric, Metrics
from roomclime.functions.shares import BAND_CHECKS, in_band_conditions, percent
from roomclime.operators.runs import merge_spans, runs
from roomclime.operators.skew import broadcast_if_small
from roomclime.operators.tallies import aggregate_by_keys
from roomclime.settings import DEFAULT_BAND, MAX_GAP_MINUTES, ComfortBand
from roomclime.sources.scratch import materialise

ALERT_GAP_MINUTES = 30
EPISODE_COLUMNS = (
    "room",
    "start_ts",
    "end_ts",
    "n",
    "temp_min",
    "temp_max",
    "rh_min",
    "rh_max",
)

_BANDS_PER_BLOCK = 32


def comfort_share(readings: DataFrame, band: ComfortBand = DEFAULT_BAND) -> DataFrame:
    """Return the band's bounds and each room's percentage of readings in each range and in both.

    Percentages are by row count, not duration; see :func:`comfort_time_weighted`. Pre-aggregated
    counts passed in place of readings must have been computed against the same band.
    """
    bounds = [lit(float(bound)).alias(name) for name, bound in asdict(band).items()]
    counts = aggregate_by_keys(readings, ["room"], figures.in_band_metrics(band))
    return counts.select("room", *bounds, *figures.in_band_percentages())


def comfort_by_band(readings: DataFrame, bands: DataFrame) -> DataFrame:
    """Compute the three in-band percentages per room and month for any number of ``bands``.

    Null bounds fall back to the default band. Readings are joined to the bands in blocks and
    partially aggregated before any shuffle. With multiple blocks, identical readings are first
    collapsed into one row with a count.
    """
    n_blocks = bands.count() // _BANDS_PER_BLOCK + 1
    bounds = {
        name: coalesce(name, lit(bound)) for name, bound in asdict(DEFAULT_BAND).items()
    }
    block_id = pmod(xxhash64("band_id"), lit(n_blocks))
    blocks = bands.withColumns(bounds | {"block": block_id}).select(
        "band_id", "block", *bounds
    )
    month = period_start("ts", "month").alias("month_start")
    values = readings.select("room", month, "temp", "rh")
    value_counts = values.withColumn("n", lit(1))
    if n_blocks > 1:
        value_counts = aggregate_by_keys(values, values.columns, figures.count())
    in_band_counts = [
        F.sum(when(condition, col("n")).otherwise(0)).alias(f"{name}_inside")
        for name, condition in in_band_conditions(
            ComfortBand(*map(col, bounds))
        ).items()
    ]
    return (
        value_counts.withColumn("block", explode(sequence(lit(0), lit(n_blocks - 1))))
        .join(broadcast_if_small(blocks), "block")
        .groupBy("band_id", "room", "month_start")
        .agg(F.sum("n").alias("n"), *in_band_counts)
        .select("band_id", "room", "month_start", "n", *figures.in_band_percentages())
    )


def comfort_time_weighted(
    readings: DataFrame,
    band: ComfortBand = DEFAULT_BAND,
    max_gap_minutes: int = MAX_GAP_MINUTES,
) -> DataFrame:
    """Compute time-weighted in-band percentages, unbiased by duplicates or mixed logging intervals.

    Each timestamp is weighted by the time until the room's next one, or by one minute if it is the
    last or precedes an outage. It counts as in range only if all of its readings are.
    """
    # Partition by day, overlapping the next day's start so the last timestamp has a lead value.
    first_block_date = to_date(col("base") - minutes_interval(max_gap_minutes))
    block_ids = sequence(unix_date(first_block_date), unix_date(to_date("base")))
    bitmaps = _build_minute_bitmaps(readings, band).withColumn(
        "block", explode(block_ids)
    )
    next_ts = lead("ts").over(Window.partitionBy("room", "block").orderBy("ts"))
    gap = col("following") - col("ts")
    durations = (
        _explode_minute_bitmaps(bitmaps.repartition("room", "block"))
        .withColumn("following", next_ts)
        .filter(col("block") == unix_date(to_date("ts")))
        .withColumn(
            "length",
            when(gap <= minutes_interval(max_gap_minutes), gap).otherwise(
                minutes_interval(1)
            ),
        )
    )
    total_time = F.sum("length")

    def in_band_pct(name: str) -> Column:
        in_band_time = F.sum(
            when(col(f"{name}_inside"), col("length")).otherwise(minutes_interval(0))
        )
        return percent(
            interval_to_microseconds(in_band_time), interval_to_microseconds(total_time)
        ).alias(f"{name}_pct")

    covered_minutes = interval_to_minutes(total_time).alias("covered_minutes")
    return durations.groupBy("room").agg(
        covered_minutes, *map(in_band_pct, BAND_CHECKS)
    )


def degree_hours(hourly: DataFrame, band: ComfortBand = DEFAULT_BAND) -> DataFrame:
    """Measure how far, rather than how often, each room was outside the band per month.

    Each of the four sums totals the amount by which hourly means exceeded one bound: degree-hours
    for ``too_cold`` and ``too_warm``, and percentage-point-hours for ``too_dry`` and ``too_damp``.
    """
    temp, rh = col("temp"), col("rh")
    exceedances = {
        "too_cold": band.t_lo - temp,
        "too_warm": temp - band.t_hi,
        "too_dry": band.h_lo - rh,
        "too_damp": rh - band.h_hi,
    }
    return hourly.groupBy(
        "room", period_start("hour_start", "month").alias("month_start")
    ).agg(
        count("*").cast("int").alias("n_hours"),
        *[
            sum_of_rounded(greatest(exceedance, lit(0.0)), 2).alias(name)
            for name, exceedance in exceedances.items()
        ],
    )


def comfort_excursions(
    readings: DataFrame,
    band: ComfortBand = DEFAULT_BAND,
    max_gap_minutes: int = MAX_GAP_MINUTES,
) -> DataFrame:
    """Return each room's contiguous out-of-band periods, with reading counts and min/max values.

    A timestamp is out of band if any of its readings is. An in-band timestamp or an outage ends
    the excursion.
    """
    is_outside = ~in_band_conditions(band)["both"]
    metrics = (
        episode_aggregates() | figures.span() | {"outside": Metric(is_outside, bool_or)}
    )
    # An interval of this length cannot contain an outage. Unless the room entered or left the band
    # during it, the interval aggregates to one span and its readings need not be shuffled.
    bucketed = readings.withColumn("interval", interval_start("ts", max_gap_minutes))
    all_outside = {"all_outside": Metric(is_outside, bool_and)}
    intervals = materialise(
        aggregate_by_keys(bucketed, ["room", "interval"], metrics | all_outside)
    )
    mixed_keys = intervals.filter("outside <> all_outside").select("room", "interval")
    mixed_rows = bucketed.join(
        broadcast_if_small(mixed_keys), ["room", "interval"], "left_semi"
    )
    per_ts = aggregate_by_keys(mixed_rows, ["room", "ts"], metrics).drop("ts")
    spans = (
        intervals.filter("outside = all_outside").select(*per_ts.columns).union(per_ts)
    )
    episodes = runs(
        spans, ["outside"], episode_aggregates(), max_gap_minutes, to_date("start_ts")
    )
    return episodes.filter("outside").select(*EPISODE_COLUMNS)


def comfort_alerts(
    readings: DataFrame,
    band: ComfortBand = DEFAULT_BAND,
    max_gap_minutes: int = ALERT_GAP_MINUTES,
) -> DataFrame:
    """Sessionize out-of-band readings into alerts, splitting on gaps over ``max_gap_minutes``.

    In-band readings do not end an alert, so a room fluctuating around a bound raises only one.
    """
    # Readings in the same interval of this length always belong to the same alert.
    interval = interval_start("ts", max_gap_minutes).alias("interval")
    outside = readings.filter(~in_band_conditions(band)["both"])
    spans = aggregate_by_keys(
        outside, ["room", interval], episode_aggregates() | figures.span()
    )
    return merge_spans(spans, episode_aggregates(), max_gap_minutes).select(
        *EPISODE_COLUMNS
    )


def episode_aggregates() -> Metrics:
    """Return the count and min/max metrics reported for each excursion or alert."""
    return figures.count() | figures.min_max_metrics("temp", "rh")


def _build_minute_bitmaps(readings: DataFrame, band: ComfortBand) -> DataFrame:
    """Encode each room's timestamps and out-of-band flags as one bit per minute after ``base``.

    This shuffles one row per hour instead of sixty. Timestamps with nonzero seconds get a separate
    ``base``.
    """
    base = col("ts") - make_dt_interval(mins=minute("ts"))
    bit = minute_bit("ts")
    outside = [
        bit_or(when(condition, 0).otherwise(bit)).alias(f"{name}_outside")
        for name, condition in in_band_conditions(band).items()
    ]
    return readings.groupBy("room", base.alias("base")).agg(
        bit_or(bit).alias("logged"), *outside
    )


def _explode_minute_bitmaps(bitmaps: DataFrame) -> DataFrame:
    inside = {
        f"{name}_inside": bit_get(f"{name}_outside", "minute") == 0
        for name in BAND_CHECKS
    }
    return (
        bitmaps.withColumn("minute", explode(sequence(lit(0), lit(59))))
        .filter(bit_get("logged", "minute") == 1)
        .withColumns(inside | {"ts": timestamp_add("MINUTE", "minute", "base")})
    )
