"""Data quality checks for logger faults that the report's means and percentages would hide."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_get,
    bit_or,
    bit_xor,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    median,
    minute,
    sequence,
    struct,
    to_date,
    when,
)

from roomclime.functions import figures
from roomclime.functions.calendar import (
    HOURS_PER_DAY,
    epoch_hour,
    interval_to_minutes,
    interval_start,
    minute_bit,
    minutes_interval,
    period_start,
)
from roomclime.functions.figures import Metric
from roomclime.functions.humidity import derived_measures
from roomclime.functions.rounding import round_scaled
from roomclime.functions.shares import percent
from roomclime.operators.runs import runs
from roomclime.operators.skew import broadcast_if_small
from roomclime.operators.tallies import hour_tallies, aggregate_by_keys
from roomclime.settings import MAX_GAP_MINUTES, READING_COLUMNS

STUCK_MINUTES = 180

# Maximum difference between logged and derived values, in degrees Celsius, kPa and g/m^3.
# This allows for loggers that round temperature and humidity to whole numbers.
HUMIDITY_TOLERANCES = {"dpt": 1.0, "vpd": 0.15, "abs_hum": 0.75}

_DELAY_HOURS = {"hour": 1, "day": HOURS_PER_DAY, "week": 7 * HOURS_PER_DAY}


def timestamp_conflicts(readings: DataFrame) -> DataFrame:
    """Find duplicate timestamps per room. ``n_versions`` is 1 if the rows are exact duplicates."""
    df = readings.withColumn("hour", epoch_hour("ts"))
    in_candidate_hours = df.join(
        broadcast_if_small(_repeated_minutes(df)), ["room", "hour"]
    )
    candidates = in_candidate_hours.filter(bit_get("repeated", minute("ts")) == 1)
    versions = aggregate_by_keys(candidates, READING_COLUMNS, figures.count())
    version_count = {"n_versions": Metric(lit(1), F.sum)}
    metrics = figures.count() | version_count | figures.min_max_metrics("temp", "rh")
    return aggregate_by_keys(versions, ["room", "ts"], metrics).filter("n > 1")


def logging_gaps(
    readings: DataFrame, max_gap_minutes: int = MAX_GAP_MINUTES
) -> DataFrame:
    """Find outages per room: consecutive readings more than ``max_gap_minutes`` apart.

    ``minutes`` is the gap length, rounded down. ``empty_hours`` counts the clock hours in between.
    """
    # An outage cannot fit inside one bucket, so only its first and last timestamps are needed.
    bucket = interval_start("ts", max_gap_minutes).alias("interval")
    prev_end = lag("end_ts").over(Window.partitionBy("room").orderBy("start_ts"))
    gap = col("gap_end") - col("gap_start")
    hours_between = epoch_hour("gap_end") - epoch_hour("gap_start") - 1
    return (
        aggregate_by_keys(readings, ["room", bucket], figures.span())
        .select("room", prev_end.alias("gap_start"), col("start_ts").alias("gap_end"))
        .filter(gap > minutes_interval(max_gap_minutes))
        .withColumns(
            {
                "minutes": floor(interval_to_minutes(gap)),
                "empty_hours": greatest(hours_between, lit(0)),
            }
        )
    )


def stuck_probes(readings: DataFrame, min_minutes: int = STUCK_MINUTES) -> DataFrame:
    """Find each room's runs of constant temperature and humidity lasting ``min_minutes`` or more.

    A run ends when either value changes or an outage occurs.
    """
    df = readings.withColumn("hour", epoch_hour("ts"))
    if min_minutes >= STUCK_MINUTES:
        candidate_hours = broadcast_if_small(_find_stuck_candidate_hours(df))
        df = df.join(candidate_hours, ["room", "hour"], "left_semi")
    spans = aggregate_by_keys(
        df, ["room", "ts", "temp", "rh"], figures.count() | figures.span()
    )
    return (
        runs(
            spans,
            ["temp", "rh"],
            figures.count(),
            MAX_GAP_MINUTES,
            epoch_hour("start_ts"),
        )
        .filter(col("end_ts") - col("start_ts") >= minutes_interval(min_minutes))
        .select("room", "start_ts", "end_ts", "n", "temp", "rh")
    )


def daily_completeness(readings: DataFrame) -> DataFrame:
    """Compute data completeness per room and day, to identify metrics based on partial days.

    ``n_minutes`` counts the distinct minutes with readings. ``complete_pct`` compares them with a
    full day at the room's median hourly sampling rate, and is capped at 100.
    """
    # A bitmap with one bit per minute of the hour counts distinct minutes without shuffling them.
    bitmap_metric = {"minute_bits": Metric(minute_bit("ts"), bit_or)}
    median_rate = median("n_minutes").over(Window.partitionBy("room"))
    complete_pct = percent(
        F.sum(least("n_minutes", "pace")), F.max("pace") * HOURS_PER_DAY
    )
    return (
        hour_tallies(readings, figures.count() | bitmap_metric)
        .withColumn("n_minutes", bit_count("minute_bits"))
        .withColumn("pace", median_rate)
        .groupBy("room", to_date("ts").alias("day"))
        .agg(
            F.sum("n").alias("n"),
            count("*").cast("int").alias("n_hours"),
            F.sum("n_minutes").cast("int").alias("n_minutes"),
            complete_pct.alias("complete_pct"),
        )
    )


def humidity_consistency(readings: DataFrame) -> DataFrame:
    """Validate optional measures against temperature and humidity, per room and month.

    Of the ``n`` readings, ``n_checked`` have both a logged and a derived value for ``measure``,
    and ``n_off`` of those differ by more than ``HUMIDITY_TOLERANCES``. Frequent mismatches suggest
    swapped columns or wrong units, while occasional ones suggest sensor spikes.
    """
    derived = derived_measures(col("temp"), col("rh"))
    # Round first: at saturation dew point equals temperature, so differences can hit the tolerance.
    exceeds_tolerance = {
        name: round_scaled(F.abs(col(name) - derived[name]), 6) > tolerance
        for name, tolerance in HUMIDITY_TOLERANCES.items()
    }
    check_results = [
        struct(
            lit(name).alias("measure"),
            count(name).alias("n_checked"),
            count_if(name).alias("n_off"),
        )
        for name in exceeds_tolerance
    ]
    return (
        readings.withColumns(exceeds_tolerance)
        .groupBy("room", period_start("ts", "month").alias("month_start"))
        .agg(count("*").alias("n"), array(*check_results).alias("verdicts"))
        .select("room", "month_start", "n", inline("verdicts"))
    )


def upload_delays(uploads: DataFrame) -> DataFrame:
    """Summarise upload latency per room, to help choose when hours can be finalised.

    Percentages are cumulative. ``n_early`` counts rows received before their ``ts`` (clock skew).
    """
    delay = col("received_at") - col("ts")
    pct_cols = [
        percent(count_if(delay <= minutes_interval(hours * 60)), count("*")).alias(
            f"within_{name}_pct"
        )
        for name, hours in _DELAY_HOURS.items()
    ]
    return uploads.groupBy("room").agg(
        count("*").alias("n"),
        count_if(delay < minutes_interval(0)).alias("n_early"),
        *pct_cols,
        floor(interval_to_minutes(F.max(delay)) / 60).alias("longest_hours"),
    )


def _repeated_minutes(df: DataFrame) -> DataFrame:
    """Find hours with multiple readings in a minute, with a bitmap covering all such minutes.

    A minute logged twice is set in the bitwise OR of the hour's minute bits but not in their XOR.
    If such pairs do not account for the hour's row count, every logged minute is a candidate.
    """
    logged_bits = bit_or(minute_bit("ts"))
    paired_bits = logged_bits.bitwiseXOR(bit_xor(minute_bit("ts")))
    only_pairs = count("*") == bit_count(logged_bits) + bit_count(paired_bits)
    repeated_bits = when(only_pairs, paired_bits).otherwise(logged_bits)
    return (
        df.groupBy("room", "hour")
        .agg(repeated_bits.alias("repeated"))
        .filter("repeated <> 0")
    )


def _find_stuck_candidate_hours(df: DataFrame) -> DataFrame:
    """Find all hours that may overlap a stuck run of three hours or more, with few false positives.

    Such a run covers at least two consecutive clock hours and can extend into one more on each
    side. Dropping other hours cannot merge separate runs, as a missing hour counts as an outage.
    """
    constant_hours = aggregate_by_keys(
        df, ["room", "hour"], figures.min_max_metrics("temp", "rh")
    ).filter("temp_min = temp_max and rh_min = rh_max")
    value_window = Window.partitionBy("room", "temp_min", "rh_min").orderBy("hour")
    hour = col("hour")
    return (
        constant_hours.withColumn("next_hour", lead("hour").over(value_window))
        .filter(col("next_hour") == hour + 1)
        .select("room", explode(sequence(hour - 1, hour + 2)).alias("hour"))
        .distinct()
    )
