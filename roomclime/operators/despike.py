"""Monthly temperature extremes with sensor spikes removed by sigma clipping."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    col,
    inline,
    lit,
    sequence,
    size,
    sqrt,
    struct,
    when,
)

from roomclime.functions.aggregates import collect_sorted_structs
from roomclime.functions.binding import evaluate_once
from roomclime.functions.calendar import period_start
from roomclime.operators.skew import broadcast_if_small, find_skewed_groups
from roomclime.sources.scratch import materialise, materialise_as_parquet

_MONTH_KEYS = ["room", "month_start"]

# Keep values exactly on the threshold, regardless of floating-point summation order.
_TOLERANCE_FACTOR = 1 + 1e-9


def despiked_extremes(
    readings: DataFrame, n_sigma: float = 3.5, max_passes: int = 10
) -> DataFrame:
    """Return each room's monthly minimum and maximum temperature after iterative sigma clipping.

    Each pass permanently drops values more than ``n_sigma`` (at least 1) standard deviations from
    the mean of the remaining values. Clipping stops early once a pass drops nothing. ``rounds``
    counts the passes that dropped values, and ``n_kept`` counts the remaining readings.

    The passes run on monthly histograms. Sensors produce few distinct values, so a histogram is
    usually clipped in one task with no further shuffle. Skewed groups are distributed across tasks.
    """
    if n_sigma < 1 or max_passes < 1:
        raise ValueError("deviations and max_passes must be at least 1")
    month = period_start("ts", "month").alias("month_start")
    histogram = materialise(
        readings.groupBy("room", month, "temp").agg(F.count("*").alias("n"))
    )
    skewed_keys = find_skewed_groups(histogram, _MONTH_KEYS, weight=max_passes)
    if skewed_keys is None:
        return _clip_arrays(histogram, n_sigma, max_passes)
    unskewed_extremes = _clip_arrays(
        histogram.join(skewed_keys, _MONTH_KEYS, "left_anti"), n_sigma, max_passes
    )
    skewed_histogram = materialise(
        histogram.join(skewed_keys, _MONTH_KEYS, "left_semi")
    )
    return unskewed_extremes.unionByName(
        _clip_rows(skewed_histogram, n_sigma, max_passes)
    )


def _is_spike(temp: Column, mean: Column, variance: Column, n_sigma: float) -> Column:
    return F.abs(temp - mean) > sqrt(variance) * n_sigma * _TOLERANCE_FACTOR


def _clip_arrays(histogram: DataFrame, n_sigma: float, max_passes: int) -> DataFrame:
    """Sigma-clip each month by collecting its histogram into an array and filtering it per pass."""

    def weighted_sum(
        bins: Column, func: Callable[[Column], Column | int] = lambda temp: 1
    ) -> Column:
        return aggregate(bins, lit(0.0), lambda acc, x: acc + func(x.temp) * x.n)

    def remove_spikes(bins: Column) -> Column:
        def clip_with_mean(mean: Column) -> Column:
            def clip_with_variance(variance: Column) -> Column:
                return F.filter(
                    bins, lambda x: ~_is_spike(x.temp, mean, variance, n_sigma)
                )

            sum_of_squares = weighted_sum(
                bins, lambda temp: (temp - mean) * (temp - mean)
            )
            return evaluate_once(
                sum_of_squares / weighted_sum(bins), clip_with_variance
            )

        return evaluate_once(
            weighted_sum(bins, lambda temp: temp) / weighted_sum(bins), clip_with_mean
        )

    def apply_pass(state: Column, pass_no: Column) -> Column:
        def update_state(remaining: Column) -> Column:
            rounds = when(size(remaining) < size(state.kept), pass_no).otherwise(
                state.rounds
            )
            return struct(remaining.alias("kept"), rounds.alias("rounds"))

        has_converged = state.rounds < pass_no - 1
        return when(has_converged, state).otherwise(
            evaluate_once(remove_spikes(state.kept), update_state)
        )

    initial_state = struct(col("values").alias("kept"), lit(0).alias("rounds"))
    final_state = aggregate(
        sequence(lit(1), lit(max_passes)), initial_state, apply_pass
    )
    monthly_bins = histogram.groupBy(*_MONTH_KEYS).agg(
        F.sum("n").alias("n"), collect_sorted_structs("temp", "n").alias("values")
    )
    return monthly_bins.select(*_MONTH_KEYS, "n", inline(array(final_state))).select(
        *_MONTH_KEYS,
        "n",
        weighted_sum(col("kept")).cast("long").alias("n_kept"),
        "rounds",
        array_min("kept.temp").alias("temp_min"),
        array_max("kept.temp").alias("temp_max"),
    )


def _clip_rows(histogram: DataFrame, n_sigma: float, max_passes: int) -> DataFrame:
    """Sigma-clip across tasks. Retained values form a range, so passes only track its bounds."""
    temp, count = col("temp"), col("count")
    bins = histogram.withColumnRenamed("n", "count")
    retained_aggs = [
        F.sum(count).alias("n_kept"),
        F.min(temp).alias("temp_min"),
        F.max(temp).alias("temp_max"),
    ]

    def filter_to_bounds(bounds: DataFrame) -> DataFrame:
        in_range = temp.between(col("temp_min"), col("temp_max"))
        return bins.join(broadcast_if_small(bounds), _MONTH_KEYS).filter(in_range)

    def with_weighted_mean(bounds: DataFrame, name: str, value: Column) -> DataFrame:
        weighted_mean = F.sum(value * count) / F.sum(count)
        return (
            filter_to_bounds(bounds)
            .groupBy(*bounds.columns)
            .agg(weighted_mean.alias(name))
        )

    initial_stats = bins.groupBy(*_MONTH_KEYS).agg(
        *retained_aggs, F.sum(count).alias("n"), lit(0).alias("rounds")
    )
    pass_results = unconverged = materialise_as_parquet(initial_stats)
    for pass_no in range(1, max_passes + 1):
        means = with_weighted_mean(unconverged, "mean", temp)
        deviation = temp - col("mean")
        unconverged = materialise_as_parquet(
            filter_to_bounds(
                with_weighted_mean(means, "variance", deviation * deviation)
            )
            .filter(~_is_spike(temp, col("mean"), col("variance"), n_sigma))
            .groupBy(*_MONTH_KEYS, "n", col("n_kept").alias("n_before"))
            .agg(*retained_aggs, lit(pass_no).alias("rounds"))
            .filter("n_kept < n_before")
            .drop("n_before")
        )
        if unconverged.isEmpty():
            break
        pass_results = pass_results.unionByName(unconverged)
    last_pass = F.max(struct("rounds", "n", "n_kept", "temp_min", "temp_max")).alias(
        "last"
    )
    return (
        pass_results.groupBy(*_MONTH_KEYS).agg(last_pass).select(*_MONTH_KEYS, "last.*")
    )
