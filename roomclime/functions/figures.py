"""Mergeable metrics over groups of readings, and the report values derived from them.

A metric is initialised from one reading and merges losslessly in any order. The same
definitions therefore work for a single ``groupBy``, an hourly-to-monthly rollup, streaming
state and merging late uploads into a stored table. Combine sets of metrics with ``|`` and
pass them to :func:`roomclime.operators.tallies.aggregate_by_keys`.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rint, struct

from roomclime.functions.rounding import round_binary, truncate
from roomclime.functions.shares import BAND_CHECKS, in_band_conditions, percent
from roomclime.settings import MEAN_DECIMALS, ComfortBand

# Measures are summed to six decimal places.
_MILLION = 1_000_000


class Metric(NamedTuple):
    """A metric's value for a single reading, and the aggregate function that merges such values."""

    seed: Column
    merge: Callable[[Column], Column]


Metrics = dict[str, Metric]


def count() -> Metrics:
    """Define ``n``, the number of readings."""
    return {"n": Metric(lit(1), F.sum)}


def span() -> Metrics:
    """Define ``start_ts`` and ``end_ts``, the earliest and latest timestamps."""
    ts = col("ts")
    return {"start_ts": Metric(ts, F.min), "end_ts": Metric(ts, F.max)}


def min_max_metrics(*measures: str) -> Metrics:
    """Define the unrounded ``<measure>_min`` and ``<measure>_max``."""
    metrics = {}
    for measure in measures:
        value = col(measure)
        metrics[f"{measure}_min"] = Metric(value, F.min)
        metrics[f"{measure}_max"] = Metric(value, F.max)
    return metrics


def peak_metrics(*measures: str) -> Metrics:
    """Define the maximum and minimum, each with the timestamp of its first occurrence."""
    metrics = {}
    for measure in measures:
        value = col(measure)
        metrics[f"{measure}_peak"] = Metric(
            struct((-value).alias("negated"), "ts"), F.min
        )
        metrics[f"{measure}_trough"] = Metric(struct(value.alias("value"), "ts"), F.min)
    return metrics


def sum_count_metrics(*measures: str) -> Metrics:
    """Define the exact sum and non-null count of each measure, for :func:`mean`.

    A floating-point sum depends on row order, making the last digit of a mean nondeterministic,
    and a ``bigint`` of millionths overflows for a room with 10^11 readings. The integer part and
    the remainder in millionths are therefore summed separately. Both sums stay exact for trillions
    of readings, at a fraction of the cost of decimal arithmetic.
    """
    metrics = {}
    for measure in measures:
        value = col(measure)
        integer_part = rint(value)
        millionths = rint((value - integer_part) * _MILLION).cast("long")
        metrics[f"{measure}_whole"] = Metric(integer_part, F.sum)
        metrics[f"{measure}_millionths"] = Metric(millionths, F.sum)
        metrics[f"{measure}_n"] = Metric(value.isNotNull().cast("int"), F.sum)
    return metrics


def in_band_metrics(band: ComfortBand) -> Metrics:
    """Define in-band reading counts for temperature, humidity and both, plus the total ``n``."""
    in_band_counts = {
        f"{name}_inside": Metric(condition.cast("int"), F.sum)
        for name, condition in in_band_conditions(band).items()
    }
    return count() | in_band_counts


def mean(measure: str, decimals: int | None = None) -> Column:
    """Compute the exact mean from :func:`sum_count_metrics`, rounded once with ties to even.

    The result is aliased to the measure name and is null if there are no values. It uses the
    report's precision unless ``decimals`` (1 to 6) is given.
    """
    scale = 10 ** (MEAN_DECIMALS[measure] if decimals is None else decimals)
    integer_sum = col(f"{measure}_whole")
    n = col(f"{measure}_n")
    # Subtract the nearest integer mean first, so the remainder fits exactly in a double.
    integer_mean = rint(integer_sum / n)
    remainder = (integer_sum - integer_mean * n) * _MILLION + col(
        f"{measure}_millionths"
    )
    scaled_mean = integer_mean * scale + rint(remainder / (n * (_MILLION / scale)))
    return (scaled_mean / scale + 0.0).alias(measure)


def in_band_percentages() -> list[Column]:
    """Compute ``temp_pct``, ``rh_pct`` and ``both_pct`` from :func:`in_band_metrics`."""
    return [
        percent(col(f"{name}_inside"), col("n")).alias(f"{name}_pct")
        for name in BAND_CHECKS
    ]


def card_extremes(*measures: str) -> list[Column]:
    """Round ``<measure>_max`` and ``<measure>_min`` from :func:`min_max_metrics` for the cards."""
    return [
        _round_for_card(measure, col(name)).alias(name)
        for measure in measures
        for name in (f"{measure}_max", f"{measure}_min")
    ]


def timestamped_extremes(*measures: str) -> list[Column]:
    """Return card extremes from :func:`peak_metrics`, each followed by its ``<name>_when`` time."""
    columns = []
    for measure in measures:
        peak = col(f"{measure}_peak")
        trough = col(f"{measure}_trough")
        columns += [
            _round_for_card(measure, -peak["negated"]).alias(f"{measure}_max"),
            peak["ts"].alias(f"{measure}_max_when"),
            _round_for_card(measure, trough["value"]).alias(f"{measure}_min"),
            trough["ts"].alias(f"{measure}_min_when"),
        ]
    return columns


def _round_for_card(measure: str, value: Column) -> Column:
    """Truncate humidity to an integer percentage and round other measures to one decimal."""
    return truncate(value) if measure == "rh" else round_binary(value, 1)
