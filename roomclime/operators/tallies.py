"""Partial aggregates: rows of mergeable metrics, each summarising a group of readings.

Operators built on :func:`aggregate_by_keys` give the same result for raw readings and for
finer-grained aggregates. This lets a refresh build eight tables from one scan of the readings,
and lets incremental jobs update a table without rescanning them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, to_date

from roomclime.functions.calendar import hour_start
from roomclime.functions.figures import Metrics


def aggregate_by_keys(
    df: DataFrame, keys: Sequence[Column | str], metrics: Metrics
) -> DataFrame:
    """Aggregate ``metrics`` by ``keys``, from raw readings or finer-grained partial aggregates.

    Each task pre-aggregates its rows before the shuffle, so skewed keys add no extra cost.
    """
    input_cols = set(df.columns)
    agg_exprs = [
        metric.merge(col(name) if name in input_cols else metric.seed).alias(name)
        for name, metric in metrics.items()
    ]
    return df.groupBy(*keys).agg(*agg_exprs)


def hour_tallies(df: DataFrame, metrics: Metrics) -> DataFrame:
    """Aggregate ``metrics`` by room and clock hour, with ``ts`` truncated to the hour."""
    return aggregate_by_keys(df, ["room", hour_start("ts").alias("ts")], metrics)


def aggregate_by_day(df: DataFrame, metrics: Metrics) -> DataFrame:
    """Aggregate ``metrics`` by room and day, with ``ts`` truncated to the day."""
    return aggregate_by_keys(
        df, ["room", to_date("ts").cast("timestamp_ntz").alias("ts")], metrics
    )
