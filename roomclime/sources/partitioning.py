"""Partitioning for incrementally updated tables, so an update reads only the affected partitions.

Two session settings determine the partition layout when a table is written in full:

``spark.roomclime.partitionPeriod``
    The time granularity of a partition: ``day``, ``week``, ``month`` or ``year``.
``spark.roomclime.roomBuckets``
    The number of hash buckets for rooms within a period. By default it scales with the session's
    shuffle partition count, which is sized to the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat_ws,
    lit,
    pmod,
    xxhash64,
)

from roomclime.functions.calendar import period_start
from roomclime.session import SHUFFLE_PARTITIONS

PARTITION_PERIOD = "spark.roomclime.partitionPeriod"
ROOM_BUCKETS = "spark.roomclime.roomBuckets"


@dataclass(frozen=True)
class PartitionLevel:
    """One level of partitioning: by time ``period``, by hash ``buckets``, or by column value."""

    column: str
    period: str | None = None
    buckets: int | None = None

    @classmethod
    def of(cls, df: DataFrame, column: str) -> PartitionLevel:
        """Choose a partition level from the column's name and type and the session settings."""
        conf = df.sparkSession.conf
        if column == "room":
            default_buckets = max(4, int(conf.get(SHUFFLE_PARTITIONS)) // 50)
            return cls(
                column, buckets=int(conf.get(ROOM_BUCKETS, str(default_buckets)))
            )
        if dict(df.dtypes)[column] in ("date", "timestamp_ntz"):
            return cls(column, period=conf.get(PARTITION_PERIOD, "month"))
        return cls(column)

    @property
    def name(self) -> str:
        """The partition column name, such as ``room_bucket`` or ``day_period``."""
        return self.column + (
            "_bucket" if self.buckets else "_period" if self.period else ""
        )

    @property
    def value(self) -> Column:
        """The expression for a row's partition value at this level."""
        if self.buckets:
            return pmod(xxhash64(self.column), lit(self.buckets)).cast("string")
        value_expr = (
            period_start(self.column, self.period) if self.period else col(self.column)
        )
        return value_expr.cast("string")


def repartition_for_write(df: DataFrame, levels: Sequence[PartitionLevel]) -> DataFrame:
    """Add partition columns, then rebalance and sort to write a few sorted files per partition."""
    if not levels:
        return df
    partition_cols = {level.name: level.value for level in levels}
    rebalanced_df = df.withColumns(partition_cols).hint("rebalance", *partition_cols)
    return rebalanced_df.sortWithinPartitions(
        *partition_cols, *[level.column for level in levels]
    )


def prune_partitions(
    df: DataFrame, levels: Sequence[PartitionLevel], keys_df: DataFrame
) -> DataFrame:
    """Filter ``df`` to the partitions that ``keys_df`` maps to, so Spark opens no other files.

    Within those partitions, Spark skips row groups outside the time range of ``keys_df``. Only that
    range and the partition values are collected, bounded by the number of periods and buckets.
    """
    key_levels = [level for level in levels if level.column in keys_df.columns]
    if not key_levels:
        return df
    time_cols = [level.column for level in key_levels if level.period]
    partitions, *time_ranges = keys_df.agg(
        collect_set(concat_ws("/", *[level.value for level in key_levels])),
        *[
            array(F.min(column), F.max(column)).cast("array<string>")
            for column in time_cols
        ],
    ).first()
    for column, time_range in zip(time_cols, time_ranges):
        lower, upper = (
            lit(bound).cast(df.schema[column].dataType) for bound in time_range
        )
        df = df.filter(col(column).between(lower, upper))
    return df.filter(
        concat_ws("/", *[level.name for level in key_levels]).isin(partitions)
    )
