"""Row numbering and joins for data with skewed keys.

Each helper measures the data first, so calling it triggers a small Spark job. The measurement
only selects between two equivalent plans. Two session settings control the choice:

``spark.roomclime.crowdedGroupRows``
    A group with more rows than this is considered skewed and is split across multiple tasks.
``spark.roomclime.broadcastBytes``
    A lookup table up to this size is broadcast. Larger tables use a shuffle join, where
    adaptive query execution splits the skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from roomclime.sources.scratch import materialise, materialise_as_parquet

SKEW_THRESHOLD_ROWS = "spark.roomclime.crowdedGroupRows"
BROADCAST_BYTES = "spark.roomclime.broadcastBytes"

_DEFAULTS = {SKEW_THRESHOLD_ROWS: 1_000_000, BROADCAST_BYTES: 32 * 2**20}
_WORD_BYTES = 8


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialise a lookup table and add a broadcast hint if it is within the size threshold.

    Without the hint, Spark only learns the size after it has started shuffling the other side.
    """
    return _with_broadcast_hint(materialise(df))


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a lookup table is small enough to broadcast."""
    size_bytes = df.agg(F.sum(sum(map(_size_in_bytes, df.schema)))).first()[0] or 0
    return size_bytes <= _get_int_config(df, BROADCAST_BYTES)


def find_skewed_groups(
    df: DataFrame, keys: Sequence[str], weight: Column | int = 1
) -> DataFrame | None:
    """Return the ``keys`` that exceed the skew threshold and the number of ``tasks`` each needs.

    ``weight`` is the number of rows each input row represents. Returns None if no group is skewed.
    """
    num_tasks = ceil(F.sum(lit(weight)) / _get_int_config(df, SKEW_THRESHOLD_ROWS))
    skewed_keys = materialise(
        df.groupBy(*keys).agg(num_tasks.alias("tasks")).filter("tasks > 1")
    )
    return None if skewed_keys.isEmpty() else _with_broadcast_hint(skewed_keys)


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    counts: DataFrame | None = None,
) -> DataFrame:
    """Add ``position``, the 0-based row number within each group. Keys must be non-null.

    Non-skewed groups use a window function; skewed groups are sorted across multiple tasks. Pass
    precomputed row counts per key (column ``n``) as ``counts`` to avoid an extra scan.
    """
    count_source, weight = (df, 1) if counts is None else (counts, col("n"))
    skewed_keys = find_skewed_groups(count_source, keys, weight)
    if skewed_keys is None:
        return _position_by_window(df, keys, order_by)
    non_skewed = _position_by_window(
        df.join(skewed_keys, list(keys), "left_anti"), keys, order_by
    )
    return non_skewed.unionByName(_position_by_ranges(df, skewed_keys, keys, order_by))


class SaltedJoin:
    """Join requests to lookup tables, salting skewed join keys.

    Requests for a skewed key are assigned a salt by hashing their ``identity`` column, and that
    key's lookup rows are replicated once per salt. Other keys are not replicated.
    ``weight`` is the expected number of output rows per request.
    """

    def __init__(
        self, requests: DataFrame, key: str, identity: str, weight: Column | int = 1
    ):
        self._key = key
        self._identity = identity
        self._crowded = find_skewed_groups(requests, [key], weight)

    def __call__(
        self,
        requests: DataFrame,
        lookup: DataFrame,
        on: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Perform an ``inner`` or ``left`` join. ``on`` must include the salted key."""
        if self._crowded is None:
            return requests.join(lookup, list(on), how)
        num_salts = coalesce("tasks", lit(1))
        salted = self._with_salt(requests, pmod(xxhash64(self._identity), num_salts))
        replicated = self._with_salt(
            lookup, explode(sequence(lit(0).cast("long"), num_salts - 1))
        )
        return salted.join(replicated, [*on, "salt"], how).drop("salt")

    def _with_salt(self, df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(self._crowded, self._key, "left")
            .withColumn("salt", salt)
            .drop("tasks")
        )


def _position_by_window(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", row_number.cast("long") - 1)


def _position_by_ranges(
    df: DataFrame,
    skewed_keys: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
) -> DataFrame:
    """Number rows per range partition, offset by the group's row count in earlier partitions."""
    # A join alone scans everything. Pushing down these bounds skips the row groups of other keys.
    bounds = skewed_keys.agg(F.min(keys[0]), F.max(keys[0])).first()
    pruned = df.filter(col(keys[0]).between(*bounds))
    # The source partition ID is the last range key, so that even identical rows can be split.
    with_source = pruned.withColumn("source", spark_partition_id())
    partitioned = materialise_as_parquet(
        with_source.join(skewed_keys, list(keys), "left_semi")
        .repartitionByRange(*keys, *order_by, "source")
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {"range": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("range")
    preceding_rows = F.sum("size").over(cumulative_window) - col("size")
    offsets = (
        partitioned.groupBy(*keys, "range")
        .agg(count("*").alias("size"), F.min("serial").alias("first_serial"))
        .select(*keys, "range", (preceding_rows - col("first_serial")).alias("shift"))
    )
    return partitioned.join(broadcast_if_small(offsets), [*keys, "range"]).select(
        *df.columns, (col("serial") + col("shift")).alias("position")
    )


def _with_broadcast_hint(df: DataFrame) -> DataFrame:
    return broadcast(df) if fits_broadcast(df) else df


def _size_in_bytes(field: StructField) -> Column:
    """Estimate a value's size: one word, plus the bytes of string, binary or nested (JSON) data."""
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        return coalesce(octet_length(to_json(field.name)), lit(0)) + _WORD_BYTES
    if isinstance(field.dataType, StringType | BinaryType):
        return coalesce(octet_length(field.name), lit(0)) + _WORD_BYTES
    return lit(_WORD_BYTES)


def _get_int_config(df: DataFrame, name: str) -> int:
    return int(df.sparkSession.conf.get(name, str(_DEFAULTS[name])))
