"""Memory management for the Python tasks of the text operators.

The session config ``spark.roomclime.shardBytes`` sets how much text a task loads at once. A task
needs up to 25 times that amount of memory. Shuffles between shards can be all-to-all, so use 128 MB
for corpora of tens of terabytes.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator
from functools import lru_cache
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import SparkSession

from roomclime.sources.workers import ship_library

T = TypeVar("T")

SHARD_BYTES_CONF = "spark.roomclime.shardBytes"

# Spark keeps two off-heap copies of each batch, in buffers that its threads are slow to release.
_BATCH_BYTES = 2**20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def resolve_shard_bytes(spark: SparkSession, shard_bytes: int | None = None) -> int:
    """Return the bytes of text per shard, falling back to the session config if not given."""
    return shard_bytes or int(spark.conf.get(SHARD_BYTES_CONF, str(8 * 2**20)))


def prepare_tasks(spark: SparkSession) -> None:
    """Ship the library to executors and cap the Arrow batch size unless already configured."""
    ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, _BATCH_BYTES)


def split_into_batches(table: pa.Table) -> pa.Table:
    """Rechunk a task's output into batches of about ``_BATCH_BYTES``."""
    rows_per_batch = len(table) * _BATCH_BYTES // (table.nbytes + 1) + 1
    return pa.Table.from_batches(table.to_batches(rows_per_batch), table.schema)


def coalesce_batches(
    batches: Iterable[pa.Array], min_bytes: int
) -> Iterator[pa.ChunkedArray]:
    """Group consecutive batches of a column until they reach ``min_bytes`` or the input ends."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(chunk.nbytes for chunk in buffer) >= min_bytes:
            yield pa.chunked_array(buffer)
            buffer = []
    if buffer:
        yield pa.chunked_array(buffer)


@lru_cache(maxsize=1)
def resident(make: Callable[..., T], *args: Hashable) -> T:
    """Cache one expensive object per process, such as a tokenizer, for reuse across tasks."""
    return make(*args)


def release_memory(keep_resident: bool = False) -> None:
    """Release unused memory. Otherwise Arrow and NumPy each retain their own peak allocation."""
    if not keep_resident:
        resident.cache_clear()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
