"""Range-partition documents by id into numbered shards of roughly equal byte size.

Each shard fits in a task's memory. A (shard, position) pair identifies a byte or word in the corpus
more compactly than a ``doc_id`` does, and stays unique when ids are null or duplicated. Shard
assignment depends only on the rows, so a retried task sees the same shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roomclime.llm.arrays import duplicate_mask, run_bounds, hash_to_range
from roomclime.llm.parcels import group_evenly
from roomclime.llm.tasks import (
    split_into_batches,
    prepare_tasks,
    release_memory,
    resolve_shard_bytes,
)
from roomclime.llm.texts import Texts
from roomclime.sources.scratch import materialise_as_parquet

# The shard count is capped because each shard's first id is broadcast. At the cap, shards grow.
MAX_SHARDS = 2**24

MIN_DOC_ID = -(2**63)


@dataclass(frozen=True)
class Shards:
    """A corpus partitioned into ``count`` shards, with a total text size of ``n_bytes``.

    ``blocks`` holds each ``shard`` as compressed Arrow tables. Spark shuffles the blocks only once
    per query, no matter how many times the query maps over the shards.
    """

    blocks: DataFrame
    count: int
    n_bytes: int

    @classmethod
    def of(cls, docs: DataFrame, shard_bytes: int | None = None) -> Shards:
        """Compute shard boundaries eagerly and assign documents to shards lazily."""
        prepare_tasks(docs.sparkSession)
        boundaries, n_bytes = _compute_shard_boundaries(
            docs, resolve_shard_bytes(docs.sparkSession, shard_bytes)
        )
        boundaries_broadcast = docs.sparkSession.sparkContext.broadcast(boundaries)
        # Wrap the columns in a struct, as mapInArrow treats a dot in a column name as field access.
        blocks = docs.select(struct("*").alias("doc")).mapInArrow(
            lambda batches: _assign_shards(batches, boundaries_broadcast),
            "shard int, block binary",
        )
        return cls(blocks, len(boundaries) + 1, n_bytes)

    def map(self, func: Callable[[int, pa.Table], pa.Table], schema: str) -> DataFrame:
        """Call ``func`` with each shard's id and its documents, sorted by ``doc_id``."""

        def process_shard(key, blocks):
            docs = _read_sorted_documents(blocks)
            release_memory(keep_resident=True)
            return split_into_batches(func(key[0].as_py(), docs))

        return group_evenly(self.blocks, "shard", self.count).applyInArrow(
            process_shard, schema
        )

    def map_with(
        self,
        messages: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Like :meth:`map`, but also pass the messages addressed to the shard, sorted by sender."""

        def process_shard(key, blocks, shard_messages):
            docs = _read_sorted_documents(blocks)
            release_memory()
            return split_into_batches(
                func(key[0].as_py(), docs, shard_messages.sort_by("sender"))
            )

        shards = group_evenly(self.blocks, "shard", self.count)
        cogrouped = shards.cogroup(group_evenly(messages, "address", self.count))
        return cogrouped.applyInArrow(process_shard, schema)


def build_result_schema(docs: DataFrame, result_ddl: str) -> StructType:
    """Append the result fields to the document schema, dropping input columns of the same name."""
    result_fields = StructType.fromDDL(result_ddl)
    return StructType(
        [*docs.drop(*result_fields.names).schema, *result_fields]
    ).toNullable()


def build_result_table(
    docs: pa.Table, schema: StructType, results: Mapping[str, object]
) -> pa.Table:
    """Combine document and result columns to match a schema from :func:`build_result_schema`."""
    columns = {
        name: (results if name in results else docs)[name] for name in schema.names
    }
    return pa.table(columns).cast(to_arrow_schema(schema))


def with_running_total(
    df: DataFrame, order_col: str, value_col: str
) -> tuple[DataFrame, int]:
    """Add ``before``, the sum of ``value_col`` over preceding rows; also return the grand total.

    ``order_col`` must be unique. Range partitions are summed in parallel, and only one total per
    partition is collected to the driver.
    """
    partitioned_df = df.repartitionByRange(order_col)
    staged_df = materialise_as_parquet(
        partitioned_df.withColumn("range", spark_partition_id())
    )
    totals = sorted(staged_df.groupBy("range").agg(F.sum(value_col)).collect())
    prefix_sums = np.cumsum([0, *(total for _, total in totals)])
    partition_ids = pa.array([partition_id for partition_id, _ in totals], pa.int32())
    offsets_df = df.sparkSession.createDataFrame(
        pa.table({"range": partition_ids, "shift": prefix_sums[:-1]})
    )
    local_sum = F.sum(value_col).over(
        Window.partitionBy("range").orderBy(order_col)
    ) - col(value_col)
    result_df = staged_df.join(broadcast(offsets_df), "range").withColumn(
        "before", col("shift") + local_sum
    )
    return result_df.drop("range", "shift"), int(prefix_sums[-1])


def _compute_shard_boundaries(
    docs: DataFrame, shard_bytes: int
) -> tuple[np.ndarray, int]:
    """Return the ids at which new shards begin, and the total size in bytes.

    An id is repeated if its rows fill several shards.
    """
    # Add a fixed per-row overhead so that empty documents also count towards the shard size.
    row_bytes = coalesce(octet_length("text"), lit(0)) + 16
    doc_id = coalesce(col("doc_id").cast("long"), lit(MIN_DOC_ID)).alias("doc_id")
    sizes = docs.groupBy(doc_id).agg(F.sum(row_bytes).alias("size"))
    sizes, n_bytes = with_running_total(sizes, "doc_id", "size")
    n_shards = min(n_bytes // shard_bytes + 1, MAX_SHARDS)
    if n_shards == 1:
        return np.zeros(0, np.int64), n_bytes
    target_bytes = n_bytes // n_shards + 1
    n_new_shards = expr(
        f"(before + size) div {target_bytes} - before div {target_bytes}"
    ).alias("begun")
    boundaries = sizes.select("doc_id", n_new_shards).where("begun > 0").toArrow()
    return (
        np.sort(
            np.repeat(boundaries["doc_id"].to_numpy(), boundaries["begun"].to_numpy())
        ),
        n_bytes,
    )


def _assign_shards(
    batches: Iterator[pa.RecordBatch], boundaries: Broadcast
) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for struct_batch in batches:
        batch = pa.RecordBatch.from_struct_array(struct_batch["doc"])
        min_shard, max_shard = (
            np.searchsorted(boundaries.value, _ids(batch), side)
            for side in ("left", "right")
        )
        salt = hash_to_range(
            _tiebreak_hashes(batch, min_shard < max_shard), max_shard - min_shard + 1
        )
        shard_ids = (min_shard + salt).astype(np.int32)
        order = np.argsort(shard_ids, kind="stable")
        for start, stop in pairwise(run_bounds(shard_ids[order])):
            block = pa.BufferOutputStream()
            with pa.ipc.new_stream(block, batch.schema, options=options) as writer:
                writer.write_batch(batch.take(order[start:stop]))
            row = {
                "shard": shard_ids[order[[start]]],
                "block": [block.getvalue().to_pybytes()],
            }
            yield pa.record_batch(row)


def _read_sorted_documents(blocks: pa.Table) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    readers = (
        pa.ipc.open_stream(block.as_buffer(), options=options)
        for block in blocks["block"]
    )
    docs = pa.concat_tables(reader.read_all() for reader in readers)
    ids = _ids(docs)
    return docs.take(np.lexsort((_tiebreak_hashes(docs, duplicate_mask(ids)), ids)))


def _ids(docs: pa.RecordBatch | pa.Table) -> np.ndarray:
    return docs["doc_id"].cast(pa.int64()).fill_null(MIN_DOC_ID).to_numpy()


def _tiebreak_hashes(
    docs: pa.RecordBatch | pa.Table, is_tied: np.ndarray
) -> np.ndarray:
    """Return a text hash as a tiebreaker for rows flagged in ``is_tied``, and 0 for the rest."""
    texts = Texts.of(docs["text"].filter(is_tied))
    hashes = np.zeros(len(docs), np.uint64)
    hashes[is_tied] = texts.fingerprints(texts.bounds[:-1], texts.bounds[1:])
    return hashes
