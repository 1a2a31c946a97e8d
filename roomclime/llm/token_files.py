"""Compressed binary files of token ids, with random access to individual documents.

    <folder>/ids/00000000-<uuid>.zst    one shard of documents in id order, one zstd frame each
    <folder>/manifest/                  Parquet table of files, document id ranges and sizes

Each frame holds little-endian token ids of two bytes, or four if the vocabulary requires it. A
file's metadata lists its document ids, and its seek table gives each frame's offset, length and
checksum.

Each task attempt writes to a unique file name, and only files listed in the manifest are read.
The manifest is committed last, so a lost executor or aborted job cannot corrupt the output.
"""

import uuid
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit

from roomclime.llm.arrays import lengths_to_bounds, concat_ranges
from roomclime.llm.seekable import FrameReader, write_frames
from roomclime.llm.shards import Shards, with_running_total
from roomclime.llm.tasks import prepare_tasks, resolve_shard_bytes
from roomclime.llm.texts import Texts
from roomclime.llm.tokenizing import (
    Encoder,
    checksums,
    get_encoder,
    broadcast_tokenizer,
)
from roomclime.sources.filesystem import Folder, escape_glob_path
from roomclime.sources.scratch import materialise_as_parquet

_FILE_SCHEMA = (
    "shard long, file string, id_bytes long, n_docs long, n_tokens long, first_id long,"
    " last_id long"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"
_METADATA_SCHEMA = pa.schema({"doc_id": pa.int64()})


def write_token_files(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    folder: str,
    level: int = 3,
    text_bytes_per_file: int | None = None,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, write in ``doc_id`` order and return the manifest.

    A null or empty text is stored as just ``end_id``, and a long text still uses a single frame.
    Null ids sort first and ties are broken by a hash of the text. Other columns are ignored, and
    empty input produces an empty manifest.

    ``text_bytes_per_file`` defaults to twice the session's shard size. Raises ``FileExistsError``
    if the folder already contains a manifest.
    """
    spark = docs.sparkSession
    if Folder(spark, f"{folder}/manifest").exists():
        raise FileExistsError(f"token files have already been written to {folder}")
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer_file)
    root_uri = Folder(spark, folder).uri()

    def write_shard(shard: int, rows: pa.Table) -> pa.Table:
        return _write_file(
            root_uri, shard, rows, get_encoder(tokenizer_bc.value), end_id, level
        )

    text_bytes_per_file = text_bytes_per_file or 2 * resolve_shard_bytes(spark)
    shards = Shards.of(
        docs.select(col("doc_id").cast("long"), "text"), text_bytes_per_file
    )
    files_df = materialise_as_parquet(shards.map(write_shard, _FILE_SCHEMA))
    manifest_df, _ = with_running_total(files_df, "shard", "n_tokens")
    manifest_df.withColumnRenamed("before", "start").write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest: one row per file, with the file's global token offset in ``start``."""
    return spark.read.schema(f"{_FILE_SCHEMA}, start long").parquet(
        escape_glob_path(f"{folder}/manifest")
    )


def read_token_files(
    spark: SparkSession,
    folder: str,
    doc_ids_df: DataFrame | None = None,
    with_ids: bool = True,
) -> DataFrame:
    """Read all stored documents, or only those whose ``doc_id`` is in ``doc_ids_df``.

    Returns ``doc_id``, ``start`` (the global token offset), ``n_tokens``, ``ids_crc32`` and, if
    ``with_ids`` is set, the token ``ids``. Unknown and null ids in ``doc_ids_df`` are ignored, and
    duplicates count once. A corrupt frame fails the read with an error that names its file.
    """
    prepare_tasks(spark)
    root_uri = Folder(spark, folder).uri()
    manifest_df = read_manifest(spark, folder)
    files_df = manifest_df.withColumn("wanted", lit(None).cast("array<long>"))
    if doc_ids_df is not None:
        files_df = manifest_df.join(
            _group_ids_by_shard(doc_ids_df, manifest_df), "shard"
        )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield _read_file(root_uri, entry, with_ids)

    # Manifest rows are tiny but each represents a whole file, so set the partition count explicitly.
    n_partitions = max(manifest_df.count() // 4, spark.sparkContext.defaultParallelism)
    partitioned_df = files_df.repartitionById(
        n_partitions, (col("shard") % n_partitions).cast("int")
    )
    return partitioned_df.mapInArrow(
        read_files, _DOCUMENT_SCHEMA + ", ids array<int>" * with_ids
    )


def _write_file(
    root_uri: str, shard: int, docs: pa.Table, encoder: Encoder, end_id: int, level: int
) -> pa.Table:
    payloads = []
    for texts in Texts.of(docs["text"]).chunks():
        encoded = encoder.encode(texts, end_id)
        payloads += [
            encoded.ids[start:stop].tobytes()
            for start, stop in pairwise(encoded.bounds.tolist())
        ]
    metadata = pa.record_batch(
        [docs["doc_id"].combine_chunks()], schema=_METADATA_SCHEMA
    ).serialize()
    relative_path = f"ids/{shard:08d}-{uuid.uuid4().hex}.zst"
    fs, folder = FileSystem.from_uri(root_uri)
    fs.create_dir(f"{folder}/ids")
    path = f"{folder}/{relative_path}"
    with fs.open_output_stream(path, compression=None, buffer_size=2**20) as sink:
        write_frames(sink, payloads, metadata.to_pybytes(), level)
    id_bytes = encoder.id_type.itemsize
    doc_id_range = pc.min_max(docs["doc_id"])
    entry = {
        "shard": shard,
        "file": relative_path,
        "id_bytes": id_bytes,
        "n_docs": len(docs),
        "n_tokens": sum(map(len, payloads)) // id_bytes,
        "first_id": doc_id_range["min"],
        "last_id": doc_id_range["max"],
    }
    return pa.Table.from_pylist([entry])


def _read_file(root_uri: str, entry: dict, with_ids: bool) -> pa.RecordBatch:
    fs, folder = FileSystem.from_uri(root_uri)
    with fs.open_input_file(f"{folder}/{entry['file']}") as source:
        reader = FrameReader(source, entry["file"])
        doc_ids = pa.ipc.read_record_batch(
            pa.py_buffer(reader.notes), _METADATA_SCHEMA
        )["doc_id"]
        frame_indices = np.arange(len(doc_ids))
        if entry["wanted"] is not None:
            frame_indices = frame_indices[
                np.asarray(pc.is_in(doc_ids, pa.array(entry["wanted"], pa.int64())))
            ]
        token_ids = np.frombuffer(
            b"".join(reader.read(frame_indices)), f"<u{entry['id_bytes']}"
        )
    lengths = reader.sizes // entry["id_bytes"]
    bounds = lengths_to_bounds(lengths[frame_indices])
    columns = {
        "doc_id": doc_ids.take(frame_indices),
        "start": entry["start"] + lengths_to_bounds(lengths)[frame_indices],
        "n_tokens": lengths[frame_indices],
        "ids_crc32": checksums(token_ids, bounds),
    }
    if with_ids:
        columns["ids"] = pa.ListArray.from_arrays(bounds, token_ids.astype(np.int32))
    return pa.record_batch(columns)


def _group_ids_by_shard(doc_ids_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Group requested ids by each file's id range. ``MAX_SHARDS`` bounds the broadcast size."""
    id_ranges = (
        manifest_df.select("shard", "first_id", "last_id")
        .dropna()
        .toArrow()
        .sort_by("shard")
    )
    id_ranges_bc = doc_ids_df.sparkSession.sparkContext.broadcast(
        [c.to_numpy() for c in id_ranges.columns]
    )

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards, first_ids, last_ids = id_ranges_bc.value
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            first_indices = np.searchsorted(last_ids, doc_ids, "left")
            counts = np.searchsorted(first_ids, doc_ids, "right") - first_indices
            columns = {
                "shard": shards[concat_ranges(first_indices, counts)],
                "doc_id": np.repeat(doc_ids, counts),
            }
            yield pa.record_batch(columns)

    non_null_ids_df = doc_ids_df.select(col("doc_id").cast("long")).dropna()
    assignments_df = non_null_ids_df.mapInArrow(
        assign_shards, "shard long, doc_id long"
    )
    return assignments_df.groupBy("shard").agg(collect_set("doc_id").alias("wanted"))
