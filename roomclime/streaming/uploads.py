"""The upload file source and table store sink shared by all streams."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roomclime.session import SHUFFLE_PARTITIONS, is_local, session_settings
from roomclime.sources.filesystem import Folder, escape_glob_path
from roomclime.sources.store import Batch, Draft, TableStore
from roomclime.sources.tables import SCHEMAS

# CSV upload format: a header row, RFC 4180 quoting, and ISO 8601 arrival timestamps.
CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
}

# Use RocksDB: streams that accept arbitrarily late rows keep more state than fits on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class CheckpointLostError(RuntimeError):
    """The checkpoint is out of sync with the store, so continuing would lose or duplicate rows."""


def read_uploads(
    spark: SparkSession,
    input_dir: str,
    file_format: str = "csv",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream ``upload_rows`` from the ``csv`` or ``parquet`` files that arrive in a directory.

    Files are processed oldest first and must appear atomically, for example by a rename.
    """
    reader = spark.readStream.format(file_format).schema(SCHEMAS["upload_rows"])
    if file_format == "csv":
        reader = reader.options(**CSV_OPTIONS)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(escape_glob_path(input_dir))


def publish_batches(
    df: DataFrame,
    store: TableStore,
    name: str,
    write_batch: Callable[[Draft, DataFrame], None],
) -> DataStreamWriter:
    """Publish one store version per micro-batch of ``df``, exactly once.

    ``write_batch`` receives the draft and the batch (for an aggregation, the updated groups).
    The batch ID is committed with the tables. If the stream fails after publishing but before
    checkpointing, Spark replays the batch and the write is skipped.
    If the checkpoint was lost or rolled back, the stream fails with :class:`CheckpointLostError`.
    """
    checkpoint = f"{store.root}/_streams/{name}"

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        draft = store.draft()
        batch = Batch(f"stream/{name}", batch_id)
        # Spark generates a new query ID whenever a stream starts without a checkpoint.
        stream_id = json.loads(Folder(store.spark, checkpoint).read_text("metadata"))[
            "id"
        ]
        expected_id = draft.properties.setdefault("stream_ids", {}).setdefault(
            name, stream_id
        )
        if expected_id != stream_id or draft.has_applied(
            Batch(batch.source, batch_id + 1)
        ):
            raise CheckpointLostError(
                f"{checkpoint} is not the checkpoint of the published tables"
            )
        if draft.has_applied(batch):
            # Evaluate the replayed batch anyway, or the streaming state would not advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(draft, batch_df)
            draft.publish(batch)

    return (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish_batch)
    )


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream with ``STATE_SETTINGS`` and, in local mode, one shuffle partition per core.

    Explicit session settings take precedence. The number of state partitions is permanently fixed
    on the first run, so on a cluster size ``spark.sql.shuffle.partitions`` for future growth.
    """
    defaults = dict(STATE_SETTINGS)
    if is_local(spark):
        defaults[SHUFFLE_PARTITIONS] = str(spark.sparkContext.defaultParallelism)
    unset = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    with session_settings(spark, unset):
        return writer.start()


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the stream last ran, then stop."""
    start(spark, writer.trigger(availableNow=True)).awaitTermination()
