"""Exactly-once streaming ingestion of uploads."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from roomclime.operators.cleaning import (
    TEXT_COLUMNS,
    is_valid,
    parse_cells,
    rejected_rows,
)
from roomclime.sources.scratch import cached
from roomclime.sources.store import Draft, TableStore
from roomclime.streaming.uploads import publish_batches


def ingest_stream(upload_rows: DataFrame, store: TableStore) -> DataStreamWriter:
    """Append valid rows to ``readings`` and invalid rows to ``quarantine`` with their ``reasons``.

    Redelivered lines are deduplicated however late they arrive. The state store therefore
    retains every line's ID, distributed evenly across partitions.
    """

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        with cached(parse_cells(batch_df, batch_df.columns)) as parsed:
            draft.append(
                "readings", parsed.filter(is_valid()).drop(*TEXT_COLUMNS.values())
            )
            draft.append("quarantine", rejected_rows(parsed))

    deduplicated = upload_rows.dropDuplicates(["upload_id", "line_no"])
    return publish_batches(deduplicated, store, "ingest", write_batch)
