"""Streaming updates for the full report, as an alternative to manual refreshes."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, lit
from pyspark.sql.streaming import DataStreamWriter

from roomclime.operators.cleaning import is_valid, parse_cells
from roomclime.plans.live_report import add_readings, require_live_report
from roomclime.settings import DEFAULT_BAND, DEFAULT_STRIDE, ComfortBand
from roomclime.sources.scratch import cached
from roomclime.sources.store import Draft, TableStore
from roomclime.streaming.uploads import publish_batches

log = logging.getLogger(__name__)


def report_stream(
    upload_rows: DataFrame,
    store: TableStore,
    stride: int = DEFAULT_STRIDE,
    band: ComfortBand = DEFAULT_BAND,
) -> DataStreamWriter:
    """Maintain the nine report tables, publishing them atomically after each micro-batch.

    See :mod:`roomclime.plans.live_report` for details and for bootstrapping from historical data.
    ``dropped_rows`` counts invalid rows by room and by the ``version`` their batch published.
    """
    require_live_report(store.snapshot(), stride, band)

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        with cached(batch_df) as parsed:
            _log_dropped_rows(draft, parsed)
            add_readings(draft, parsed.filter(is_valid()), stride, band)

    return publish_batches(
        parse_cells(upload_rows, ["room"]), store, "report", write_batch
    )


def _log_dropped_rows(draft: Draft, parsed: DataFrame) -> None:
    version = draft.version + 1
    n_read = count("*")
    counts = [
        n_read.alias("n_read"),
        (n_read - count_if(is_valid())).alias("n_dropped"),
    ]
    room_counts = parsed.groupBy(lit(version).alias("version"), "room").agg(*counts)
    draft.append("dropped_rows", room_counts)
    if log.isEnabledFor(logging.INFO):
        total = parsed.agg(*counts).first()
        log.info(
            "Report version %d: dropped %d of %d rows",
            version,
            total.n_dropped,
            total.n_read,
        )
