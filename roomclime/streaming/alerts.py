"""Streaming comfort alerts.

Spark's session windows emit an alert only after the watermark closes it, and drop rows behind the
watermark. Merging each micro-batch's alerts with the stored ones instead makes alerts visible
immediately and lets arbitrarily late rows extend them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from roomclime.functions.calendar import minutes_interval
from roomclime.operators.cleaning import clean_uploads
from roomclime.operators.comfort import (
    ALERT_GAP_MINUTES,
    EPISODE_COLUMNS,
    comfort_alerts,
    episode_aggregates,
)
from roomclime.operators.runs import merge_spans
from roomclime.settings import DEFAULT_BAND, ComfortBand
from roomclime.sources.scratch import materialise
from roomclime.sources.store import Draft, TableStore
from roomclime.streaming.uploads import publish_batches

_ALERTS_TABLE = "comfort_alerts"
_ALERT_KEY = ["room", "start_ts"]

# An alert merged into an earlier one is overwritten by a tombstone: a row with only its key set.
_IS_CURRENT = "n is not null"


def alerts_stream(
    upload_rows: DataFrame,
    store: TableStore,
    band: ComfortBand = DEFAULT_BAND,
    max_gap_minutes: int = ALERT_GAP_MINUTES,
) -> DataStreamWriter:
    """Maintain one alert per episode outside the band. Late rows may extend or merge alerts."""

    def write_batch(draft: Draft, readings: DataFrame) -> None:
        changes = comfort_alerts(readings, band, max_gap_minutes)
        if _ALERTS_TABLE in draft:
            incoming = materialise(changes)
            stored = draft.read(
                _ALERTS_TABLE, only=incoming.select("room").distinct()
            ).filter(_IS_CURRENT)
            min_end_ts = incoming.agg(
                F.min("start_ts") - minutes_interval(max_gap_minutes)
            ).scalar()
            merge_candidates = materialise(stored.filter(col("end_ts") >= min_end_ts))
            changes = _compute_alert_changes(
                merge_candidates, incoming, max_gap_minutes
            )
        draft.partition(_ALERTS_TABLE, ["room"])
        draft.upsert(_ALERTS_TABLE, changes, _ALERT_KEY)

    return publish_batches(
        clean_uploads(upload_rows), store, _ALERTS_TABLE, write_batch
    )


def read_current_alerts(store: TableStore) -> DataFrame:
    """Read all current alerts, including those that may still be extended."""
    return store.read(_ALERTS_TABLE).filter(_IS_CURRENT)


def _compute_alert_changes(
    stored: DataFrame, incoming: DataFrame, max_gap_minutes: int
) -> DataFrame:
    merged = merge_spans(
        stored.unionByName(incoming), episode_aggregates(), max_gap_minutes
    )
    previous_counts = stored.select(*_ALERT_KEY, col("n").alias("n_before"))
    changed = merged.join(previous_counts, _ALERT_KEY, "full").filter(
        "n is distinct from n_before"
    )
    return changed.select(*EPISODE_COLUMNS)
