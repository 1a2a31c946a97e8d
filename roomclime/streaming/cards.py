"""Streaming updates for the home page cards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.streaming import DataStreamWriter

from roomclime.functions import figures
from roomclime.functions.calendar import period_start
from roomclime.functions.figures import Metric
from roomclime.operators.cleaning import clean_uploads
from roomclime.operators.extremes import latest_week
from roomclime.operators.tallies import aggregate_by_keys
from roomclime.sources.scratch import materialise
from roomclime.sources.store import Draft, TableStore
from roomclime.streaming.uploads import publish_batches

_CARDS_TABLE = "home_cards"


def home_cards_stream(upload_rows: DataFrame, store: TableStore) -> DataStreamWriter:
    """Maintain each room's latest reading and the min and max values for that reading's week.

    An older week can never become the latest again, so only one row per room is stored.
    """
    reading = struct("ts", "received_at", "upload_id", "line_no", "temp", "rh")
    metrics = {"newest": Metric(reading, F.max)} | figures.min_max_metrics("temp", "rh")

    def write_batch(draft: Draft, readings: DataFrame) -> None:
        weeks = aggregate_by_keys(
            readings, ["room", period_start("ts", "week").alias("week_start")], metrics
        )
        if _CARDS_TABLE in draft:
            weeks = materialise(weeks)
            stored = draft.read(_CARDS_TABLE, only=weeks.select("room"))
            weeks = aggregate_by_keys(
                stored.unionByName(weeks), ["room", "week_start"], metrics
            )
        draft.upsert(_CARDS_TABLE, latest_week(weeks), ["room"])

    return publish_batches(clean_uploads(upload_rows), store, _CARDS_TABLE, write_batch)


def read_home_cards(store: TableStore) -> DataFrame:
    """Read the current cards. Ties on reading timestamp are broken by the latest upload."""
    extremes = figures.card_extremes("temp", "rh")
    return store.read(_CARDS_TABLE).select(
        "room", "newest.ts", "newest.temp", "newest.rh", "week_start", *extremes
    )
