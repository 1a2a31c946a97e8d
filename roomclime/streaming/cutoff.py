"""Streaming hourly means that are finalised after a grace period.

Lateness depends only on the row itself: how long after its hour it was received. With a watermark
it would depend on micro-batch boundaries and on the logger clock that is furthest ahead.
Running state is stored in the ``open_hours`` table. An hour moves to ``final_hours`` as soon as
any reading is received after its cutoff.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, lit
from pyspark.sql.streaming import DataStreamWriter

from roomclime.functions import figures
from roomclime.functions.calendar import hour_start, minutes_interval
from roomclime.operators.cleaning import clean_uploads
from roomclime.operators.rollups import merge_hours, mergeable_hours
from roomclime.sources.scratch import cached, materialise
from roomclime.sources.store import Draft, TableStore
from roomclime.streaming.uploads import publish_batches

_HOUR_KEYS = ["room", "hour_start"]
_VALUE_COLUMNS = ("n", "temp", "rh")


def hourly_cutoff_stream(
    upload_rows: DataFrame, store: TableStore, grace_hours: int = 24
) -> DataStreamWriter:
    """Average the rows received within ``grace_hours`` of their hour's end.

    Late rows are appended to ``late_rows`` for backfilling.
    """
    metrics = figures.count() | figures.sum_count_metrics("temp", "rh")
    cutoff = col("hour_start") + minutes_interval((1 + grace_hours) * 60)
    on_time = col("received_at") <= cutoff

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        with cached(batch_df) as readings:
            draft.append("late_rows", readings.filter(~on_time))
            arrival_stats = readings.agg(
                greatest(F.max("received_at"), _max_arrival_time(draft))
                .cast("string")
                .alias("clock"),
                bool_or(on_time & (cutoff < _max_arrival_time(draft))).alias(
                    "out_of_order"
                ),
            ).first()
            hours = mergeable_hours(readings.filter(on_time), metrics, _VALUE_COLUMNS)
            if arrival_stats.out_of_order:
                # A file arrived out of order. Its on-time rows still count towards finalised hours.
                hours = draft.read(
                    "final_hours", only=hours.select(*_HOUR_KEYS)
                ).unionByName(hours)
            if "open_hours" in draft:
                hours = merge_hours(
                    draft.read("open_hours").unionByName(hours), metrics, _VALUE_COLUMNS
                )
            hours = materialise(hours)
        draft.properties["clock"] = arrival_stats.clock
        is_final = cutoff < _max_arrival_time(draft)
        draft.partition("final_hours", ["hour_start", "room"])
        draft.upsert("final_hours", hours.filter(is_final), _HOUR_KEYS)
        draft.replace("open_hours", hours.filter(~is_final))

    readings = clean_uploads(upload_rows).withColumn("hour_start", hour_start("ts"))
    return publish_batches(readings, store, "hourly_cutoff", write_batch)


def read_current_hours(store: TableStore) -> DataFrame:
    """Read finalised and open hours, with the count and means of their on-time rows."""
    snapshot = store.snapshot()
    hours = snapshot.read("final_hours").unionByName(snapshot.read("open_hours"))
    return hours.select(*_HOUR_KEYS, *_VALUE_COLUMNS)


def _max_arrival_time(draft: Draft) -> Column:
    """Return the latest arrival time that the stream has processed."""
    return lit(draft.properties.get("clock")).cast("timestamp_ntz")
