"""Streaming hourly and weekly aggregations.

Partial aggregates are kept in the state store without a watermark, because logger data may arrive
months late. The cost of a micro-batch scales with the number of hours or weeks it updates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter

from roomclime.functions.calendar import period_start
from roomclime.functions.labels import bucket_key
from roomclime.operators.cleaning import clean_uploads
from roomclime.operators.comparison import bucket_mean
from roomclime.operators.extremes import weekly_extremes
from roomclime.operators.grids import join_typical_day
from roomclime.operators.packing import SERIES_COLUMNS
from roomclime.operators.rollups import hourly_rollup
from roomclime.operators.skew import broadcast_if_small
from roomclime.settings import REQUIRED_MEASURES
from roomclime.sources.scratch import cached
from roomclime.sources.store import Draft, TableStore
from roomclime.streaming.uploads import publish_batches


def hourly_stream(upload_rows: DataFrame, store: TableStore) -> DataStreamWriter:
    """Maintain ``hourly``: each room's hourly count, means and temperature range."""
    hours = hourly_rollup(clean_uploads(upload_rows), ("n", *SERIES_COLUMNS))
    return _upsert_changes(hours, store, "hourly", ["room", "hour_start"])


def weekly_stream(upload_rows: DataFrame, store: TableStore) -> DataStreamWriter:
    """Maintain ``weekly``: each room's weekly extremes, with the earliest timestamp of each."""
    weeks = weekly_extremes(clean_uploads(upload_rows)).drop("label")
    return _upsert_changes(weeks, store, "weekly", ["room", "week_start"])


def day_vs_typical_stream(
    upload_rows: DataFrame, store: TableStore, typical: DataFrame
) -> DataStreamWriter:
    """Maintain ``day_vs_typical``: hourly means joined to the room's typical values for that hour.

    ``typical`` is a static ``typical_day`` table that uploads do not update.
    """
    hours = join_typical_day(
        hourly_rollup(clean_uploads(upload_rows), REQUIRED_MEASURES), typical
    )
    return _upsert_changes(hours, store, "day_vs_typical", ["room", "hour_start"])


def comparison_stream(upload_rows: DataFrame, store: TableStore) -> DataStreamWriter:
    """Maintain ``comparison``: each room's monthly mean of its hourly means.

    A chained streaming aggregation cannot retract an hour's previous mean, so the hourly means
    are also stored in a table, from which each micro-batch recomputes the affected months.
    """
    month_keys = ["month_start", "room"]

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        draft.partition("comparison_hours", month_keys)
        with cached(batch_df) as updated_hours:
            draft.upsert("comparison_hours", updated_hours, [*month_keys, "hour_start"])
            affected_months = broadcast_if_small(
                updated_hours.select(*month_keys).distinct()
            )
        months = (
            draft.read("comparison_hours", only=affected_months)
            .groupBy("room", bucket_key("month_start", "month").alias("bucket_key"))
            .agg(count("*").alias("n_hours"), bucket_mean("temp"), bucket_mean("rh"))
        )
        draft.upsert("comparison", months, ["room", "bucket_key"])

    hours = hourly_rollup(clean_uploads(upload_rows), REQUIRED_MEASURES)
    hours_with_month = hours.withColumn(
        "month_start", period_start("hour_start", "month")
    )
    return publish_batches(hours_with_month, store, "comparison", write_batch)


def _upsert_changes(
    df: DataFrame, store: TableStore, table: str, key: Sequence[str]
) -> DataStreamWriter:
    return publish_batches(
        df, store, table, lambda draft, batch: draft.upsert(table, batch, key)
    )
