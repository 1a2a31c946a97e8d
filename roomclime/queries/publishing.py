"""Queries that publish the stored history and then operate on the published tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roomclime.plans import changes, export, incremental, retention
from roomclime.plans.refresh import refresh_from_readings
from roomclime.queries import inputs

DEFAULT_CUTOFFS = (date(2024, 7, 1), date(2025, 1, 1))


def report_export_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the published report as JSON per room, month and page, then read it back."""
    store = inputs.create_scratch_store(spark, "report")
    export.export_by_month(
        refresh_from_readings(inputs.readings(spark, data_dir), store), store
    )
    return export.read_monthly_export(store)


def report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the uploads and return the report's inserted and deleted rows and updated metrics."""
    history_df = inputs.readings(spark, data_dir)
    store = inputs.create_scratch_store(spark, "report")
    baseline = refresh_from_readings(history_df, store)
    incremental.store_readings(store, history_df)
    incremental.upsert_uploads(store, inputs.uploads(spark, data_dir))
    refresh_from_readings(incremental.read_stored_readings(store), store)
    return changes.publish_changes(store, since=baseline.version)


def history_retention(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = DEFAULT_CUTOFFS
) -> DataFrame:
    """Apply each retention cutoff in order and return weekly statistics per room."""
    store = inputs.create_scratch_store(spark, "history")
    retention.store_history(store, inputs.readings(spark, data_dir))
    for cutoff in cutoffs:
        retention.retire(store, cutoff)
    return retention.weekly_retention_stats(store.snapshot())
