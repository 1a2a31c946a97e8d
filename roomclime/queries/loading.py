"""Ingestion queries that report which exports and uploads are loaded or rejected."""

from pyspark.sql import DataFrame, SparkSession

from roomclime.operators import ingest, sketches
from roomclime.plans import incremental
from roomclime.plans.ingest import ingest_rooms, quarantine_lines
from roomclime.queries import inputs
from roomclime.sources.csv_files import CsvFiles
from roomclime.sources.scratch import materialise
from roomclime.sources.tables import read_table


def header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each archived CSV file for the six required headers and list any that are missing."""
    return ingest.header_check(ingest.file_layouts(_read_archive(spark, data_dir)))


def room_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each room list entry as loaded, replaced, missing or rejected."""
    layouts_df = materialise(ingest.file_layouts(_read_archive(spark, data_dir)))
    return ingest.room_sources(read_table(spark, data_dir, "room_list"), layouts_df)


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the listed rooms from the archive and count the lines read, kept and dropped."""
    store = inputs.create_scratch_store(spark, "ingest")
    room_list_df = read_table(spark, data_dir, "room_list")
    ingest_rooms(room_list_df, _read_archive(spark, data_dir), store, allow_none=True)
    return store.read("ingest_audit")


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each rejected archive line with its location and rejection reasons."""
    store = inputs.create_scratch_store(spark, "quarantine")
    quarantine_lines(read_table(spark, data_dir, "csv_lines"), store)
    return store.read("rejected_lines")


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse uploaded strings into typed readings, dropping rows that lack a required value."""
    return inputs.uploads(spark, data_dir).drop("received_at")


def detail_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history and its detail table, then backfill the days affected by the uploads."""
    history_df = inputs.readings(spark, data_dir)
    store = inputs.create_scratch_store(spark, "detail")
    incremental.store_readings(store, history_df)
    incremental.store_detail(store, history_df)
    incremental.backfill_detail(store, store, inputs.uploads(spark, data_dir))
    return store.read("detail").select(
        "room", "day", "point_no", "ts", "temp", "rh", "rebuilt"
    )


def approx_typical_day_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the uploads into stored sketches and compute typical-day percentile bands."""
    store = inputs.create_scratch_store(spark, "day-bands")
    incremental.store_day_bands(store, inputs.readings(spark, data_dir))
    incremental.merge_into_day_bands(
        store, inputs.uploads(spark, data_dir), "upload_rows"
    )
    return sketches.typical_day_bands(store.read("day_bands"))


def _read_archive(spark: SparkSession, data_dir: str) -> CsvFiles:
    return CsvFiles.from_archive(read_table(spark, data_dir, "csv_lines"))
