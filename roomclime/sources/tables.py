"""Schemas and readers for the input tables, each stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from roomclime.sources.filesystem import escape_glob_path

SCHEMAS = {
    # Historical logger readings: typed, but not validated.
    "readings": (
        "room string, ts timestamp_ntz, temp double, rh double, dpt double, vpd double,"
        " abs_hum double"
    ),
    # An archive of CSV exports, one row per line.
    "csv_lines": "file_path string, line_no bigint, line_text string",
    # Maps export files to rooms.
    "room_list": "entry_no bigint, room string, file_path string",
    # Small incoming exports, split into raw string fields.
    "upload_rows": (
        "upload_id bigint, line_no bigint, room string, received_at timestamp_ntz,"
        " date_text string, temp_text string, rh_text string, dpt_text string, vpd_text string,"
        " abs_hum_text string"
    ),
    # Selections made by report users.
    "day_picks": "pick_id bigint, room string, picked_day date",
    "period_picks": "pick_id bigint, room string, grain string, period_index int",
    "trend_picks": (
        "pick_id bigint, room string, metric_names array<string>, zoom_from timestamp_ntz,"
        " zoom_to timestamp_ntz"
    ),
    "compare_picks": "pick_id bigint, rooms array<string>, metric string, grain string",
    # Named target ranges.
    "comfort_bands": (
        "band_id bigint, band_name string, t_lo double, t_hi double, h_lo double, h_hi double"
    ),
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the named table from a data directory."""
    return read_parquet(spark, f"{data_dir}/{table_name}.parquet", table_name)


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet files with the table's declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(escape_glob_path(path))


def read_room_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a room list from Parquet, or from a ``.csv`` with header ``entry_no,room,file_path``."""
    if not str(path).endswith(".csv"):
        return read_parquet(spark, path, "room_list")
    reader = spark.read.options(
        header=True, enforceSchema=False, escape='"', mode="FAILFAST"
    )
    return reader.csv(escape_glob_path(path), SCHEMAS["room_list"])
