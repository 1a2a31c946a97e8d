"""Helpers for building small test inputs and comparing results."""

import io
import math
import threading
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from roomclime.operators.cleaning import valid_readings
from roomclime.queries import sql
from roomclime.session import session_settings
from roomclime.sources.csv_files import HEADERS
from roomclime.sources.tables import SCHEMAS

HEADER = ",".join(HEADERS.values())

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}

# Jobs read tables from multiple threads, which would otherwise race to restore the session config.
_RECORD_COUNT_LOCK = threading.Lock()

parse_ts = datetime.fromisoformat


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table with a schema like ``"a int, b string"``. Pad short rows with nulls."""
    fields = [field.split() for field in schema.split(",")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_readings(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build valid readings from ``(room, time, temp, rh, ...)`` rows. Times may be ISO strings."""
    return valid_readings(
        make_dataframe(spark, parse_row_timestamps(rows), SCHEMAS["readings"])
    )


def parse_row_timestamps(rows: Iterable[Sequence]) -> list[tuple]:
    return [
        (room, parse_ts(ts) if isinstance(ts, str) else ts, *values)
        for room, ts, *values in rows
    ]


def make_room_list(spark: SparkSession, *entries: tuple[str, str]) -> DataFrame:
    return make_dataframe(
        spark,
        [(row_num, *entry) for row_num, entry in enumerate(entries, 1)],
        SCHEMAS["room_list"],
    )


def make_upload_rows(
    upload_id: int, room: str, received_at: str, *lines: str | tuple[str | None, ...]
) -> list[tuple]:
    """Build one upload's rows from CSV lines like ``"1/3/2025 8:00,21.5,50"`` or field tuples."""
    rows = [line.split(",") if isinstance(line, str) else line for line in lines]
    return [
        (upload_id, row_num, room, parse_ts(received_at), *row)
        for row_num, row in enumerate(rows, 1)
    ]


def write_export(
    path: Path, *lines: str, header: str = HEADER, ending: str = "\n"
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + ending for line in (header, *lines)).encode())


def collect_sorted_rows(
    result: DataFrame | pa.Table | Iterable[Sequence], *columns: str
) -> list[tuple]:
    """Return the rows as sorted tuples, selecting the given columns (all by default)."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(
            *[result[name].to_pylist() for name in columns or result.column_names]
        )
    return sorted(map(tuple, result), key=_sort_key)


def assert_same_rows(actual, expected, tolerance: float = 0.0) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    return run_sql(sql.load_statement(name), data_dir)


def get_physical_plan(df: DataFrame) -> str:
    """Return the ``explain`` output, which shows the final plan if ``df`` has been collected."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def count_records_read(df: DataFrame) -> int:
    """Execute the query and return the number of rows read by its Parquet scans."""
    with _RECORD_COUNT_LOCK, session_settings(
        df.sparkSession, {"spark.sql.adaptive.enabled": "false"}
    ):
        executed_df = df.select("*")
        executed_df.collect()
    leaves = executed_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    parquet_scans = [
        scan for scan in scans if scan.nodeName().startswith("Scan parquet")
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in parquet_scans)


def _sort_key(value):
    if isinstance(value, tuple | list):
        return (1, tuple(map(_sort_key, value)))
    return (0, 0) if value is None else (1, value)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
