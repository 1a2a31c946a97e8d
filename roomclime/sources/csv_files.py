"""Read logger CSV exports from files or from an archive table of raw lines.

Each file has its own header, and columns are resolved by name. Spark's CSV reader applies one
header to all files in a scan, so this module reads the headers first. It then reads lines only from
the files to be loaded, attaching the file's header metadata to each line.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    struct,
    when,
)

from roomclime.operators.skew import broadcast_if_small
from roomclime.sources import text_files
from roomclime.sources.filesystem import Folder
from roomclime.sources.scratch import materialise_as_parquet
from roomclime.sources.workers import ship_library

# Required headers in a logger export, keyed by target column.
HEADERS = {
    "ts": "Date",
    "temp": "Temperature_Celsius(℃)",
    "rh": "Relative_Humidity(%)",
    "dpt": "DPT(℃)",
    "vpd": "VPD(kPa)",
    "abs_hum": "Abs Humidity(g/m³)",
}

# Files larger than this are split across multiple tasks.
SPLIT_BYTES = 4 * 2**20

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_MIN_READING_BYTES = len("1/1/2000 0:00,0,0\n")
_TASK_BYTES = 128 * 2**20
_FILES_PER_TASK = 1000


class UnreadableFileError(OSError):
    """Raised when a required file exists but cannot be read."""


class CsvFiles(ABC):
    """A set of CSV exports. ``time_formats`` are Spark patterns for non-day-first timestamps."""

    time_formats: Sequence[str]

    @staticmethod
    def from_archive(
        csv_lines: DataFrame, time_formats: Sequence[str] = ()
    ) -> CsvFiles:
        """Create a source from a table of ``file_path``, 1-based ``line_no`` and ``line_text``."""
        return _ArchiveSource(csv_lines, time_formats)

    @staticmethod
    def from_folder(
        spark: SparkSession,
        folder: str,
        time_formats: Sequence[str] = (),
        split_bytes: int = SPLIT_BYTES,
    ) -> CsvFiles:
        """Create a source from the UTF-8 files in a directory tree, regardless of file name.

        Files are identified by relative path. A requested path that is absolute or has a scheme
        such as ``s3://`` may point outside the directory.
        """
        input_dir = Folder(spark, folder)
        if not input_dir.exists():
            raise FileNotFoundError(f"the input folder does not exist: {folder}")
        ship_library(spark)
        return _FileSource(spark, input_dir.uri(), time_formats, split_bytes)

    @abstractmethod
    def headers(self, paths_df: DataFrame | None = None) -> DataFrame:
        """Return one row per file, or per existing ``file_path`` in ``paths_df`` if given.

        The columns are ``file_path``, ``header`` (null if there is no first line), ``n_bytes`` (if
        known) and ``most_readings``, an upper bound on the number of valid lines. Only requested
        files are opened.
        """

    @abstractmethod
    def lines(self, files_df: DataFrame) -> DataFrame:
        """Expand each row of ``files_df`` into one row per line of its file, including the header.

        ``files_df`` has ``file_path`` and ``n_bytes`` from :meth:`headers`, plus any other columns.
        Adds ``line_text`` and ``line_order``, which increases monotonically within a file.
        """


@dataclass(frozen=True)
class _ArchiveSource(CsvFiles):
    csv_lines: DataFrame
    time_formats: Sequence[str]

    def headers(self, paths_df: DataFrame | None = None) -> DataFrame:
        header = when(col("line_order") == 1, col("line_text")).alias("header")
        headers_df = (
            self._lines()
            .groupBy("file_path", header)
            .count()
            .groupBy("file_path")
            .agg(F.max("header").alias("header"), F.sum("count").alias("most_readings"))
            .withColumn("n_bytes", lit(None).cast("long"))
        )
        return (
            headers_df
            if paths_df is None
            else headers_df.join(paths_df, "file_path", "left_semi")
        )

    def lines(self, files_df: DataFrame) -> DataFrame:
        return self._lines().join(broadcast_if_small(files_df), "file_path")

    def _lines(self) -> DataFrame:
        without_bom = regexp_replace("line_text", f"^{_BYTE_ORDER_MARK}", "")
        text = when(col("line_no") == 1, without_bom).otherwise(col("line_text"))
        line_order = col("line_no").alias("line_order")
        return self.csv_lines.select("file_path", text.alias("line_text"), line_order)


@dataclass(frozen=True)
class _FileSource(CsvFiles):
    spark: SparkSession
    folder: str
    time_formats: Sequence[str]
    split_bytes: int

    def headers(self, paths_df: DataFrame | None = None) -> DataFrame:
        files_df = (
            self._all_paths() if paths_df is None else paths_df.select("file_path")
        )
        distinct_df = files_df.repartition(
            self._tasks(files_df.count()), "file_path"
        ).distinct()
        schema = "file_path string, header string, n_bytes long, error string"
        headers_df = materialise_as_parquet(
            distinct_df.mapInArrow(partial(_read_headers, self.folder), schema)
        )
        if (
            failure := headers_df.filter("error is not null")
            .orderBy("file_path")
            .first()
        ):
            raise UnreadableFileError(
                f"cannot read {failure.file_path!r}: {failure.error}"
            )
        max_readings = ceil(col("n_bytes") / _MIN_READING_BYTES)
        return headers_df.drop("error").withColumn("most_readings", max_readings)

    def lines(self, files_df: DataFrame) -> DataFrame:
        n_files, n_bytes = files_df.agg(count("*"), F.sum("n_bytes")).first()
        is_compressed = col("file_path").rlike(text_files.COMPRESSED_SUFFIX_PATTERN)
        split_size = when(is_compressed, 2**62).otherwise(self.split_bytes)
        offsets = sequence(lit(0).cast("long"), col("n_bytes"), split_size)
        splits_df = (
            files_df.withColumn("start", explode(offsets))
            .withColumn("stop", col("start") + split_size)
            .repartition(self._tasks(n_files, n_bytes or 0))
        )
        block_columns = {
            "block": lit(0).cast("long"),
            "lines": lit(None).cast("array<binary>"),
        }
        blocks_df = splits_df.mapInArrow(
            partial(_read_splits, self.folder),
            splits_df.withColumns(block_columns).schema,
        )
        return blocks_df.select("*", posexplode("lines").alias("row", "line")).select(
            *files_df.columns,
            col("line").cast("string").alias("line_text"),
            struct("start", "block", "row").alias("line_order"),
        )

    def _all_paths(self) -> DataFrame:
        """List the root directory in a single task, then its subdirectories in parallel."""
        schema = "file_path string, is_file boolean"
        root_df = self.spark.range(1, numPartitions=1).selectExpr(
            "'' file_path", "false is_file"
        )
        top_level_df = root_df.mapInArrow(
            partial(_list_files, self.folder, False), schema
        )
        repartitioned_df = top_level_df.repartition(self._tasks())
        entries_df = repartitioned_df.mapInArrow(
            partial(_list_files, self.folder, True), schema
        )
        return materialise_as_parquet(entries_df.filter("is_file").select("file_path"))

    def _tasks(self, n_files: int = 0, n_bytes: int = 0) -> int:
        n_tasks = n_files // _FILES_PER_TASK + n_bytes // _TASK_BYTES
        return max(n_tasks, self.spark.sparkContext.defaultParallelism)


_Batches = Iterator[pa.RecordBatch]


def _list_files(folder: str, recursive: bool, batches: _Batches) -> _Batches:
    for batch in batches:
        yield batch.filter(batch["is_file"])
        for path in [
            row["file_path"] for row in batch.to_pylist() if not row["is_file"]
        ]:
            if columns := list(zip(*text_files.list_entries(folder, path, recursive))):
                yield pa.record_batch(columns, schema=batch.schema)


def _read_headers(folder: str, batches: _Batches) -> _Batches:
    utf8 = pa.string()
    schema = pa.schema(
        {"file_path": utf8, "header": utf8, "n_bytes": pa.int64(), "error": utf8}
    )
    for batch in batches:
        rows = []
        for path in batch["file_path"].to_pylist():
            try:
                if (n_bytes := text_files.file_size(folder, path)) is not None:
                    header = text_files.read_first_line(folder, path)
                    rows.append(
                        {"file_path": path, "header": header, "n_bytes": n_bytes}
                    )
            except (OSError, pa.ArrowException) as error:
                rows.append({"file_path": path, "error": str(error)})
        yield pa.RecordBatch.from_pylist(rows, schema)


def _read_splits(folder: str, batches: _Batches) -> _Batches:
    for batch in batches:
        for row_idx, split in enumerate(
            batch.select(["file_path", "start", "stop"]).to_pylist()
        ):
            try:
                for block_idx, lines in enumerate(
                    text_files.read_line_blocks(folder, *split.values())
                ):
                    block_row = batch.slice(row_idx, 1).append_column(
                        "block", pa.array([block_idx])
                    )
                    yield block_row.append_column("lines", lines)
            except OSError as error:
                raise UnreadableFileError(
                    f"cannot read {split['file_path']!r}: {error}"
                ) from error
