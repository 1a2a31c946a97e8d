"""CSV ingestion: header validation, file-to-room mapping and line parsing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    size,
    transform,
    trim,
    try_element_at,
    when,
)

from roomclime.functions.cells import split_cells, unquote
from roomclime.operators.cleaning import (
    REJECTION_REASONS,
    TEXT_COLUMNS,
    is_valid,
    parse_cells,
    rejected_rows,
)
from roomclime.operators.detail import reading_order
from roomclime.operators.skew import with_position
from roomclime.settings import MEASURES
from roomclime.sources.csv_files import HEADERS, CsvFiles
from roomclime.sources.scratch import materialise

_FILE_COLUMNS = ("file_path", "n_bytes", "places")


def file_layouts(files: CsvFiles, selected_files: DataFrame | None = None) -> DataFrame:
    """Return the :func:`header_check` results and sizes for all files, or only the selected ones.

    ``places`` holds the 1-based position of the first occurrence of each required header.
    """
    header_names = coalesce(transform(split_cells(col("header")), unquote), array())
    required = lit(list(HEADERS.values()))
    positions = transform(
        required, lambda name: array_position("names", name).cast("int")
    )
    missing = array_except(required, "names")
    return (
        files.headers(selected_files)
        .withColumn("names", header_names)
        .select(
            "file_path",
            "n_bytes",
            "most_readings",
            (size(missing) == 0).alias("usable"),
            size(missing).alias("n_missing"),
            array_join(missing, "|").alias("missing"),
            positions.alias("places"),
        )
    )


def header_check(layouts: DataFrame) -> DataFrame:
    """Report whether each file has all six required headers (exact match) and which are missing."""
    return layouts.select("file_path", "usable", "n_missing", "missing")


def room_sources(room_list: DataFrame, layouts: DataFrame) -> DataFrame:
    """Assign a load status to each entry in the room list.

    ``status`` is ``absent`` if the file is missing and ``refused`` if it lacks a required header.
    Of a room's remaining entries, the last is ``loaded`` and the earlier ones are ``replaced``.
    ``stops_strict_run`` flags the first refused entry.
    """
    entries = room_list.join(layouts.select("file_path", "usable"), "file_path", "left")
    usable = col("usable")
    last_usable = (
        entries.filter(usable).groupBy("room").agg(F.max("entry_no").alias("entry_no"))
    )
    first_refused = entries.filter(~usable).agg(F.min("entry_no").alias("entry_no"))
    flagged_entries = (
        last_usable.drop("room").union(first_refused).withColumn("decides", lit(True))
    )
    is_flagged = col("decides").isNotNull()
    status = (
        when(usable.isNull(), "absent")
        .when(~usable, "refused")
        .when(is_flagged, "loaded")
        .otherwise("replaced")
    )
    return entries.join(flagged_entries, "entry_no", "left").select(
        "entry_no",
        "room",
        "file_path",
        status.alias("status"),
        (is_flagged & ~usable).alias("stops_strict_run"),
    )


def parse_room_lines(
    files: CsvFiles, layouts: DataFrame, sources: DataFrame
) -> DataFrame:
    """Parse the non-blank lines of each room's loaded file, without filtering invalid rows.

    Rooms that share a file each get its lines. The header is included as an unparseable line.
    """
    loaded_files = _filter_loaded_sources(sources).join(layouts, "file_path")
    return _parse_lines(
        files, loaded_files.select(*_FILE_COLUMNS, "room"), keep=["room"]
    )


def ingest_audit(lines: DataFrame, sources: DataFrame) -> DataFrame:
    """Count the data lines from :func:`parse_room_lines` read, kept and dropped for each room.

    Dropped lines are also counted by rejection reason. A line may fail for several reasons.
    """
    # Exclude each loaded file's header line, which fails every check but is not data.
    n_read = count("*") - 1
    n_kept = count_if(is_valid())
    counts = lines.groupBy("room").agg(
        n_read.alias("n_read"),
        n_kept.alias("n_kept"),
        (n_read - n_kept).alias("n_dropped"),
        *[
            (n_read - count(column)).alias(f"bad_{reason}")
            for reason, column in REJECTION_REASONS.items()
        ],
    )
    return _filter_loaded_sources(sources).join(counts, "room")


def room_index(sources: DataFrame, audit: DataFrame, summary: DataFrame) -> DataFrame:
    """Return each listed room's export status, display position and dropped line count.

    ``status`` is ``exported``, or ``empty`` if the file produced no readings. A room with no usable
    file is ``refused`` if any of its files exists, and ``absent`` otherwise. Exported rooms get a
    0-based ``position`` ordered by their first usable entry, so a later entry replaces a room's
    data without changing its position.
    """
    status = col("status")
    rooms = sources.groupBy("room").agg(
        F.min(when(status.isin("loaded", "replaced"), col("entry_no"))).alias(
            "first_usable"
        ),
        bool_or(status == "refused").alias("any_refused"),
    )
    export_status = (
        when(isnotnull("n"), "exported")
        .when(isnotnull("first_usable"), "empty")
        .when(col("any_refused"), "refused")
        .otherwise("absent")
    )
    room_statuses = materialise(
        rooms.join(audit.select("room", "file_path", "n_dropped"), "room", "left")
        .join(summary.select("room", "n"), "room", "left")
        .withColumn("status", export_status)
    )
    return with_position(room_statuses, ["status"], [col("first_usable")]).select(
        "room",
        "status",
        when(status == "exported", col("position")).alias("position"),
        "file_path",
        "n_dropped",
        coalesce("n", lit(0)).alias("n"),
    )


def file_series(files: CsvFiles, layouts: DataFrame) -> DataFrame:
    """Return valid readings from every usable file, listed or not, with a time-ordered ``seq``."""
    readings = _parse_lines(
        files, _filter_usable_files(layouts), keep=["file_path"]
    ).filter(is_valid())
    sizes = layouts.select("file_path", col("most_readings").alias("n"))
    numbered = with_position(readings, ["file_path"], reading_order(MEASURES), sizes)
    return numbered.select("file_path", col("position").alias("seq"), "ts", *MEASURES)


def rejected_lines(csv_lines: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """Return the rejected data lines from an archive's usable files, with their ``reasons``."""
    files = CsvFiles.from_archive(csv_lines, time_formats)
    passthrough_columns = ["file_path", "line_order", "line_text"]
    rejected = rejected_rows(
        _parse_lines(
            files, _filter_usable_files(file_layouts(files)), passthrough_columns
        )
    )
    return rejected.withColumnRenamed("line_order", "line_no").filter("line_no > 1")


def archive_lines(files: CsvFiles) -> DataFrame:
    """Convert files to an archive table of ``file_path``, 1-based ``line_no`` and ``line_text``."""
    headers = files.headers()
    lines = files.lines(headers.select("file_path", "n_bytes"))
    sizes = headers.select("file_path", col("most_readings").alias("n"))
    numbered = with_position(lines, ["file_path"], [col("line_order")], sizes)
    return numbered.select(
        "file_path", (col("position") + 1).alias("line_no"), "line_text"
    )


def _filter_loaded_sources(sources: DataFrame) -> DataFrame:
    return sources.filter("status = 'loaded'").select("room", "file_path")


def _filter_usable_files(layouts: DataFrame) -> DataFrame:
    return layouts.filter("usable").select(*_FILE_COLUMNS)


def _parse_lines(files: CsvFiles, layouts: DataFrame, keep: list[str]) -> DataFrame:
    def extract_cell(index: int) -> Column:
        return unquote(try_element_at("cells", col("places")[index]))

    raw_columns = [
        extract_cell(index).alias(TEXT_COLUMNS[column])
        for index, column in enumerate(HEADERS)
    ]
    split_lines = (
        files.lines(layouts)
        .filter(trim("line_text") != "")
        .withColumn("cells", split_cells(col("line_text")))
    )
    return parse_cells(
        split_lines.select(*keep, *raw_columns), keep, files.time_formats
    )
