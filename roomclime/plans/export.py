"""Export the report as UTF-8 JSON for the web page, in one of two layouts.

- One line per room, ``{"room": ..., "report": {...}}``, along with a room index.
- One line per room, month and page, partitioned by month, so line size is independent of history.

Nulls are preserved, and non-ASCII characters are written unescaped.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, left, length, lit, struct, to_date, to_json

from roomclime.operators.document import POINTS_PER_PAGE, monthly_reports, room_reports
from roomclime.operators.ingest import room_index
from roomclime.plans.ingest import audited_readings, open_rooms
from roomclime.plans.report import read_report_tables, report_tables
from roomclime.session import run_concurrently
from roomclime.settings import DEFAULT_BAND, DEFAULT_STRIDE, ComfortBand
from roomclime.sources.csv_files import CsvFiles
from roomclime.sources.filesystem import escape_glob_path
from roomclime.sources.store import Snapshot, TableStore

INDEX_TABLE = "report_index"

_REPORTS_TABLE = "room_reports"
_MONTHLY_REPORTS_TABLE = "monthly_reports"


def export_report(
    room_list: DataFrame,
    input_dir: str,
    output_dir: str,
    stride: int = DEFAULT_STRIDE,
    band: ComfortBand = DEFAULT_BAND,
    strict: bool = False,
    time_formats: Sequence[str] = (),
    days: tuple[date, date] | None = None,
) -> str:
    """Build nested JSON reports from the rooms' CSV files and return the export directory.

    Also publishes ``report_index`` (the rooms' display order and any excluded rooms),
    ``room_sources`` (the load status of each listed file) and ``ingest_audit``.

    Each room's report is a single row that grows with its input file. ``days`` limits the readings
    to an inclusive date range. For the other arguments, see
    :func:`roomclime.plans.refresh.refresh_report`.
    """
    spark = room_list.sparkSession
    store = TableStore(room_list.sparkSession, output_dir)
    exports = open_rooms(
        room_list, CsvFiles.from_folder(spark, input_dir, time_formats), strict
    )
    draft = store.draft()
    in_period = lit(True) if days is None else to_date("ts").between(*days)
    with (
        audited_readings(exports, draft) as readings,
        report_tables(readings.filter(in_period), stride, band) as tables,
    ):

        def write_reports() -> None:
            draft.replace(_REPORTS_TABLE, room_reports(tables), file_format="json")

        def write_index() -> None:
            audit = draft.read("ingest_audit")
            draft.replace(
                INDEX_TABLE, room_index(exports.sources, audit, tables["room_summary"])
            )

        run_concurrently(spark, [write_reports, write_index])
    draft.publish()
    return get_export_path(store)


def export_tables(tables: Mapping[str, DataFrame], store: TableStore) -> str:
    """Publish the nine tables as JSON, replacing the previous export, and return its directory."""
    draft = store.draft()
    draft.replace(_REPORTS_TABLE, room_reports(tables), file_format="json")
    draft.publish()
    return get_export_path(store)


def get_export_path(store: TableStore) -> str:
    """Return the directory of the current export."""
    (path,) = store.snapshot().folders(_REPORTS_TABLE)
    return path


def read_export(store: TableStore, report_type: str = "string") -> DataFrame:
    """Read the current export, with ``report`` as a JSON string or parsed as the given struct type.

    The struct may list only the required sections; the others are not parsed.
    """
    schema = f"room string, report {report_type}"
    return store.spark.read.json(
        escape_glob_path(get_export_path(store)), schema, mode="FAILFAST"
    )


def export_by_month(
    report: Snapshot, store: TableStore, points_per_page: int = POINTS_PER_PAGE
) -> str:
    """Export a published report, live or not, partitioned by month and return the root directory.

    To display March, the page only needs the ``month=all`` and ``month=2025-03`` partitions.
    See :func:`roomclime.operators.document.monthly_reports` for the contents of each line.
    """
    keys_json = to_json(struct("room", "month", "page"))
    json_line = concat(
        left(keys_json, length(keys_json) - 1), lit(',"report":'), "report", lit("}")
    )
    pages = monthly_reports(read_report_tables(report), points_per_page)
    draft = store.draft()
    draft.partition(_MONTHLY_REPORTS_TABLE, ["month"])
    draft.replace(
        _MONTHLY_REPORTS_TABLE,
        pages.select(json_line.alias("value"), "month"),
        file_format="text",
    )
    (path,) = draft.publish().folders(_MONTHLY_REPORTS_TABLE)
    return path


def read_monthly_export(store: TableStore) -> DataFrame:
    """Read the monthly export with ``report`` as JSON text. ``month`` filters prune partitions."""
    (path,) = store.snapshot().folders(_MONTHLY_REPORTS_TABLE)
    schema = "room string, month string, page int, report string"
    pages = store.spark.read.json(escape_glob_path(path), schema, mode="FAILFAST")
    return pages.select("room", "month", "page", "report")
