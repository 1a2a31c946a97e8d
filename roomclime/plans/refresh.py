"""Jobs that rebuild the published report, in full or for selected rooms.

Each job publishes its tables atomically as its last step. If it fails before then, readers still
see the previous report and the job is safe to retry.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from roomclime.functions import figures
from roomclime.operators import extremes
from roomclime.operators.comfort import comfort_share
from roomclime.operators.tallies import aggregate_by_day
from roomclime.plans.ingest import audited_readings, open_rooms
from roomclime.plans.report import (
    validate_summary,
    record_settings,
    read_report_settings,
    report_tables,
)
from roomclime.settings import DEFAULT_BAND, DEFAULT_STRIDE, ComfortBand
from roomclime.sources.csv_files import CsvFiles
from roomclime.sources.scratch import materialise
from roomclime.sources.store import Draft, Snapshot, TableStore


def refresh_report(
    room_list: DataFrame,
    input_dir: str,
    output_dir: str,
    stride: int = DEFAULT_STRIDE,
    band: ComfortBand = DEFAULT_BAND,
    strict: bool = False,
    time_formats: Sequence[str] = (),
) -> Snapshot:
    """Run a full refresh of the nine report tables from the rooms' CSV files in ``input_dir``.

    Overwrites the report in ``output_dir``, along with ``room_sources`` and ``ingest_audit``.
    See :func:`roomclime.plans.ingest.open_rooms` for ``strict`` and which files are skipped, and
    :class:`roomclime.sources.csv_files.CsvFiles` for ``time_formats``.
    """
    spark = room_list.sparkSession
    exports = open_rooms(
        room_list, CsvFiles.from_folder(spark, input_dir, time_formats), strict
    )
    draft = TableStore(spark, output_dir).draft()
    with audited_readings(exports, draft) as readings:
        _replace_report(draft, readings, "file", stride, band)
    return draft.publish()


def refresh_from_readings(
    readings: DataFrame,
    store: TableStore,
    stride: int = DEFAULT_STRIDE,
    band: ComfortBand = DEFAULT_BAND,
) -> Snapshot:
    """Run a full refresh from stored readings instead of CSV files."""
    draft = store.draft()
    _replace_report(draft, readings, "stored", stride, band)
    return draft.publish()


def refresh_rooms(
    room_list: DataFrame,
    input_dir: str,
    output_dir: str,
    strict: bool = False,
    time_formats: Sequence[str] = (),
) -> Snapshot:
    """Rebuild only the listed rooms of a published report, using that report's stride and band.

    A file with valid readings replaces its room's entire history, or adds the room. Other rooms
    are not recomputed or rewritten. The job is idempotent. Afterwards, ``room_sources`` and
    ``ingest_audit`` cover only the listed rooms.
    """
    spark = room_list.sparkSession
    draft = TableStore(spark, output_dir).draft()
    stride, band = read_report_settings(draft)
    exports = open_rooms(
        room_list, CsvFiles.from_folder(spark, input_dir, time_formats), strict
    )
    with (
        audited_readings(exports, draft) as readings,
        report_tables(readings, stride, band) as tables,
    ):
        draft.upsert_all(_with_origins(tables, "file"), key=["room"])
        validate_summary(tables["room_summary"], readings)
    return draft.publish()


def publish_page_tables(
    readings: DataFrame, store: TableStore, band: ComfortBand = DEFAULT_BAND
) -> Snapshot:
    """Publish only the three tables for a room page's initial view, to a dedicated store."""
    metrics = (
        extremes.summary_aggregates()
        | figures.peak_metrics("rh")
        | figures.in_band_metrics(band)
    )
    daily_aggregates = materialise(aggregate_by_day(readings, metrics))
    tables = {
        "room_summary": extremes.room_summary(daily_aggregates),
        "weekly_extremes": extremes.weekly_extremes(daily_aggregates),
        "comfort_share": comfort_share(daily_aggregates, band),
    }
    draft = store.draft()
    draft.replace_all(tables)
    return draft.publish()


def weeks_with_origin(report: Snapshot) -> DataFrame:
    """Return the published weekly extremes with each room's ``origin``: ``file`` or ``stored``."""
    weeks = report.read("weekly_extremes").join(report.read("room_origins"), "room")
    return weeks.select(
        "room", "week_start", "origin", "temp_max", "temp_min", "rh_max", "rh_min"
    )


def _replace_report(
    draft: Draft, readings: DataFrame, origin: str, stride: int, band: ComfortBand
) -> None:
    with report_tables(readings, stride, band) as tables:
        draft.replace_all(_with_origins(tables, origin))
    validate_summary(draft.read("room_summary"), readings)
    record_settings(draft, stride, band)


def _with_origins(tables: dict[str, DataFrame], origin: str) -> dict[str, DataFrame]:
    origins = tables["comfort_share"].select("room", lit(origin).alias("origin"))
    return tables | {"room_origins": origins}
