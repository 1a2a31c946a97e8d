"""Jobs that ingest the data loggers' CSV exports."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame

from roomclime.operators import ingest
from roomclime.operators.cleaning import is_valid
from roomclime.sources.csv_files import CsvFiles
from roomclime.sources.scratch import cached, materialise
from roomclime.sources.store import Draft, TableStore

log = logging.getLogger(__name__)

# Maximum number of issues logged per type. Every job also publishes a table with the full list.
MAX_NOTICES = 100

_MISSING_FILE_MESSAGE = "Skipping {room!r}: there is no file {file_path!r}"
_MISSING_HEADERS_MESSAGE = "Refusing {file_path!r}: it lacks the headers {missing}"
_DROPPED_LINES_MESSAGE = (
    "{room!r}: dropped {n_dropped} of {n_read} lines of {file_path!r}"
)


class IngestError(ValueError):
    """Raised when the exports cannot be loaded. Nothing is published."""


class RoomExports(NamedTuple):
    """The load status of each room list entry, and the parsed lines of the loaded files."""

    sources: DataFrame
    lines: DataFrame

    @property
    def readings(self) -> DataFrame:
        """The valid readings of all rooms."""
        return self.lines.filter(is_valid())


def open_rooms(
    room_list: DataFrame,
    files: CsvFiles,
    strict: bool = False,
    allow_none: bool = False,
) -> RoomExports:
    """Locate each listed room's export and validate its headers. Unlisted files are not opened.

    Missing files are logged and skipped. So are files with missing headers, except in ``strict``
    mode, where they raise :class:`IngestError`. Unless ``allow_none`` is set, it is also raised if
    no room can be loaded, so that a wrong input directory cannot wipe a report. A listed file that
    cannot be opened raises :class:`roomclime.sources.csv_files.UnreadableFileError`.
    """
    layouts = materialise(ingest.file_layouts(files, room_list))
    entries = ingest.room_sources(room_list, layouts)
    sources = materialise(
        entries.join(layouts.select("file_path", "missing"), "file_path", "left")
    )
    if strict and (rejected := sources.filter("stops_strict_run").first()):
        raise IngestError(_MISSING_HEADERS_MESSAGE.format(**rejected.asDict()))
    _log_notices(sources.filter("status = 'absent'"), _MISSING_FILE_MESSAGE)
    _log_notices(sources.filter("status = 'refused'"), _MISSING_HEADERS_MESSAGE)
    if not allow_none and sources.filter("status = 'loaded'").isEmpty():
        raise IngestError("no listed room has a file with the required headers")
    return RoomExports(sources, ingest.parse_room_lines(files, layouts, sources))


@contextmanager
def audited_readings(exports: RoomExports, draft: Draft) -> Iterator[DataFrame]:
    """Yield the valid readings, caching the parsed lines for the duration of the context.

    Writes ``room_sources`` and ``ingest_audit`` to the draft to record skipped files and dropped
    lines.
    """
    with cached(exports.lines) as lines:
        audit = ingest.ingest_audit(lines, exports.sources)
        draft.replace_all({"room_sources": exports.sources, "ingest_audit": audit})
        _log_notices(
            draft.read("ingest_audit").filter("n_dropped > 0"),
            _DROPPED_LINES_MESSAGE,
            logging.INFO,
        )
        yield exports.readings


def ingest_rooms(
    room_list: DataFrame,
    files: CsvFiles,
    store: TableStore,
    strict: bool = False,
    allow_none: bool = False,
) -> None:
    """Publish the listed rooms' valid ``readings`` and audit tables, overwriting existing ones."""
    exports = open_rooms(room_list, files, strict, allow_none)
    draft = store.draft()
    with audited_readings(exports, draft) as readings:
        draft.replace("readings", readings)
    draft.publish()


def ingest_files(files: CsvFiles, store: TableStore) -> None:
    """Publish every usable file's cleaned series as ``file_series``, plus ``header_check``."""
    layouts = materialise(ingest.file_layouts(files))
    _log_notices(layouts.filter("not usable"), _MISSING_HEADERS_MESSAGE)
    draft = store.draft()
    series = ingest.file_series(files, layouts)
    draft.replace_all(
        {"header_check": ingest.header_check(layouts), "file_series": series}
    )
    draft.publish()


def quarantine_lines(
    csv_lines: DataFrame, store: TableStore, time_formats: Sequence[str] = ()
) -> None:
    """Publish the lines dropped during ingestion as ``rejected_lines`` so they can be repaired."""
    draft = store.draft()
    draft.replace("rejected_lines", ingest.rejected_lines(csv_lines, time_formats))
    draft.publish()


def _log_notices(
    issues: DataFrame, template: str, level: int = logging.WARNING
) -> None:
    if not log.isEnabledFor(level):
        return
    rows = issues.orderBy("file_path").take(MAX_NOTICES + 1)
    for row in rows[:MAX_NOTICES]:
        log.log(level, template.format(**row.asDict()))
    if len(rows) > MAX_NOTICES:
        log.log(level, "… and %d more like it", issues.count() - MAX_NOTICES)
