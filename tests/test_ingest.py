"""Tests for CSV ingestion. The exports, including their malformed records, are synthetic."""

import gzip
import logging

import pytest

from roomclime.operators import ingest
from roomclime.plans import ingest as jobs
from roomclime.plans.ingest import IngestError, ingest_files, ingest_rooms
from roomclime.sources import text_files
from roomclime.sources.csv_files import CsvFiles, UnreadableFileError
from tests.support import (
    HEADER,
    parse_ts,
    make_room_list,
    get_physical_plan,
    collect_sorted_rows,
    write_export,
)

LINE = "01/02/2026 00:00,20.0,50,9.0,1.20,8.50"
READING = (parse_ts("2026-02-01 00:00"), 20.0, 50.0, 9.0, 1.2, 8.5)
HEADER_WITHOUT_VPD = HEADER.replace("VPD(kPa),", "")

DIRTY_LINES = [
    LINE,
    "13/02/2026 00:00,21.0,51,,n/a,8.50",
    "31/02/2026 00:00,22.0,52,9.0,1.20,8.50",
    "   ",
    "02/02/2026 00:00,70F,52,9.0,1.20,8.50",
    "02/02/2026 00:01,22.0",
    HEADER,
    "02/01/2026 00:00,-3.5,155.9,9.0,1.20,8.50",
    LINE,
]


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "año 1 [a]"


@pytest.fixture
def load(spark, inbox, store):
    def run_ingest(*entries, strict=False):
        files = CsvFiles.from_folder(spark, str(inbox))
        ingest_rooms(make_room_list(spark, *entries), files, store, strict)
        return store.read("readings")

    return run_ingest


def test_drops_only_lines_missing_timestamp_temperature_or_humidity(
    inbox, store, load, caplog
):
    write_export(inbox / "sala norte.csv", *DIRTY_LINES)
    with caplog.at_level(logging.INFO, "roomclime"):
        readings = load(("Sala", "sala norte.csv"))
    assert collect_sorted_rows(readings) == [
        ("Sala", parse_ts("2026-01-02 00:00"), -3.5, 155.9, 9.0, 1.2, 8.5),
        ("Sala", *READING),
        ("Sala", *READING),
        ("Sala", parse_ts("2026-02-13 00:00"), 21.0, 51.0, None, None, 8.5),
    ]
    assert collect_sorted_rows(store.read("ingest_audit")) == [
        ("Sala", "sala norte.csv", 8, 4, 4, 2, 2, 2)
    ]
    assert "'Sala': dropped 4 of 8 lines" in caplog.text


def test_columns_are_resolved_from_each_file_header(inbox, load):
    def reverse_columns(line):
        return ",".join(f'"{cell}"' for cell in ["x, y", *reversed(line.split(","))])

    write_export(
        inbox / "a/100%+ (2).csv", reverse_columns(LINE), header=reverse_columns(HEADER)
    )
    write_export(
        inbox / "b=1/a%20b.csv",
        LINE,
        header="\N{BYTE ORDER MARK}" + HEADER,
        ending="\r\n",
    )
    readings = load(
        ("A", "a/100%+ (2).csv"), ("B", "b=1/a%20b.csv"), ("C", "b=1/a%20b.csv")
    )
    assert collect_sorted_rows(readings) == [(room, *READING) for room in "ABC"]


def test_loads_last_valid_entry_per_room(inbox, store, load, caplog):
    write_export(inbox / "old.csv", LINE, LINE)
    write_export(inbox / "new.csv", LINE)
    write_export(inbox / "bad.csv", LINE, header=HEADER_WITHOUT_VPD)
    readings = load(
        *[("Sala", f"{name}.csv") for name in ("old", "new", "bad", "gone")]
    )
    assert collect_sorted_rows(readings) == [("Sala", *READING)]
    statuses = dict(
        collect_sorted_rows(store.read("room_sources"), "entry_no", "status")
    )
    assert statuses == {1: "replaced", 2: "loaded", 3: "refused", 4: "absent"}
    assert "there is no file 'gone.csv'" in caplog.text
    assert "'bad.csv': it lacks the headers VPD(kPa)" in caplog.text


def test_strict_mode_fails_before_writing(inbox, tmp_path, load):
    write_export(inbox / "good.csv", LINE)
    write_export(inbox / "bad.csv", LINE, header=HEADER_WITHOUT_VPD)
    with pytest.raises(IngestError, match=r"bad\.csv.*VPD\(kPa\)"):
        load(("A", "good.csv"), ("B", "bad.csv"), strict=True)
    assert not (tmp_path / "store").exists()


def test_ingest_without_loadable_rooms_fails_and_preserves_existing_table(
    inbox, store, load
):
    write_export(inbox / "good.csv", LINE)
    load(("A", "good.csv"))
    with pytest.raises(IngestError, match="no listed room"):
        load(("A", "gone.csv"))
    assert store.read("readings").count() == 1


def test_missing_directory_error_includes_path(load):
    with pytest.raises(FileNotFoundError, match="año 1"):
        load(("A", "good.csv"))


def test_log_messages_over_limit_are_summarized(inbox, load, caplog, monkeypatch):
    monkeypatch.setattr(jobs, "MAX_NOTICES", 2)
    write_export(inbox / "0.csv", LINE)
    load(*[(f"Room {i}", f"{i}.csv") for i in range(6)])
    assert caplog.text.count("there is no file") == 2
    assert "3 more" in caplog.text


def test_each_valid_file_is_ingested_as_sorted_time_series(spark, inbox, store, caplog):
    write_export(inbox / "dirty.csv", *DIRTY_LINES)
    write_export(inbox / "late header.csv", HEADER, LINE, header="")
    ingest_files(CsvFiles.from_folder(spark, str(inbox)), store)
    assert collect_sorted_rows(
        store.read("file_series"), "file_path", "seq", "temp"
    ) == [("dirty.csv", seq, temp) for seq, temp in enumerate([-3.5, 20.0, 20.0, 21.0])]
    assert "'late header.csv': it lacks the headers Date|" in caplog.text


def test_header_and_line_numbers_are_preserved_across_splits(spark, inbox):
    lines = [*DIRTY_LINES, HEADER_WITHOUT_VPD] * 20
    write_export(inbox / "long.csv", *lines)
    files = CsvFiles.from_folder(spark, str(inbox), split_bytes=500)
    assert (
        files.lines(files.headers()).select("line_order.start").distinct().count() > 10
    )
    assert collect_sorted_rows(files.headers(), "file_path", "header") == [
        ("long.csv", HEADER)
    ]
    archive = ingest.archive_lines(files)
    assert collect_sorted_rows(archive, "line_no", "line_text") == list(
        enumerate([HEADER, *lines], 1)
    )
    rejected = collect_sorted_rows(ingest.rejected_lines(archive), "line_no", "reasons")
    assert rejected[:4] == [(4, "date"), (6, "temp"), (7, "rh"), (8, "date|temp|rh")]


@pytest.mark.parametrize("ending", ["", "\n", "\r\n"])
def test_each_line_is_read_once_for_any_split_size(tmp_path, ending):
    content = f"\N{BYTE ORDER MARK}ab\r\n\n\nc℃\rdefgh\r\n\r\ni{ending}".encode()
    (tmp_path / "a").write_bytes(content)
    for split_size in range(1, len(content) + 2):
        lines = [
            line.decode()
            for start in range(0, len(content) + 1, split_size)
            for block in text_files.read_line_blocks(
                tmp_path.as_uri(), "a", start, start + split_size
            )
            for line in block[0].as_py()
        ]
        assert lines == ["ab", "", "", "c℃", "defgh", "", "i"]


def test_loads_hidden_files_and_special_filenames(spark, inbox, store, load):
    paths = [
        "_a.csv",
        ".a.csv",
        "_old/a.csv",
        ".x/_y/a",
        "export 10:15.csv",
        "*.csv",
        "a._COPYING_",
    ]
    for path in paths:
        write_export(inbox / path, LINE)
    assert collect_sorted_rows(load(*zip(paths, paths))) == [
        (path, *READING) for path in sorted(paths)
    ]
    ingest_files(CsvFiles.from_folder(spark, str(inbox)), store)
    assert collect_sorted_rows(store.read("file_series")) == [
        (path, 0, *READING) for path in sorted(paths)
    ]


def test_room_list_supports_external_paths_and_compressed_files(
    inbox, tmp_path, store, load
):
    external_path = tmp_path / "elsewhere/100%.csv"
    write_export(external_path, LINE)
    (inbox / "a folder").mkdir(parents=True)
    (inbox / "packed.csv.gz").write_bytes(gzip.compress(external_path.read_bytes()))
    (inbox / "empty.csv").touch()
    paths = [
        str(external_path),
        f"file://{external_path}",
        "../elsewhere/100%.csv",
        "packed.csv.gz",
    ]
    readings = load(*zip("ABCDEF", [*paths, "empty.csv", "a folder"]))
    assert collect_sorted_rows(readings) == [(room, *READING) for room in "ABCD"]
    assert collect_sorted_rows(store.read("room_sources"), "room", "status")[4:] == [
        ("E", "refused"),
        ("F", "absent"),
    ]


def test_unreadable_file_raises_only_when_listed(inbox, store, load):
    write_export(inbox / "good.csv", LINE)
    (inbox / "broken.csv.gz").write_text("not compressed at all")
    assert load(("A", "good.csv")).count() == 1
    with pytest.raises(UnreadableFileError, match="broken.csv.gz"):
        load(("A", "good.csv"), ("A", "broken.csv.gz"))
    assert store.snapshot().version == 1


def test_scans_only_loaded_files_without_join_or_shuffle(spark, inbox, monkeypatch):
    def spy_lines(self, selected_files):
        scans.append(original_lines(self, selected_files))
        return scans[-1]

    write_export(inbox / "new.csv", LINE)
    for name in ("replaced", "unlisted"):
        write_export(inbox / f"{name}.csv", *[LINE] * 1000)
    files = CsvFiles.from_folder(spark, str(inbox))
    scans = []
    original_lines = type(files).lines
    monkeypatch.setattr(type(files), "lines", spy_lines)
    exports = jobs.open_rooms(
        make_room_list(spark, ("A", "replaced.csv"), ("A", "new.csv")), files
    )
    assert [scan.count() for scan in scans] == [2]
    post_scan_plan = get_physical_plan(exports.readings).partition("MapInArrow")[0]
    assert "Join" not in post_scan_plan and "Exchange" not in post_scan_plan
