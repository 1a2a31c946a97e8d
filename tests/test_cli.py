import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from roomclime.cli import main
from roomclime.plans.export import read_export
from roomclime.sources.store import TableStore
from roomclime.sources.tables import SCHEMAS
from tests.support import (
    HEADER,
    make_arrow_table,
    collect_sorted_rows,
    make_upload_rows,
    write_export,
)


@pytest.fixture
def folders(tmp_path, store) -> list[str]:
    # The last line of the first file and the header of the second are intentionally malformed.
    write_export(
        tmp_path / "in/sala.csv",
        "2/3/2026 8:00,20,50",
        "2/3/2026 8:01,26,50",
        "2/3/2026",
    )
    write_export(tmp_path / "in/bad.csv", header=HEADER.lower())
    return [str(tmp_path / "in"), store.root]


@pytest.fixture
def room_list(tmp_path) -> str:
    path = tmp_path / "rooms.csv"
    path.write_text(
        'entry_no,room,file_path\n1,"Sala, ""A""",sala.csv\n2,Other,bad.csv\n'
    )
    return str(path)


@pytest.fixture
def inbox(tmp_path) -> str:
    (tmp_path / "inbox").mkdir()
    rows = make_upload_rows(1, 'Sala, "A"', "2026-04-02", "1/4/2026 8:00,20,50")
    pq.write_table(
        make_arrow_table(rows, SCHEMAS["upload_rows"]), tmp_path / "inbox/1.parquet"
    )
    return str(tmp_path / "inbox")


def test_refresh_and_show(room_list, folders, store, capsys):
    options = ["--stride", "1", "--band", "0", "30", "0", "99"]
    assert main(["refresh", room_list, *folders, *options]) == 0
    assert main(["refresh-rooms", room_list, *folders]) == 0
    assert collect_sorted_rows(store.read("comfort_share"), "room", "both_pct") == [
        ('Sala, "A"', 100.0)
    ]
    assert main(["show", store.root]) == main(["show", store.root, "daily_detail"]) == 0
    stdout = capsys.readouterr().out
    assert "typical_day" in stdout
    assert "08:01" in stdout


def test_export_prints_output_directory(room_list, folders, capsys):
    assert main(["export", room_list, *folders]) == 0
    files = Path(capsys.readouterr().out.strip()).glob("*.json")
    exported = json.loads(b"".join(path.read_bytes() for path in files))
    assert exported["report"]["comfort"]["temp_pct"] == 50


def test_export_with_custom_time_format_and_date_range(room_list, folders, store):
    lines = [f"2026-03-0{day} 08:00,2{day},50" for day in range(1, 5)]
    write_export(Path(folders[0]) / "sala.csv", *lines)
    options = [
        "--time-format",
        "yyyy-MM-dd HH:mm",
        "--days",
        "2026-03-02",
        "2026-03-03",
    ]
    assert main(["export", room_list, *folders, *options]) == 0
    assert json.loads(read_export(store).first().report)["hourly"]["temp"] == [22, 23]


def test_ingest_and_quarantine(room_list, folders, store):
    assert main(["ingest-rooms", room_list, *folders]) == 0
    assert main(["ingest-files", *folders]) == main(["quarantine", *folders]) == 0
    assert store.read("readings").count() == store.read("file_series").count() == 2
    assert collect_sorted_rows(store.read("rejected_lines")) == [
        ("sala.csv", 4, "2/3/2026", "date|temp|rh")
    ]


def test_invalid_input_prints_error_and_exits_nonzero(
    room_list, folders, store, capsys
):
    assert main(["refresh", room_list, *folders, "--strict"]) == 1
    assert "bad.csv" in capsys.readouterr().err
    assert main(["ingest-files", folders[0] + "/nowhere", store.root]) == 1
    assert "nowhere" in capsys.readouterr().err


def test_stream(room_list, folders, inbox, spark, store, tmp_path):
    live_store = TableStore(spark, str(tmp_path / "live"))
    command = [
        "stream",
        "day-vs-typical",
        inbox,
        live_store.root,
        "--format",
        "parquet",
    ]
    assert main(command) == 1
    assert (
        main(["refresh", room_list, *folders])
        == main([*command, "--report", store.root])
        == 0
    )
    assert collect_sorted_rows(
        live_store.read("day_vs_typical"), "temp", "typical_temp"
    ) == [(20.0, 23.0)]


@pytest.mark.parametrize("table", ["readings", "hourly", "detail", "day_bands"])
def test_store_merge_and_compact(awkward_dir, inbox, store, capsys, table):
    history_path = f"{awkward_dir}/readings.parquet"
    assert main(["store", table, history_path, store.root]) == 0
    before_df = store.read(table)
    assert (
        main(
            [
                "merge",
                table,
                inbox,
                store.root,
                "--batch",
                "a",
                "--history",
                history_path,
            ]
        )
        == 0
    )
    layer_dirs = store.snapshot().folders(table)
    assert main(["compact", store.root]) == 0
    assert capsys.readouterr().out.splitlines() == layer_dirs
    assert collect_sorted_rows(store.read(table).exceptAll(before_df), "room") == [
        ('Sala, "A"',)
    ]


def test_query(spark, awkward_dir, tmp_path):
    assert (
        main(["query", "room_summary", awkward_dir, "--output", str(tmp_path / "out")])
        == 0
    )
    assert ("One reading", 1) in collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out")), "room", "n"
    )


def test_daily_stats_query_supports_order_by(awkward_dir, capsys):
    assert (
        main(["query", "daily_stats", awkward_dir, "--order-by", "n", "--descending"])
        == 0
    )
    assert "Intemperie|2025-03-09" in capsys.readouterr().out.splitlines()[3]


def test_export_by_month_and_changes(room_list, folders, store, tmp_path, capsys):
    assert main(["refresh", room_list, *folders]) == 0
    assert main(["export-months", store.root, str(tmp_path / "page")]) == 0
    assert Path(capsys.readouterr().out.strip(), "month=2026-03").is_dir()
    assert main(["refresh", room_list, *folders, "--stride", "1"]) == 0
    assert main(["changes", store.root, "1"]) == 0
    assert collect_sorted_rows(store.read("report_changes"), "row_key", "change") == [
        ("2026-03-02|1", "added")
    ]


def test_store_and_retire_history(awkward_dir, store):
    assert main(["retire", store.root, "2099-01-01"]) == 1
    assert (
        main(["store", "history", f"{awkward_dir}/readings.parquet", store.root]) == 0
    )
    assert main(["retire", store.root, "2099-01-01"]) == 0
    assert (
        store.read("raw_readings").isEmpty()
        and not store.read("retired_hours").isEmpty()
    )
