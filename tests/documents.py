"""Build the expected nested report for each room from the nine flat tables, in pure Python."""

from collections.abc import Mapping
from datetime import date, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa

HOURS = [f"{hour:02d}:00" for hour in range(24)]


def expected_reports(tables: Mapping[str, pa.Table]) -> dict[str, dict]:
    rows = {name: table.to_pylist() for name, table in tables.items()}
    return {
        room: _build_report(
            {name: [row for row in rows[name] if row["room"] == room] for name in rows}
        )
        for room in tables["room_summary"]["room"].to_pylist()
    }


def _build_report(rows_by_table: dict[str, list[dict]]) -> dict:
    def sort_rows(table: str, *sort_keys: str) -> list[dict]:
        return sorted(rows_by_table[table], key=itemgetter(*sort_keys))

    def group_rows(table: str, group_key: str, sort_key: str) -> list[list[dict]]:
        return [
            list(group)
            for _, group in groupby(
                sort_rows(table, group_key, sort_key), itemgetter(group_key)
            )
        ]

    hourly_rows = sort_rows("hourly_rollup", "hour_start")
    day_rows = group_rows("day_hour_grid", "day", "hour")
    month_rows = group_rows("month_hour_grid", "month_of_year", "hour")
    return {
        "summary": _build_record(rows_by_table["room_summary"][0]),
        "weeks": [
            _build_week(row) for row in sort_rows("weekly_extremes", "week_start")
        ],
        "months": [
            _build_record(row, "month_start")
            for row in sort_rows("monthly_extremes", "month_start")
        ],
        "hourly": {"t": [f"{row['hour_start']:%Y-%m-%dT%H:%M}" for row in hourly_rows]}
        | _build_arrays(
            hourly_rows, "temp", "temp_min", "temp_max", "rh", "dpt", "vpd", "abs_hum"
        ),
        "daily_detail": {
            str(points[0]["day"]): _build_arrays(
                points, "hm", "temp", "rh", "dpt", "vpd", "abs_hum"
            )
            for points in group_rows("daily_detail", "day", "point_no")
        },
        "heatmap": {"days": [str(cells[0]["day"]) for cells in day_rows]}
        | _build_matrix(day_rows),
        "heatmap_month": {"months": [cells[0]["month_name"] for cells in month_rows]}
        | _build_matrix(month_rows),
        "pattern": {"hours": HOURS}
        | _build_arrays(sort_rows("typical_day", "hour"), "temp", "rh"),
        "comfort": _build_record(rows_by_table["comfort_share"][0]),
    }


def _format_value(value):
    if isinstance(value, datetime):
        return f"{value:%d/%m/%Y %H:%M}"
    return f"{value:%d/%m/%Y}" if isinstance(value, date) else value


def _build_record(row: dict, *exclude: str) -> dict:
    return {
        name: _format_value(value)
        for name, value in row.items()
        if name not in ("room", *exclude)
    }


def _build_week(row: dict) -> dict:
    start, end = row["week_start"], row["week_end"]
    bounds = {
        "start": _format_value(start),
        "end": _format_value(end),
        "start_iso": str(start),
        "end_iso": str(end),
    }
    return _build_record(row, "week_start", "week_end") | bounds


def _build_arrays(rows: list[dict], *columns: str) -> dict:
    return {name.removesuffix("_hum"): [row[name] for row in rows] for name in columns}


def _build_matrix(cell_rows: list[list[dict]]) -> dict:
    return {
        "hours": HOURS,
        "z": [[cell["temp"] for cell in cells] for cells in cell_rows],
    }
