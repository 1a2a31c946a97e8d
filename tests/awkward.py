"""Small synthetic versions of all input tables, with a high density of edge cases.

Timestamps span DST transitions, New Year, a leap day and the Unix epoch, and some include seconds
or microseconds. Values fall on rounding ties and comfort band boundaries. The data deliberately
contains duplicate rows and malformed text.
"""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from roomclime.settings import MEASURES, OUTDOOR_ROOM
from roomclime.sources.csv_files import HEADERS
from roomclime.sources.tables import SCHEMAS
from tests.support import HEADER, make_arrow_table, parse_ts

ROOMS = (
    OUTDOOR_ROOM,
    "Baño",
    "Ban\N{COMBINING TILDE}o",
    "BAÑO",
    ' Sala, "A"/2 ',
    "\N{SEEDLING}",
    "\N{FULLWIDTH LATIN CAPITAL LETTER Z}",
    "",
)
_SELECTABLE_ROOMS = (
    *ROOMS,
    *[OUTDOOR_ROOM] * 8,
    "One reading",
    "No valid reading",
    "Unknown",
    None,
)

_START_TIMES = [
    parse_ts(text)
    for text in (
        "1969-12-31 21:30",
        "2024-02-28 22:00",
        "2024-03-09 23:00",
        "2024-11-02 23:30",
        "2024-12-31 20:00",
        "2025-03-08 22:10",
    )
]
_STEPS = (0, 0, 1, 1, 1, 2, 5, 5, 15, 30, 30, 31, 60, 60)
_TEMPS = (
    18.0,
    24.0,
    24.04,
    17.95,
    20.25,
    20.15,
    20.05,
    20.125,
    21.005,
    -0.04,
    -0.0,
    -3.25,
    127.9,
)
_HUMIDITIES = (40.0, 60.0, 60.5, 39.5, 54.5, 55.9, 50.05, -0.7, 255.9)
_MISSING = (None, math.nan, math.inf, -math.inf)

_EDGE_CASE_NUMBERS = (
    *("+21.", ".5", "2.1E+01", " 19.5 ", "-0", "1e-400", "0" * 3000 + "21.5"),
    *(
        "",
        " ",
        "19,6",
        "68F",
        "2d",
        "NaN",
        "inf",
        "1e999",
        "0x1p3",
        "1.2.3",
        ".",
        "1e",
        "21\t",
    ),
    *("\N{FULLWIDTH DIGIT TWO}1", 'say "hi"', "9" * 3000 + "x"),
)
_EDGE_CASE_TIMES = (
    *("9/3/2025 2:30", " 29/02/2024 23:59:59 ", "01/01/2025 0:00:00"),
    *(
        "",
        "29/02/2025 10:00",
        "1/13/2025 10:00",
        "1/3/2025 24:00",
        "1/3/2025 10:60",
        "1/3/2025",
    ),
    *(
        "1/3/2025 10:00:60",
        "2024-06-03 10:15",
        "03/06/24 10:15",
        "1/3/2025  10:00",
        "1/3/2025 1:5",
    ),
)


def write_tables(output_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    readings = _generate_readings(rng)
    timestamps = [row[1] for row in readings if row[1] is not None]
    tables = {
        "readings": readings,
        "csv_lines": _generate_csv_lines(rng),
        "room_list": _build_room_list(),
        "upload_rows": _generate_upload_rows(rng, readings),
        "comfort_bands": [
            (1, "default", None, None, None, None),
            (2, "narrow", 20.25, 20.25, 39.5, None),
            (7, "reversed", 24.0, 18.0, 45.0, 60.0),
        ],
    }
    write_rows(output_dir, tables | _picks(rng, timestamps))


def write_empty_tables(output_dir: Path) -> None:
    write_rows(output_dir, dict.fromkeys(SCHEMAS, []))


def write_rows(output_dir: Path, tables: dict[str, list[tuple]]) -> None:
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), output_dir / f"{name}.parquet"
        )


def _generate_series(
    rng: random.Random, start: datetime, length: int, base_temp: float
) -> list[tuple]:
    rows, ts, repeats_left = [], start, 0
    for _ in range(length):
        ts += timedelta(minutes=61 if rng.random() < 0.02 else rng.choice(_STEPS))
        if rng.random() < 0.03:
            ts += timedelta(microseconds=rng.choice((1, 30_000_000, 59_999_999)))
        if repeats_left:
            repeats_left -= 1
        else:
            daily_cycle = math.sin(ts.hour * math.pi / 12)
            temp = round(
                base_temp + 2 * daily_cycle + rng.gauss(0, 0.2),
                rng.choice((0, 1, 2, 2, 3)),
            )
            rh = round(50 - 9 * daily_cycle + rng.gauss(0, 2), rng.choice((0, 1)))
            if rng.random() < 0.08:
                temp = rng.choice(_TEMPS)
                rh = rng.choice(_HUMIDITIES)
            repeats_left = rng.randrange(6, 20) if rng.random() < 0.03 else 0
        optional = [round(rng.uniform(-2, 12), 3) for _ in range(3)]
        rows.append((ts, temp, rh, *optional))
    return rows


def _generate_readings(rng: random.Random) -> list[tuple]:
    def corrupt(value: float, probability: float) -> float | None:
        return rng.choice(_MISSING) if rng.random() < probability else value

    rows = [
        (
            room,
            ts,
            corrupt(temp, 0.02),
            corrupt(rh, 0.02),
            *[corrupt(x, 0.3) for x in optional],
        )
        for index, room in enumerate(ROOMS)
        for start in (
            _START_TIMES if room == OUTDOOR_ROOM else rng.sample(_START_TIMES, 3)
        )
        for ts, temp, rh, *optional in _generate_series(
            rng, start, 110, 19 + 0.5 * index
        )
    ]
    rows += rng.choices(rows, k=150)
    rows += [(OUTDOOR_ROOM, parse_ts("2025-03-09 02:30"), 20.25, 54.5)] * 1500
    rows += [("One reading", parse_ts("2025-01-05 23:59:59"), -0.04, -0.7)]
    rows += [
        ("No valid reading", None, 20.0, 50.0),
        ("No valid reading", _START_TIMES[1], math.nan, 50.0),
    ]
    rng.shuffle(rows)
    return rows


def _generate_csv_fields(rng: random.Random, ts: datetime, *values: float) -> list[str]:
    formatted_ts = rng.choice(
        (f"{ts:%d/%m/%Y %H:%M}", f"{ts.day}/{ts.month}/{ts.year} {ts.hour}:{ts:%M:%S}")
    )
    numbers = [
        rng.choice(_EDGE_CASE_NUMBERS) if rng.random() < 0.07 else str(x)
        for x in values
    ]
    return [
        rng.choice(_EDGE_CASE_TIMES) if rng.random() < 0.1 else formatted_ts,
        *numbers,
    ]


def _generate_csv_lines(rng: random.Random) -> list[tuple]:
    def to_csv(fields: list[str]) -> str:
        quoted = ['"' + field.replace('"', '""') + '"' for field in fields]
        omit_quotes = [
            rng.random() < 0.8 and not set(field) & set('",') for field in fields
        ]
        return ",".join(
            raw if omit else escaped
            for raw, escaped, omit in zip(fields, quoted, omit_quotes)
        )

    def generate_export(headers: list[str], start: datetime) -> list[str]:
        lines = [to_csv(headers)]
        for row in _generate_series(rng, start, 120, 21):
            fields_by_header = dict(
                zip(HEADERS.values(), _generate_csv_fields(rng, *row))
            )
            fields = [fields_by_header.pop(header, '1, "2"') for header in headers]
            edge_cases = [
                "",
                "  ",
                ",,,",
                lines[0],
                lines[-1],
                to_csv(fields[:2]),
                to_csv([*fields, "7"]),
            ]
            lines.append(
                rng.choice(edge_cases) if rng.random() < 0.12 else to_csv(fields)
            )
        return lines

    headers = list(HEADERS.values())
    bom_lines = generate_export(["Nota, libre", *headers], _START_TIMES[4])
    files = {
        "plain.csv": generate_export(headers, _START_TIMES[5]),
        "año 1/baño 100%+ (2).csv": generate_export(headers[::-1], _START_TIMES[2]),
        "a%20b/[marked].csv": [
            "\N{ZERO WIDTH NO-BREAK SPACE}" + bom_lines[0],
            *bom_lines[1:],
        ],
        "repeated header.csv": generate_export([*headers, headers[1]], _START_TIMES[1]),
        "_unlisted: 1.txt": generate_export(headers, _START_TIMES[0]),
        "header only.csv": [HEADER],
        "nothing valid.csv": [HEADER, "x,y,z"],
        "misspelt.csv": [HEADER.replace("℃", "°C"), "1/3/2025 8:00,20,50,9,1,8"],
        "header on line 2.csv": ["", HEADER, "1/3/2025 8:00,20,50,9,1,8"],
    }
    rows = [
        (path, line_no, text)
        for path, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    rows.append(("no line 1.csv", 2, HEADER))
    rng.shuffle(rows)
    return rows


def _build_room_list() -> list[tuple]:
    return [
        (1, "Baño", "plain.csv"),
        (2, "Baño", "año 1/baño 100%+ (2).csv"),
        (4, "Baño", "misspelt.csv"),
        (5, "Baño", "absent.csv"),
        (6, ' Sala, "A"/2 ', "plain.csv"),
        (7, "New \N{SEEDLING}", "plain.csv"),
        (8, OUTDOOR_ROOM, "a%20b/[marked].csv"),
        (9, "", "repeated header.csv"),
        (10, "BAÑO", "header only.csv"),
        (11, "\N{SEEDLING}", "nothing valid.csv"),
        (12, "Refused", "no line 1.csv"),
        (13, "Absent", "PLAIN.csv"),
    ]


def _generate_upload_rows(rng: random.Random, readings: list[tuple]) -> list[tuple]:
    rows = []
    for upload_id in rng.sample(range(1000), 60):
        room = rng.choice((*ROOMS[:5], "#Only\\,\r\nuploads\0\t"))
        start = rng.choice(_START_TIMES[4:]) + timedelta(
            minutes=15 * rng.randrange(150)
        )
        series = _generate_series(rng, start, 12, 22.5)
        existing_timestamps = [
            row[1] for row in readings if row[0] == room and row[1] is not None
        ]
        series += [
            (ts, *series[0][1:]) for ts in existing_timestamps[: rng.randrange(4)]
        ]
        hour_start = series[0][0].replace(minute=0, second=0, microsecond=0)
        delay = timedelta(
            hours=rng.choice((-2, 3, 25, 25, 26, 900)), seconds=rng.randrange(2)
        )
        lines = [
            [field or None for field in _generate_csv_fields(rng, *row)]
            for row in series
        ]
        batch = [
            (upload_id, line_no, room, hour_start + delay, *fields)
            for line_no, fields in enumerate(lines, 1)
        ]
        rows += batch * rng.choice((1, 1, 1, 2))
    rng.shuffle(rows)
    return rows


def _picks(rng: random.Random, timestamps: list[datetime]) -> dict[str, list[tuple]]:
    def random_room() -> str | None:
        return rng.choice(_SELECTABLE_ROOMS)

    def random_ts() -> datetime | None:
        shifted = rng.choice(timestamps) + timedelta(
            days=rng.choice((0, 0, 0, 0, 1, -7, 40))
        )
        return rng.choice(
            (shifted, shifted.replace(minute=0, second=0, microsecond=0), None)
        )

    def random_list(choices: tuple) -> list | None:
        return None if rng.random() < 0.15 else rng.choices(choices, k=rng.randrange(6))

    def random_choice(*choices):
        return rng.choice(choices)

    ids = range(120)
    return {
        "day_picks": [
            (i, random_room(), (ts := random_ts()) and ts.date()) for i in ids
        ],
        "period_picks": [
            (
                i,
                random_room(),
                random_choice("week", "month", "Week", "day", None),
                random_choice(-1, 0, 1, 2, 2**31 - 1, None),
            )
            for i in ids
        ],
        "trend_picks": [
            (
                i,
                random_room(),
                random_list((*MEASURES, "TEMP", None)),
                random_ts(),
                random_ts(),
            )
            for i in ids
        ],
        "compare_picks": [
            (
                i,
                random_list(_SELECTABLE_ROOMS),
                random_choice("temp", "rh", "dpt", None),
                random_choice("day", "week", "month", "year", "hour", None),
            )
            for i in ids
        ],
    }
