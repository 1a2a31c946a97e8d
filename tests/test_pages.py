"""Tests of the page queries on a small dataset, with hand-calculated expected rows."""

from datetime import date

import pytest

from tests.support import parse_ts

MON, TUE = date(2025, 3, 3), date(2025, 3, 4)

# Room A has one reading in February, a full Monday, and one reading in April after a gap.
# Monday's sampled points are its 1st, 6th and 11th valid readings. The 6th needs a timestamp tie-break.
READINGS = [
    ("A", "2025-02-10 08:00", 30.0, 70.0),
    ("A", "2025-03-03 08:00", 20.15, 40.5, 9.25, 1.125, None),
    *[("A", f"2025-03-03 08:0{minute}", 20.0, 50.0) for minute in (1, 2, 3)],
    ("A", "2025-03-03 08:30", 24.04, 60.4, float("nan"), None, 8.0),
    ("A", "2025-03-03 08:30", 20.0, 50.0),
    *[("A", f"2025-03-03 09:0{minute}", 22.0, 50.0) for minute in range(4)],
    ("A", "2025-03-03 23:59:59", 17.0, 55.9),
    ("A", "2025-03-04 08:00", None, 50.0),
    ("A", "2025-04-01 00:00", -0.04, 39.9),
    ("B", "2025-03-04 08:00", 18.0, 60.0),
    ("Never valid", None, 20.0, 50.0),
]

DAY_SELECTIONS = [
    (1, "A", MON),
    (2, "A", MON),
    (3, "A", None),
    (4, "A", TUE),
    (5, "A", date(2025, 3, 12)),
    (6, "A", date(2020, 1, 1)),
    (7, "a", MON),
    (8, None, MON),
    (9, "Never valid", None),
]

APRIL_POINT = ("A", date(2025, 4, 1), 0, "00:00", 0.0, 40.0, None, None, None)


@pytest.fixture
def page(answer):
    return lambda name, **picks: answer(
        name, READINGS, **{"day_picks": DAY_SELECTIONS} | picks
    )


def test_day_catalogue(page):
    first_day = date(2025, 2, 10)
    last_day = date(2025, 4, 1)
    assert page("day_catalogue") == [
        ("A", first_day, "10/02/2025", first_day, last_day),
        ("A", MON, "03/03/2025", first_day, last_day),
        ("A", last_day, "01/04/2025", first_day, last_day),
        ("B", TUE, "04/03/2025", TUE, TUE),
    ]


def test_day_slice(page):
    assert page("day_slice") == [
        ("A", MON, 0, "08:00", 20.1, 40.0, 9.2, 1.12, None),
        ("A", MON, 1, "08:30", 24.0, 60.0, None, None, 8.0),
        ("A", MON, 2, "23:59", 17.0, 56.0, None, None, None),
        APRIL_POINT,
    ]


def test_latest_day(page):
    assert page("latest_day") == [
        APRIL_POINT,
        ("B", TUE, 0, "08:00", 18.0, 60.0, None, None, None),
    ]


def test_single_day_grid(page):
    # Monday's 09:00 hour has readings but no sampled point.
    monday_row = ("A", MON, "03/03/2025", *[None] * 8, 22.05, *[None] * 14, 17.0)
    last_day_row = ("A", date(2025, 4, 1), "01/04/2025", 0.0, *[None] * 23)
    assert page("single_day_grid") == [
        (1, *monday_row),
        (2, *monday_row),
        (3, *last_day_row),
    ]


def test_day_vs_typical(page):
    # The 08:00 hour has seven readings, which sum to 154.19 degrees and 370.9% humidity.
    typical_means = {
        0: (-0.04, 39.9),
        8: (22.03, 53.0),
        9: (22.0, 50.0),
        23: (17.0, 55.9),
    }
    monday_means = {8: (22.05, 50.0), 23: (17.0, 56.0)}
    nulls = (None, None)
    assert page("day_vs_typical") == [
        (pick_id, hour, *typical_means.get(hour, nulls), *day_means.get(hour, nulls))
        for pick_id, day_means in enumerate(
            [monday_means, monday_means, {}, {}, {}, {}], 1
        )
        for hour in range(24)
    ]


def test_day_drilldown(page):
    # The second point rounds onto the comfort band boundary. Unrounded, 9 of 13 readings are in band.
    assert page("day_drilldown") == [
        (1, MON, 3, 66.7, 69.2),
        (2, MON, 3, 66.7, 69.2),
        (3, date(2025, 2, 10), 0, None, 69.2),
        (4, MON, 0, None, 69.2),
        (5, date(2025, 3, 31), 0, None, 69.2),
        (6, date(2025, 2, 10), 0, None, 69.2),
    ]


def test_period_at(page):
    picks = [
        (1, "A", None, None),
        (2, "A", "month", 1),
        (3, "A", "week", 3),
        (4, "A", "week", -1),
        (5, "A", "Week", 0),
        (6, None, "week", 0),
    ]
    feb_ts = parse_ts("2025-02-10 08:00")
    apr_ts = parse_ts("2025-04-01 00:00")
    first_ts, peak_ts, last_ts = (
        parse_ts(f"2025-03-03 {time}") for time in ("08:00", "08:30", "23:59:59")
    )
    actual = page("period_at", period_picks=picks)
    assert [row[:6] for row in actual] == [
        (1, "A", "week", 0, 3, date(2025, 2, 10)),
        (2, "A", "month", 1, 3, date(2025, 3, 1)),
        (3, "A", "week", 2, 3, date(2025, 3, 31)),
    ]
    assert [row[6:] for row in actual] == [
        (30.0, feb_ts, 30.0, feb_ts, 70, feb_ts, 70, feb_ts),
        (24.0, peak_ts, 17.0, last_ts, 60, peak_ts, 40, first_ts),
        (0.0, apr_ts, 0.0, apr_ts, 39, apr_ts, 39, apr_ts),
    ]


def test_hourly_trend(page):
    mon_8am = parse_ts("2025-03-03 08:00")
    mon_9am = parse_ts("2025-03-03 09:00")
    apr_ts = parse_ts("2025-04-01 00:00")
    picks = [
        (1, "A", ["vpd", "temp", "vpd", "TEMP", None], mon_8am, mon_9am),
        (2, "A", None, parse_ts("2025-03-03 23:00:01"), None),
        (3, "B", ["rh"], None, None),
        (4, "A", [], None, None),
        (5, "A", None, mon_9am, mon_8am),
        (6, None, None, None, None),
    ]
    assert page("hourly_trend", trend_picks=picks) == [
        (1, "temp", mon_8am, 20.7, 18.0, 24.0),
        (1, "temp", mon_9am, 22.0, 18.0, 24.0),
        (1, "vpd", mon_8am, 1.125, None, None),
        (1, "vpd", mon_9am, None, None, None),
        (2, "rh", apr_ts, 39.9, None, None),
        (2, "temp", apr_ts, -0.04, 18.0, 24.0),
        (3, "rh", parse_ts("2025-03-04 08:00"), 60.0, None, None),
    ]


def test_rooms_side_by_side(page):
    # Monday's hourly means are 20.7, 22 and 17 degrees, and 50.2 (a rounding tie), 50 and 55.9%.
    picks = [
        (1, ["B", "A", None, "a", "B"], None, None),
        (2, ["A", "B"], "rh", "week"),
        (3, ["A"], "temp", "year"),
        (4, [], None, None),
        (5, None, None, None),
        (6, ["A"], "dpt", None),
        (7, ["A"], None, "hour"),
    ]
    assert page("rooms_side_by_side", compare_picks=picks) == [
        (1, "2025-02", [None, 30.0, None, None, None]),
        (1, "2025-03", [18.0, 19.9, None, None, 18.0]),
        (1, "2025-04", [None, -0.04, None, None, None]),
        (2, "2025-02-10", [70.0, None]),
        (2, "2025-03-03", [52.03, 60.0]),
        (2, "2025-03-31", [39.9, None]),
        (3, "2025", [17.93]),
    ]


def test_room_overview(page):
    actual = page("room_overview")
    assert [row[:3] for row in actual] == [
        ("A", "Del 10/02/2025 al 01/04/2025 · 13 lecturas", "31/03/2025 – 06/04/2025"),
        ("B", "Del 04/03/2025 al 04/03/2025 · 1 lecturas", "03/03/2025 – 09/03/2025"),
    ]
    assert [row[3:] for row in actual] == [
        ("0.0 °C", "0.0 °C", "39%", "39%", 69.2, 76.9, 69.2, date(2025, 4, 1)),
        ("18.0 °C", "18.0 °C", "60%", "60%", 100.0, 100.0, 100.0, TUE),
    ]
