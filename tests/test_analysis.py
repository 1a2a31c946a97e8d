"""Tests for comparison, ranking and trend queries on small inputs with hand-computed results."""

from datetime import date, timedelta

import pytest

from roomclime.settings import OUTDOOR_ROOM
from tests.support import parse_ts

MARCH, DAY = date(2025, 3, 1), date(2025, 3, 3)


def test_five_minute_means(answer):
    readings = [
        ("A", "2025-03-03 08:00", 20.0, 50.0),
        ("A", "2025-03-03 08:04:59", 20.01, 50.3),
        ("A", "2025-03-03 08:05", 21.0, 51.0),
        ("A", "2025-03-03 08:05", 21.0, 51.0),
        ("A", "2025-03-03 08:10", 22.0, None),
    ]
    assert answer("five_minute_means", readings) == [
        ("A", parse_ts("2025-03-03 08:00"), 2, 20.0, 50.2),
        ("A", parse_ts("2025-03-03 08:05"), 2, 21.0, 51.0),
    ]


def test_comfort_by_band(answer):
    values = [(18.0, 40.0), (24.0, 60.1), (24.01, 50.0)]
    readings = [("A", "2025-03-31 23:59", *value) for value in values] + [
        ("A", "2025-04-01", 5.0, 5.0)
    ]
    bands = [
        (1, "default"),
        (2, "warm", 24.0, 30.0, None, 70.0),
        (3, "reversed", 24.0, 18.0, 0.0),
    ]
    assert answer("comfort_by_band", readings, comfort_bands=bands) == [
        (1, "A", MARCH, 3, 66.7, 66.7, 33.3),
        (1, "A", date(2025, 4, 1), 1, 0.0, 0.0, 0.0),
        (2, "A", MARCH, 3, 66.7, 100.0, 66.7),
        (2, "A", date(2025, 4, 1), 1, 0.0, 0.0, 0.0),
        (3, "A", MARCH, 3, 0.0, 66.7, 0.0),
        (3, "A", date(2025, 4, 1), 1, 0.0, 100.0, 0.0),
    ]


@pytest.mark.parametrize("huge", [False, True])
def test_comfort_by_band_handles_many_bands(answer, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    readings = [("A", "2025-03-03", float(temp), 50.0) for temp in range(1, 1001)] * 2
    bands = [
        (max_temp, "up to its id", 0.0, float(max_temp)) for max_temp in range(1001)
    ]
    assert answer("comfort_by_band", readings, comfort_bands=bands) == [
        (max_temp, "A", MARCH, 2000, max_temp / 10, 100.0, max_temp / 10)
        for max_temp in range(1001)
    ]


def test_least_comfortable_rooms(answer):
    in_band = ("2025-03-03", 24.0, 40.0)
    out_of_band = ("2025-03-03", 24.01, 40.0)
    readings = [(room, *in_band) for room in "aBCDEFGHI"] + [
        (room, *out_of_band) for room in "IYZZ"
    ]
    ranked = [
        ("Z", 2, 0.0),
        ("Y", 1, 0.0),
        ("I", 2, 50.0),
        *[(room, 1, 100.0) for room in "BCDEFGH"],
    ]
    assert answer("least_comfortable_rooms", readings) == [
        (MARCH, rank, *row) for rank, row in enumerate(ranked, 1)
    ]


def test_extreme_days(answer):
    # Days 2 and 3 tie after rounding, and all days but the last tie on humidity.
    temps = {1: 19.0, 2: 22.001, 3: 22.004, 4: 18.0, 5: 25.0, 6: 20.0}
    readings = [
        ("A", f"2025-03-0{day}", temp, 50.0 + (day == 6)) for day, temp in temps.items()
    ]
    ranked = {
        "coldest": [(4, 18.0), (1, 19.0), (6, 20.0), (2, 22.0), (3, 22.0)],
        "dampest": [(6, 51.0), (1, 50.0), (2, 50.0), (3, 50.0), (4, 50.0)],
        "driest": [(1, 50.0), (2, 50.0), (3, 50.0), (4, 50.0), (5, 50.0)],
        "warmest": [(5, 25.0), (2, 22.0), (3, 22.0), (6, 20.0), (1, 19.0)],
    }
    assert answer("extreme_days", readings) == [
        ("A", kind, rank, date(2025, 3, day), value)
        for kind, days in ranked.items()
        for rank, (day, value) in enumerate(days, 1)
    ]


def test_unusual_hours(answer):
    readings = [
        ("A", "2024-03-20 08:00", 18.1, 50.0),
        ("A", "2025-03-03 08:59", 22.1, 50.0),
        ("A", "2025-03-03 09:00", 18.1, 50.0),
        ("A", "2025-03-04 09:00", 21.9, 50.0),
        ("A", "2025-04-03 08:00", 40.0, 50.0),
    ]
    assert answer("unusual_hours", readings) == [
        ("A", date(2024, 3, 20), 8, 18.1, 20.1, -2.0),
        ("A", DAY, 8, 22.1, 20.1, 2.0),
    ]


def test_rolling_day_trend(answer):
    temps = {"03 08:30": -1.0, "04 07:00": -1.01, "04 08:00": 3.0, "09 08:00": 5.0}
    readings = [("A", f"2025-03-{time}", temp, 50.0) for time, temp in temps.items()]
    assert answer("rolling_day_trend", readings) == [
        ("A", parse_ts("2025-03-03 08:00"), -1.0, 1, -1.0, -1.0, -1.0),
        ("A", parse_ts("2025-03-04 07:00"), -1.01, 2, -1.01, -1.01, -1.0),
        ("A", parse_ts("2025-03-04 08:00"), 3.0, 2, 1.0, -1.01, 3.0),
        ("A", parse_ts("2025-03-09 08:00"), 5.0, 1, 5.0, 5.0, 5.0),
    ]


def test_indoor_outdoor_gap(answer):
    indoor_readings = [
        ("A", "2025-03-03 08:00", 20.0, 50.0),
        ("A", "2025-03-03 09:00", 20.01, 50.0),
        ("A", "2025-03-03 10:00", 99.0, 50.0),
        ("B", "2025-03-04 08:00", 20.0, 50.0),
    ]
    outdoor_readings = [
        (OUTDOOR_ROOM, "2025-03-03 08:59", -1.0, 80.0),
        (OUTDOOR_ROOM, "2025-03-03 08:59", -3.0, 80.0),
        (OUTDOOR_ROOM, "2025-03-03 09:30", -2.01, 80.1),
    ]
    assert answer("indoor_outdoor_gap", indoor_readings + outdoor_readings) == [
        ("A", DAY, 2, 20.01, -2.01, 22.01, -30.05)
    ]
    assert answer("indoor_outdoor_gap", indoor_readings) == []


def test_outdoor_response_fit(answer):
    def make_hourly_series(room: str, temps, lag: int = 0) -> list[tuple]:
        hours = enumerate(temps, lag)
        return [
            (room, parse_ts("2025-03-03") + timedelta(hours=hour), temp, 50.0)
            for hour, temp in hours
        ]

    # The outdoor series has a five-hour period, so lags of 3 and 8 hours tie.
    outdoor_temps = [0.0, 4.0, 2.0, 10.0, 6.0] * 8
    indoor_temps = [15 + temp / 2 for temp in outdoor_temps]
    readings = make_hourly_series(OUTDOOR_ROOM, outdoor_temps) + make_hourly_series(
        "Follows", indoor_temps, 3
    )
    readings += make_hourly_series(
        "Just enough", indoor_temps[:24]
    ) + make_hourly_series("Too few", indoor_temps[:23])
    result = answer(
        "outdoor_response_fit", readings + make_hourly_series("Constant", [20.0] * 40)
    )
    assert [row[:3] for row in result] == [("Follows", 3, 40), ("Just enough", 0, 24)]
    assert [row[3:] for row in result] == [pytest.approx((0.5, 15, 1))] * 2


def test_room_spread(answer):
    temps = dict(zip("aBCDEFGHIJk", [1, 1, 3, 4, 5, 6, 7, 8, 9, 11, 11]))
    readings = [
        (room, "2025-03-03 08:00", float(temp), 50.0) for room, temp in temps.items()
    ]
    readings += [("a", "2025-03-04 08:00", 20.0, 50.0)] * 3 + [
        ("a", "2025-03-04 09:00", 20.01, 50.0)
    ]
    assert answer("room_spread", readings) == [
        (DAY, 11, 1.0, 1.0, 6.0, 11.0, 11.0, "B", "J"),
        (date(2025, 3, 4), 1, *[20.01] * 5, "a", "a"),
    ]


def test_year_over_year(answer):
    readings = [
        ("A", "2023-04-01 08:00", 10.0, 40.0),
        ("A", "2024-03-31 22:00", 20.0, 50.0),
        ("A", "2024-03-31 23:00", 20.01, 50.1),
        ("A", "2025-03-01 00:00", 20.0, 55.0),
        ("A", "2025-04-01 00:00", 12.0, 42.0),
    ]
    assert answer("year_over_year", readings) == [
        ("A", date(2023, 4, 1), 10.0, 40.0, None, None),
        ("A", date(2024, 3, 1), 20.01, 50.05, None, None),
        ("A", MARCH, 20.0, 55.0, -0.01, 4.95),
        ("A", date(2025, 4, 1), 12.0, 42.0, None, None),
    ]
