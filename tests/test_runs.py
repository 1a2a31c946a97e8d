"""Tests of run detection (gaps and islands) against a sequential scan of each room's series."""

from datetime import timedelta
from itertools import groupby, pairwise

import pytest

from roomclime.operators import comfort, quality
from roomclime.queries import inputs
from tests.support import assert_same_rows, parse_ts, make_readings, collect_sorted_rows


@pytest.fixture(scope="module")
def readings(spark, awkward_dir):
    return inputs.readings(spark, awkward_dir)


@pytest.fixture(scope="module")
def rows(readings):
    return collect_sorted_rows(readings, "room", "ts", "temp", "rh")


def is_outside(row) -> bool:
    return not (18 <= row[2] <= 24 and 40 <= row[3] <= 60)


def expected_runs(rows, gap_minutes, state_fn=lambda row: None) -> list[list[tuple]]:
    runs = []
    for row in rows:
        prev_row = runs[-1][-1] if runs else None
        is_same_group = prev_row and (prev_row[0], state_fn(prev_row)) == (
            row[0],
            state_fn(row),
        )
        if is_same_group and row[1] - prev_row[1] <= timedelta(minutes=gap_minutes):
            runs[-1].append(row)
        else:
            runs.append([row])
    return runs


def episode(chain) -> tuple:
    rooms, times, temps, humidities = zip(*chain)
    extremes = (min(temps), max(temps), min(humidities), max(humidities))
    return (rooms[0], times[0], times[-1], len(chain), *extremes)


@pytest.mark.parametrize("gap", [7, 30, 2000])
def test_comfort_alerts(readings, rows, gap):
    expected = map(episode, expected_runs(filter(is_outside, rows), gap))
    assert_same_rows(comfort.comfort_alerts(readings, max_gap_minutes=gap), expected)


@pytest.mark.parametrize("gap", [7, 2000])
def test_comfort_excursions(readings, rows, gap):
    out_of_band_keys = {row[:2] for row in rows if is_outside(row)}
    runs = expected_runs(rows, gap, lambda row: row[:2] in out_of_band_keys)
    expected = [episode(run) for run in runs if run[0][:2] in out_of_band_keys]
    assert_same_rows(
        comfort.comfort_excursions(readings, max_gap_minutes=gap), expected
    )


@pytest.mark.parametrize("gap", [7, 2000])
def test_logging_gaps_and_covered_minutes(readings, rows, gap):
    minute = timedelta(minutes=1)
    expected_gaps = []
    expected_coverage = []
    for room, group in groupby(rows, lambda row: row[0]):
        intervals = list(pairwise(sorted({row[1] for row in group})))
        expected_gaps += [
            (room, a, b, (b - a) // minute)
            for a, b in intervals
            if b - a > gap * minute
        ]
        durations = [b - a if b - a <= gap * minute else minute for a, b in intervals]
        expected_coverage.append((room, sum(durations, minute) / minute))
    assert_same_rows(
        quality.logging_gaps(readings, gap).drop("empty_hours"), expected_gaps
    )
    weighted_df = comfort.comfort_time_weighted(readings, max_gap_minutes=gap)
    assert_same_rows(
        weighted_df.select("room", "covered_minutes"),
        expected_coverage,
        tolerance=1e-12,
    )


@pytest.mark.parametrize("minutes", [0, 90, 180, 240])
def test_stuck_probes(readings, rows, minutes):
    expected = [
        (*episode(run)[:4], *run[0][2:])
        for run in expected_runs(rows, 60, lambda row: row[2:])
        if run[-1][1] - run[0][1] >= timedelta(minutes=minutes)
    ]
    assert expected
    assert_same_rows(quality.stuck_probes(readings, minutes), expected)


def test_multi_day_run_is_not_split(spark):
    start = parse_ts("2024-12-30 10:59")
    rows = [("A", start + timedelta(hours=step), 30.0, 50.0) for step in range(100)]
    readings = make_readings(spark, [("A", "2024-12-30 10:58", 20.0, 50.0), *rows])
    expected = [(start, rows[-1][1], 100)]
    assert (
        collect_sorted_rows(quality.stuck_probes(readings), "start_ts", "end_ts", "n")
        == expected
    )
    assert (
        collect_sorted_rows(
            comfort.comfort_excursions(readings), "start_ts", "end_ts", "n"
        )
        == expected
    )
