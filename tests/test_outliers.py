"""Tests for the iterative operators against exact-arithmetic Python reference implementations."""

from collections import defaultdict
from fractions import Fraction
from statistics import mean, median, pvariance

import pytest

from roomclime.operators.despike import despiked_extremes
from roomclime.queries import analysis
from tests.support import (
    assert_same_rows,
    make_readings,
    collect_sorted_rows,
    run_reference_sql,
)


def expected_clipping_stats(temps: list[float]) -> tuple:
    inliers, passes = list(map(Fraction, temps)), 0
    while passes < 10:
        mean_temp, squared_threshold = mean(inliers), Fraction(49, 4) * pvariance(
            inliers
        )
        remaining = [
            temp for temp in inliers if (temp - mean_temp) ** 2 <= squared_threshold
        ]
        if len(remaining) == len(inliers):
            break
        inliers, passes = remaining, passes + 1
    return len(temps), len(inliers), passes, float(min(inliers)), float(max(inliers))


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(("spikes", "passes"), [([], 1), ([99.0, 9999.0], 3)])
def test_sigma_clipping_stops_on_convergence(spark, plans_run, spikes, passes):
    temps = [20.0 + i / 10 for i in range(30)] + spikes
    result = despiked_extremes(
        make_readings(spark, [("A", "2025-01-01", t, 50.0) for t in temps])
    )
    assert collect_sorted_rows(result, "n_kept", "rounds") == [(30, passes - 1)]
    assert sum("SQRT" in plan for plan in plans_run) == passes


def test_sigma_clipping_edge_cases(spark):
    cases = {
        "all equal": [0.1] * 30,
        "exactly on the limit": [20.1] * 49 + [23.3] * 4,
        "just past the limit": [20.1] * 50 + [23.3] * 4,
        "more spikes than passes": [20.0, 21.0] * 20
        + [10.0**power for power in range(3, 39, 3)],
    }
    rows = [
        (room, "2025-01-01", temp, 50.0)
        for room, temps in cases.items()
        for temp in temps
    ]
    result = despiked_extremes(make_readings(spark, rows))
    expected = [
        (room, *expected_clipping_stats(temps)) for room, temps in cases.items()
    ]
    assert_same_rows(result.drop("month_start"), expected)
    assert [passes for _, passes in collect_sorted_rows(result, "room", "rounds")] == [
        0,
        0,
        1,
        10,
    ]


def test_median_polish(spark, any_dir):
    grid = collect_sorted_rows(run_reference_sql("day_hour_grid", any_dir))
    temps = {tuple(cell): temp for *cell, temp in grid if temp is not None}
    residuals = {cell: Fraction(str(temp)) for cell, temp in temps.items()}
    effects = defaultdict(Fraction)
    for axis in (1, 2) * 4:
        groups = defaultdict(list)
        for cell in residuals:
            groups[cell[0], cell[axis]].append(cell)
        for group_key, cells in groups.items():
            group_median = median(residuals[cell] for cell in cells)
            effects[group_key] += group_median
            residuals.update({cell: residuals[cell] - group_median for cell in cells})
    expected = []
    for (room, day, hour), temp in temps.items():
        components = effects[room, day], effects[room, hour], residuals[room, day, hour]
        expected.append((room, day, hour, temp, *map(float, components)))
    assert_same_rows(analysis.heatmap_median_polish(spark, any_dir), expected)
