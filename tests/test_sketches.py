"""Tests that approximate operators stay within their error bounds, checked against exact counts."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from roomclime.queries import analysis, loading
from tests.support import collect_sorted_rows, run_reference_sql


def check_percentiles(
    result_df, groups: dict[tuple, list[float]], quantiles: tuple[float, ...]
):
    actual = {row[:-4]: row[-4:] for row in collect_sorted_rows(result_df)}
    assert actual.keys() == groups.keys()
    for key, (n, *estimates) in actual.items():
        values = sorted(groups[key])
        assert n == len(values)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(quantiles, estimates):
            lower_rank = bisect_left(values, estimate)
            upper_rank = bisect_right(values, estimate)
            assert lower_rank < upper_rank
            assert lower_rank <= (quantile + 0.01) * n
            assert upper_rank >= (quantile - 0.01) * n


def group_temps_by_hour(readings) -> dict[tuple, list[float]]:
    groups = defaultdict(list)
    for room, ts, temp in collect_sorted_rows(readings, "room", "ts", "temp"):
        groups[room, ts.hour].append(temp)
    return groups


def test_approx_monthly_range_is_within_error_bounds(spark, any_dir):
    groups = defaultdict(list)
    for room, ts, temp, rh, *_ in collect_sorted_rows(
        run_reference_sql("valid_readings", any_dir)
    ):
        groups[room, ts.date().replace(day=1), "temp"].append(temp)
        groups[room, ts.date().replace(day=1), "rh"].append(rh)
    check_percentiles(
        analysis.approx_monthly_range(spark, any_dir), groups, (0.05, 0.5, 0.95)
    )


def test_approx_typical_day_bands_are_within_error_bounds(spark, any_dir):
    groups = group_temps_by_hour(run_reference_sql("all_readings", any_dir))
    check_percentiles(
        loading.approx_typical_day_bands(spark, any_dir), groups, (0.1, 0.5, 0.9)
    )
