"""Tests of the rounding functions and exact means against Python's exact arithmetic."""

import math
import random
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from roomclime.functions import figures
from roomclime.functions.aggregates import mean_of_rounded
from roomclime.functions.labels import count_label, number_label
from roomclime.functions.rounding import (
    round_binary,
    round_binary_away,
    round_scaled,
    truncate,
)
from roomclime.operators.tallies import aggregate_by_keys
from tests.support import make_dataframe, collect_sorted_rows


def apply(spark, values, column_fn, *args) -> list:
    indexed_df = make_dataframe(spark, enumerate(values), "i int, x double")
    return [
        result
        for _, result in collect_sorted_rows(
            indexed_df.select("i", column_fn(col("x"), *args))
        )
    ]


@pytest.fixture(scope="module")
def values() -> list[float]:
    """Return every decimal rounding tie from -30 to 30, their adjacent doubles and random values."""
    ties = [thousandths / 1000 for thousandths in range(-30_000, 30_000, 5)]
    neighbours = [math.nextafter(tie, toward) for tie in ties for toward in (-100, 100)]
    rng = random.Random(0)
    return ties + neighbours + [rng.uniform(-1e9, 1e9) for _ in range(1000)]


@pytest.mark.parametrize("decimals", [0, 1, 2])
def test_round_binary_matches_python_round(spark, values, decimals):
    assert apply(spark, values, round_binary, decimals) == [
        round(x, decimals) for x in values
    ]


@pytest.mark.parametrize("decimals", [0, 1, 2])
def test_round_binary_away_matches_decimal_half_up(spark, values, decimals):
    unit = Decimal(10) ** -decimals
    expected = [float(Decimal(x).quantize(unit, ROUND_HALF_UP)) for x in values]
    assert apply(spark, values, round_binary_away, decimals) == expected


def test_round_scaled_rounds_after_scaling(spark, values):
    assert apply(spark, values, round_scaled, 2) == [
        round(x * 100) / 100 for x in values
    ]


def test_rounding_modes_differ_in_last_digit(spark):
    inputs = [20.25, 20.15, 20.05, -0.04, None]
    assert apply(spark, inputs, round_binary, 1) == [20.2, 20.1, 20.1, 0.0, None]
    assert apply(spark, inputs, round_scaled, 1) == [20.2, 20.2, 20.0, 0.0, None]
    assert apply(spark, inputs, number_label, 1) == [
        "20.3",
        "20.1",
        "20.1",
        "-0.0",
        "—",
    ]


@pytest.mark.parametrize("rule", [round_binary, round_binary_away, round_scaled])
def test_rounding_normalises_negative_zero_and_preserves_large_values(spark, rule):
    results = apply(spark, [-0.04, -0.0, 3.4e38, -1.7e308], rule, 1)
    assert list(map(repr, results)) == ["0.0", "0.0", "3.4e+38", "-1.7e+308"]


def test_truncate_rounds_toward_zero(spark):
    assert apply(spark, [55.9, -0.7, -3.9, 1e300], truncate) == [55, 0, -3, None]


def test_count_label_adds_thousands_separators(spark):
    assert apply(spark, [7, 12345], count_label) == ["7", "12,345"]


@pytest.mark.parametrize("decimals", [1, 2, 3])
def test_mean_is_exact_and_rounds_half_to_even(spark, decimals):
    rng = random.Random(decimals)
    groups = [
        [rng.randrange(-400, 400) * step for _ in range(rng.randrange(1, 5))]
        for step in (1, 500, 5000, 50_000, 123_457)
        for _ in range(400)
    ]
    rows = [
        (key, millionths / 1e6)
        for key, group in enumerate(groups)
        for millionths in group
    ]
    totals_df = aggregate_by_keys(
        make_dataframe(spark, rows, "key int, temp double"),
        ["key"],
        figures.sum_count_metrics("temp"),
    )
    expected = [
        float(round(Fraction(sum(group), len(group) * 10**6), decimals))
        for group in groups
    ]
    means_df = totals_df.select("key", figures.mean("temp", decimals))
    assert collect_sorted_rows(means_df) == list(enumerate(expected))


def test_mean_of_trillions_of_readings_does_not_overflow_or_lose_precision(spark):
    n = 4 * 10**12
    totals_df = make_dataframe(
        spark,
        [(offset, 99.0 * n, 250_000 * n + offset * 1000, n) for offset in (-1, 0, 1)],
        "key int, rh_whole double, rh_millionths bigint, rh_n bigint",
    )
    assert collect_sorted_rows(totals_df.select("key", figures.mean("rh"))) == [
        (-1, 99.2),
        (0, 99.2),
        (1, 99.3),
    ]


def test_mean_handles_extreme_outlier(spark):
    totals_df = aggregate_by_keys(
        make_dataframe(spark, [(3.4e38,), (20.0,)], "temp double"),
        [],
        figures.sum_count_metrics("temp"),
    )
    assert totals_df.select(figures.mean("temp")).first().temp == pytest.approx(1.7e38)


def test_mean_of_rounded_rounds_half_away_from_zero(spark):
    rows = [
        (1, 20.12),
        (1, 20.13),
        (2, -20.12),
        (2, -20.13),
        (3, None),
        (4, 0.01),
        (4, -0.01),
    ]
    rounded_df = make_dataframe(spark, rows, "key int, x double")
    means_df = rounded_df.groupBy("key").agg(mean_of_rounded(col("x"), 2))
    assert collect_sorted_rows(means_df) == [
        (1, 20.13),
        (2, -20.13),
        (3, None),
        (4, 0.0),
    ]
