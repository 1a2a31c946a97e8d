"""Property-based tests of invariants that must hold for any set of readings."""

import math
from collections import Counter
from datetime import timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from roomclime.operators import comfort, extremes, grids, rollups
from roomclime.operators.detail import daily_detail
from roomclime.plans.report import report_tables
from tests.support import assert_same_rows, parse_ts, make_readings, collect_sorted_rows

values = st.integers(-5000, 30_000).map(lambda thousandths: thousandths / 1000)
timestamps = st.integers(0, 500).map(
    lambda step: parse_ts("2024-12-28") + timedelta(minutes=20 * step)
)
optional_values = st.one_of(values, st.sampled_from([None, math.nan, math.inf]))
reading_lists = st.lists(
    st.tuples(
        st.sampled_from(["a", "A"]),
        timestamps,
        values,
        values.map(lambda x: 3 * x),
        optional_values,
    ),
    min_size=1,
    max_size=60,
)
hypothesis_settings = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


@hypothesis_settings
@given(reading_lists)
def test_tables_from_hourly_aggregates_match_tables_from_readings(spark, rows):
    readings = make_readings(spark, rows)
    operators = [
        extremes.room_summary,
        extremes.weekly_extremes,
        extremes.monthly_extremes,
        rollups.hourly_rollup,
        grids.day_hour_grid,
        grids.month_hour_grid,
        grids.typical_day,
        comfort.comfort_share,
    ]
    with report_tables(readings) as tables:
        for operator in operators:
            assert_same_rows(tables[operator.__name__], operator(readings))


@hypothesis_settings
@given(reading_lists)
def test_results_are_independent_of_row_order_and_partitioning(spark, rows):
    original_df = make_readings(spark, rows)
    shuffled_df = make_readings(spark, rows[::-1]).repartition(5)
    for operator in (daily_detail, extremes.weekly_extremes, rollups.hourly_rollup):
        assert_same_rows(operator(original_df), operator(shuffled_df))


@hypothesis_settings
@given(reading_lists, st.integers(1, 6))
def test_daily_detail_samples_one_point_per_full_or_partial_stride(spark, rows, stride):
    reading_counts = Counter((room, ts.date()) for room, ts, *_ in rows)
    point_counts = Counter(
        collect_sorted_rows(
            daily_detail(make_readings(spark, rows), stride), "room", "day"
        )
    )
    assert point_counts == {
        key: math.ceil(count / stride) for key, count in reading_counts.items()
    }
