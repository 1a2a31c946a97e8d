"""Example-based tests of the logger data quality checks and discomfort severity metrics."""

from datetime import timedelta

from roomclime.operators import comfort, quality
from roomclime.operators.cleaning import clean_uploads
from roomclime.operators.rollups import hourly_rollup
from roomclime.sources.tables import SCHEMAS
from tests.support import (
    parse_ts,
    make_dataframe,
    make_readings,
    collect_sorted_rows,
    make_upload_rows,
)


def test_swapped_columns_are_flagged_as_inconsistent(spark):
    # At 20 °C and 50 %, psychrometric tables give 9.3 °C, 1.17 kPa and 8.6 g/m³.
    values_by_room = {
        "right": (20.0, 50.0, 9.3, 1.17, 8.6),
        "swapped": (20.0, 50.0, 9.3, 8.6, 1.17),
        "partial": (20.0, 50.0, 9.3),
        "impossible": (20.0, -0.7, 9.3, 1.17, 8.6),
    }
    readings = make_readings(
        spark, [(room, "2025-01-01", *row) for room, row in values_by_room.items()]
    )
    consistency_df = (
        quality.humidity_consistency(readings).groupBy("room").sum("n_checked", "n_off")
    )
    assert collect_sorted_rows(consistency_df) == [
        ("impossible", 0, 0),
        ("partial", 1, 0),
        ("right", 3, 0),
        ("swapped", 3, 2),
    ]


def test_dew_point_exactly_at_tolerance_is_not_flagged(spark):
    rows = [
        ("A", "2025-01-01", tenths / 10, 100.0, (tenths - 10) / 10)
        for tenths in range(100)
    ]
    consistency_df = quality.humidity_consistency(make_readings(spark, rows)).filter(
        "measure = 'dpt'"
    )
    assert collect_sorted_rows(consistency_df, "n_checked", "n_off") == [(100, 0)]


def test_completeness_uses_room_sampling_rate_and_ignores_duplicates(spark):
    times = [
        parse_ts("2025-01-01") + timedelta(minutes=15 * step) for step in range(4 * 30)
    ]
    readings = make_readings(
        spark, [("A", ts, 20.0, 50.0) for ts in times + times[-5:]]
    )
    completeness_df = quality.daily_completeness(readings).drop("room", "day")
    assert collect_sorted_rows(completeness_df) == [
        (29, 6, 24, 25.0),
        (96, 24, 96, 100.0),
    ]


def test_upload_delays_are_cumulative_and_count_future_dated_rows(spark):
    times = ["10/3/2025 13:00", "10/3/2025 11:00", "9/3/2025 1:30", "1/3/2025 11:30"]
    rows = make_upload_rows(
        1, "A", "2025-03-10 12:00", *[f"{time},20,50" for time in times]
    )
    delays_df = quality.upload_delays(
        clean_uploads(make_dataframe(spark, rows, SCHEMAS["upload_rows"]))
    )
    assert collect_sorted_rows(delays_df) == [("A", 4, 1, 50.0, 50.0, 75.0, 216)]


def test_timestamp_conflicts_count_null_nan_and_inf_as_one_version(spark):
    dew_points = [None, float("nan"), float("inf"), 9.0]
    readings = make_readings(
        spark, [("A", "2025-01-01", 20.0, 50.0, dpt) for dpt in dew_points]
    )
    assert collect_sorted_rows(
        quality.timestamp_conflicts(readings), "n", "n_versions"
    ) == [(4, 2)]


def test_degree_hours_sum_exceedance_per_bound(spark):
    values = [(17.9, 50.0), (15.5, 30.0), (24.0, 60.0), (26.25, 61.5)]
    rows = [("A", f"2025-01-01 0{hour}:00", *row) for hour, row in enumerate(values)]
    totals_df = comfort.degree_hours(hourly_rollup(make_readings(spark, rows)))
    assert collect_sorted_rows(totals_df.drop("room", "month_start")) == [
        (4, 2.6, 2.25, 10.0, 1.5)
    ]
