"""Tests of the most error-prone report rules, with hand-calculated expected values."""

from datetime import date

import pytest

from roomclime import ComfortBand
from roomclime.operators import (
    comfort,
    comparison,
    detail,
    extremes,
    grids,
    packing,
    picks,
    rollups,
)
from roomclime.operators.dimensions import calendar_labels
from roomclime.session import session_settings
from roomclime.sources.tables import SCHEMAS
from tests.support import parse_ts, make_dataframe, make_readings, collect_sorted_rows


@pytest.fixture(scope="module")
def year(spark):
    """Return readings with a week spanning New Year, tied extremes, missing weeks and two Januaries."""
    rows = [
        ("2025-12-31 23:59", 18.0, 40),
        ("2026-01-01 00:00", 24.0, 60),
        ("2026-01-04 23:59", 24.0, 61),
        ("2026-01-05 00:00", 17.9, 39),
        ("2026-01-26 10:00", 10.0, 50),
        ("2026-01-26 10:20", 10.0, 50),
        ("2026-01-26 10:40", 10.0, 50),
        ("2026-01-26 11:00", 30.0, 70.9),
        ("2026-02-01 12:00", 24.1, 45),
        ("2027-01-04 10:00", 20.0, 50),
    ]
    return make_readings(spark, [("Sala", *row) for row in rows])


@pytest.fixture(scope="module")
def morning(spark):
    """Return irregularly spaced readings in which every fifth row has distinct values."""
    times = "08:02 08:03 08:04 08:05 08:06 08:31 08:32 08:33 09:00 09:01 09:02 09:03".split()
    points = {"08:02": (20.0, 54.5), "08:31": (24.04, 60.5), "09:02": (17.0, 55.5)}
    rows = [
        ("Sala", f"2026-03-10 {time}", *points.get(time, (30.0, 70.0)))
        for time in times
    ]
    return make_readings(spark, [*rows, ("Sala", "2026-03-11 00:01", 21.0, 39.5)])


def test_weeks_start_on_monday_and_ties_use_earliest_timestamp(year):
    weeks = {row.week_start: row for row in extremes.weekly_extremes(year).collect()}
    assert sorted(map(str, weeks)) == [
        "2025-12-29",
        "2026-01-05",
        "2026-01-26",
        "2027-01-04",
    ]
    first = weeks[date(2025, 12, 29)]
    third = weeks[date(2026, 1, 26)]
    assert first.label == "29/12/2025 – 04/01/2026"
    assert (first.temp_max, first.temp_max_when) == (24.0, parse_ts("2026-01-01 00:00"))
    assert (third.temp_min, third.temp_min_when, third.rh_max) == (
        10.0,
        parse_ts("2026-01-26 10:00"),
        70,
    )


def test_monthly_extremes_separate_years_but_month_hour_grid_merges_them(year):
    labels = [
        label
        for _, label in collect_sorted_rows(
            extremes.monthly_extremes(year), "month_start", "label"
        )
    ]
    assert labels == ["Diciembre 2025", "Enero 2026", "Febrero 2026", "Enero 2027"]
    cells = collect_sorted_rows(
        grids.month_hour_grid(year), "month_name", "hour", "temp"
    )
    assert len(cells) == 3 * 24
    assert ("Enero", 10, 12.5) in cells


def test_typical_day_includes_all_hours(year):
    hours = collect_sorted_rows(grids.typical_day(year), "hour_label", "temp", "rh")
    assert len(hours) == 24
    assert hours[:2] == [("00:00", 20.95, 49.5), ("01:00", None, None)]


def test_comfort_bounds_are_inclusive(year):
    assert collect_sorted_rows(comfort.comfort_share(year)) == [
        ("Sala", 18, 24, 40, 60, 40.0, 70.0, 30.0)
    ]
    custom_band = ComfortBand(10, 10, 0, 100)
    assert collect_sorted_rows(comfort.comfort_share(year, custom_band)) == [
        ("Sala", 10, 10, 0, 100, 30, 100, 30)
    ]


def test_room_comparison_averages_hours_while_daily_stats_averages_readings(year):
    comparison_df = comparison.room_comparison(
        rollups.hourly_rollup(year), ["day", "year"]
    )
    temp_by_bucket = dict(collect_sorted_rows(comparison_df, "bucket_key", "temp"))
    assert (temp_by_bucket["2026-01-26"], temp_by_bucket["2026"]) == (20.0, 21.67)
    assert (
        dict(collect_sorted_rows(rollups.daily_stats(year), "day", "temp_avg"))[
            date(2026, 1, 26)
        ]
        == 15.0
    )


def test_week_lookup_falls_back_to_last_week_for_date_in_gap(spark, year):
    days = [
        date(2025, 6, 1),
        None,
        date(2026, 1, 4),
        date(2026, 1, 15),
        date(2028, 1, 1),
    ]
    day_picks = make_dataframe(
        spark,
        [(pick_id, "Sala", day) for pick_id, day in enumerate(days)],
        SCHEMAS["day_picks"],
    )
    result_df = picks.week_lookup(extremes.weekly_extremes(year), day_picks)
    assert collect_sorted_rows(result_df, "pick_id", "resolution", "week_start") == [
        (0, "first", date(2025, 12, 29)),
        (1, "first", date(2025, 12, 29)),
        (2, "inside", date(2025, 12, 29)),
        (3, "last", date(2027, 1, 4)),
        (4, "last", date(2027, 1, 4)),
    ]


def test_daily_detail_samples_by_row_position_within_each_day(morning):
    assert collect_sorted_rows(
        detail.daily_detail(morning), "day", "point_no", "hm", "temp", "rh"
    ) == [
        (date(2026, 3, 10), 0, "08:02", 20.0, 54),
        (date(2026, 3, 10), 1, "08:31", 24.0, 60),
        (date(2026, 3, 10), 2, "09:02", 17.0, 56),
        (date(2026, 3, 11), 0, "00:01", 21.0, 40),
    ]


def test_stride_is_configurable(morning):
    assert [detail.daily_detail(morning, stride).count() for stride in (1, 2, 100)] == [
        13,
        7,
        2,
    ]
    with pytest.raises(ValueError, match="stride"):
        detail.daily_detail(morning, 0)


def test_sampling_is_independent_of_selected_measures(spark):
    rows = [("Sala", "2026-03-10 08:00", 20 + step, 60 - step) for step in range(7)]
    detail_df = detail.daily_detail(make_readings(spark, rows), measures=["rh"])
    assert collect_sorted_rows(detail_df, "point_no", "rh") == [(0, 60), (1, 55)]


def test_day_views_use_rounded_sampled_points(morning):
    detail_df = detail.daily_detail(morning)
    assert collect_sorted_rows(detail.day_comfort(detail_df))[0][2:] == (
        3,
        66.7,
        100.0,
        66.7,
    )
    assert collect_sorted_rows(comfort.comfort_share(morning))[0][5:] == (
        15.4,
        15.4,
        7.7,
    )
    assert [
        row[3:] for row in collect_sorted_rows(detail.day_profile(detail_df))[8:10]
    ] == [(22, 57), (17, 56)]
    assert [
        row[3] for row in collect_sorted_rows(grids.day_hour_grid(morning))[8:10]
    ] == [28.0, 26.8]


def test_day_views_ignore_nulls(spark):
    day = date(2026, 3, 10)
    ts = parse_ts("2026-03-10 00:30")
    rows = [
        ("Sala", day, ts, temp, rh) for temp, rh in ((20, 50), (30, None), (None, 70))
    ]
    detail_df = make_dataframe(
        spark, rows, "room string, day date, ts timestamp_ntz, temp double, rh double"
    )
    assert collect_sorted_rows(detail.day_comfort(detail_df)) == [
        ("Sala", day, 1, 100, 100, 100)
    ]
    assert collect_sorted_rows(detail.day_profile(detail_df))[0] == (
        "Sala",
        day,
        0,
        25,
        60,
    )


def test_detail_pages_cover_full_day_in_order(morning):
    detail_df = detail.daily_detail(morning, stride=1).filter("day = '2026-03-10'")
    pages = collect_sorted_rows(
        packing.detail_pages(detail_df, page_size=5), "page", "hm", "dpt"
    )
    assert [dpt for _, _, dpt in pages] == [[None] * 5, [None] * 5, [None] * 2]
    assert [time for _, hm, _ in pages for time in hm] == packing.detail_packed(
        detail_df
    ).first().hm


@pytest.mark.parametrize(
    ("zone", "skipped"),
    [
        ("America/New_York", "2025-03-09 02:30"),
        ("America/Santiago", "2024-09-08 00:30"),
        ("Asia/Kathmandu", "2025-01-01 00:30"),
    ],
)
def test_session_time_zone_does_not_shift_timestamps(spark, zone, skipped):
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        readings = make_readings(spark, [("Sala", skipped, 20.0, 50.0)])
        assert calendar_labels(readings).first().iso_minute == skipped.replace(" ", "T")
        assert rollups.hourly_rollup(readings).first().hour_start == parse_ts(
            skipped
        ).replace(minute=0)
