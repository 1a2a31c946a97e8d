import pytest
from pyspark.sql.functions import col, when

from roomclime import ComfortBand
from roomclime.operators import comparison, detail, picks
from roomclime.operators.extremes import room_summary
from roomclime.plans import refresh
from roomclime.plans.report import (
    REPORT_TABLES,
    ReportCheckError,
    validate_summary,
    read_report_tables,
    report_digest,
    report_sizes,
)
from roomclime.queries import inputs
from roomclime.sources.store import Draft, NotPublishedError
from roomclime.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    make_readings,
    make_room_list,
    collect_sorted_rows,
    run_reference_sql,
    write_export,
)

LINES = [f"02/03/2026 08:0{minute},2{minute}.0,50,9,1,8" for minute in range(6)]


def collect_report_digest(report):
    return collect_sorted_rows(report_digest(read_report_tables(report)))


@pytest.fixture
def history(spark):
    rows = [
        (room, f"2025-01-{day:02d} 08:00", 10.0, 50.0)
        for room in "ABC"
        for day in (1, 20)
    ]
    return make_readings(spark, rows)


def test_report_tables_match_reference_sql(spark, awkward_dir, store):
    report = refresh.refresh_from_readings(inputs.readings(spark, awkward_dir), store)
    for name in REPORT_TABLES:
        assert_same_rows(report.read(name), run_reference_sql(name, awkward_dir))


def test_page_queries_can_be_served_from_published_tables(spark, awkward_dir, store):
    read = refresh.refresh_from_readings(
        inputs.readings(spark, awkward_dir), store
    ).read
    day_picks, period_picks, trend_picks = (
        read_table(spark, awkward_dir, f"{kind}_picks")
        for kind in ("day", "period", "trend")
    )
    weekly_df = read("weekly_extremes")
    hourly_df = read("hourly_rollup")
    detail_df = read("daily_detail")
    days_df = detail.day_catalogue(detail_df)
    results = {
        "room_comparison": comparison.room_comparison(hourly_df),
        "week_lookup": picks.week_lookup(weekly_df, day_picks),
        "period_at": picks.period_at(weekly_df, read("monthly_extremes"), period_picks),
        "hourly_trend": picks.hourly_trend(hourly_df, trend_picks),
        "single_day_grid": picks.single_day_grid(detail_df, day_picks),
        "day_vs_typical": picks.day_vs_typical(
            read("typical_day"), detail_df, day_picks
        ),
        "day_drilldown": picks.day_drilldown(
            days_df, read("comfort_share"), detail_df, day_picks
        ),
    }
    for name, result_df in results.items():
        assert_same_rows(result_df, run_reference_sql(name, awkward_dir))


def test_refresh_applies_settings_and_replaces_previous_report(
    spark, tmp_path, store, history
):
    refresh.refresh_from_readings(history, store)
    write_export(tmp_path / "in/sala.csv", *LINES, "junk")
    rooms = make_room_list(spark, ("Sala", "sala.csv"))
    report = refresh.refresh_report(
        rooms, str(tmp_path / "in"), store.root, 2, ComfortBand(t_hi=22)
    )
    assert collect_report_digest(report) == [
        ("Sala", "comfort_share", 1, 50.0, 50.0, 50.0),
        ("Sala", "daily_detail", 3, 20.0, 24.0, 66.0),
        ("Sala", "day_hour_grid", 24, 22.5, 22.5, 22.5),
        ("Sala", "hourly_rollup", 1, 22.5, 22.5, 22.5),
        ("Sala", "month_hour_grid", 24, 22.5, 22.5, 22.5),
        ("Sala", "monthly_extremes", 1, 25.0, 25.0, 25.0),
        ("Sala", "room_summary", 1, 25.0, 25.0, 25.0),
        ("Sala", "typical_day", 24, 22.5, 22.5, 22.5),
        ("Sala", "weekly_extremes", 1, 25.0, 25.0, 25.0),
    ]
    assert collect_sorted_rows(report.read("ingest_audit"), "room", "n_dropped") == [
        ("Sala", 1)
    ]


def test_interrupted_refresh_is_not_published_and_can_be_retried(
    store, history, monkeypatch
):
    def failing_replace(draft, name, df):
        if name == "daily_detail":
            raise InterruptedError
        original_replace(draft, name, df)

    digest_before = collect_report_digest(refresh.refresh_from_readings(history, store))
    doubled_df = history.union(history)
    original_replace = Draft.replace
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Draft, "replace", failing_replace)
        refresh.refresh_from_readings(doubled_df, store)
    assert store.unused_folders()
    assert collect_report_digest(store.snapshot()) == digest_before

    sizes_df = report_sizes(refresh.refresh_from_readings(doubled_df, store))
    assert collect_sorted_rows(sizes_df.drop("date_end")) == [
        (room, 4, 2, 2, 2) for room in "ABC"
    ]


def test_only_rooms_with_new_readings_are_replaced(spark, tmp_path, store, history):
    refresh.refresh_from_readings(history, store, stride=2)
    write_export(tmp_path / "in/new.csv", *LINES)
    write_export(tmp_path / "in/empty.csv", "junk")
    rooms = make_room_list(
        spark, ("A", "new.csv"), ("B", "empty.csv"), ("D", "new.csv")
    )

    report = refresh.refresh_rooms(rooms, str(tmp_path / "in"), store.root)
    assert collect_sorted_rows(
        refresh.weeks_with_origin(report), "room", "origin", "temp_max"
    ) == [
        ("A", "file", 25.0),
        *[(room, "stored", 10.0) for room in "BBCC"],
        ("D", "file", 25.0),
    ]
    assert ("A", "daily_detail", 3, 20.0, 24.0, 66.0) in collect_report_digest(report)
    for name in REPORT_TABLES:
        assert set(
            collect_sorted_rows(spark.read.parquet(report.folders(name)[-1]), "room")
        ) == {("A",), ("D",)}
    assert collect_report_digest(
        refresh.refresh_rooms(rooms, str(tmp_path / "in"), store.root)
    ) == collect_report_digest(report)


def test_refresh_rooms_requires_published_report(spark, tmp_path, store):
    with pytest.raises(NotPublishedError, match="full refresh"):
        refresh.refresh_rooms(make_room_list(spark), str(tmp_path), store.root)


def test_validate_summary_rejects_incorrect_or_missing_rows(history):
    summary_df = room_summary(history)
    validate_summary(summary_df, history)
    wrong_max_df = summary_df.withColumn(
        "temp_max", when(col("room") == "B", 11.0).otherwise(10.0)
    )
    for invalid_df in (wrong_max_df, summary_df.filter("room <> 'B'")):
        with pytest.raises(ReportCheckError, match="'B'"):
            validate_summary(invalid_df, history)
