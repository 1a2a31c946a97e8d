from datetime import date

import pytest

from roomclime.operators.tallies import hour_tallies
from roomclime.plans import retention
from roomclime.plans.report import ReportCheckError
from roomclime.queries import inputs
from tests.support import (
    assert_same_rows,
    parse_ts,
    make_readings,
    collect_sorted_rows,
    run_reference_sql,
)

TIMES = ["2024-12-30 08:00", "2024-12-31 23:59:59", "2025-01-01 00:00"]
NEW_YEAR = date(2025, 1, 1)


@pytest.fixture
def history(spark, store):
    readings = [
        ("A", time, temp, 50.0) for time, temp in zip(TIMES, (25.0, 20.0, 25.0))
    ]
    retention.store_history(store, make_readings(spark, readings))
    return store


def test_retention_leaves_report_tables_unchanged(spark, awkward_dir, store):
    readings = inputs.readings(spark, awkward_dir)
    retention.store_history(store, readings)
    remaining_counts = [
        retention.retire(store, cutoff).read("raw_readings").count()
        for cutoff in (NEW_YEAR, date(2025, 3, 9))
    ]
    assert readings.count() > remaining_counts[0] > remaining_counts[1] > 0
    with retention.history_tables(store.snapshot()) as tables:
        assert len(tables) == 9
        for name, table in tables.items():
            assert_same_rows(table, run_reference_sql(name, awkward_dir))


def test_midweek_cutoff_preserves_weekly_stats_and_same_or_earlier_cutoff_is_noop(
    history,
):
    snapshot = retention.retire(history, NEW_YEAR)
    assert collect_sorted_rows(snapshot.read("raw_readings"), "ts") == [
        (parse_ts(TIMES[2]),)
    ]
    weekly_df = retention.weekly_retention_stats(snapshot)
    assert collect_sorted_rows(
        weekly_df, "n_retired", "n_raw", "temp_max_when", "temp_avg", "both_pct"
    ) == [(2, 1, parse_ts(TIMES[0]), 23.33, 33.3)]
    for cutoff in (NEW_YEAR, date(2024, 1, 1)):
        assert retention.retire(history, cutoff).version == snapshot.version


def test_retention_aborts_if_hourly_aggregates_are_incomplete(history, monkeypatch):
    monkeypatch.setattr(
        retention,
        "hour_tallies",
        lambda df, metrics: hour_tallies(df.limit(1), metrics),
    )
    with pytest.raises(ReportCheckError, match="'A'"):
        retention.retire(history, NEW_YEAR)
    assert (
        history.read("raw_readings").count() == 3
        and history.read("retired_hours").isEmpty()
    )
