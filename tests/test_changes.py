from collections import Counter

import pytest

from roomclime.operators.changes import diff_tables
from roomclime.plans.changes import ROW_KEYS, publish_changes
from roomclime.plans.refresh import refresh_from_readings
from roomclime.plans.report import REPORT_TABLES
from roomclime.sources.store import NotPublishedError
from tests.support import parse_ts, make_dataframe, make_readings, collect_sorted_rows


def test_diff_reports_changed_values_and_added_or_removed_rows(spark):
    schema = "room string, ts timestamp_ntz, n int, value double, label string"
    # This timestamp falls in the DST gap of the session time zone.
    ts = "2025-03-09T02:30:07"
    old = [
        ("A", 1, 0.0, None),
        ("A", 2, None, "x"),
        ("A", 3, 1.0, "x"),
        ("a", 4, 1.0, "x"),
    ]
    new = [
        ("A", 1, -0.0, None),
        ("A", 2, 5.0, None),
        ("A", 3, 1.0, "x"),
        ("A", 4, None, None),
    ]
    versions = [
        make_dataframe(
            spark, [(room, parse_ts(ts), *rest) for room, *rest in rows], schema
        )
        for rows in (old, new)
    ]
    assert collect_sorted_rows(diff_tables(*versions, ["ts", "n"])) == [
        ("A", f"{ts}|2", "label", "changed", None, None, "x", None),
        ("A", f"{ts}|2", "value", "changed", None, 5.0, None, None),
        ("A", f"{ts}|4", "*", "added", None, None, None, None),
        ("a", f"{ts}|4", "*", "removed", None, None, None, None),
    ]


def test_correction_updates_metrics_and_new_room_adds_rows(answer):
    readings = [("A", "2025-03-03 08:00", 20.0, 50.0)] * 6
    uploads = [(1, 1, "A", parse_ts("2025-04-01"), "3/3/2025 8:00", "20", "50.9")]
    uploads += [(2, 1, "B", parse_ts("2025-04-01"), "3/3/2025 8:00", "20", "50")]
    changes = answer("report_changes", readings, upload_rows=uploads)
    hour = "2025-03-03T08:00:00"
    assert [row[1:7] for row in changes if row[0] == "A"] == [
        ("daily_detail", "2025-03-03|0", "rh", "changed", 50.0, 51.0),
        ("daily_detail", "2025-03-03|1", "*", "removed", None, None),
        ("hourly_rollup", hour, "rh", "changed", 50.0, 50.9),
        ("hourly_rollup", hour, "rh_max", "changed", 50.0, 50.9),
        ("hourly_rollup", hour, "rh_min", "changed", 50.0, 50.9),
        ("room_summary", "", "n", "changed", 6.0, 1.0),
        ("room_summary", "", "rh_avg", "changed", 50.0, 50.9),
        ("typical_day", "8", "rh", "changed", 50.0, 50.9),
    ]
    added_counts = Counter((row[1], row[4]) for row in changes if row[0] == "B")
    assert added_counts == {
        (name, "added"): 24 if "hour" in ROW_KEYS[name] else 1 for name in REPORT_TABLES
    }


def test_same_version_has_no_changes_and_unknown_version_raises(spark, store):
    refresh_from_readings(
        make_readings(spark, [("A", "2025-03-03", 20.0, 50.0)]), store
    )
    assert publish_changes(store, since=1).isEmpty()
    with pytest.raises(NotPublishedError, match="version 9"):
        publish_changes(store, since=9)
