"""What an update changed in a published report, so that restated figures do not pass unnoticed."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from roomclime.operators.changes import table_changes
from roomclime.sources.store import Snapshot, TableStore

# What names a row of each report table, after the room.
ROW_KEYS = {
    "room_summary": [],
    "weekly_extremes": ["week_start"],
    "monthly_extremes": ["month_start"],
    "hourly_rollup": ["hour_start"],
    "daily_detail": ["day", "point_no"],
    "day_hour_grid": ["day", "hour"],
    "month_hour_grid": ["month_of_year", "hour"],
    "typical_day": ["hour"],
    "comfort_share": [],
}


def report_changes(old: Snapshot, new: Snapshot) -> DataFrame:
    """The :func:`roomclime.operators.changes.table_changes` of each table, named in ``section``."""
    sections = [
        table_changes(old.read(name), new.read(name), key).withColumn(
            "section", lit(name)
        )
        for name, key in ROW_KEYS.items()
    ]
    changes = reduce(DataFrame.union, sections)
    return changes.select("room", "section", *changes.drop("room", "section").columns)


def publish_changes(
    store: TableStore, since: int, until: int | None = None
) -> DataFrame:
    """Publish as ``report_changes`` what differs from one version to another, or to the latest."""
    draft = store.draft()
    draft.replace(
        "report_changes", report_changes(store.snapshot(since), store.snapshot(until))
    )
    return draft.publish().read("report_changes")
