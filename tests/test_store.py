import random
from datetime import date, timedelta
from pathlib import Path

import pytest

from roomclime.operators.skew import BROADCAST_BYTES
from roomclime.session import session_settings
from roomclime.sources.partitioning import PARTITION_PERIOD
from roomclime.sources.store import (
    LAYERS_PER_TIER,
    Batch,
    NotPublishedError,
    ReservedTableError,
    TableStore,
)
from tests.support import make_dataframe, count_records_read, collect_sorted_rows


@pytest.fixture
def table(spark):
    return lambda *rows: make_dataframe(spark, rows, "room string, day int, value int")


def publish(store, df, key=None):
    draft = store.draft()
    if key is None:
        draft.replace("t", df)
    else:
        draft.upsert("t", df, key)
    draft.publish()


def test_tables_become_visible_atomically_on_publish(store, table):
    draft = store.draft()
    draft.replace("one", table(("a", 1, 1)))
    draft.replace("two", table(("a", 1, 2)))
    assert collect_sorted_rows(draft.read("two")) == [("a", 1, 2)]
    with pytest.raises(NotPublishedError, match="'one'"):
        store.read("one")
    draft.publish()
    assert list(store.snapshot()) == ["one", "two"]


def test_snapshot_is_isolated_from_later_versions(store, table):
    publish(store, table(("a", 1, 1)))
    old_snapshot = store.snapshot()
    publish(store, table())
    assert collect_sorted_rows(old_snapshot.read("t")) == [("a", 1, 1)]
    assert store.read("t").columns == ["room", "day", "value"]
    assert store.read("t").isEmpty()


def test_upsert_replaces_all_matching_rows_without_rewriting_others(store, table):
    publish(
        store, table(("a", 1, 1), ("a", 1, 1), ("a", 2, 1), ("b", 1, 1), ("b", 2, 1))
    )
    publish(store, table(("a", 1, 2), ("b", 1, 2), ("c", 1, 2)), key=["room", "day"])
    publish(store, table(("b", 3, 3)), key=["room"])
    snapshot = store.snapshot()
    assert collect_sorted_rows(snapshot.read("t")) == [
        ("a", 1, 2),
        ("a", 2, 1),
        ("b", 3, 3),
        ("c", 1, 2),
    ]
    assert store.spark.read.parquet(snapshot.folders("t")[-1]).count() == 1
    first_day_df = snapshot.read("t", only=table(("x", 1, 0)).select("day"))
    assert collect_sorted_rows(first_day_df) == [("a", 1, 2), ("c", 1, 2)]


@pytest.mark.parametrize("key", [["room", "day"], []])
def test_repeated_updates_are_compacted_into_fewer_layers(store, table, key):
    rng = random.Random(0)
    expected = [("a", day, -1) for day in range(12)]
    publish(store, table(*expected))
    for value in range(2 * LAYERS_PER_TIER + 1):
        days = rng.sample(range(20), 3)
        rows = [("a", day, value) for day in days]
        expected = [row for row in expected if not key or row[1] not in days] + rows
        publish(store, table(*rows), key)
    assert collect_sorted_rows(store.read("t")) == sorted(expected)
    assert len(store.snapshot().folders("t")) == 4


@pytest.mark.parametrize(
    ("folders", "broadcast_bytes"), [([], "1000"), (["room"], "1000"), (["room"], "-1")]
)
def test_reconciled_returns_current_rows(spark, store, table, folders, broadcast_bytes):
    unchanged_rows = [
        ("a", 2, 0),
        ("a", 2, 0),
        ("a", 9, 0),
        ("a", None, 0),
        (None, 1, 0),
        ("c", 1, None),
    ]
    draft = store.draft()
    draft.partition("t", folders)
    draft.replace(
        "t", table(*unchanged_rows, ("a", 1, 0), ("a", 1, 0), ("a", 3, 0), ("b", 1, 0))
    )
    draft.upsert("t", table(("a", 1, 1), ("a", 3, 1), ("b", 2, 1)), ["room", "day"])
    draft.upsert("t", table(("b", 5, 2)), ["room"])
    draft.upsert("t", table(("a", 3, 3)), ["room", "day"])
    draft.append("t", table(("a", 3, 4)))
    expected = [*unchanged_rows, ("a", 1, 1), ("b", 5, 2), ("a", 3, 3), ("a", 3, 4)]
    with session_settings(spark, {BROADCAST_BYTES: broadcast_bytes}):
        assert collect_sorted_rows(
            draft.publish().reconciled("t")
        ) == collect_sorted_rows(expected)


def test_compaction_produces_single_parquet_directory(store, table):
    publish(store, table(("a", 1, 1), ("b", 1, 1)))
    publish(store, table(("a", 1, 2)), key=["room"])
    (folder,) = store.compact().folders("t")
    assert collect_sorted_rows(store.spark.read.parquet(folder)) == [
        ("a", 1, 2),
        ("b", 1, 1),
    ]


@pytest.mark.parametrize(("n_days", "n_read"), [(0, 0), (1, 31), (150, 151)])
def test_read_prunes_partitions_by_room_and_day(spark, store, n_days, n_read):
    # These two rooms hash to different buckets.
    days = [date(2025, 1, 1) + timedelta(days=offset) for offset in range(300)]
    rows = [(room, day) for room in ("A", "C") for day in days]
    draft = store.draft()
    draft.partition("t", ["day", "room"])
    draft.replace("t", make_dataframe(spark, rows, "room string, day date"))
    result_df = draft.publish().read(
        "t", only=make_dataframe(spark, rows[:n_days], "room string, day date")
    )
    assert (collect_sorted_rows(result_df), count_records_read(result_df)) == (
        rows[:n_days],
        n_read,
    )


def test_updates_and_compaction_preserve_partitioning(spark, store):
    def make_daily_df(*rows):
        return make_dataframe(
            spark,
            [(date(2025, 1, day), value) for day, value in rows],
            "day date, value int",
        )

    with session_settings(spark, {PARTITION_PERIOD: "day"}):
        draft = store.draft()
        draft.partition("t", ["day"])
        draft.replace("t", make_daily_df((1, 0), (2, 0), (3, 0)))
        draft.publish()
    publish(store, make_daily_df(), key=["day"])
    publish(store, make_daily_df((2, 1), (4, 1)), key=["day"])
    for snapshot, n_read in ((store.snapshot(), 3), (store.compact(), 1)):
        result_df = snapshot.read("t", only=make_daily_df((2, 0)).select("day"))
        assert (
            collect_sorted_rows(result_df, "value"),
            count_records_read(result_df),
        ) == ([(1,)], n_read)


def test_reserved_table_is_writable_only_by_owner(store, table):
    for value in (1, 2):
        draft = store.draft()
        draft.reserve("the owner", ["t"])
        draft.upsert("t", table(("a", 1, value)), ["room"])
        draft.publish()
    for key in (None, ["room"]):
        with pytest.raises(ReservedTableError, match="the owner"):
            publish(store, table(), key)
    assert collect_sorted_rows(store.compact().read("t")) == [("a", 1, 2)]


def test_upsert_rejects_schema_mismatch(store, table):
    publish(store, table(("a", 1, 1)))
    with pytest.raises(ValueError, match="value"):
        publish(store, table(("a", 1, 2)).drop("value"), key=["room"])


def test_applied_batches_are_tracked_per_source(store):
    store.draft().publish(Batch("inbox", 3))
    has_applied = store.snapshot().has_applied
    assert [has_applied(Batch("inbox", batch_id)) for batch_id in (2, 3, 4)] == [
        True,
        True,
        False,
    ]
    assert not has_applied(Batch("other"))


def test_second_concurrent_publish_fails(store, table):
    stale_draft = store.draft()
    stale_draft.replace("t", table(("slow", 1, 1)))
    publish(store, table(("fast", 1, 1)))
    with pytest.raises(FileExistsError):
        stale_draft.publish()
    assert collect_sorted_rows(store.read("t")) == [("fast", 1, 1)]


def test_superseded_and_orphaned_layers_are_listed_but_not_deleted(store, table):
    publish(store, table(("a", 1, 1)))
    old_snapshot = store.snapshot()
    abandoned_draft = store.draft()
    abandoned_draft.replace("other", table())
    publish(store, table(("a", 1, 2)))
    assert store.unused_folders() == abandoned_draft.folders(
        "other"
    ) + old_snapshot.folders("t")
    assert all(Path(folder).is_dir() for folder in store.unused_folders())


def test_root_path_can_contain_glob_characters(spark, tmp_path, table):
    store = TableStore(spark, f"file://{tmp_path}/a [1] {{b}} 100%/")
    publish(store, table(("a", 1, 1)))
    publish(store, table(("a", 1, 2)), key=["room"])
    assert collect_sorted_rows(store.read("t")) == [("a", 1, 2)]
