"""Tests of the physical plan properties that the queries rely on to scale."""

import re

import pytest

from roomclime.plans.report import report_tables
from roomclime.queries import inputs
from roomclime.queries.catalogue import QUERIES
from roomclime.session import session_settings
from tests.support import get_physical_plan


@pytest.fixture
def plan_of(spark, data_root):
    def explain(name: str) -> str:
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            return get_physical_plan(QUERIES[name](spark, str(data_root / "sf0.001")))

    return explain


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_no_python_udfs_cross_joins_or_unpartitioned_windows(plan_of, plans_run, name):
    plan = "\n".join([plan_of(name), *plans_run])
    assert not re.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan
    )
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


@pytest.mark.parametrize(
    "name",
    [
        "room_summary",
        "weekly_extremes",
        "monthly_extremes",
        "comfort_share",
        "daily_stats",
        "five_minute_means",
        "approx_monthly_range",
    ],
)
def test_simple_aggregates_prune_columns_and_preaggregate_before_single_shuffle(
    plan_of, name
):
    plan = plan_of(name)
    assert plan.count("Exchange") == plan.count("FileScan") == 1
    assert re.search(r"Exchange .*\n.*partial_", plan)
    assert "IsNotNull(ts)" in plan
    assert (
        "ReadSchema: struct<room:string,ts:timestamp_ntz,temp:double,rh:double>" in plan
    )


@pytest.mark.parametrize("name", ["daily_detail", "day_comfort", "day_profile"])
def test_daily_detail_views_use_single_shuffle(plan_of, name):
    assert plan_of(name).count("Exchange") == 1


def test_comfort_by_band_broadcasts_bands_and_preaggregates_before_single_shuffle(
    plan_of,
):
    plan = plan_of("comfort_by_band")
    assert (
        plan.count(" Exchange")
        == plan.count("FileScan")
        == plan.count("BroadcastExchange")
        == 1
    )
    assert re.search(r" Exchange .*\n.*partial_", plan)
    assert "IsNotNull(ts)" in plan
    assert (
        "ReadSchema: struct<room:string,ts:timestamp_ntz,temp:double,rh:double>" in plan
    )


@pytest.mark.parametrize("name", ["day_vs_typical", "day_drilldown"])
def test_day_vs_history_queries_scan_readings_twice(plan_of, plans_run, name):
    assert "".join([plan_of(name), *plans_run]).count("readings.parquet") == 2


def test_latest_day_filters_with_broadcast_semi_join_before_shuffle(plan_of):
    assert re.search(
        r"Exchange hashpartitioning.*\n.*Project.*\n.*BroadcastHashJoin.*LeftSemi",
        plan_of("latest_day"),
    )


def test_only_daily_detail_needs_extra_shuffle_during_refresh(spark, awkward_dir):
    with report_tables(inputs.readings(spark, awkward_dir)) as tables:
        for name, table in tables.items():
            table.collect()
            plan_above_cache = get_physical_plan(table).partition("InMemoryRelation")[0]
            assert ("Exchange" in plan_above_cache) == (name == "daily_detail"), name


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit.*Partial", plan_of("least_comfortable_rooms")
    )


def test_each_cell_is_parsed_once(plan_of):
    plan = plan_of("clean_readings")
    assert (
        plan.count("regexp_replace"),
        plan.count("RLIKE"),
        plan.count("Exchange"),
    ) == (1, 5, 0)
