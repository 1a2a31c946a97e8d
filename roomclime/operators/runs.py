"""Merge each room's time spans into contiguous runs (gaps and islands).

A *span* is a partial aggregate with ``room``, ``start_ts``, ``end_ts`` and other mergeable metrics.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from roomclime.functions import figures
from roomclime.functions.calendar import minutes_interval
from roomclime.functions.figures import Metrics
from roomclime.operators.tallies import aggregate_by_keys


def runs(
    spans: DataFrame,
    state_cols: Sequence[str],
    metrics: Metrics,
    max_gap_minutes: int,
    block: Column,
) -> DataFrame:
    """Merge a room's consecutive spans with equal ``state_cols``, up to ``max_gap_minutes`` apart.

    Spans must not overlap; timestamp ties are ordered by state. To avoid processing a room's whole
    series in one task, runs are first found within each ``block`` (a value that increases with
    ``start_ts``, such as its date). Only each block's first and last runs then merge across blocks.
    """
    metrics = metrics | figures.span()
    with_block = spans.withColumn("block", block)
    block_window = Window.partitionBy("room", "block")
    partial_runs = aggregate_by_keys(
        _number_runs(with_block, block_window, state_cols, max_gap_minutes),
        ["room", "block", "run", *state_cols],
        metrics,
    )
    is_boundary = (col("run") == 1) | (col("run") == F.max("run").over(block_window))
    # Interior runs are final. They stay partitioned by block and are unchanged by the second pass.
    keyed_runs = partial_runs.withColumn("lane", when(~is_boundary, col("block")))
    merge_window = Window.partitionBy("room", "lane")
    numbered = _number_runs(
        keyed_runs, merge_window, state_cols, max_gap_minutes, only_across="block"
    )
    return aggregate_by_keys(
        numbered, ["room", "lane", "run", *state_cols], metrics
    ).drop("lane", "run")


def merge_spans(spans: DataFrame, metrics: Metrics, max_gap_minutes: int) -> DataFrame:
    """Merge a room's spans that overlap or are at most ``max_gap_minutes`` apart.

    Each room is processed in one task, so its span count must be bounded by the time range.
    """
    window = Window.partitionBy("room").orderBy("start_ts", "end_ts")
    prev_max_end = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_run = col("start_ts") - prev_max_end <= minutes_interval(max_gap_minutes)
    numbered = _with_run_id(spans, continues_run, window)
    return aggregate_by_keys(numbered, ["room", "run"], metrics | figures.span()).drop(
        "run"
    )


def _number_runs(
    spans: DataFrame,
    partition_window: WindowSpec,
    state_cols: Sequence[str],
    max_gap_minutes: int,
    only_across: str | None = None,
) -> DataFrame:
    window = partition_window.orderBy("start_ts", *state_cols)
    continues_run = col("start_ts") - lag("end_ts").over(window) <= minutes_interval(
        max_gap_minutes
    )
    for name in state_cols:
        continues_run &= col(name) == lag(name).over(window)
    if only_across is not None:
        continues_run &= col(only_across) != lag(only_across).over(window)
    return _with_run_id(spans, continues_run, window)


def _with_run_id(
    spans: DataFrame, continues_run: Column, window: WindowSpec
) -> DataFrame:
    flagged = spans.withColumn("opens", when(continues_run, 0).otherwise(1))
    return flagged.withColumn("run", F.sum("opens").over(window))
