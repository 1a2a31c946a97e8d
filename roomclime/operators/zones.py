"""Climate zones: clusters of rooms with similar typical days, linked directly or transitively.

Many rooms are similar, so the number of edges is quadratic in the number of rooms and the full edge
list is never built. Rooms are bucketed into a grid where linked rooms fall in the same or adjacent
cells. A few sampled leaders per cell provide enough edges to merge most rooms into *groups*, after
which only edges between groups matter. This follows Afforest (Sutton, Ben-Nun and Barak, 2018).

The exact search for those edges is pruned with *bounding boxes*: the minimum and maximum
temperature per hour over a group's rooms in one cell. Rooms from two boxes are compared only if the
boxes are within tolerance of each other and each room is within tolerance of the other's box.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    rint,
    row_number,
    struct,
    transform,
    when,
    xxhash64,
)

from roomclime.functions.calendar import HOURS_PER_DAY
from roomclime.operators.components import connected_components, relabel
from roomclime.operators.skew import SaltedJoin, broadcast_if_small
from roomclime.settings import MEAN_DECIMALS
from roomclime.sources.scratch import materialise, materialise_as_parquet

# The hours used as grid axes, each mapped to its axis's multiplier in the cell ID.
_AXIS_LENGTH = 10_000
_AXES = {hour: _AXIS_LENGTH**axis for axis, hour in enumerate((3, 9, 15, 21))}

# Leaders sampled per cell in each round. Later rounds sample only rooms that are still unlinked.
_LEADERS_PER_DRAW = (4, 16, 64, 256)

# Approximate cost of comparing two curves, relative to shuffling one row.
_COMPARISON_COST = 0.02


def climate_zones(typical_days: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Return each room's ``zone``, named after the zone's first room, and the ``zone_size``.

    Two rooms are linked if their typical temperatures differ by at most ``tolerance`` in each of
    the 24 hours. A room with a missing hour forms its own zone. ``typical_days`` comes from
    :func:`roomclime.operators.grids.typical_day_rows`.
    """
    # Scale to whole hundredths of a degree so that comparisons are exact.
    scale = 10 ** MEAN_DECIMALS["temp"]
    reach = round(tolerance * scale)
    curve = transform("temp", lambda temp: rint(temp * scale))
    cell = when(forall("curve", isnotnull), _grid_cell_id(reach))
    singletons = typical_days.select(
        "room", curve.alias("curve"), col("room").alias("group")
    )
    rooms = materialise(singletons.withColumn("cell", cell))

    has_cell = col("cell").isNotNull()
    initial_groups = connected_components(
        _link_to_leaders(rooms.filter(has_cell), reach)
    )
    grouped = materialise_as_parquet(relabel(rooms, "group", initial_groups))
    merged_groups = connected_components(_link_groups(grouped.filter(has_cell), reach))
    zoned = materialise(
        relabel(grouped.select("room", "group"), "group", merged_groups)
    )

    zones = zoned.groupBy("group").agg(
        F.min("room").alias("zone"), count("*").alias("zone_size")
    )
    return zoned.join(broadcast_if_small(zones), "group").drop("group")


def _link_to_leaders(rooms: DataFrame, reach: int, round_index: int = 0) -> DataFrame:
    """Return edges from rooms to their cell's leaders, and between leaders of adjacent cells."""
    sample_window = Window.partitionBy("cell").orderBy(xxhash64("room"), "room")
    leaders = rooms.withColumn("lot", row_number().over(sample_window))
    leaders = broadcast_if_small(
        leaders.filter(col("lot") <= _LEADERS_PER_DRAW[round_index]).drop("lot")
    )
    leader_curves = leaders.selectExpr("cell", "room as b", "curve as host")
    candidates = rooms.union(_explode_neighbour_cells(leaders)).join(
        leader_curves, "cell"
    )
    edges = materialise_as_parquet(
        _in_reach(candidates, reach).selectExpr("room as a", "b")
    )
    if round_index + 1 == len(_LEADERS_PER_DRAW):
        return edges
    unlinked = rooms.join(edges.selectExpr("a as room"), "room", "left_anti")
    is_dense = col("count") > _LEADERS_PER_DRAW[round_index + 1]
    dense_cells = materialise(unlinked.groupBy("cell").count().filter(is_dense))
    if dense_cells.isEmpty():
        return edges
    unlinked = materialise_as_parquet(
        unlinked.join(dense_cells, "cell", "left_semi").select(*rooms.columns)
    )
    return edges.union(_link_to_leaders(unlinked, reach, round_index + 1))


def _link_groups(rooms: DataFrame, reach: int) -> DataFrame:
    """Return all pairs of groups connected by at least one pair of linked rooms."""
    curves = rooms.select(struct("cell", "group").alias("box"), "curve").distinct()
    low, high = (
        array(*[agg_func(col("curve")[hour]) for hour in range(HOURS_PER_DAY)])
        for agg_func in (F.min, F.max)
    )
    boxes = materialise(
        curves.groupBy("box")
        .agg(low.alias("low"), high.alias("high"), count("*").alias("size"))
        .withColumn("cell", col("box.cell"))
    )
    other_boxes = boxes.toDF("other", "other_low", "other_high", "other_size", "cell")
    neighbours = (
        _explode_neighbour_cells(boxes)
        .join(other_boxes, "cell")
        .filter("box.group <> other.group")
    )
    other_bounds = ("other_low", "other_high")
    box_pairs = _in_reach(neighbours, reach, ("low", "high"), other_bounds).drop(
        "low", "high"
    )

    candidates = _in_reach(
        curves.join(broadcast_if_small(box_pairs), "box"), reach, other=other_bounds
    )
    pair_key = struct(
        least("box", "other").alias("a"), greatest("box", "other").alias("b")
    )
    pair_curves = materialise(
        candidates.select(pair_key.alias("pair"), "box", "curve", "other_size")
    )
    left = pair_curves.filter("box = pair.a")
    right = pair_curves.filter("box = pair.b").selectExpr("pair", "curve as host")
    salted_join = SaltedJoin(
        left, "pair", "curve", weight=col("other_size") * _COMPARISON_COST
    )
    edges = _in_reach(salted_join(left, right, ["pair"]), reach)
    return edges.selectExpr("pair.a.group as a", "pair.b.group as b")


def _in_reach(
    meetings: DataFrame,
    reach: int,
    one: tuple[str, str] = ("curve", "curve"),
    other: tuple[str, str] = ("host", "host"),
) -> DataFrame:
    """Keep candidate pairs whose bounding boxes are at most ``reach`` apart in every hour.

    ``one`` and ``other`` name the lower and upper bound columns of each box.
    """
    conditions = [
        f"{low}[{hour}] - {high}[{hour}] <= {reach}"
        for hour in range(HOURS_PER_DAY)
        for low, high in ((one[0], other[1]), (other[0], one[1]))
    ]
    return meetings.filter(" and ".join(conditions))


def _grid_cell_id(reach: int) -> Column:
    def axis_index(hour: int) -> Column:
        # Clamp out-of-range temperatures to the outermost cells.
        unclamped = col("curve")[hour] / (reach + 1) + _AXIS_LENGTH / 2
        return floor(greatest(lit(1), least(unclamped, lit(_AXIS_LENGTH - 2))))

    return sum(axis_index(hour) * multiplier for hour, multiplier in _AXES.items())


def _explode_neighbour_cells(df: DataFrame) -> DataFrame:
    """Emit each row once for its own cell and once for every adjacent cell."""
    offsets = [
        sum(deltas)
        for deltas in product(*[(-step, 0, step) for step in _AXES.values()])
    ]
    exploded = df.withColumn("step", explode(lit(offsets)))
    return exploded.withColumn("cell", col("cell") + col("step")).drop("step")
