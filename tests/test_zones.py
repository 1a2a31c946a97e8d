"""Test climate zones and connected components against a brute-force pairwise reference."""

import math
import random
from itertools import combinations

import pytest

from roomclime.operators import zones
from roomclime.operators.components import connected_components
from tests.support import make_dataframe, collect_sorted_rows

SCHEMA = "room string, temp array<double>"


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def check_zones(spark, curves: dict[str, list[int]], tolerance: int = 100) -> list[int]:
    """Assert that zones match the brute-force reference and return the sorted zone sizes.

    ``curves`` and ``tolerance`` are in hundredths of a degree.
    """
    edges = [
        (a, b)
        for a, b in combinations(curves, 2)
        if all(abs(x - y) <= tolerance for x, y in zip(curves[a], curves[b]))
    ]
    expected = [
        (room, min(zone), len(zone))
        for room, zone in find_connected_components(curves, edges).items()
    ]
    rows = [(room, [value / 100 for value in curve]) for room, curve in curves.items()]
    assert collect_sorted_rows(
        zones.climate_zones(make_dataframe(spark, rows, SCHEMA), tolerance / 100)
    ) == sorted(expected)
    return sorted(size for room, zone, size in expected if room == zone)


@pytest.mark.parametrize(("seed", "reach"), [(0, 100), (1, 60)])
def test_zones_match_brute_force_on_random_curves(spark, seed, reach):
    rng = random.Random(seed)

    def generate_curve() -> list[int]:
        baseline = rng.uniform(-3, 5) * reach
        amplitude = rng.uniform(0, 3) * reach
        phase = rng.uniform(0, 2)
        return [
            round(
                baseline
                + amplitude * math.sin(hour / 4 + phase)
                + rng.gauss(0, reach / 5)
            )
            for hour in range(24)
        ]

    sizes = check_zones(
        spark, {f"Room {i}": generate_curve() for i in range(400)}, reach
    )
    assert sizes[0] == 1 and sizes[-1] > 20


def test_rooms_linked_transitively_at_exact_tolerance_form_one_zone(spark):
    temps = [*range(-3000, 3000, 100), 3001]
    assert check_zones(spark, {f"Room {temp}": [temp] * 24 for temp in temps}) == [
        1,
        60,
    ]


def test_room_with_missing_hour_forms_singleton_zone(spark):
    rows = [("B", [20.0] * 24), ("C", [20.0] * 24), ("A", [20.0] * 23 + [None])]
    result_df = zones.climate_zones(make_dataframe(spark, rows, SCHEMA))
    assert collect_sorted_rows(result_df) == [
        ("A", "A", 1),
        ("B", "B", 2),
        ("C", "B", 2),
    ]


def test_edge_count_is_linear_for_dense_cluster(spark, monkeypatch):
    def connected_components_spy(edges):
        edge_counts.append(edges.count())
        return connected_components(edges)

    edge_counts, rng = [], random.Random(0)
    monkeypatch.setattr(zones, "connected_components", connected_components_spy)
    rows = [
        (f"{i:04d}", [rng.gauss(20.2, 0.1) for _ in range(24)]) for i in range(5000)
    ]
    result_df = zones.climate_zones(make_dataframe(spark, rows, SCHEMA))
    assert set(collect_sorted_rows(result_df, "zone", "zone_size")) == {("0000", 5000)}
    assert sum(edge_counts) < 5 * len(rows)


@pytest.mark.parametrize("one_in", [2, 10])
def test_comparison_count_is_linear_for_two_clusters_differing_in_one_hour(
    spark, monkeypatch, one_in
):
    def in_reach_spy(candidate_pairs, *args, **kwargs):
        pair_counts.append(candidate_pairs.count())
        return original_in_reach(candidate_pairs, *args, **kwargs)

    def generate_curve(is_warm: bool) -> list[float]:
        return [
            rng.gauss(20.7 + 2 * (is_warm and hour == 0), 0.05) for hour in range(24)
        ]

    pair_counts = []
    rng = random.Random(0)
    original_in_reach = zones._in_reach
    monkeypatch.setattr(zones, "_in_reach", in_reach_spy)
    rows = [(f"{i:04d}", generate_curve(i % one_in == 0)) for i in range(4000)]
    result_df = zones.climate_zones(make_dataframe(spark, rows, SCHEMA))
    n_warm = len(rows) // one_in
    assert set(collect_sorted_rows(result_df, "zone", "zone_size")) == {
        ("0000", n_warm),
        ("0001", 4000 - n_warm),
    }
    assert sum(pair_counts) < 15 * len(rows)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(300)] + [
        (1000, node) for node in range(1001, 1100)
    ]
    edges += [tuple(rng.sample(range(2000, 2400), 2)) for _ in range(200)]
    edges_with_self_loop_and_duplicate = make_dataframe(
        spark, [*edges, (5, 5), (1, 0)], "a int, b int"
    )
    labels = dict(
        collect_sorted_rows(
            connected_components(edges_with_self_loop_and_duplicate),
            "node",
            "component",
        )
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert labels.keys() == expected.keys()
    for node, members in expected.items():
        assert labels[node] in members
        assert {labels[member] for member in members} == {labels[node]}
