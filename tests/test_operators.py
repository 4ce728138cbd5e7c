"""Tests that compare the generic operators with brute-force Python reference implementations."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from tapehouse.operators import graphs, neighbours, overlap
from tapehouse.operators.asof import asof_join, forward_fill
from tapehouse.operators.dedupe import collect_categories
from tapehouse.operators.ranking import (
    compute_group_medians,
    with_row_number,
    with_rank,
)
from tapehouse.operators.trailing import with_trailing_extremes
from tests.samples import day
from tests.support import (
    compute_exact_pagerank,
    create_df_from_tuples,
    recorded_plans,
    to_sorted_tuples,
)


@pytest.fixture
def chance() -> random.Random:
    return random.Random(7)


@pytest.fixture
def groups(chance) -> dict[str, set[str]]:
    """Return two large overlapping groups, many small groups, a chain and an isolated node."""
    nodes = [f"n{i:02d}" for i in range(60)]
    small_groups = {
        f"narrow{i}": set(chance.sample(nodes, chance.randint(1, 4))) for i in range(50)
    }
    chain = {
        f"link{i}{suffix}": {f"c{i}", f"c{i + 1}"} for i in range(6) for suffix in "ab"
    }
    return {
        "wide": set(nodes[:35]),
        "broad": set(nodes[30:50]),
        "lonely": {"alone"},
        **small_groups,
        **chain,
    }


@pytest.fixture
def members(spark, groups, monkeypatch):
    monkeypatch.setattr(overlap, "MEMBERS_PER_LANE", 8)
    rows = [(node, group) for group, nodes in groups.items() for node in nodes] * 2 + [
        (None, "wide"),
        ("n01", None),
    ]
    return overlap.build_memberships(
        create_df_from_tuples(spark, "symbol string, url string", rows), "symbol", "url"
    )


def count_pairs(groups: dict[str, set[str]]) -> Counter:
    return Counter(
        pair for nodes in groups.values() for pair in combinations(sorted(nodes), 2)
    )


def roots(edges) -> list[tuple]:
    """Return (node, root) for each non-root node, where root is the smallest node in its connected component."""
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node |= dict.fromkeys(merged, merged)
    return sorted(
        (node, min(nodes))
        for node, nodes in component_by_node.items()
        if node != min(nodes)
    )


def test_collect_categories_supports_high_cardinality(spark):
    assert collect_categories(
        spark.range(10_000).selectExpr("id % 5000 AS id"), "id"
    ) == list(range(5_000))


def test_asof_join_matches_latest_state_for_each_row(spark, chance):
    states = {
        (key, day(chance.randint(1, 120))): chance.choice([None, 1, 2, 3])
        for key in "ab" * 10
    }
    rows = [
        (chance.choice(["a", "b", "c", None]), day(chance.randint(-40, 200)))
        for _ in range(300)
    ]
    rows += [*states, *states, ("a", None)]

    def get_value_as_of(key, date):
        return states.get(
            max(
                (
                    state_key
                    for state_key in states
                    if date and state_key[0] == key and state_key[1] <= date
                ),
                default=0,
            )
        )

    joined_df = asof_join(
        create_df_from_tuples(spark, "key string, date date", rows),
        create_df_from_tuples(
            spark,
            "key string, date date, value int",
            [(*state_key, value) for state_key, value in states.items()],
        ),
        "key",
        "date",
    )
    assert Counter(to_sorted_tuples(joined_df)) == Counter(
        (*row, get_value_as_of(*row)) for row in rows
    )


@pytest.mark.parametrize(("strict", "values"), [(False, [1, 2]), (True, [None, 1])])
def test_strict_forward_fill_excludes_same_day_state(spark, strict, values):
    states_df = create_df_from_tuples(
        spark, "key string, date date, value int", [("a", day(1), 1), ("a", day(2), 2)]
    )
    filled_df = forward_fill(
        states_df.drop("value"), states_df, "key", "date", strict=strict
    )
    assert [value for _, _, value in to_sorted_tuples(filled_df)] == values


def test_ranks_and_medians_are_correct_across_partitions(spark, configure, chance):
    configure(
        {
            "spark.sql.shuffle.partitions": 7,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    rows = [
        (chance.choice(["hot"] * 6 + ["cold", None]), row_id, chance.randrange(20))
        for row_id in range(300)
    ]
    sorted_groups = defaultdict(list)
    for group, row_id, value in sorted(rows, key=lambda row: (row[2], row[1])):
        sorted_groups[group].append((row_id, value))

    numbered_df = with_row_number(
        create_df_from_tuples(spark, "group string, id int, value int", rows),
        ["group"],
        ["value", "id"],
    )
    assert to_sorted_tuples(
        with_rank(numbered_df, ["group"], "value"), "id", "place", "rank", "group_size"
    ) == sorted(
        (row_id, row_number, 1 + sum(other < value for _, other in group), len(group))
        for group in sorted_groups.values()
        for row_number, (row_id, value) in enumerate(group, start=1)
    )
    medians = {
        name: statistics.median(value for _, value in group)
        for name, group in sorted_groups.items()
    }
    assert (
        dict(to_sorted_tuples(compute_group_medians(numbered_df, ["group"], "value")))
        == medians
    )


def test_trailing_extremes_respect_window_bounds(spark, chance):
    days_near_epoch = chance.sample(range(-20_150, -20_000), 70)
    values = {day(day_number): chance.random() for day_number in days_near_epoch}
    series_df = create_df_from_tuples(
        spark,
        "key int, date date, value double",
        [(1, *item) for item in values.items()],
    )
    windows = {
        date: [values[other] for other in values if 1 <= (date - other).days <= 7]
        for date in sorted(values)
    }
    result_df = with_trailing_extremes(series_df, "key", "date", "value", days=7)
    assert to_sorted_tuples(result_df, "date", "earlier_high", "earlier_low") == [
        (date, max(window, default=None), min(window, default=None))
        for date, window in windows.items()
    ]


@pytest.mark.parametrize("at_least", [1, 2, 3])
def test_overlapping_pairs_match_brute_force(groups, members, at_least):
    expected = sorted(
        (*pair, count)
        for pair, count in count_pairs(groups).items()
        if count >= at_least
    )
    assert (
        to_sorted_tuples(overlap.find_overlapping_pairs(members, at_least)) == expected
    )


@pytest.mark.parametrize("narrow", [1, 3, 100])
def test_each_neighbour_is_counted_once(groups, members, monkeypatch, narrow):
    monkeypatch.setattr(overlap, "NARROW_GROUP", narrow)
    expected = Counter(node for pair in count_pairs(groups) for node in pair)
    assert dict(to_sorted_tuples(overlap.count_neighbours(members))) == expected


def test_two_group_edges_yield_same_components_as_pairwise_edges(groups, members):
    expected = roots(pair for pair, count in count_pairs(groups).items() if count >= 2)
    assert (
        to_sorted_tuples(
            graphs.connected_components(overlap.build_two_group_edges(members))
        )
        == expected
    )


def test_group_containing_all_nodes_avoids_pair_explosion(spark):
    input_df = spark.range(100_000).selectExpr(
        "string(id) AS node", "explode(array('all', string(id div 2))) AS group"
    )
    members = overlap.build_memberships(input_df, "node", "group")
    assert overlap.find_overlapping_pairs(members, 2).count() == 50_000
    assert (
        graphs.connected_components(overlap.build_two_group_edges(members)).count()
        == 50_000
    )
    assert to_sorted_tuples(
        overlap.count_neighbours(members).select("neighbours").distinct()
    ) == [(99_999,)]


def test_large_partially_overlapping_groups_avoid_pair_explosion(spark):
    groups_expr = "array(if(id < 100000, 'first', NULL), if(id >= 50000, 'second', NULL), string(id % 50000))"
    input_df = spark.range(150_000).selectExpr(
        "id AS node", f"explode({groups_expr}) AS group"
    )
    counts_df = overlap.count_neighbours(
        overlap.build_memberships(input_df, "node", "group")
    )
    counts_by_third_df = (
        counts_df.selectExpr("node div 50000 AS third", "neighbours")
        .groupBy("third", "neighbours")
        .count()
    )
    assert to_sorted_tuples(counts_by_third_df) == [
        (0, 100_000, 50_000),
        (1, 149_999, 50_000),
        (2, 100_000, 50_000),
    ]


def test_connected_components_handles_long_chain(spark, chance):
    edges = [*pairwise(chance.sample(range(300), 300)), (400, 401), (500, 500)]
    assert to_sorted_tuples(
        graphs.connected_components(create_df_from_tuples(spark, "a int, b int", edges))
    ) == roots(edges)


def test_pagerank_is_correct_with_broadcast_disabled(
    groups, members, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(graphs, "BROADCAST_BYTES", 0)
    nodes = sorted(set().union(*groups.values()))
    pair_counts = count_pairs(groups)
    expected = compute_exact_pagerank(
        np.array(
            [[pair_counts[a, b] + pair_counts[b, a] for a in nodes] for b in nodes]
        )
    )
    assert dict(to_sorted_tuples(graphs.pagerank(members))) == pytest.approx(
        dict(zip(nodes, expected)), rel=1e-3
    )


def test_pagerank_iterations_share_broadcast_budget(
    spark, groups, members, monkeypatch
):
    monkeypatch.setattr(graphs, "BROADCAST_BYTES", 7_000)
    nodes = sorted(set().union(*groups.values()))
    pair_counts = count_pairs(groups)
    expected = compute_exact_pagerank(
        np.array(
            [[pair_counts[a, b] + pair_counts[b, a] for a in nodes] for b in nodes]
        )
    )
    with recorded_plans(spark) as plans:
        scores_df = graphs.pagerank(members)
    first_uses_broadcast, *rest_use_broadcast = [
        "BroadcastExchange" in plan for plan in plans if "payment" in plan
    ]
    assert first_uses_broadcast and rest_use_broadcast and not any(rest_use_broadcast)
    assert dict(to_sorted_tuples(scores_df)) == pytest.approx(
        dict(zip(nodes, expected)), rel=1e-3
    )


def test_approximate_neighbours_are_near_optimal_across_cells_and_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "TILE_SIZE", 64)
    rng = np.random.default_rng(1)
    points = rng.normal(size=(10, 24))[rng.integers(10, size=600)] + rng.normal(
        size=(600, 24)
    )
    points[400:] = points[0]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    similarity = points @ points.T
    np.fill_diagonal(similarity, -2)

    vectors_df = create_df_from_tuples(
        spark, "id int, vector array<double>", enumerate(points.tolist())
    )
    actual = to_sorted_tuples(
        neighbours.find_nearest_neighbours(vectors_df, count=5, depth=6)
    )
    assert [row[:2] for row in actual] == [
        (vector_id, rank) for vector_id in range(600) for rank in range(1, 6)
    ]
    assert [row[3] for row in actual] == pytest.approx(
        [
            similarity[vector_id, neighbour_id]
            for vector_id, _, neighbour_id, _ in actual
        ]
    )
    assert (
        np.mean([row[3] for row in actual]) >= np.sort(similarity)[:, -5:].mean() - 0.03
    )


@pytest.mark.parametrize("total", [0, 1, 2, 7])
def test_find_nearest_neighbours_handles_small_inputs(spark, total):
    vectors_df = create_df_from_tuples(
        spark, "id int, vector array<double>", enumerate(np.eye(8)[:total].tolist())
    )
    assert neighbours.find_nearest_neighbours(
        vectors_df, count=5, depth=1
    ).count() == total * min(total - 1, 5)
