"""Test the graph algorithms against brute-force reference implementations."""

from __future__ import annotations

from collections import defaultdict
from random import Random
from unittest.mock import Mock

import numpy as np
import pytest

from ripeness import definitions, queries
from ripeness.functions.versions import PRE
from ripeness.operators import graph, scratch
from ripeness.operators.scratch import CountedFrame, store
from tests.support import (
    get_executed_plan,
    make_df,
    run_sql,
    make_skew_join_session,
    to_sorted_tuples,
    write_dump,
)

NODES = range(150)


def _cycle_edges(*nodes):
    return set(zip(nodes, [*nodes[1:], nodes[0]]))


def _random_edges():
    rng = Random(5)
    return {
        tuple(sorted(rng.sample(range(60, 148), 2), reverse=True)) for _ in range(70)
    }


# Two cycles joined by a path, two cycles sharing a node, a hub that a third of the nodes depend on, and random edges.
EDGES = sorted(
    _cycle_edges(0, 1, 2)
    | {(2, 3), (3, 4), (4, 5)}
    | _cycle_edges(5, 6)
    | _cycle_edges(7, 8, 9, 10)
    | _cycle_edges(9, 11)
    | {(node, 12) for node in range(13, 63)}
    | {(12, 0)}
    | _random_edges()
)


def _shortest_path_lengths(edges, start) -> dict:
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for target in adjacency[node] - distances.keys():
            distances[target] = distances[node] + 1
            queue.append(target)
    return distances


def _weakly_connected_component(edges, node) -> frozenset:
    return frozenset(
        _shortest_path_lengths([*edges, *(edge[::-1] for edge in edges)], node)
    )


def _exact_page_rank(nodes, edges) -> dict:
    node_index = {node: i for i, node in enumerate(nodes)}
    transition_matrix = np.zeros((len(node_index), len(node_index)))
    for source, target in edges:
        transition_matrix[node_index[source], node_index[target]] = 1
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(node_index)) - 0.85 * transition_matrix.T,
        np.full(len(node_index), 0.15 / len(node_index)),
    )
    return dict(zip(node_index, scores))


def _group_nodes_by_label(labelled_df) -> set[frozenset]:
    groups = defaultdict(set)
    for node, label in to_sorted_tuples(labelled_df, "node", "component"):
        groups[label].add(node)
    return set(map(frozenset, groups.values()))


@pytest.fixture(params=["broadcast", "shuffle"])
def links(request, spark, monkeypatch) -> CountedFrame:
    if request.param == "shuffle":
        monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(graph.influence, "MIN_JOIN_BUDGET", 0)
    return store(make_df(spark, EDGES, "src long, dst long"))


@pytest.fixture
def nodes(spark):
    return spark.range(len(NODES)).selectExpr("id AS node", "id % 3 = 0 AS is_marked")


def test_nearest_goal_prefers_fewest_hops_then_lowest_node_id(links, nodes):
    goals = {6, 8, 11, 61, 70, 71}
    reachable_goals = {
        node: [
            (hops, goal)
            for goal, hops in _shortest_path_lengths(EDGES, node).items()
            if goal in goals
        ]
        for node in NODES
    }
    nearest_df = graph.nearest_goal(links, nodes.filter(nodes["node"].isin(*goals)))
    assert to_sorted_tuples(nearest_df, "node", "hops", "nearest") == [
        (node, *min(candidates))
        for node, candidates in reachable_goals.items()
        if candidates
    ]


def _ancestor_counts(edges) -> list[tuple]:
    reachable = {node: _shortest_path_lengths(edges, node) for node in NODES}
    ancestors = {
        node: [
            source for source in NODES if source != node and node in reachable[source]
        ]
        for node in NODES
    }
    return [
        (node, len(sources), sum(source % 3 == 0 for source in sources))
        for node, sources in ancestors.items()
    ]


def test_count_ancestors_counts_distinct_nodes_and_excludes_self(links, nodes):
    assert to_sorted_tuples(
        graph.count_ancestors(links, store(nodes))
    ) == _ancestor_counts(EDGES)


def test_count_ancestors_is_exact_with_cycles_through_hub(spark, nodes):
    edges = [*EDGES, *((12, node) for node in range(20, 140, 7))]
    stored_edges = store(make_df(spark, edges, "src long, dst long"))
    assert to_sorted_tuples(
        graph.count_ancestors(stored_edges, store(nodes))
    ) == _ancestor_counts(edges)


def test_count_ancestors_handles_ten_billion_hub_pairs_without_materializing_them(
    spark,
):
    nodes_per_side = 100_000
    edges_df = spark.range(1, 2 * nodes_per_side + 1).selectExpr(
        f"if(id <= {nodes_per_side}, id, 0) AS src",
        f"if(id > {nodes_per_side}, id, 0) AS dst",
    )
    nodes_df = spark.range(2 * nodes_per_side + 1).selectExpr(
        "id AS node", "false AS is_marked"
    )
    counts_df = graph.count_ancestors(store(edges_df), store(nodes_df))
    assert to_sorted_tuples(counts_df.groupBy("ancestors").count()) == [
        (0, nodes_per_side),
        (nodes_per_side, 1),
        (nodes_per_side + 1, nodes_per_side),
    ]


@pytest.mark.parametrize("hubs", [20, 70])
def test_count_ancestors_is_exact_with_many_overlapping_hubs(
    spark, nodes, monkeypatch, hubs
):
    rng = Random(hubs)
    hub_nodes = rng.sample(NODES, hubs)
    hub_edges = {
        tuple(sorted((hub, node)))
        for hub in hub_nodes
        for node in rng.sample(NODES, 4)
        if node != hub
    }
    edges = sorted({*hub_edges, *(edge[::-1] for edge in EDGES)})
    stored_hubs = store(make_df(spark, enumerate(hub_nodes), "number int, node long"))
    monkeypatch.setattr(graph.reachability, "_hubs", lambda _: stored_hubs)
    stored_edges = store(make_df(spark, edges, "src long, dst long"))
    assert to_sorted_tuples(
        graph.count_ancestors(stored_edges, store(nodes))
    ) == _ancestor_counts(edges)


def test_count_ancestors_stored_rows_scale_linearly_with_hub_degree(spark, monkeypatch):
    stored_row_counts = []

    def counting_store(df):
        counted_frame = store(df)
        stored_row_counts[-1] += counted_frame.count
        return counted_frame

    monkeypatch.setattr(graph.reachability, "store", counting_store)
    for nodes_per_side in (4000, 8000):
        spokes_df = spark.range(20, 20 + 2 * nodes_per_side).selectExpr(
            "id", "explode(array(id % 20, (id + 1) % 20)) AS hub"
        )
        edges_df = spokes_df.selectExpr(
            f"if(id < {20 + nodes_per_side}, id, hub) AS src",
            f"if(id < {20 + nodes_per_side}, hub, id) AS dst",
        )
        nodes_df = spark.range(20 + 2 * nodes_per_side).selectExpr(
            "id AS node", "false AS is_marked"
        )
        stored_row_counts.append(0)
        counts_df = graph.count_ancestors(store(edges_df), store(nodes_df))
        assert to_sorted_tuples(counts_df.groupBy("ancestors").count()) == [
            (0, nodes_per_side),
            (nodes_per_side // 10, 20),
            (3 * nodes_per_side // 20 + 2, nodes_per_side),
        ]
    assert stored_row_counts[1] < 2.1 * stored_row_counts[0] < 100_000


def test_page_rank_matches_exact_solution(links, nodes):
    weights = dict(to_sorted_tuples(graph.page_rank(links, store(nodes))))
    scores = {node: weight / sum(weights.values()) for node, weight in weights.items()}
    assert scores == pytest.approx(_exact_page_rank(NODES, EDGES), rel=1e-8)


def test_weak_components_ignore_direction(links):
    assert _group_nodes_by_label(graph.weak_components(links)) == {
        _weakly_connected_component(EDGES, source) for source, _ in EDGES
    }


def test_weak_components_contract_long_path(spark):
    path_edges = store(spark.range(500).selectExpr("id AS src", "id + 1 AS dst"))
    assert _group_nodes_by_label(graph.weak_components(path_edges)) == {
        frozenset(range(501))
    }


def test_strong_components_exclude_path_between_cycles(links):
    assert _group_nodes_by_label(graph.strong_components(links)) == set(
        map(frozenset, [(0, 1, 2), (5, 6), (7, 8, 9, 10, 11)])
    )


def test_strong_components_find_long_cycle_in_bounded_steps(spark, monkeypatch):
    follow_spy = Mock(wraps=graph.components.follow)
    monkeypatch.setattr(graph.components, "follow", follow_spy)
    cycle_edges = store(
        spark.range(1000).selectExpr("id AS src", "(id + 1) % 1000 AS dst")
    )
    assert _group_nodes_by_label(graph.strong_components(cycle_edges)) == {
        frozenset(range(1000))
    }
    assert follow_spy.call_count <= 36


def test_join_endpoint_labels_uses_skew_joins_for_both_endpoints(spark, monkeypatch):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", 0)
    session = make_skew_join_session(spark)
    edges_df = session.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS src", "if(id % 3 = 1, 0, id) AS dst"
    )
    labels_df = (
        session.range(60_000)
        .selectExpr("id AS node")
        .groupBy("node")
        .count()
        .toDF("node", "label")
    )
    labelled_df = graph.components._join_endpoint_labels(
        CountedFrame(edges_df, 60_000), CountedFrame(labels_df, 60_000)
    )
    assert len(labelled_df.collect()) == 60_000
    assert get_executed_plan(labelled_df).count("skew=true") == 2


@pytest.fixture(scope="module")
def network(awkward_dump) -> tuple[dict, list]:
    """Return the phase of each (ecosystem, package) node in `awkward_dump` and the dependency edges between them."""
    latest, edges = (
        run_sql(definitions.build_statement(name), awkward_dump)
        for name in ("latest_releases", "links")
    )
    phases = {
        (row["ecosystem"], row["package"]): row["phase"] for row in latest.to_pylist()
    }
    return phases, [
        ((ecosystem, source), (ecosystem, target))
        for ecosystem, source, target in to_sorted_tuples(edges)
    ]


def test_pre_exposure_depth_returns_nearest_package(spark, awkward_dump, network):
    phases, edges = network
    expected = []
    for node, phase in sorted(phases.items()):
        candidates = [
            (hops, target[1])
            for target, hops in _shortest_path_lengths(edges, node).items()
            if phases[target] == PRE
        ]
        expected.append((*node, phase, *min(candidates, default=(None, None))))
    assert to_sorted_tuples(queries.pre_exposure_depth(spark, awkward_dump)) == expected


def test_package_influence_is_page_rank_per_ecosystem(spark, awkward_dump, network):
    phases, edges = network
    expected = {}
    for ecosystem in {node[0] for node in phases}:
        ecosystem_nodes = [node for node in phases if node[0] == ecosystem]
        expected |= _exact_page_rank(
            ecosystem_nodes, [edge for edge in edges if edge[0][0] == ecosystem]
        )
    scores = {
        row[:2]: row[3]
        for row in to_sorted_tuples(queries.package_influence(spark, awkward_dump))
    }
    assert scores == pytest.approx(expected, rel=1e-8)


def test_dependency_components_returns_labels_and_statistics(
    spark, awkward_dump, network
):
    phases, edges = network
    expected = [
        (
            *min(component),
            len(component),
            sum(source in component for source, _ in edges),
            sum(phases[node] == PRE for node in component) / len(component),
        )
        for component in {_weakly_connected_component(edges, node) for node in phases}
    ]
    assert to_sorted_tuples(
        queries.dependency_components(spark, awkward_dump)
    ) == sorted(expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.pre_exposure_depth,
        queries.package_influence,
        queries.dependency_components,
    ],
)
def test_graph_query_returns_no_rows_for_empty_dump(spark, tmp_path, query):
    assert query(spark, write_dump(tmp_path)).collect() == []
