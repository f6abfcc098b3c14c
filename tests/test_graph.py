"""Tests for graph algorithms on worst-case topologies."""

from __future__ import annotations

from itertools import combinations

import pytest

from tests.support import bag, create_df, collect_tuples
from vaultloom.graph import communities as community_search
from vaultloom.graph.communities import communities
from vaultloom.graph.components import connected_components
from vaultloom.graph.cores import bipartite_core
from vaultloom.graph.forest import roots_and_depths
from vaultloom.graph.pagerank import pagerank
from vaultloom.sources.scratch import Materialized

EDGE_SCHEMA = "a bigint, b bigint"


def test_connected_components_separates_path_star_and_single_edge(spark):
    path = [(n, n + 1) for n in range(200)]
    star = [(1000, 1001 + n) for n in range(200)]
    labels = collect_tuples(
        connected_components(
            create_df(spark, EDGE_SCHEMA, [*path, *star, (2000, 2001)])
        )
    )

    assert len(labels) == 404
    assert len({label for _, label in labels}) == 3
    assert all(node // 1000 == label // 1000 for node, label in labels)


def test_roots_and_depths_resolves_long_chain(spark):
    nodes = [(n, n - 1 if n else None) for n in range(100)]
    forest_df = roots_and_depths(create_df(spark, "node bigint, parent bigint", nodes))

    assert bag(forest_df) == bag((n, parent, 0, n) for n, parent in nodes)


def test_bipartite_core_prunes_until_convergence(spark):
    square = [(0, 0), (0, 1), (1, 0), (1, 1)]
    tail = [(n + 1, n + step) for n in range(1, 5) for step in (0, 1)]
    core_df = bipartite_core(
        create_df(spark, EDGE_SCHEMA, square + tail), {"a": 2, "b": 2}
    )

    assert bag(core_df) == bag((side, node, 2) for side in "ab" for node in (0, 1))


def test_bipartite_core_materializes_edges_once_when_pruning_tail(spark, monkeypatch):
    biclique = [(a, b) for a in range(-30, 2) for b in range(-30, 2)]
    tail = [(n + 1, n + step) for n in range(1, 4) for step in (0, 1)]
    row_counts = []
    original_init = Materialized.__init__

    def init_spy(self, *args, **metrics):
        original_init(self, *args, **metrics)
        row_counts.append(self.rows.count())

    monkeypatch.setattr(Materialized, "__init__", init_spy)
    core_df = bipartite_core(
        create_df(spark, EDGE_SCHEMA, biclique + tail), {"a": 2, "b": 2}
    )

    assert bag(core_df) == bag(
        (side, node, 32) for side in "ab" for node in range(-30, 2)
    )
    assert sum(count >= len(biclique) for count in row_counts) == 1


def test_community_merging_continues_until_convergence(spark, monkeypatch):
    original_best_moves = community_search._best_moves
    cache = {}

    def delayed_best_moves(graph, total, iteration):
        if iteration > 31:
            monkeypatch.setattr(community_search, "_HOSTS_IN_TEN", 4)
            return original_best_moves(graph, total, iteration)
        return cache.get("idle") or cache.setdefault(
            "idle", original_best_moves(graph, total, iteration)
        )

    monkeypatch.setattr(community_search, "_HOSTS_IN_TEN", 0)
    monkeypatch.setattr(community_search, "_best_moves", delayed_best_moves)

    assert bag(communities(create_df(spark, EDGE_SCHEMA, [(1, 2)])), ["community"]) == {
        (1,): 2
    }


def test_pagerank_redistributes_dangling_node_scores(spark):
    scores = dict(
        collect_tuples(
            pagerank(create_df(spark, EDGE_SCHEMA, [(1, 2)]), passes=2, damping=0.5)
        )
    )

    assert scores == pytest.approx({1: 0.40625, 2: 0.59375})


def test_communities_finds_cliques_regardless_of_edge_order(spark):
    clique_edges = [
        edge for n in (0, 10, 20) for edge in combinations(range(n, n + 6), 2)
    ]
    edges = [*clique_edges, (5, 10), (15, 20)]
    reversed_edges = [(b, a) for a, b in reversed(edges)]

    assignments = bag(communities(create_df(spark, EDGE_SCHEMA, edges), tolerance=0))

    assert {
        (node // 10 * 10, community_id, size)
        for node, community_id, size, _ in assignments
    } == {(n, n, 6) for n in (0, 10, 20)}
    assert (
        bag(communities(create_df(spark, EDGE_SCHEMA, reversed_edges), tolerance=0))
        == assignments
    )
