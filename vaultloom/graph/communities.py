"""Community detection by greedy modularity optimization."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vaultloom.graph.contraction import compose_merges, relabel_edges
from vaultloom.operators.skew import skew_join
from vaultloom.sources.scratch import Materialized, self_cleaning

log = logging.getLogger(__name__)

_HOSTS_IN_TEN = 4


@self_cleaning
def communities(edges: DataFrame, tolerance: float = 0.03) -> DataFrame:
    """Return (node, community, size, degree) for undirected edges given as two bigint ID columns.

    A community's ID is its smallest node ID. Each node starts in its own community. Each iteration
    selects some communities by hash as merge targets (hosts), and merges each of the others into
    the adjacent host with the highest positive modularity gain. Hosts do not move, so simultaneous
    merges cannot form chains or cycles, and the graph shrinks for the next iteration.

    Iteration stops when the total potential gain is at most `tolerance` or modularity decreases.
    Ties are broken by hash, so the result depends only on the edges.
    """
    simple_edges = edges.toDF("a", "b").where("a <> b")
    simple_edges = simple_edges.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    ).distinct()
    graph = Materialized(simple_edges.selectExpr("*", "1L AS weight"), edges="count(*)")
    total_weight = max(1, graph["edges"])

    initial = current = _best_moves(graph.rows, total_weight, 0)
    merges = []
    while current["promise"] > tolerance:
        grouped_edges = relabel_edges(graph.rows, current.rows).groupBy("a", "b")
        with graph:
            graph = Materialized(grouped_edges.agg(expr("sum(weight) AS weight")))
        candidate = _best_moves(graph.rows, total_weight, len(merges) + 1)
        if candidate["modularity"] < current["modularity"]:
            break
        merges.append(current.rows)
        current = candidate
    graph.discard()
    log.info("modularity is %.3f after %d passes", current["modularity"], len(merges))

    members = initial.rows.selectExpr("node", "volume AS degree")
    labels = (
        compose_merges(merges)
        if merges
        else members.selectExpr("node", "node AS target")
    )
    members = Materialized(members.join(labels, "node")).rows
    community_stats = members.groupBy("target").agg(
        expr("min(node) AS community"), expr("count(*) AS size")
    )
    return skew_join(members, community_stats, ["target"], "inner").select(
        "node", "community", "size", "degree"
    )


def _best_moves(graph: DataFrame, total: int, turn: int) -> Materialized:
    """Compute each community's merge `target` and `volume` for iteration `turn`.

    `total` is the total edge weight. The result has two metrics: the current `modularity`, and
    `promise`, the sum of each community's best potential gain.
    """
    arcs = graph.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)", "weight")
    volumes = arcs.groupBy("node").agg(expr("sum(weight) AS volume"))
    with_volumes = skew_join(arcs, volumes, ["node"], "inner")
    with_volumes = skew_join(
        with_volumes,
        volumes.toDF("neighbour", "their_volume"),
        ["neighbour"],
        "inner",
        arcs,
    )

    def is_merge_target(node_col: str) -> str:
        return f"pmod(xxhash64({turn}, {node_col}), 10) < {_HOSTS_IN_TEN}"

    gain = f"(weight - volume / {2 * total} * their_volume) / {total}"
    can_merge = (
        f"gain > 0 AND {is_merge_target('neighbour')} AND NOT {is_merge_target('node')}"
    )
    moves = (
        with_volumes.selectExpr(
            "*", f"IF(node = neighbour, 0, greatest({gain}, 0)) AS gain"
        )
        .groupBy("node", "volume")
        .agg(
            expr(f"""coalesce(max_by(neighbour, struct(gain, xxhash64(node, neighbour)))
                             FILTER (WHERE {can_merge}), node) AS target"""),
            expr("sum(IF(node = neighbour, weight, 0)) AS inside"),
            expr("max(gain) AS best_gain"),
        )
    )
    # Decimal sums are order-independent, so partitioning cannot affect the stopping condition.
    exact_sum = "double(coalesce(sum(CAST({} AS DECIMAL(28, 24))), 0))"
    return Materialized(
        moves,
        modularity=exact_sum.format(
            f"inside / {2 * total} - pow(volume / {2 * total}, 2)"
        ),
        promise=exact_sum.format("best_gain"),
    )
