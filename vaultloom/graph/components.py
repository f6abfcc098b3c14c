"""Connected components by iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vaultloom.graph.contraction import compose_merges, relabel_edges
from vaultloom.operators.skew import skew_join
from vaultloom.sources.scratch import Materialized, self_cleaning


@self_cleaning
def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for undirected edges given as two bigint ID columns.

    `component` is the ID of one of the component's nodes. Nodes with only self-loops are excluded.

    Each iteration relabels every node with the lowest-hashing ID among itself and its neighbours,
    using a new hash seed (randomised contraction: Boegeholz, Brand and Todor, 2020). The graph
    shrinks by a constant factor regardless of its diameter, and neighbours are aggregated, never
    collected. Every other iteration excludes the node itself, which contracts a star of any size
    in one step.
    """
    graph = _simplify_edges(edges.toDF("a", "b"))
    merges = []
    while graph["edges"]:
        arcs = graph.rows.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        rank = f"xxhash64({len(merges)}, {{}})"
        min_neighbour = f"min_by(neighbour, {rank.format('neighbour')})"
        min_neighbour_or_self = f"IF({rank.format(min_neighbour)} < {rank.format('node')}, {min_neighbour}, node)"
        target = expr(
            min_neighbour_or_self if len(merges) % 2 else min_neighbour
        ).alias("target")
        merges.append(Materialized(arcs.groupBy("node").agg(target)).rows)
        with graph:
            graph = _simplify_edges(relabel_edges(graph.rows, merges[-1]))
    return (compose_merges(merges) if merges else graph.rows).toDF("node", "component")


@self_cleaning
def bipartite_components(ties: DataFrame) -> DataFrame:
    """Return each member's connected component, given distinct (member, set) edges.

    `component` is the smallest member ID in the component; `members` and `sets` count its nodes on
    each side. Each member is first merged into its lowest-ID set, so only the sets are contracted.
    """
    ties = Materialized(ties.toDF("member", "set")).rows
    min_sets = Materialized(ties.groupBy("member").agg(expr("min(set) AS home"))).rows
    set_edges = skew_join(ties, min_sets, ["member"], "inner").select("set", "home")
    labels = connected_components(set_edges).toDF("home", "label")

    nodes = min_sets.unionByName(
        ties.selectExpr("set AS home").distinct(), allowMissingColumns=True
    )
    labelled = skew_join(nodes, labels, ["home"], probe=min_sets)
    labelled = Materialized(
        labelled.selectExpr("member", "coalesce(label, home) AS label")
    ).rows
    component_stats = labelled.groupBy("label").agg(
        expr("min(member) AS component"),
        expr("count(member) AS members"),
        expr("count_if(member IS NULL) AS sets"),
    )
    members = skew_join(
        labelled.where("member IS NOT NULL"), component_stats, ["label"], "inner"
    )
    return members.select("member", "component", "members", "sets")


def _simplify_edges(edges: DataFrame) -> Materialized:
    canonical_edges = edges.where("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return Materialized(canonical_edges.distinct(), edges="count(*)")
