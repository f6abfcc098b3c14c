"""Graph contraction helpers that merge nodes and map original nodes to their final labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vaultloom.operators.skew import skew_join


def relabel_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel endpoints `a` and `b` of each edge using the (node, target) rows of `mapping`."""
    relabelled = edges
    for endpoint in ("a", "b"):
        targets = mapping.selectExpr(f"node AS {endpoint}", f"target AS new_{endpoint}")
        relabelled = skew_join(relabelled, targets, [endpoint], "inner", probe=edges)
    return relabelled.selectExpr(
        "least(new_a, new_b) AS a",
        "greatest(new_a, new_b) AS b",
        "* EXCEPT (a, b, new_a, new_b)",
    )


def compose_merges(merges: Sequence[DataFrame]) -> DataFrame:
    """Compose successive (node, target) mappings. A node missing from a mapping keeps its label.

    Later mappings are smaller, so they are composed first.
    """
    labels = merges[-1].select("node", "target")
    for mapping in reversed(merges[:-1]):
        joined = skew_join(
            mapping.select("node", "target"), labels.toDF("target", "final"), ["target"]
        )
        labels = joined.selectExpr("node", "coalesce(final, target) AS target")
    return labels
