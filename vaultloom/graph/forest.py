"""Compute the root and depth of each node in a forest by pointer doubling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vaultloom.operators.frames import union_all
from vaultloom.operators.skew import skew_join
from vaultloom.sources.scratch import Materialized, self_cleaning

# Depths are 32-bit integers, and each iteration doubles the distance covered.
_MAX_PASSES = 30


@self_cleaning
def roots_and_depths(nodes: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Add `root` and `depth` to rows of (`scope`..., node, parent). A root's parent is null.

    Every parent must be a node in the same scope. Each iteration points every unresolved node at
    its ancestor's ancestor, so a chain of length n needs log2(n) iterations. Resolved nodes are
    materialized once and never rewritten.
    """
    id_columns = [*scope, "node", "parent"]
    initial = nodes.selectExpr(
        *id_columns,
        "coalesce(parent, node) AS root",
        "int(parent IS NOT NULL) AS depth",
        "parent IS NULL AS finished",
    )
    state = Materialized(initial, climbing="count_if(NOT finished)")
    resolved = []
    while state["climbing"]:
        if len(resolved) == _MAX_PASSES:
            raise ValueError("the parents form a cycle")
        ancestors = union_all([*resolved, state.rows]).selectExpr(
            *scope, "node AS root", "root AS next_root", "depth AS distance", "finished"
        )
        unresolved = state.rows.where("NOT finished").drop("finished")
        updated = skew_join(
            unresolved, ancestors, [*scope, "root"], "inner"
        ).selectExpr(
            *id_columns, "next_root AS root", "depth + distance AS depth", "finished"
        )
        resolved.append(state.rows.where("finished"))
        state = Materialized(updated, climbing="count_if(NOT finished)")
    return union_all([*resolved, state.rows]).drop("finished")
