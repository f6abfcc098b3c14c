"""Compute the core of a bipartite graph by iteratively peeling low-degree nodes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vaultloom.operators.skew import HotKeys, skew_join
from vaultloom.sources.scratch import Materialized, self_cleaning
from vaultloom.sources.sizes import fits_broadcast

_NODE_COLUMNS = ["side", "node"]


@self_cleaning
def bipartite_core(ties: DataFrame, least_degrees: Mapping[str, int]) -> DataFrame:
    """Find the largest subgraph in which every node meets the minimum degree for its side.

    `ties` holds distinct edges, and `least_degrees` maps each column to its minimum degree.
    The result has columns (side, node, degree), where `side` is the input column's name.

    The iteration state is a table of degrees. Each iteration removes nodes below the minimum and
    decrements their neighbours' degrees. The edges are rewritten only when more than half of them
    belong to removed nodes.
    """
    left, right = least_degrees
    below_min = (
        f"degree < IF(side = '{left}', {least_degrees[left]}, {least_degrees[right]})"
    )

    def materialize_degrees(degrees: DataFrame) -> Materialized:
        return Materialized(
            degrees, falling=f"count_if({below_min})", arcs="coalesce(sum(degree), 0)"
        )

    both_directions = f"stack(2, '{left}', {left}, {right}, '{right}', {right}, {left})"
    arcs = Materialized(
        ties.selectExpr(f"{both_directions} AS (side, node, other)"), size="count(*)"
    )
    hot_keys = HotKeys.of(arcs.rows, _NODE_COLUMNS)
    degrees = materialize_degrees(
        arcs.rows.groupBy(*_NODE_COLUMNS).agg(expr("count(*) AS degree"))
    )
    while degrees["falling"]:
        if 2 * degrees["arcs"] < arcs["size"]:
            with arcs:
                arcs = Materialized(
                    _filter_arcs_by_nodes(arcs.rows, degrees.rows, left, right),
                    size="count(*)",
                )
        with degrees, Materialized(
            degrees.rows.where(below_min).select(*_NODE_COLUMNS)
        ) as removed_nodes:
            join_hot_keys = (
                HotKeys(hot_keys.keys)
                if fits_broadcast(removed_nodes.rows)
                else hot_keys
            )
            removed_arcs = _reverse_arcs(
                join_hot_keys.join(arcs.rows, removed_nodes.rows, "semi"), left, right
            )
            decrements = removed_arcs.groupBy(*_NODE_COLUMNS).agg(
                expr("count(*) AS lost")
            )
            remaining = degrees.rows.where(f"NOT {below_min}").join(
                decrements, _NODE_COLUMNS, "left"
            )
            degrees = materialize_degrees(
                remaining.selectExpr(
                    *_NODE_COLUMNS, "degree - coalesce(lost, 0) AS degree"
                )
            )
    return degrees.rows


def _reverse_arcs(arcs: DataFrame, left: str, right: str) -> DataFrame:
    other_side = f"IF(side = '{left}', '{right}', '{left}') AS side"
    return arcs.selectExpr(other_side, "other AS node", "node AS other")


def _filter_arcs_by_nodes(
    arcs: DataFrame, nodes: DataFrame, left: str, right: str
) -> DataFrame:
    """Return the arcs with both endpoints in `nodes`."""
    outgoing = skew_join(arcs, nodes, _NODE_COLUMNS, "semi")
    return skew_join(
        _reverse_arcs(outgoing, left, right), nodes, _NODE_COLUMNS, "semi", probe=arcs
    )
