"""PageRank with a fixed number of iterations.

In each iteration, every node receives the same mass from teleportation and dangling nodes, and
that mass then propagates along the edges. The scores are therefore a weighted sum of power series
terms, where term k is the distribution of one unit of mass per node after k damped steps.

Each term depends only on the previous one and needs no global aggregate. Several iterations can
therefore run in one query, and nodes that no longer receive mass drop out of the joins. The
weights are derived from each term's total mass.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from vaultloom.operators.frames import union_all
from vaultloom.operators.skew import HotKeys, skew_join
from vaultloom.operators.tasks import repartition_if_needed, estimate_task_count
from vaultloom.sources.scratch import Materialized, self_cleaning

_ITERATIONS_PER_CHECKPOINT = 5
# Task sizing factor: a task sorts its links and its partition of a term, and sums incoming mass.
_HELD_PER_LINK = 2


@self_cleaning
def pagerank(edges: DataFrame, passes: int = 20, damping: float = 0.85) -> DataFrame:
    """Return (node, score) for distinct directed edges given as non-null (source, target) columns.

    Scores are initialized uniformly and always sum to 1.
    """
    with Materialized(edges.toDF("node", "target")) as materialized:
        edge_weights = materialized.rows.groupBy("node").agg(
            expr(f"{damping}D / count(*) AS share")
        )
        links = Materialized(
            skew_join(materialized.rows, edge_weights, ["node"], "inner")
        )
    with links:
        nodes = links.rows.selectExpr("explode(array(node, target)) AS node").distinct()
        initial = Materialized(
            nodes.selectExpr("node", "1D AS mass", "0 AS step"), nodes="count(*)"
        )
        checkpoints, totals = [initial.rows], [initial["nodes"]]
        if not initial["nodes"]:
            return initial.rows.selectExpr("node", "mass AS score")

        # Size tasks explicitly, or a query's terms would share the tasks Spark gives one shuffle.
        hot_keys = HotKeys.of(links.rows, ["node"])
        num_tasks = estimate_task_count(links.rows, _HELD_PER_LINK)
        # Filter nulls here, or the join adds the filter to its copy of a term, computing it twice.
        out_links = links.rows.where("node IS NOT NULL AND target IS NOT NULL")
        out_links = (
            out_links
            if hot_keys
            else repartition_if_needed(out_links, ["node"], num_tasks)
        )
        for steps in batched(range(1, passes + 1), _ITERATIONS_PER_CHECKPOINT):
            term, terms = checkpoints[-1].where(f"step = {steps[0] - 1}"), []
            for step in steps:
                contributions = hot_keys.join(out_links, term, "inner").groupBy(
                    expr("target AS node")
                )
                term = repartition_if_needed(
                    contributions.agg(expr("sum(mass * share) AS mass")),
                    ["node"],
                    num_tasks,
                )
                terms.append(term.withColumn("step", lit(step)))
            sum_exprs = {
                f"wave_{step}": f"sum(IF(step = {step}, mass, 0))" for step in steps
            }
            batch = Materialized(union_all(terms), **sum_exprs)
            checkpoints.append(batch.rows)
            totals += [batch[name] or 0.0 for name in sum_exprs]

    weights = ", ".join(f"{weight!r}D" for weight in _wave_weights(totals))
    score = expr(f"sum(mass * array({weights})[step]) AS score")
    masses = union_all(checkpoints)
    masses = repartition_if_needed(
        masses, ["node"], estimate_task_count(masses, 1 / _ITERATIONS_PER_CHECKPOINT)
    )
    return masses.groupBy("node").agg(score)


def _wave_weights(totals: Sequence[float]) -> list[float]:
    """Compute the term weights. Each iteration adds a term weighted so the scores sum to 1."""
    weights = []
    for _ in totals:
        propagated_mass = sum(
            weight * total for weight, total in zip(weights, totals[1:])
        )
        weights.insert(0, (1 - propagated_mass) / totals[0])
    return weights
