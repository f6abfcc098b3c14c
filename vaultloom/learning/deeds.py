"""Reshape user actions into long format for per-user aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame


def extract_actions(df: DataFrame, **actions: tuple[str, str]) -> DataFrame:
    """Unpivot each row into one (deed, user_id, object) row per action type, in a single scan.

    Each keyword maps an action name to SQL expressions for the acting user and the bigint target.
    The target may be null; rows with a null user are dropped.
    """
    stack_args = ", ".join(
        f"'{name}', {actor}, {target}" for name, (actor, target) in actions.items()
    )
    stacked = df.selectExpr(
        f"stack({len(actions)}, {stack_args}) AS (deed, user_id, object)"
    )
    return stacked.where("user_id IS NOT NULL")
