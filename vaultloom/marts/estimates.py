"""Approximate metrics that need a single scan or can be rolled up without rereading the log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from vaultloom.functions.keys import row_fingerprint
from vaultloom.network.membership import (
    MEMBERSHIP_KEY,
    dated_events,
    first_membership_periods,
)
from vaultloom.network.schema import GROUP_LOG, GROUPS
from vaultloom.operators.sketches import SKETCH_LOG_SIZE, estimate_distinct


def estimate_vault_size(log: DataFrame) -> DataFrame:
    """Estimate distinct counts of users, created groups, group-user pairs and events."""
    has_user = expr("user_id IS NOT NULL")
    return estimate_distinct(
        log,
        {
            "users": col("user_id"),
            "groups": expr(f"IF({GROUPS.condition}, group_id, NULL)"),
            "pairs": when(has_user, row_fingerprint(*MEMBERSHIP_KEY)),
            "events": when(has_user, row_fingerprint(*GROUP_LOG.columns)),
        },
    )


def monthly_user_sketches(log: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch (at most 16 KB) of the users per group and month."""
    month = expr("trunc(to_date(datetime), 'month') AS month_start")
    sketch = expr(f"hll_sketch_agg(user_id, {SKETCH_LOG_SIZE}) AS users")
    return dated_events(log).groupBy("group_id", month).agg(sketch)


def reach(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct users per group-quarter, group and quarter."""
    grouping_cols = ["group_id", "quarter_start"]
    return (
        sketches.selectExpr("*", "trunc(month_start, 'quarter') AS quarter_start")
        .groupingSets([grouping_cols, ["group_id"], ["quarter_start"]], *grouping_cols)
        .agg(
            expr("array('group_quarter', 'group', 'quarter')[grouping_id()] AS grain"),
            expr("hll_sketch_estimate(hll_union_agg(users)) AS user_estimate"),
        )
        .select("grain", *grouping_cols, "user_estimate")
    )


def time_to_leave(log: DataFrame) -> DataFrame:
    """Estimate quantiles of the seconds from first add to first leave, by join month.

    The relative rank error is at most 1/10,000.
    """
    duration_sql = "CAST(left_at - joined_at AS BIGINT)"
    return (
        first_membership_periods(log)
        .where("left_at IS NOT NULL")
        .groupBy(expr("trunc(to_date(joined_at), 'month') AS join_month"))
        .agg(
            expr("count(*) AS pair_count"),
            expr(
                f"percentile_approx({duration_sql}, array(0.5, 0.9, 0.99), 10000) AS quantiles"
            ),
        )
        .selectExpr(
            "join_month",
            "pair_count",
            "quantiles[0] AS p50_seconds",
            "quantiles[1] AS p90_seconds",
            "quantiles[2] AS p99_seconds",
        )
    )
