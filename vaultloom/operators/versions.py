"""Operators for versioned records: latest record per key, change history and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vaultloom.operators.timeline import Timeline, lead, last_non_null, lag


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return each key's latest row by `order_by`, plus any SQL aggregates over all of its rows.

    Uses an aggregation instead of a window so hot keys are partially aggregated before the shuffle.
    """
    value_columns = [
        column
        for column in df.columns
        if column not in keys and column not in aggregates
    ]
    latest_sql = f"max_by(struct({', '.join(value_columns)}), struct({', '.join(order_by)})) AS _winner"
    agg_exprs = [expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
    return (
        df.groupBy(*keys)
        .agg(expr(latest_sql), *agg_exprs)
        .select(*keys, "_winner.*", *aggregates)
    )


def change_history(
    versions: DataFrame,
    keys: Sequence[str],
    time_column: str,
    tiebreaker: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Build an SCD Type 2 history from the versions that changed at least one attribute.

    Each row is valid from `valid_from` (inclusive) to `valid_to` (exclusive). If versions of a key
    share a timestamp, the one with the greatest `tiebreaker` is kept.
    """
    projected_df = versions.select(*keys, time_column, tiebreaker, *attributes)
    attributes_struct = f"struct({', '.join(attributes)})"
    changes = (
        Timeline.of(
            latest_per_key(projected_df, [*keys, time_column], [tiebreaker]),
            keys,
            [time_column],
            probe=projected_df,
        )
        .scan(_before=lag(attributes_struct))
        .where(f"NOT (_before <=> {attributes_struct})")
        .scan(valid_to=lead(time_column))
    )
    return changes.rows.selectExpr(
        *keys, f"{time_column} AS valid_from", "valid_to", *attributes
    )


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    fact_time: str,
    version_time: str,
    output_column: str,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join each fact to its key's latest version at or before the fact's timestamp.

    The version is added as the struct `output_column`, which is null for facts with no timestamp.
    Versions must have non-null keys and timestamps, and be unique per key and timestamp. Both sides
    are unioned into one timeline, so the cost is a sort rather than a per-key cross product.
    """
    payload = ", ".join(column for column in versions.columns if column not in keys)
    combined_df = facts.selectExpr(
        "*", f"{fact_time} AS _time", "true AS _is_fact"
    ).unionByName(
        versions.selectExpr(
            *keys,
            f"{version_time} AS _time",
            "false AS _is_fact",
            f"struct({payload}) AS _version",
        ),
        allowMissingColumns=True,
    )
    timeline = Timeline.of(combined_df, keys, ["_time", "_is_fact"], probe=probe)
    matched = timeline.scan(**{output_column: last_non_null("_version")}).where(
        "_is_fact"
    )
    return matched.rows.select(*facts.columns, output_column)
