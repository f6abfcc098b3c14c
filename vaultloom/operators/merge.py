"""Idempotent inserts and upserts for Parquet tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from vaultloom.operators.frames import union_with_label
from vaultloom.operators.swaps import Replacement, finish_swap, swap_partitions
from vaultloom.sources.sizes import fits_broadcast, is_small
from vaultloom.sources.tables import Partition, Table


def null_safe_filter_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    segment_key: str | None = None,
) -> DataFrame:
    """Perform a null-safe `left_semi` or `left_anti` join.

    The non-null `segment_key` column must also match, using `=` so Spark can use its segmentation.
    """
    return left.join(*_prepare_right_side(right, keys, segment_key), how)


def hash_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], segment_key: str
) -> DataFrame:
    """Perform a `left_anti` `null_safe_filter_join` as a shuffled hash join to avoid sorting.

    Each partition of `left` is held in memory. This uses a filtered outer join because Spark can
    build the hash table from the left side of an outer join, but not of an anti join.
    """
    joined = left.hint("shuffle_hash").join(
        *_prepare_right_side(right, keys, segment_key), "left"
    )
    return joined.where(f"_other_{segment_key} IS NULL").select(*left.columns)


def _prepare_right_side(
    right: DataFrame, keys: Sequence[str], segment_key: str | None
) -> tuple[DataFrame, Column]:
    comparisons = {
        **dict.fromkeys(keys, "<=>"),
        **({segment_key: "="} if segment_key else {}),
    }
    right_keys = right.selectExpr(*(f"{key} AS _other_{key}" for key in comparisons))
    join_condition = " AND ".join(
        f"{key} {op} _other_{key}" for key, op in comparisons.items()
    )
    return right_keys, expr(join_condition)


def prefilter_by_keys(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the stored rows whose keys occur in `batch`.

    A large table is filtered with a semi join if the batch can be broadcast, so it is scanned but
    not shuffled. Otherwise, `stored` is returned unfiltered.
    """
    if not is_small(stored) and fits_broadcast(batch):
        return null_safe_filter_join(stored, batch, keys, "left_semi")
    return stored


def new_rows(
    candidates: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the candidate rows whose keys are not in `stored`."""
    return null_safe_filter_join(
        candidates, prefilter_by_keys(stored, candidates, keys), keys, "left_anti"
    )


def changed_rows(
    desired: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Diff by key: `change` is 'insert' if only in `desired` and 'delete' if only in `stored`.

    When both inputs are large, a single full outer join computes and shuffles each only once. The
    inputs must have no columns in common other than the keys.
    """
    if is_small(desired) or is_small(stored):
        inserts = new_rows(desired, stored, keys)
        deletes = new_rows(stored, desired, keys)
        return union_with_label("change", {"insert": inserts, "delete": deletes})
    key_aliases = {key: f"_other_{key}" for key in keys}
    right = stored.withColumnsRenamed(key_aliases).withColumn("_stored", lit(True))
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return (
        desired.withColumn("_wanted", lit(True))
        .join(right, join_condition, "full")
        .where("_wanted IS NULL OR _stored IS NULL")
        .withColumns({key: coalesce(key, alias) for key, alias in key_aliases.items()})
        .selectExpr("IF(_wanted, 'insert', 'delete') AS change", "*")
        .drop("_wanted", "_stored", *key_aliases.values())
    )


def append_new(
    table: Table,
    candidates: DataFrame,
    keys: Sequence[str],
    partitions: Iterable[Partition] | None = None,
) -> None:
    """Append candidates whose keys are not already in the table (or in `partitions`, if given)."""
    table.append(new_rows(candidates, table.snapshot(partitions), keys))


def build_delete_replacement(
    table: Table, deletes: DataFrame, keys: Sequence[str]
) -> Replacement:
    """Build a `swap_partitions` replacement that removes `deletes` from their partitions."""
    partitions = list(table.rows_by_partition(deletes))
    remaining = null_safe_filter_join(
        table.snapshot(partitions), deletes, keys, "left_anti"
    )
    return Replacement(table, remaining, partitions)


def upsert(
    table: Table, changes: DataFrame, combine: Callable[[DataFrame], DataFrame]
) -> None:
    """Upsert `changes` by rewriting the affected partitions.

    `combine` reduces stored and incoming rows to one row per key. This suits changes limited to a
    few partitions, such as recent days. For changes across the whole table, use a `DeltaTable`.
    """
    finish_swap(table)
    if affected_partitions := table.partitions_for(changes):
        unioned = (
            table.snapshot(affected_partitions)
            .select(*table.columns)
            .unionByName(changes)
        )
        swap_partitions(
            Replacement(table, table.layout.partitioning.assign(combine(unioned)))
        )
