"""Seeded ordering and sampling that are independent of input partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, shiftright, xxhash64

from vaultloom.session import shuffle_partitions

_RANGES_PER_PARTITION = 4


def with_shuffled_offsets(
    df: DataFrame, key: str, size_expr: str, id_cols: Sequence[str], seed: int = 0
) -> DataFrame:
    """Add `ahead`, the exclusive prefix sum of `size_expr` per key, in a seeded random order.

    `key` and the SQL expression `size_expr` must not be null. Rows are ordered by a hash of
    `id_cols`, so they split into even ranges without sampling the data. Each window covers one
    range and is offset by the totals of the preceding ranges, so each task handles only a small
    fraction of any key. `df` is read twice.
    """
    range_bits = (
        _RANGES_PER_PARTITION * shuffle_partitions(df.sparkSession)
    ).bit_length()
    hashed = df.withColumn("_draw", xxhash64(lit(seed), *id_cols))
    hashed = hashed.withColumn("_range", shiftright("_draw", 64 - range_bits))

    def sum_preceding(
        value_expr: str, partition_cols: Sequence[str], order_cols: Sequence[str]
    ):
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        total = F.sum(expr(value_expr)).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(total, lit(0))

    totals = hashed.groupBy(key, "_range").agg(expr(f"sum({size_expr}) AS _total"))
    range_offsets = totals.select(
        key, "_range", sum_preceding("_total", [key], ["_range"]).alias("_carry")
    )
    offset = col("_carry") + sum_preceding(
        size_expr, [key, "_range"], ["_draw", *id_cols]
    )
    return hashed.join(range_offsets, [key, "_range"]).select(
        *df.columns, offset.alias("ahead")
    )


def bounded_sample(df: DataFrame, n_rows: int, limit: int, seed: int = 0) -> list[Row]:
    """Collect up to `limit` of the `n_rows` distinct rows in `df`, sampled by content hash."""
    row_hash = xxhash64(lit(seed), *df.columns)
    candidates = df.where(pmod(row_hash, lit(max(n_rows, 1))) < 2 * limit)
    return candidates.orderBy(row_hash).take(limit)
