"""Bounded-size sketches for distinct counts, frequent keys and set membership."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, theta_sketch_agg, theta_sketch_estimate

from vaultloom.sources.scratch import Materialized
from vaultloom.sources.tables import Namespace, Table

# 2^14 entries give a standard error of 0.8%.
SKETCH_LOG_SIZE = 14

# The size of the bitmaps that Spark's `bitmap_construct_agg` builds.
_BLOCK_BITS = 32_768
_BITS_PER_KEY = 16
_NUM_HASHES = 6


def estimate_distinct(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Estimate the distinct non-null counts of several bigint expressions in a single scan.

    Returns (measure, estimate) rows. A theta sketch keeps the smallest hashes, so row order and
    duplicates do not affect the estimates.
    """
    estimates = [
        theta_sketch_estimate(theta_sketch_agg(expr, SKETCH_LOG_SIZE)).alias(name)
        for name, expr in measures.items()
    ]
    return df.agg(*estimates).unpivot([], list(measures), "measure", "estimate")


def frequent_keys(df: DataFrame, columns: Sequence[str], min_share: float) -> DataFrame:
    """Find the non-null values of bigint columns that appear in at least `min_share` of the rows.

    Each task keeps a Misra-Gries summary, and summaries are merged by summing (Agarwal et al.,
    2012). `row_estimate` undercounts by at most `min_share / 4` of the rows, so every frequent
    value is reported and no value below `0.75 * min_share` is.
    """
    num_counters = math.ceil(4 / min_share)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        empty = np.empty(0, np.int64)
        summaries = {column: (empty, empty) for column in columns}
        for batch in batches:
            for column, (keys, counts) in summaries.items():
                batch_keys = batch[column].drop_null().to_numpy()
                keys, key_indices = np.unique(
                    np.concatenate([keys, batch_keys]), return_inverse=True
                )
                weights = np.concatenate([counts, np.ones_like(batch_keys)])
                counts = np.bincount(key_indices, weights, len(keys)).astype(np.int64)
                if len(keys) > num_counters:
                    counts -= np.partition(counts, -num_counters - 1)[-num_counters - 1]
                summaries[column] = keys[counts > 0], counts[counts > 0]
        for column, (keys, counts) in summaries.items():
            column_names = pa.array([column] * len(keys), pa.string())
            yield pa.record_batch(
                {"column_name": column_names, "key_value": keys, "tally": counts}
            )

    total_rows = df.count()
    threshold = min_share * total_rows - total_rows / (num_counters + 1)
    return (
        df.select(*columns)
        .mapInArrow(
            summarize_partition, "column_name string, key_value bigint, tally bigint"
        )
        .groupBy("column_name", "key_value")
        .agg(F.expr("sum(tally) AS row_estimate"))
        .where(f"row_estimate >= {threshold}D")
    )


@dataclass(frozen=True)
class BloomFilter:
    """A persisted Bloom filter over non-null keys: 2 bytes per key, about 0.1% false positives.

    The filter is a table of independent 4 KB blocks, and each key hashes to one block. It is built
    and probed per block, so no machine has to hold the whole filter.
    """

    table: Table
    keys: tuple[str, ...]

    SCHEMA = "block bigint, blocks bigint, bits binary"

    @classmethod
    def open(cls, namespace: Namespace, name: str, keys: Sequence[str]) -> BloomFilter:
        """Open the filter stored under `name`, or an empty filter if none exists."""
        return cls(namespace.table(name, cls.SCHEMA), tuple(keys))

    def rebuild(self, df: DataFrame) -> None:
        """Rebuild the filter from the keys in `df`, replacing its contents."""
        hashes = df.selectExpr(f"{self._hash} AS _hash").distinct()
        with Materialized(hashes, size="count(*)") as materialized:
            num_blocks = max(
                1, math.ceil(materialized["size"] * _BITS_PER_KEY / _BLOCK_BITS)
            )
            # Shuffle the 8-byte hashes rather than partial 4 KB blocks from every task.
            bitmaps = (
                materialized.rows.selectExpr(
                    "_hash", f"pmod(_hash, {num_blocks}) AS block"
                )
                .repartition("block")
                .selectExpr(
                    "block",
                    f"explode(array({', '.join(_bit_positions())})) AS position",
                )
                .groupBy("block")
                .agg(F.expr("bitmap_construct_agg(position) AS bits"))
                .withColumn("blocks", lit(num_blocks))
            )
            self.table.replace(bitmaps)

    def screen(self, df: DataFrame, flag_column: str) -> DataFrame:
        """Return the distinct keys of `df` with a flag that is false only for absent keys."""
        bitmaps = self.table.read()
        num_blocks = next((count for (count,) in bitmaps.select("blocks").take(1)), 1)
        all_bits_set = " AND ".join(map(_bit_is_set, _bit_positions()))
        return (
            df.select(*self.keys)
            .distinct()
            .selectExpr(
                "*", f"{self._hash} AS _hash", f"pmod(_hash, {num_blocks}) AS block"
            )
            .join(bitmaps, "block", "left")
            .selectExpr(*self.keys, f"({all_bits_set}) IS TRUE AS {flag_column}")
        )

    @property
    def _hash(self) -> str:
        return f"xxhash64({', '.join(self.keys)})"


def _bit_positions() -> list[str]:
    return [
        f"pmod(xxhash64({seed}, _hash), {_BLOCK_BITS})" for seed in range(_NUM_HASHES)
    ]


def _bit_is_set(position: str) -> str:
    byte_sql = f"int(conv(hex(substr(bits, int({position} DIV 8) + 1, 1)), 16, 10))"
    return f"getbit({byte_sql}, int({position} % 8)) = 1"
