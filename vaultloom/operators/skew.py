"""Hot key detection and salted joins for skewed data.

Spark's built-in skew handling only applies when both sides of a join come directly from shuffles.
It does not apply when one side is an aggregate or a bucketed table, as in nearly every lookup here.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from vaultloom.session import shuffle_partitions
from vaultloom.sources.sizes import fits_broadcast, is_small

# Keys with fewer rows than this threshold are never split.
HOT_KEY_ROWS_CONF = "spark.vaultloom.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 20_000

# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLES_PER_KEY = 32

# Even a marginally hot key gets several salts, because salts may hash to the same partition.
_SALTS_PER_KEY = 4


@dataclass(frozen=True)
class HotKeys:
    """Keys with more rows than half an average shuffle partition, or than an average task.

    The number of hot keys is capped at twice the shuffle partition count or at the task count,
    whichever is larger. Each key is identified by the value of the `fingerprint` SQL expression,
    which `pieces` maps to its salt count. This sampled estimate only affects how rows are
    partitioned, never the result.
    """

    keys: tuple[str, ...]
    fingerprint: str = ""
    pieces: Mapping[int, int] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.pieces)

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], num_tasks: int = 0) -> HotKeys:
        """Detect hot keys with one sampled scan of the key columns. Small inputs are not scanned.

        Pass `num_tasks` if the stage sets its own task count.
        """
        if is_small(df):
            return cls(tuple(keys))
        spark = df.sparkSession
        min_rows = int(spark.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS)))
        max_keys = max(2 * shuffle_partitions(spark), num_tasks)
        sample_fraction = min(1.0, _SAMPLES_PER_KEY / min_rows)
        fingerprint = _key_hash_sql(df.select(*keys))
        observation = Observation()
        top_keys = (
            df.select(*keys)
            .sample(fraction=sample_fraction, seed=1)
            .groupBy(expr(fingerprint))
            .agg(expr(f"count(*) / {sample_fraction}D AS size"))
            .observe(observation, expr("sum(size) AS rows"))
            .where(f"size > {min_rows}")
            .orderBy(desc("size"))
            .take(max_keys)
        )
        threshold = (
            max(min_rows, observation.get["rows"] / max_keys) if top_keys else min_rows
        )
        salt_counts = {
            key_hash: _SALTS_PER_KEY * 2 ** round(math.log2(row_count / threshold))
            for key_hash, row_count in top_keys
            if row_count > threshold
        }
        return cls(tuple(keys), fingerprint, salt_counts)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into (rows with regular keys, rows with hot keys)."""
        is_hot = expr(self._is_among(self.pieces) if self else "false")
        return df.where(~is_hot), df.where(is_hot)

    def join(
        self, facts: DataFrame, dimension: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Perform an inner, left, semi or anti join, salting the hot keys of `facts`.

        The salt is a hash of the fact row and its input partition ID. This distributes exact
        duplicates too, and a task retried after executor loss sends each row to the same
        partition. Dimension rows with a hot key are replicated once per salt.
        """
        if not self:
            return facts.join(dimension, list(self.keys), how)
        num_salts = self.pieces_of_row()
        salt = pmod(F.hash("*", spark_partition_id()), num_salts)
        salted_facts = facts.withColumn("_salt", salt)
        replicated_dim = dimension.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        return salted_facts.join(replicated_dim, [*self.keys, "_salt"], how).drop(
            "_salt"
        )

    def pieces_of_row(self) -> Column:
        """Return each row's salt count. Counts are powers of two, so the CASE has few branches."""
        cases = []
        for count in set(self.pieces.values()):
            key_hashes = [
                key_hash
                for key_hash, num_salts in self.pieces.items()
                if num_salts == count
            ]
            cases.append(f"WHEN {self._is_among(key_hashes)} THEN {count}")
        return expr(f"CASE {' '.join(cases)} ELSE 1 END")

    def _is_among(self, key_hashes: Iterable[int]) -> str:
        return f"{self.fingerprint} IN ({', '.join(f'{key_hash}L' for key_hash in key_hashes)})"


def _key_hash_sql(keys: DataFrame) -> str:
    """Build SQL that hashes nullable keys consistently across join sides with different types."""
    hash_args = [
        f"`{name}` IS NULL, try_cast(`{name}` AS {dtype})"
        for name, dtype in keys.dtypes
    ]
    return f"xxhash64({', '.join(hash_args)})"


def skew_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Perform `facts.join(dimension, keys, how)`, handling skewed join keys in `facts`.

    Hot keys are salted unless Spark will broadcast the dimension. They are detected in `probe`;
    pass the raw input there when `facts` is expensive to compute twice.
    """
    probe = facts if probe is None else probe
    if is_small(probe) or fits_broadcast(dimension):
        return facts.join(dimension, list(keys), how)
    return HotKeys.of(probe, keys).join(facts, dimension, how)


def fan_out_skew_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    probe: DataFrame | None = None,
) -> DataFrame:
    """Perform a left `skew_join` against a dimension of distinct rows that may also be skewed.

    Dimension rows with a hot key are salted, and the matching facts are replicated once per salt.
    A key that is hot on both sides is therefore joined per pair of fact and dimension salts.
    """
    probe = facts if probe is None else probe
    non_null_dim = dimension.where(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    if fits_broadcast(dimension) or not (
        dim_hot_keys := HotKeys.of(non_null_dim, keys)
    ):
        return skew_join(facts, dimension, keys, probe=probe)
    num_salts = dim_hot_keys.pieces_of_row()
    salted_dim = non_null_dim.withColumns(
        {"_piece": pmod(xxhash64("*"), num_salts), "_found": lit(True)}
    )
    replicated_facts = facts.withColumn(
        "_piece", explode(sequence(lit(0), num_salts - 1))
    )
    joined_df = replace(HotKeys.of(probe, keys), keys=(*keys, "_piece")).join(
        replicated_facts, salted_dim
    )
    # A key that is hot in the dimension always has a match, so drop its unmatched replicas.
    return joined_df.where(col("_found") | (num_salts == 1)).drop("_piece", "_found")


def flag_matches(
    facts: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    flag_column: str,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add a non-null boolean column indicating whether each row's keys exist in `lookup_df`."""
    lookup_keys_df = (
        lookup_df.select(*keys).distinct().withColumn(flag_column, lit(True))
    )
    flagged_df = skew_join(facts, lookup_keys_df, keys, "left", probe)
    return flagged_df.withColumn(flag_column, expr(f"{flag_column} IS NOT NULL"))
