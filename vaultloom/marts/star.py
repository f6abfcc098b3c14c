"""A star schema for reporting, where facts reference the dimension versions valid at event time."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from vaultloom.concurrency import run_concurrently
from vaultloom.functions.keys import portable_key
from vaultloom.operators.skew import skew_join
from vaultloom.operators.versions import as_of_join
from vaultloom.sources.scratch import materialize_if_large
from vaultloom.sources.tables import Namespace, Table


@dataclass(frozen=True, eq=False)
class Dimension:
    """An SCD Type 2 dimension.

    `history` has one row per version of each `business_key`, from `valid_from` to `valid_to`.
    """

    name: str
    business_key: str
    history: DataFrame

    @property
    def key(self) -> str:
        return f"{self.name}_key"


@dataclass(frozen=True)
class Star:
    """A stored fact table and its dimension tables, keyed by surrogate key column name."""

    facts: Table
    dimensions: dict[str, Table]

    @classmethod
    def publish(
        cls,
        namespace: Namespace,
        name: str,
        events: DataFrame,
        time_col: str,
        dimensions: Sequence[Dimension],
    ) -> Star:
        """Write `dim_<name>` for each dimension, and `fact_<name>` with one row per event.

        A fact's foreign key is null if the event has no timestamp or predates every version.
        """
        tables = run_concurrently(
            namespace.spark, dimensions, partial(_store_dimension, namespace)
        )
        for dimension, table in tables.items():
            events = _with_version_key(
                materialize_if_large(events), time_col, dimension, table
            )
        tables_by_key = {dimension.key: table for dimension, table in tables.items()}
        return cls(namespace.store(f"fact_{name}", events), tables_by_key)

    def flattened(self, attributes: Sequence[str]) -> DataFrame:
        """Denormalize the facts, replacing foreign keys with the given dimension attributes."""
        df = facts = self.facts.read()
        for key, table in self.dimensions.items():
            dim_cols = [column for column in attributes if column in table.columns]
            df = skew_join(df, table.read().select(key, *dim_cols), [key], probe=facts)
        return df.select(*facts.drop(*self.dimensions).columns, *attributes)


def _store_dimension(namespace: Namespace, dimension: Dimension) -> Table:
    surrogate_key = portable_key(dimension.business_key, "valid_from").alias(
        dimension.key
    )
    return namespace.store(
        f"dim_{dimension.name}", dimension.history.select(surrogate_key, "*")
    )


def _with_version_key(
    events: DataFrame, time_col: str, dimension: Dimension, table: Table
) -> DataFrame:
    """Add the surrogate key of the dimension version valid at each event's time.

    Only the business key and `valid_from` are shuffled with the events, since the surrogate key
    can be derived from them.
    """
    join_keys = [dimension.business_key]
    versions = table.read().select(*join_keys, "valid_from")
    matched = as_of_join(events, versions, join_keys, time_col, "valid_from", "version")
    surrogate_key = when(
        col("valid_from").isNotNull(), portable_key(*join_keys, "valid_from")
    )
    return matched.select("*", "version.*").select(
        *events.columns, surrogate_key.alias(dimension.key)
    )
