"""Split a table into batches for incremental loads. Each row belongs to exactly one batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64


def split_by_range(df: DataFrame, column: str, num_batches: int) -> list[DataFrame]:
    """Split `df` into similarly sized batches by ascending ranges of `column`.

    The column must be numeric or temporal, and non-null. Equal values stay in the same batch.
    """
    if num_batches == 1:
        return [df]
    fractions = ", ".join(f"{i / num_batches}D" for i in range(1, num_batches))
    quantiles_sql = (
        f"CAST(percentile_approx({column}, array({fractions}), 100) AS array<string>)"
    )
    boundaries = df.selectExpr(quantiles_sql).first()[0] or []
    dtype = df.schema[column].dataType.simpleString()
    predicates = [
        f"{column} <= CAST('{boundary}' AS {dtype})" for boundary in boundaries
    ]
    return [
        df.where(f"NOT ({lower}) AND {upper}")
        for lower, upper in zip(["false", *predicates], [*predicates, "true"])
    ]


def split_unordered(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split `df` by row hash into similarly sized batches that each span the whole time range."""
    batch_id = pmod(xxhash64(*df.columns), lit(num_batches))
    return [df.where(batch_id == i) for i in range(num_batches)]
