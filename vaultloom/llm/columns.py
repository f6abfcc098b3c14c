"""Helpers for deriving columns from text in Arrow batches while preserving the other columns."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from vaultloom.llm.arrays import WHITESPACE_TOKENIZER, iter_text_slices
from vaultloom.session import ship_package

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_workers(spark: SparkSession) -> None:
    """Ship this package to executors and set a small Arrow batch size unless one is configured.

    Both the JVM and the Python worker hold several off-heap copies of each batch.
    """
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "8m")


def sanitize_text(name: str) -> Column:
    """Normalize a text column for all operators: null becomes empty, invalid UTF-8 becomes U+FFFD."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: str, result_type: str, **limits: int
) -> Column:
    """Apply `func` to a text column as an Arrow UDF, passing `limits` to `iter_text_slices`.

    `func` receives a batch of non-null texts and must return one result per text.
    """
    configure_workers(SparkSession.active())

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[batch]) for batch in iter_text_slices(texts, **limits)]
        )

    return arrow_udf(apply_in_batches, result_type)(sanitize_text(text))


def word_count(text: str = "text") -> Column:
    """Count the words separated by ASCII whitespace. Null text has a count of 0."""
    return map_texts(
        lambda texts: pa.array(WHITESPACE_TOKENIZER.count(texts)), text, "bigint"
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it matches no column in `df`, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, result: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing columns with the same names."""
    temp_col = unique_column_name(df, "_result")
    temp_df = df.withColumn(temp_col, result)
    return (
        temp_df.drop(*temp_df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def unpack_with_fields(df: DataFrame, struct_col: str, result: Column) -> DataFrame:
    """Unpack the caller's columns from `struct_col`, then add `result` via `with_struct_fields`.

    Nesting the caller's columns in a struct avoids name collisions with an operator's own columns.
    """
    temp_col = unique_column_name(df.select(f"{struct_col}.*"), "_computed")
    unpacked_df = df.select(f"{struct_col}.*", result.alias(temp_col))
    return with_struct_fields(unpacked_df, col(temp_col)).drop(temp_col)
