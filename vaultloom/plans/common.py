"""Shared helpers for the built-in jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vaultloom.sources.layouts import estimate_segment_count
from vaultloom.sources.object_store import write_objects
from vaultloom.sources.scratch import new_folder
from vaultloom.sources.tables import Namespace
from vaultloom.vault.model import LoadStamp

# Default load metadata that jobs add to their rows. It is fixed so that results are reproducible.
DEFAULT_LOAD_STAMP = LoadStamp(datetime(2024, 7, 1), "s3")


def create_workspace(label: str, source_df: DataFrame) -> Namespace:
    """Create an empty namespace with a segment count based on the size of `source_df`."""
    spark = source_df.sparkSession
    return Namespace.fresh(spark, label, estimate_segment_count(spark, source_df))


def create_object_store(lines_df: DataFrame) -> str:
    """Write (delivery, object_key, line) rows as text objects in a new folder; return its path."""
    store_path = new_folder(lines_df.sparkSession, "objects")
    write_objects(lines_df, store_path)
    return store_path


def build_run_report(
    spark: SparkSession, step_metrics: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Build a DataFrame from the metrics recorded after each step of a job."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(step_metrics), to_arrow_schema(struct_type)),
        struct_type,
    )
