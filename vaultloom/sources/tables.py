"""Parquet tables in the Spark catalog. Concurrent writes to a table are not supported."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_join, col
from pyspark.sql.types import StructType

from vaultloom.functions.literals import text_literal
from vaultloom.session import limit_listing_parallelism
from vaultloom.sources.files import children, touch
from vaultloom.sources.layouts import Layout, estimate_segment_count
from vaultloom.sources.scratch import register_cleanup, new_folder

# Partition values as strings, in partition column order.
Partition = tuple[str | None, ...]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Schema of Spark's `binaryFile` data source.
_FILE_LISTING_SCHEMA = (
    "path string NOT NULL, modificationTime timestamp NOT NULL, length bigint NOT NULL,"
    " content binary"
)


@dataclass(frozen=True)
class Table:
    """A catalog table and the storage layout used to write it."""

    namespace: Namespace
    name: str
    columns: tuple[str, ...]
    layout: Layout

    @property
    def spark(self) -> SparkSession:
        return self.namespace.spark

    @property
    def segments(self) -> int:
        return self.namespace.segments

    @property
    def qualified_name(self) -> str:
        return f"{self.namespace.name}.{self.name}"

    @property
    def location(self) -> str:
        return f"{self.namespace.location}/{self.name}"

    def scan(self) -> DataFrame:
        """Read the table through the catalog, including its partition columns."""
        return self.spark.table(self.qualified_name)

    def read(self) -> DataFrame:
        """Read only the table's declared columns."""
        return self.scan().select(*self.columns)

    def snapshot(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Like `scan`, but pinned to the current files of the given partitions (default: all).

        Spark knows the exact input size and splits it evenly, regardless of hash segments.
        """
        paths = [self.location]
        if self.layout.partitioning.columns:
            partition_paths = self._folders()
            selected = partition_paths if partitions is None else partitions
            paths = [
                partition_paths[partition]
                for partition in selected
                if partition in partition_paths
            ]
        schema = self.scan().schema
        if not paths:
            return _create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.location)
        return reader.load(paths, self.layout.file_format)

    def files(self) -> DataFrame:
        """List the `path`, `length` and partition values of each file without opening it."""
        partition_df = self.scan().select(self.layout.partitioning.columns)
        if partition_df.columns and not self.partitions():
            return partition_df.selectExpr("'' AS path", "0L AS length", "*")
        schema = StructType(
            [*StructType.fromDDL(_FILE_LISTING_SCHEMA), *partition_df.schema]
        )
        files_df = self.spark.read.schema(schema).load(self.location, "binaryFile")
        return files_df.select("path", "length", *partition_df.columns)

    def append(self, df: DataFrame) -> None:
        """Append `df` as new files. All writes match columns by name and ignore extra columns."""
        self._insert(f"INTO {self.qualified_name}", self._placed(df))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`, which must not read from this table."""
        self._overwrite("static", self._placed(df))

    def rewrite(
        self,
        df: DataFrame,
        partitions_to_drop: Iterable[Partition] = (),
        placed: bool = False,
    ) -> None:
        """Dynamically overwrite the partitions present in `df`, then drop `partitions_to_drop`.

        Set `placed` if `df` already has its partition columns. An interrupted write can leave a
        partition empty, so use `operators.swaps` for rows that have no other copy.
        """
        self._overwrite("dynamic", df if placed else self._placed(df))
        self.drop_partitions(partitions_to_drop)

    def partitions(self) -> set[Partition]:
        """Return the partitions registered in the catalog."""
        return set(self._folders())

    def partitions_for(self, df: DataFrame) -> set[Partition]:
        """Return the partitions that could contain existing copies of the rows in `df`."""
        candidates_df = self.layout.partitioning.reach(df)
        return {
            tuple(partition)
            for partition in candidates_df.select(self._as_text()).collect()
        }

    def rows_by_partition(self, df: DataFrame) -> dict[Partition, int]:
        """Count rows per partition. `df` must include the partition columns."""
        counts = df.groupBy(self._as_text()).count().collect()
        return {tuple(partition): count for *partition, count in counts}

    def is_among(self, partitions: Iterable[Partition]) -> Column:
        """Return a predicate that prunes a `scan` to the given partitions."""
        partition_keys = [
            "/".join(value or "" for value in partition) for partition in partitions
        ]
        return array_join(array(self._as_text()), "/", "").isin(partition_keys)

    def drop_partitions(self, partitions: Iterable[Partition]) -> None:
        """Drop the given partitions if they exist."""
        columns = self.layout.partitioning.columns
        specs = [
            ", ".join(
                f"{name} = {text_literal(value)}"
                for name, value in zip(columns, partition)
            )
            for partition in partitions
        ]
        if not specs:
            return
        table_name = self.qualified_name
        if self._keeps_dropped_files():
            for spec in specs:
                self.spark.sql(
                    f"""INSERT OVERWRITE {table_name} WITH (partitionOverwriteMode = 'static')
                        PARTITION ({spec}) SELECT * FROM {{rows}}""",
                    rows=_create_empty_df(
                        self.spark, self.scan().drop(*columns).schema
                    ),
                )
        partition_clauses = ", ".join(f"PARTITION ({spec})" for spec in specs)
        self.spark.sql(f"ALTER TABLE {table_name} DROP IF EXISTS {partition_clauses}")

    def drop(self) -> None:
        if self._keeps_dropped_files():
            self.replace(_create_empty_df(self.spark, self.read().schema))
        self.spark.sql(f"DROP TABLE {self.qualified_name}")

    def _as_text(self) -> list[Column]:
        return [
            col(column).cast("string") for column in self.layout.partitioning.columns
        ]

    def _folders(self) -> dict[Partition, str]:
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self.qualified_name}"
        ).collect()
        return {
            tuple(
                map(_parse_partition_value, path.split("/"))
            ): f"{self.location}/{path}"
            for (path,) in partition_rows
        }

    def _keeps_dropped_files(self) -> bool:
        """Return whether the table is external, in which case a drop leaves its files in place.

        Empty such a table first, or its rows reappear when the location is registered again.
        """
        return self.spark.catalog.getTable(self.qualified_name).tableType == "EXTERNAL"

    def _placed(self, df: DataFrame) -> DataFrame:
        return self.layout.partitioning.assign(df.select(*self.columns))

    def _overwrite(self, mode: str, df: DataFrame) -> None:
        target_clause = (
            f"OVERWRITE {self.qualified_name} WITH (partitionOverwriteMode = '{mode}')"
        )
        self._insert(target_clause, df)

    def _insert(self, target_clause: str, df: DataFrame) -> None:
        output_df = self.layout.arrange(df, self.segments)
        df.sparkSession.sql(
            f"INSERT {target_clause} BY NAME SELECT * FROM {{rows}}", rows=output_df
        )
        if df.sparkSession is not self.spark:
            # Micro-batches run in a cloned session, which refreshes only its own file listings.
            self.spark.catalog.refreshTable(self.qualified_name)


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    null_exprs = [
        f"CAST(NULL AS {dtype}) AS `{column}`"
        for column, dtype in _column_types(schema).items()
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def _parse_partition_value(folder: str) -> str | None:
    value = unquote(folder.partition("=")[2])
    return None if value == _NULL_PARTITION else value


class Namespace:
    """A catalog database, created if it does not exist.

    All its tables share the number of hash `segments` set when it was first opened. The count is
    persisted in the database directory, since reading with a different count gives wrong results.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str | None = None,
        segments: int | None = None,
    ):
        self.spark = spark
        self.name = name
        limit_listing_parallelism(spark)
        location_clause = f"LOCATION {text_literal(location)}" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} {location_clause}")
        self.location = unquote(spark.catalog.getDatabase(name).locationUri).rstrip("/")
        self.segments = int(
            self.settle("segments", str(segments or estimate_segment_count(spark)))
        )

    @classmethod
    def fresh(
        cls, spark: SparkSession, prefix: str, segments: int | None = None
    ) -> Namespace:
        """An empty namespace in the cluster's shared folder, which lasts as long as its folder."""
        name = f"{prefix}_{uuid.uuid4().hex[:12]}"
        location = new_folder(spark, prefix)
        register_cleanup(lambda: spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE"))
        return cls(spark, name, location, segments)

    def has(self, name: str) -> bool:
        """Return whether the table is in the catalog or has a directory that can be registered."""
        return self._in_catalog(name) or self._has_folder(name)

    def table(
        self, name: str, schema: StructType | str, layout: Layout = Layout()
    ) -> Table:
        """Get or create a table. An existing table must contain all columns in `schema`."""
        table_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if not self._in_catalog(name):
            self._create(name, table_schema, layout)
        elif (
            not _column_types(table_schema).items()
            <= _column_types(self.existing(name).scan().schema).items()
        ):
            raise ValueError(
                f"{self.name}.{name} lacks some of the columns {_column_types(table_schema)}"
            )
        return Table(self, name, tuple(table_schema.names), layout)

    def existing(self, name: str) -> Table:
        """Return an existing catalog table for reading."""
        return Table(
            self, name, tuple(self.spark.table(f"{self.name}.{name}").columns), Layout()
        )

    def store(self, name: str, df: DataFrame, layout: Layout = Layout()) -> Table:
        """Overwrite a table with `df`, creating it from the DataFrame's schema if needed."""
        table = self.table(name, df.schema, layout)
        table.replace(df)
        return table

    def settle(self, setting: str, value: str) -> str:
        """Persist a setting in the database directory if unset, and return the stored value."""
        for entry in children(self.spark, self.location):
            if entry.startswith(f"_{setting}-"):
                return entry.removeprefix(f"_{setting}-")
        touch(self.spark, f"{self.location}/_{setting}-{value}")
        return value

    def _in_catalog(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.name}.{name}")

    def _has_folder(self, name: str) -> bool:
        return bool(children(self.spark, f"{self.location}/{name}"))

    def _create(self, name: str, schema: StructType, layout: Layout) -> None:
        """Create a table, or register a directory left by a session without a metastore."""
        column_types = {**_column_types(schema), **layout.partitioning.derived}
        location_exists = self._has_folder(name)
        location_clause = (
            f"LOCATION {text_literal(f'{self.location}/{name}')}"
            if location_exists
            else ""
        )
        self.spark.sql(f"""CREATE TABLE IF NOT EXISTS {self.name}.{name}
                ({", ".join(f"`{column}` {dtype}" for column, dtype in column_types.items())})
                {layout.clauses(self.segments)} {location_clause}""")
        if location_exists and layout.partitioning.columns:
            self.spark.catalog.recoverPartitions(f"{self.name}.{name}")
