"""Helpers for building small DataFrames and comparing results regardless of row order."""

from __future__ import annotations

import contextlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from vaultloom.network.inputs import SCHEMAS
from vaultloom.sources.tables import Table

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    fields = dict(field.split() for field in schema.split(","))
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in fields.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(fields, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def collect_tuples(
    rows: DataFrame | pa.Table, columns: Sequence[str] = ()
) -> list[tuple]:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def bag(
    rows: DataFrame | pa.Table | Iterable[tuple], columns: Sequence[str] = ()
) -> Counter:
    """Return the rows as a multiset of tuples, with floats rounded to nine decimal places."""
    if isinstance(rows, DataFrame | pa.Table):
        rows = collect_tuples(rows, columns)
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def run_duckdb_query(data_dir: str, sql: str, **tables: pa.Table) -> pa.Table:
    """Run SQL in DuckDB over a data directory and any additional tables."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def get_query_plan(rows: DataFrame) -> str:
    """Return the `explain` output directly, since capturing stdout is not thread-safe."""
    sql_utils = rows.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(rows._jdf.queryExecution(), "formatted")


def list_data_files(table: Table) -> list[Path]:
    """List a table's data files, including any not registered in the catalog."""
    return sorted(Path(table.location.removeprefix("file:")).rglob("*.parquet"))


@contextlib.contextmanager
def stopping_in_a_swap() -> Iterator[None]:
    """Inject and expect a failure after old partitions are dropped, before new ones are added."""
    original_rewrite = Table.rewrite

    def drop_partitions_and_fail(
        table: Table, rows: DataFrame, emptied=(), placed=False
    ) -> None:
        if not placed:
            return original_rewrite(table, rows, emptied)
        table.drop_partitions([*table.rows_by_partition(rows), *emptied])
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "rewrite", drop_partitions_and_fail)
        yield


def find_scans_shuffled_before_join(rows: DataFrame) -> list[str]:
    """Return the paths of Parquet scans whose output is shuffled before reaching any join."""

    def walk(node, shuffled: bool) -> Iterator[str]:
        name, children = node.nodeName(), node.children()
        if name.startswith("Scan parquet") and shuffled:
            yield node.relation().location().rootPaths().mkString(",")
        shuffled = name == "Exchange" or (shuffled and "Join" not in name)
        for index in range(children.size()):
            yield from walk(children.apply(index), shuffled)

    plan = rows._jdf.queryExecution().executedPlan()
    return list(
        walk(plan.initialPlan() if "Adaptive" in plan.nodeName() else plan, False)
    )
