"""An append-only streaming table sink with exactly-once semantics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from vaultloom.sources.tables import Namespace
from vaultloom.streaming.runner import StreamConfig


@dataclass(frozen=True)
class AppendSink:
    """A table written by Spark's file sink, whose metadata log hides uncommitted files."""

    namespace: Namespace
    name: str

    def start(self, stream_df: DataFrame, config: StreamConfig) -> StreamingQuery:
        writer = config.branch(self.name).writer(stream_df).format("parquet")
        return writer.toTable(
            self._table, path=f"{self.namespace.location}/{self.name}"
        )

    def read(self) -> DataFrame:
        """Return the rows from all committed micro-batches."""
        self.namespace.spark.catalog.refreshTable(self._table)
        return self.namespace.spark.table(self._table)

    @property
    def _table(self) -> str:
        return f"{self.namespace.name}.{self.name}"
