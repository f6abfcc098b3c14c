"""Helpers for starting streaming queries and replaying a table as a file stream."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from vaultloom.sources.scratch import new_folder, scratch_scope
from vaultloom.sources.tables import Table

# Spark local property that exposes the checkpointed query ID to a micro-batch.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"


@dataclass(frozen=True)
class StreamConfig:
    """The checkpoint location and trigger interval of a streaming query.

    If `interval` is None, the query processes all available input and stops. Restarting it with
    the same checkpoint resumes where it left off.
    """

    checkpoint: str
    interval: timedelta | None = timedelta(minutes=15)

    def branch(self, name: str) -> StreamConfig:
        """Return a config with its own checkpoint subdirectory, for one of a job's queries."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer configured with this checkpoint and trigger."""
        writer = stream_df.writeStream.option("checkpointLocation", self.checkpoint)
        if self.interval is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=f"{self.interval.total_seconds()} seconds")

    def each_batch(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        output_mode: str = "append",
        numbering: Table | None = None,
    ) -> StreamingQuery:
        """Start a query that calls `handler(batch_df, batch_id)` for each micro-batch.

        The handler must be idempotent, since the last batch may be replayed.

        `numbering` is a table that detects replays by batch ID. IDs restart at 0 with a new
        checkpoint, so the first query to write to it takes ownership and any other is rejected.
        """

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            if numbering:
                _claim_table_ownership(
                    numbering,
                    batch_df.sparkSession.sparkContext.getLocalProperty(
                        _QUERY_ID_PROPERTY
                    ),
                )
            with scratch_scope():
                handler(batch_df, batch_id)

        return (
            self.writer(stream_df)
            .outputMode(output_mode)
            .foreachBatch(handle_batch)
            .start()
        )


def _claim_table_ownership(table: Table, query_id: str) -> None:
    owner_id = table.namespace.settle(f"stream_of_{table.name}", query_id)
    if owner_id != query_id:
        raise RuntimeError(
            f"{table.qualified_name} is numbered by the stream {owner_id}, and this is {query_id}."
            " Resume from that stream's checkpoint, or write to a new database."
        )


class LandingZone:
    """A new directory that receives Parquet files and serves as a streaming file source."""

    def __init__(self, spark: SparkSession, schema: StructType | str):
        self._spark = spark
        self._schema = schema
        self._folder = new_folder(spark, "inbox")

    def deliver(self, df: DataFrame) -> None:
        df.write.mode("append").parquet(self._folder)

    def stream(self) -> DataFrame:
        return self._spark.readStream.schema(self._schema).parquet(self._folder)


def create_available_now_config(spark: SparkSession) -> StreamConfig:
    """Create a config with a new checkpoint that processes all available input and stops."""
    return StreamConfig(new_folder(spark, "progress"), interval=None)


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, the others are stopped."""
    queries = list(queries)
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def replay(
    batches: Sequence[DataFrame],
    start_job: Callable[[DataFrame, StreamConfig], Iterable[StreamingQuery]],
) -> None:
    """Feed a job one DataFrame per micro-batch, restarting it from its checkpoint each time."""
    spark = batches[0].sparkSession
    landing_zone = LandingZone(spark, batches[0].schema)
    config = create_available_now_config(spark)
    for batch_df in batches:
        landing_zone.deliver(batch_df)
        await_all(start_job(landing_zone.stream(), config))
