"""Streaming validation and deduplication of an event feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from vaultloom.functions.times import truncate_to_hour
from vaultloom.network.feed import is_on_time
from vaultloom.network.schema import GROUP_LOG
from vaultloom.operators.frames import union_all
from vaultloom.operators.merge import append_new
from vaultloom.sources.delimited import REJECT_REASON_COLUMN, accepted, rejected
from vaultloom.sources.layouts import ByDay, Layout
from vaultloom.sources.scratch import Materialized
from vaultloom.sources.tables import Namespace
from vaultloom.streaming.runner import StreamConfig
from vaultloom.streaming.sinks import AppendSink


class FeedValidator:
    """Routes each incoming event to the staging or rejects table, exactly once."""

    def __init__(self, namespace: Namespace):
        self.staged = AppendSink(namespace, "feed_staged")
        self.rejects = AppendSink(namespace, "feed_rej")

    def start(self, feed_df: DataFrame, config: StreamConfig) -> list[StreamingQuery]:
        validated_df = GROUP_LOG.validate(feed_df)
        return [
            self.staged.start(accepted(validated_df), config),
            self.rejects.start(rejected(validated_df), config),
        ]

    def hourly_quality(self) -> DataFrame:
        """Count stored rows by validation outcome for each arrival hour that has data."""
        return (
            union_all([self.staged.read(), self.rejects.read()])
            .groupBy(truncate_to_hour("landed_at").alias("landing_hour"))
            .agg(
                expr(f"count_if({REJECT_REASON_COLUMN} IS NULL) AS accepted_rows"),
                expr(f"count_if({REJECT_REASON_COLUMN} = 'not_null') AS not_null_rows"),
                expr(f"count_if({REJECT_REASON_COLUMN} = 'too_long') AS too_long_rows"),
            )
        )


class FeedDeduplicator:
    """Deduplicates an at-least-once feed, recording each event's first arrival time.

    Assumes micro-batches are in arrival order. Rows whose event time is null, after their arrival
    time or more than `allowed_delay` before it go to `untimely`. Duplicates can therefore exist
    only in the output's most recent daily partitions, which are the only state needed or read.
    """

    def __init__(
        self, namespace: Namespace, allowed_delay: timedelta = timedelta(days=7)
    ):
        self._allowed_delay = allowed_delay
        self.untimely = AppendSink(namespace, "feed_untimely")
        self.events = namespace.table(
            "feed_events",
            f"{GROUP_LOG.schema}, first_landed_at timestamp_ntz",
            Layout(ByDay("datetime")),
        )

    def start(self, feed_df: DataFrame, config: StreamConfig) -> list[StreamingQuery]:
        on_time = is_on_time(self._allowed_delay)
        return [
            self.untimely.start(feed_df.where(~on_time), config),
            config.branch(self.events.name).each_batch(
                feed_df.where(on_time), self.absorb
            ),
        ]

    def absorb(self, on_time_df: DataFrame, batch_id: int) -> None:
        deduped_df = on_time_df.groupBy(*GROUP_LOG.columns).agg(
            expr("min(landed_at) AS first_landed_at")
        )
        with Materialized(deduped_df, self.events.spark) as batch:
            partitions = self.events.partitions_for(batch.rows)
            append_new(self.events, batch.rows, GROUP_LOG.columns, partitions)
