"""Streaming event counts over sliding windows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, window
from pyspark.sql.streaming import StreamingQuery

from vaultloom.functions.times import ntz_to_instant, instant_to_ntz
from vaultloom.network.feed import is_on_time
from vaultloom.operators.merge import upsert
from vaultloom.sources.layouts import ByDay, Layout
from vaultloom.sources.scratch import Materialized
from vaultloom.sources.tables import Namespace
from vaultloom.streaming.runner import StreamConfig


def _format_duration(duration: timedelta) -> str:
    return f"{duration // timedelta(microseconds=1)} microseconds"


class WindowCounts:
    """Maintains event counts by window and event type, including windows that are still open.

    Assumes micro-batches are in arrival order. Rows whose event time is after their arrival time
    are filtered out before the watermark is applied, so clock skew cannot advance it past valid
    rows. The watermark only evicts state for windows that can no longer receive on-time rows.
    """

    def __init__(
        self,
        namespace: Namespace,
        length: timedelta = timedelta(hours=1),
        slide: timedelta = timedelta(minutes=15),
        allowed_delay: timedelta = timedelta(hours=24),
    ):
        self._length = length
        self._slide = slide
        self._allowed_delay = allowed_delay
        self.counts = namespace.table(
            "window_counts",
            "window_start timestamp_ntz, kind string, event_count bigint",
            Layout(ByDay("window_start")),
        )

    def start(self, feed_df: DataFrame, config: StreamConfig) -> list[StreamingQuery]:
        event_type = expr(
            "IF(event IN ('create', 'add', 'leave'), event, 'other') AS kind"
        )
        updates_df = (
            feed_df.where("group_id IS NOT NULL")
            .where(is_on_time(self._allowed_delay))
            .select(ntz_to_instant("datetime").alias("instant"), event_type)
            .withWatermark("instant", _format_duration(self._allowed_delay))
            .groupBy(
                window(
                    "instant",
                    _format_duration(self._length),
                    _format_duration(self._slide),
                ),
                "kind",
            )
            .agg(expr("count(*) AS event_count"))
            .select(
                instant_to_ntz("window.start").alias("window_start"),
                "kind",
                "event_count",
            )
        )
        return [config.each_batch(updates_df, self.absorb, "update")]

    def absorb(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert the updated counts. Counts only increase, so the maximum is the latest value."""
        with Materialized(updates_df, self.counts.spark) as batch:
            upsert(
                self.counts,
                batch.rows,
                lambda combined_df: combined_df.groupBy("window_start", "kind").agg(
                    expr("max(event_count) AS event_count")
                ),
            )
