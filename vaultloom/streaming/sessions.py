"""Streaming sessionization in which late events can extend or merge user sessions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from vaultloom.concurrency import side_by_side
from vaultloom.functions.literals import interval_literal
from vaultloom.functions.times import time_bucket
from vaultloom.network.feed import is_on_time
from vaultloom.operators.deltas import DeltaTable
from vaultloom.operators.frames import union_all
from vaultloom.operators.skew import skew_join
from vaultloom.sources.layouts import ByColumns, Layout
from vaultloom.sources.scratch import Materialized
from vaultloom.sources.tables import Namespace
from vaultloom.streaming.runner import StreamConfig

_SESSION_SCHEMA = (
    "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz,"
    " row_count bigint, group_count bigint"
)
_SLOT_KEY_COLUMNS = ["user_id", "slot"]


class Sessionizer:
    """Maintains a table of user sessions, which end after `gap_duration` of inactivity.

    Assumes micro-batches are in arrival order. Events are pre-aggregated by user, group and time
    bucket (`slot`). Buckets are `gap_duration` long, so each belongs to a single session and a
    session is a sequence of buckets. Unlike `session_window`, this never collects a user's rows or
    a session's groups in one task, and it also exposes open sessions.

    The state consists of the partial aggregates of open sessions. It alternates between two
    partitions, so a replayed micro-batch reads the same state as its first attempt.
    """

    def __init__(
        self,
        namespace: Namespace,
        gap_duration: timedelta = timedelta(minutes=30),
        allowed_delay: timedelta = timedelta(hours=24),
    ):
        self._idle = gap_duration
        self._allowed_delay = allowed_delay
        self._closed = DeltaTable(namespace, "user_sessions", _SESSION_SCHEMA)
        self._open = namespace.table("user_sessions_open", _SESSION_SCHEMA)
        self._open_tallies = namespace.table(
            "user_session_tallies",
            "user_id bigint, slot bigint, group_id bigint, first_at timestamp_ntz,"
            " last_at timestamp_ntz, row_count bigint, parity int",
            Layout(ByColumns("parity")),
        )

    def start(self, feed_df: DataFrame, config: StreamConfig) -> list[StreamingQuery]:
        valid_df = feed_df.where("user_id IS NOT NULL").where(
            is_on_time(self._allowed_delay)
        )
        return [config.each_batch(valid_df, self.absorb, numbering=self._closed.table)]

    def read(self) -> DataFrame:
        """Return all closed and open sessions. Open sessions may still be extended or merged."""
        return self._closed.read().union(self._open.read())

    def absorb(self, events_df: DataFrame, batch_id: int) -> None:
        aggregates_df = self._tallies(events_df, batch_id)
        with (
            Materialized(
                aggregates_df, self._open.spark, clock="string(max(landed))"
            ) as batch,
            Materialized(self._runs(batch.rows, batch["clock"])) as session_bounds,
        ):
            self._store(
                skew_join(batch.rows, session_bounds.rows, _SLOT_KEY_COLUMNS, "inner"),
                batch_id,
            )

    def _tallies(self, events_df: DataFrame, batch_id: int) -> DataFrame:
        """Merge the batch's events with the open-session aggregates from the previous batch."""
        incoming_df = events_df.selectExpr(
            "user_id",
            f"{time_bucket('datetime', self._idle)} AS slot",
            "group_id",
            "datetime AS first_at",
            "datetime AS last_at",
            "1L AS row_count",
            "landed_at",
        )
        state_df = self._open_tallies.snapshot([(str((batch_id - 1) % 2),)])
        aggs = expr("sum(row_count) AS row_count"), expr("max(landed_at) AS landed")
        return (
            union_all([state_df, incoming_df])
            .groupBy(*_SLOT_KEY_COLUMNS, "group_id")
            .agg(*_time_range_aggs(), *aggs)
        )

    def _store(self, sessionized_df: DataFrame, batch_id: int) -> None:
        """Roll up and write the sessions, and save the open sessions' aggregates as state."""
        sessions_df = sessionized_df.groupBy(
            "user_id", "session_start", "session_end", "is_closed"
        ).agg(
            expr("sum(row_count) AS row_count"),
            expr("count(DISTINCT group_id) AS group_count"),
        )
        # The last row to arrive is always in an open session, so stale state gets overwritten.
        state_df = sessionized_df.where("NOT is_closed").selectExpr(
            "*", f"{batch_id % 2} AS parity"
        )
        with side_by_side(self._open.spark) as submit:
            submit(self._closed.add, sessions_df.where("is_closed"), batch_id)
            submit(self._open.replace, sessions_df.where("NOT is_closed"))
            submit(self._open_tallies.rewrite, state_df)

    def _runs(self, aggregates_df: DataFrame, max_landed_at: str | None) -> DataFrame:
        """Assign each of a user's time buckets to a session.

        A session is closed if no row arriving at or after `max_landed_at` can extend it. The window
        functions process one row per bucket, regardless of the user's event volume.
        """
        gap_interval = interval_literal(self._idle)
        user_window = "PARTITION BY user_id ORDER BY slot"
        session_window = "PARTITION BY user_id, session_start"
        is_same_session = (
            f"first_at - lag(last_at) OVER ({user_window}) <= {gap_interval}"
        )
        timeout = interval_literal(self._idle + self._allowed_delay)
        is_closed = (
            f"TIMESTAMP_NTZ '{max_landed_at}' - session_end > {timeout}"
            if max_landed_at
            else "false"
        )
        return (
            aggregates_df.groupBy(*_SLOT_KEY_COLUMNS)
            .agg(*_time_range_aggs())
            .selectExpr("*", f"IF({is_same_session}, NULL, first_at) AS opening")
            .selectExpr("*", f"max(opening) OVER ({user_window}) AS session_start")
            .selectExpr("*", f"max(last_at) OVER ({session_window}) AS session_end")
            .selectExpr(
                *_SLOT_KEY_COLUMNS,
                "session_start",
                "session_end",
                f"{is_closed} AS is_closed",
            )
        )


def _time_range_aggs() -> list[Column]:
    return [expr("min(first_at) AS first_at"), expr("max(last_at) AS last_at")]
