"""Stream-stream interval join of membership events and messages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from vaultloom.functions.literals import interval_literal
from vaultloom.functions.times import time_bucket
from vaultloom.network.membership import MEMBERSHIP_KEY, dated_events
from vaultloom.operators.deltas import DeltaTable
from vaultloom.operators.frames import union_all
from vaultloom.operators.merge import prefilter_by_keys, new_rows
from vaultloom.sources.layouts import ByDay, Layout
from vaultloom.sources.scratch import Materialized
from vaultloom.sources.tables import Namespace
from vaultloom.streaming.runner import StreamConfig

# Time bucket size as a multiple of the join interval, so that few intervals span two buckets.
_SLOT_FACTOR = 4


class NewcomerMessages:
    """Records the messages that users send to a group shortly after being added to it.

    The two sides of a match can arrive in either order with unbounded delay, so a watermark could
    never safely evict state. Instead, both are stored in a table partitioned by day, where 'add'
    events have a null `message_id`. Each micro-batch reads only the partitions it could match.
    """

    def __init__(self, namespace: Namespace, within: timedelta = timedelta(hours=1)):
        self._within = within
        self.seen = namespace.table(
            "adds_and_messages",
            "group_id bigint, user_id bigint, message_id bigint, at timestamp_ntz",
            Layout(ByDay("at")),
        )
        self.matches = DeltaTable(
            namespace,
            "messages_after_join",
            "group_id bigint, user_id bigint, joined_at timestamp_ntz,"
            " message_id bigint, sent_at timestamp_ntz",
        )

    def start(
        self, events_df: DataFrame, dialogs_df: DataFrame, config: StreamConfig
    ) -> list[StreamingQuery]:
        adds_df = (
            dated_events(events_df)
            .where("event = 'add'")
            .selectExpr(*MEMBERSHIP_KEY, "datetime AS at")
        )
        messages_df = dialogs_df.selectExpr(
            "group_id", "sender_id AS user_id", "message_id", "sent_at AS at"
        )
        combined_df = union_all([messages_df.dropna(), adds_df])
        return [
            config.each_batch(combined_df, self.absorb, numbering=self.matches.table)
        ]

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the matches that involve at least one new row.

        Matches are written before `seen` is updated, so none are lost if the batch is replayed.
        """
        deduped_df = Materialized(batch_df.distinct(), self.seen.spark).rows
        state_df = self.seen.snapshot(self.seen.partitions_for(self._reach(deduped_df)))
        existing_df = Materialized(
            prefilter_by_keys(
                state_df.select(*self.seen.columns), deduped_df, MEMBERSHIP_KEY
            )
        ).rows
        new_df = Materialized(new_rows(deduped_df, existing_df, self.seen.columns)).rows
        combined_df = new_df.selectExpr("*", "true AS is_new").union(
            existing_df.selectExpr("*", "false")
        )
        self.matches.add(self._match(combined_df), batch_id)
        self.seen.append(new_df)

    def _reach(self, df: DataFrame) -> DataFrame:
        """Return the dates, in column `at`, that could hold duplicates or join matches for `df`."""
        interval = interval_literal(self._within)
        bound_expr = f"IF(message_id IS NULL, at + {interval}, at - {interval})"
        return df.selectExpr(
            f"explode(sequence(to_date(at), to_date({bound_expr}))) AS at"
        )

    def _match(self, combined_df: DataFrame) -> DataFrame:
        """Join 'add' events to messages on the membership key and a time bucket.

        Each 'add' is replicated to every bucket its interval overlaps. This spreads hot keys
        across tasks and compares each message only with 'add' events close to it in time.
        """
        bucket_size = _SLOT_FACTOR * self._within
        interval = interval_literal(self._within)
        first_bucket = time_bucket("at", bucket_size)
        last_bucket = time_bucket(f"at + {interval}", bucket_size)
        adds_df = combined_df.where("message_id IS NULL").selectExpr(
            *MEMBERSHIP_KEY,
            "at AS joined_at",
            "is_new",
            f"explode(sequence({first_bucket}, {last_bucket})) AS slot",
        )
        messages_df = combined_df.where("message_id IS NOT NULL").selectExpr(
            *MEMBERSHIP_KEY,
            "message_id",
            "at AS sent_at",
            "is_new AS is_new_message",
            f"{first_bucket} AS slot",
        )
        return (
            adds_df.join(messages_df, [*MEMBERSHIP_KEY, "slot"])
            .where("is_new OR is_new_message")
            .where(f"sent_at >= joined_at AND sent_at - joined_at <= {interval}")
        )
