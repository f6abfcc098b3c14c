"""Per-group tables maintained incrementally from out-of-order streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64
from pyspark.sql.streaming import StreamingQuery

from vaultloom.network.membership import IS_MEMBER, MEMBERSHIP_KEY, last_join_and_leave
from vaultloom.network.profiles import VERSION_ORDER
from vaultloom.operators.deltas import DeltaTable
from vaultloom.operators.segments import find_stored_matches
from vaultloom.operators.versions import latest_per_key
from vaultloom.sources.scratch import Materialized
from vaultloom.sources.tables import Namespace
from vaultloom.streaming.runner import StreamConfig

# The (group, user) key and its hash, which determines the segment.
_HASHED_PAIR_COLUMNS = ["pair_hash", *MEMBERSHIP_KEY]


class MemberCounts:
    """Maintains current and former member counts for each group.

    The status of a (group, user) pair depends only on its latest join and leave times, which late
    events cannot roll back. These times are hash-segmented by pair and periodically compacted to
    one row per pair. Each micro-batch looks up its pairs within their segments and applies the
    resulting deltas to the counts.
    """

    def __init__(self, namespace: Namespace):
        self.moves = DeltaTable(
            namespace,
            "member_moves",
            "pair_hash bigint, group_id bigint, user_id bigint,"
            " last_joined_at timestamp_ntz, last_left_at timestamp_ntz",
            _aggregate_membership_times,
            segment_by="pair_hash",
            compact_every=2,
        )
        self._counts = DeltaTable(
            namespace,
            "member_counts",
            "group_id bigint, members bigint, former_members bigint, last_event_dt timestamp_ntz",
            _sum_member_counts,
        )

    def start(self, events_df: DataFrame, config: StreamConfig) -> list[StreamingQuery]:
        return [config.each_batch(events_df, self.absorb, numbering=self._counts.table)]

    def read(self) -> DataFrame:
        return self._counts.read()

    def absorb(self, events_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch. Counts are updated first, as they need the pre-batch `moves`."""
        updates_df = last_join_and_leave(events_df).select(
            xxhash64(*MEMBERSHIP_KEY).alias("pair_hash"), "*"
        )
        with Materialized(updates_df, self.moves.table.spark) as batch:
            if not self._counts.has(batch_id):
                self._counts.add(self._differences(batch.rows), batch_id)
            self.moves.add(batch.rows, batch_id)

    def _differences(self, updates_df: DataFrame) -> DataFrame:
        existing_df = find_stored_matches(
            self.moves.table, updates_df, _HASHED_PAIR_COLUMNS, self.moves.partitions()
        )
        # Add each pair's new state (+1) and retract its previous state (-1).
        signed_df = updates_df.selectExpr("*", "1 AS sign").unionByName(
            existing_df.selectExpr(*updates_df.columns, "explode(array(1, -1)) AS sign")
        )
        return _sum_member_counts(
            _aggregate_membership_times(signed_df, "sign").selectExpr(
                "group_id",
                f"IF({IS_MEMBER}, sign, 0) AS members",
                f"IF({IS_MEMBER}, 0, sign) AS former_members",
                "greatest(last_joined_at, last_left_at) AS last_event_dt",
            )
        )


def _aggregate_membership_times(moves: DataFrame, *also_by: str) -> DataFrame:
    return moves.groupBy(*_HASHED_PAIR_COLUMNS, *also_by).agg(
        expr("max(last_joined_at) AS last_joined_at"),
        expr("max(last_left_at) AS last_left_at"),
    )


def _sum_member_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("group_id").agg(
        expr("sum(members) AS members"),
        expr("sum(former_members) AS former_members"),
        expr("max(last_event_dt) AS last_event_dt"),
    )


class GroupDirectory:
    """Maintains the latest exported version and the version count for each group."""

    def __init__(self, namespace: Namespace):
        self._groups = DeltaTable(
            namespace,
            "current_groups",
            "group_id bigint, exported_at timestamp_ntz, admin_id bigint, group_name string,"
            " is_private boolean, versions_seen bigint, line_id bigint",
            _get_latest_versions,
        )

    def start(self, versions: DataFrame, config: StreamConfig) -> list[StreamingQuery]:
        valid_df = versions.where("group_id IS NOT NULL")
        return [config.each_batch(valid_df, self.absorb, numbering=self._groups.table)]

    def read(self) -> DataFrame:
        return self._groups.read().drop("line_id")

    def absorb(self, versions: DataFrame, batch_id: int) -> None:
        counted_df = versions.selectExpr("*", "1L AS versions_seen")
        self._groups.add(_get_latest_versions(counted_df), batch_id)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return latest_per_key(
        versions, ["group_id"], VERSION_ORDER, versions_seen="sum(versions_seen)"
    )
