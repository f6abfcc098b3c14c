"""Joins on segmented (bucketed) tables that avoid shuffling the stored data.

A bucketed join does not shuffle the table, but it assigns each segment to a single task. The few
segments skewed by a hot key are therefore separated, read by file splits and joined normally. All
other segments are joined without a shuffle, regardless of table or cluster size.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Sequence
from functools import partial
from statistics import median_low

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_extract

from vaultloom.operators.frames import union_all
from vaultloom.operators.merge import null_safe_filter_join, new_rows, hash_anti_join
from vaultloom.operators.skew import HotKeys
from vaultloom.sources.scratch import Materialized
from vaultloom.sources.sizes import (
    fits_broadcast,
    estimate_input_bytes,
    is_small,
    max_partition_bytes,
)
from vaultloom.sources.tables import Partition, Table

# A segment is skewed if it exceeds both one file split and this multiple of the median size.
_SKEW_FACTOR = 2

# Batches up to this many stored bytes per segment use a hash join, which avoids sorting the table.
_HASH_JOIN_SEGMENT_BYTES = 8 << 20

# When disabled, join sides partitioned by a subset of the join keys need no further shuffle.
_REQUIRE_ALL_CLUSTER_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"


def split_by_segments(*tables: Table) -> list[tuple[DataFrame, ...]]:
    """Split tables from one namespace into aligned parts, keeping each key's rows in one part.

    The first part uses a bucketed scan, so it can be joined or grouped on the segment key without
    a shuffle. A second part holds the skewed segments, if there are any.
    """
    snapshots = [(table, table.snapshot()) for table in tables]
    skewed_segments = set().union(*(_find_skewed_segments(*pair) for pair in snapshots))
    return list(zip(*(_split_table(*pair, skewed_segments) for pair in snapshots)))


def find_new_rows(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    partitions: Collection[Partition] | None = None,
    deferred: bool = False,
) -> DataFrame:
    """Return the rows of `batch` whose keys are not in the table or the given partitions.

    Only the batch is shuffled. Here and in `find_stored_matches`, the table's non-null segment
    column is treated as a join key. A bucketed join is materialized immediately, because it would
    shuffle the table if it ran as part of another query. Callers that write the result themselves
    can set `deferred` to skip that extra copy.
    """
    keys = [*keys, table.layout.segment_by] if table.layout.segment_by else keys

    def bucketed_join(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        if estimate_input_bytes(batch_df) <= table.segments * _HASH_JOIN_SEGMENT_BYTES:
            return hash_anti_join(batch_df, stored_df, keys, table.layout.segment_by)
        return null_safe_filter_join(
            batch_df, stored_df, keys, "left_anti", table.layout.segment_by
        )

    return _join_batch(
        table, batch, partitions, bucketed_join, partial(new_rows, keys=keys), deferred
    )


def find_stored_matches(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    partitions: Collection[Partition] | None = None,
    deferred: bool = False,
) -> DataFrame:
    """Return the rows of the table or the given partitions whose keys appear in `batch`.

    Only the batch is shuffled.
    """

    def semi_join(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        return null_safe_filter_join(
            stored_df, batch_df, keys, "left_semi", table.layout.segment_by
        )

    return _join_batch(table, batch, partitions, semi_join, semi_join, deferred).select(
        *table.columns
    )


def _join_batch(
    table: Table,
    batch: DataFrame,
    partitions: Collection[Partition] | None,
    bucketed_join: Callable[[DataFrame, DataFrame], DataFrame],
    regular_join: Callable[[DataFrame, DataFrame], DataFrame],
    deferred: bool,
) -> DataFrame:
    """Join a batch to a table, by broadcast if either side is small and by segment otherwise."""
    snapshot = table.snapshot(partitions)
    segment_key = table.layout.segment_by
    if not segment_key or is_small(snapshot) or fits_broadcast(batch):
        return regular_join(batch, snapshot)
    materialized_batch = Materialized(batch)
    batch = materialized_batch.rows
    segment_col = table.layout.segment(table.segments)
    skewed_segments = _find_skewed_segments(table, snapshot)
    # A batch that fits in one task cannot skew a segment, regardless of its key distribution.
    if estimate_input_bytes(batch) > min(
        max_partition_bytes(table.spark), _HASH_JOIN_SEGMENT_BYTES
    ):
        _, hot_df = HotKeys.of(batch, [segment_key]).split(batch)
        skewed_segments.update(
            segment for (segment,) in hot_df.select(segment_col).distinct().collect()
        )

    session = _subset_joining_session(table.spark)
    regular_batch = _rebind_to_session(
        session, batch.where(~segment_col.isin(skewed_segments))
    )
    bucketed_df = session.table(table.qualified_name).where(
        ~_in_segments(skewed_segments)
    )
    bucketed_df = (
        bucketed_df
        if partitions is None
        else bucketed_df.where(table.is_among(partitions))
    )
    parts = [
        bucketed_join(
            regular_batch.repartition(table.segments, segment_key), bucketed_df
        )
    ]
    if skewed_segments:
        skewed_batch = Materialized(
            batch.where(segment_col.isin(skewed_segments)), table.spark
        ).rows
        parts.append(
            regular_join(skewed_batch, _filter_segments(snapshot, skewed_segments))
        )
    if not deferred:
        with materialized_batch:
            parts[0] = Materialized(parts[0], table.spark).rows
    return union_all(parts)


def _find_skewed_segments(table: Table, snapshot: DataFrame) -> set[int]:
    """Return the segments whose total file size would cause straggler tasks."""
    split_bytes = max_partition_bytes(table.spark)
    if not table.layout.segment_by or estimate_input_bytes(snapshot) <= split_bytes:
        return set()
    sizes = dict(
        table.files().groupBy(_segment_of_file("path")).sum("length").collect()
    )
    median_size = median_low(sizes.get(segment, 0) for segment in range(table.segments))
    return {
        segment
        for segment, size in sizes.items()
        if size > max(split_bytes, _SKEW_FACTOR * median_size)
    }


def _split_table(
    table: Table, snapshot: DataFrame, skewed_segments: Collection[int]
) -> list[DataFrame]:
    catalog_df = table.scan()
    if skewed_segments:
        parts = [
            catalog_df.where(~_in_segments(skewed_segments)),
            _filter_segments(snapshot, skewed_segments),
        ]
    else:
        # Only the file sizes reveal whether a partitioned table is small enough to broadcast.
        parts = [
            snapshot if is_small(snapshot) and not is_small(catalog_df) else catalog_df
        ]
    return [part.select(*table.columns) for part in parts]


def _filter_segments(snapshot: DataFrame, segments: Collection[int]) -> DataFrame:
    """Filter a snapshot to `segments`, unless it is empty and has no file names to filter on."""
    return snapshot if snapshot.isEmpty() else snapshot.where(_in_segments(segments))


def _in_segments(segments: Collection[int]) -> Column:
    """Build a file name predicate that prunes other segments' files without opening them."""
    if not segments:
        return lit(False)
    return _segment_of_file("_metadata.file_name").isin(*segments)


def _segment_of_file(path_column: str) -> Column:
    return regexp_extract(path_column, r"_([0-9]+)\.[^/]*$", 1).cast("int")


def _subset_joining_session(spark: SparkSession) -> SparkSession:
    """Create a separate session that allows co-partitioning on a subset of the join keys.

    The setting is isolated to this join because it would defeat salting elsewhere.
    """
    session = spark.newSession()
    for setting, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(setting):
            session.conf.set(setting, value)
    session.conf.set(_REQUIRE_ALL_CLUSTER_KEYS_CONF, "false")
    return session


def _rebind_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    view_name = f"batch_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)
