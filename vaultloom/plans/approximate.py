"""Jobs for sketch-based estimates and searches that avoid all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultloom.marts import estimates, groups
from vaultloom.network.inputs import read
from vaultloom.network.membership import MEMBERSHIP_KEY
from vaultloom.operators.sketches import BloomFilter, frequent_keys
from vaultloom.plans.common import create_workspace


def approx_vault_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct users, groups, pairs and events, to size a vault before loading it."""
    return estimates.estimate_vault_size(read(spark, data_dir, "group_log"))


def approx_user_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch of each group's monthly users, then roll up the sketches to estimate reach."""
    log_df = read(spark, data_dir, "group_log")
    sketch_table = create_workspace("marts", log_df).store(
        "monthly_users", estimates.monthly_user_sketches(log_df)
    )
    return estimates.reach(sketch_table.read())


def approx_time_to_leave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the time from first joining a group to first leaving it, by month."""
    return estimates.time_to_leave(read(spark, data_dir, "group_log"))


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find the groups, users and inviters that appear in at least `share` of the log's rows.

    These are the keys that would skew a load. They are found without counting every key.
    """
    return frequent_keys(
        read(spark, data_dir, "group_log"), [*MEMBERSHIP_KEY, "user_id_from"], share
    )


def approx_known_link_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of the log's membership pairs and check the feed's pairs against it.

    Pairs that fail the check are definitely new and can skip the link table lookup.
    """
    log_df = read(spark, data_dir, "group_log")
    feed_df = read(spark, data_dir, "group_log_feed")
    bloom_filter = BloomFilter.open(
        create_workspace("vault", log_df), "known_pairs", MEMBERSHIP_KEY
    )
    bloom_filter.rebuild(log_df.dropna(subset=MEMBERSHIP_KEY))
    return bloom_filter.screen(feed_df.dropna(subset=MEMBERSHIP_KEY), "maybe_known")


def approx_similar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of five or more users whose audiences overlap by at least 50%."""
    return groups.similar_audiences(read(spark, data_dir, "group_log"))
