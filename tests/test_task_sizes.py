"""Tests that memory-bound steps scale their task count with input size without changing results."""

from __future__ import annotations

import re

import pytest

from tests.support import bag, get_query_plan
from vaultloom.graph.pagerank import pagerank
from vaultloom.learning.leave_risk import build_join_examples
from vaultloom.network.inputs import read
from vaultloom.operators.skew import HOT_KEY_ROWS_CONF
from vaultloom.operators.tasks import TASK_BYTES_CONF
from vaultloom.plans import approximate, entities, quality, reports
from vaultloom.session import shuffle_partitions
from vaultloom.sources.scratch import Materialized


@pytest.fixture
def check(spark, sample_dir, monkeypatch):
    """Compare a job's default run with one whose task size limit forces more shuffle partitions."""
    scaled_session = spark.newSession()
    scaled_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    scaled_session.conf.set(HOT_KEY_ROWS_CONF, "40")
    scaled_session.conf.set(TASK_BYTES_CONF, "25000")
    plans, original_init = [], Materialized.__init__

    def spy_init(self, df, *args, **metrics):
        plans.append(get_query_plan(df))
        original_init(self, df, *args, **metrics)

    def assert_tasks_scale(job, partition_key: str) -> None:
        expected = bag(job(spark, sample_dir))
        monkeypatch.setattr(Materialized, "__init__", spy_init)
        result_df = job(scaled_session, sample_dir)
        shuffle_pattern = rf"hashpartitioning\({partition_key}#[^)]*, (\d+)\)"
        task_counts = re.findall(
            shuffle_pattern, "".join([*plans, get_query_plan(result_df)])
        )
        assert max(map(int, task_counts)) > shuffle_partitions(scaled_session)
        assert bag(result_df) == expected

    return assert_tasks_scale


def test_pagerank_tasks_scale_with_edge_count(check):
    def compute_ranks(spark, _):
        edges_df = spark.range(30_000).selectExpr(
            "id", "pmod(xxhash64(id), 10000) AS target"
        )
        return pagerank(edges_df, passes=2).selectExpr("node", "30000 * score AS score")

    check(compute_ranks, "node")


def test_membership_effectivity_tasks_scale_with_log_size(check):
    check(entities.sat_membership_effectivity, "group_id")


def test_activity_rollup_tasks_scale_with_log_size(check):
    check(reports.mart_activity_rollup, "user_id")


def test_join_examples_tasks_scale_with_log_size(check):
    check(
        lambda spark, data_dir: build_join_examples(read(spark, data_dir, "group_log")),
        "group_id",
    )


def test_time_to_leave_tasks_scale_with_log_size(check):
    def get_pair_counts(spark, data_dir):
        return approximate.approx_time_to_leave(spark, data_dir).select(
            "join_month", "pair_count"
        )

    check(get_pair_counts, "group_id")


def test_daily_members_tasks_scale_with_log_size(check):
    check(reports.mart_group_daily_members, "group_id")


def test_survival_curve_tasks_scale_with_log_size(check):
    check(reports.mart_membership_survival, "group_id")


def test_messages_outside_membership_tasks_scale_with_input_size(check):
    check(reports.mart_messages_outside_membership, "group_id")


def test_group_overlap_tasks_scale_with_pair_count(check):
    check(reports.mart_group_overlap, "set_a")


def test_chunked_overlap_counts_match_unchunked(spark, sample_dir, monkeypatch):
    expected = bag(reports.mart_group_overlap(spark, sample_dir))
    monkeypatch.setattr("vaultloom.operators.overlap._MEMBERS_PER_PIECE", 15)

    assert bag(reports.mart_group_overlap(spark, sample_dir)) == expected


def test_column_profile_tasks_scale_with_table_size(check):
    check(quality.staging_column_profile, "_place")
