"""Tests for physical plan properties that determine job performance at scale."""

from __future__ import annotations

import re

import pytest

from tests.support import get_query_plan
from vaultloom.network.inputs import read
from vaultloom.network.schema import GROUP_LOG
from vaultloom.plans import entities, layout, maintenance, quality, reports
from vaultloom.sources.delimited import accepted


def count_operators(operator: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "job",
    [
        entities.sat_auth_history,
        entities.join_link_lookup,
        quality.check_foreign_key,
        maintenance.vault_event_history,
        reports.mart_active_users,
        reports.mart_join_bursts,
        reports.mart_messages_outside_membership,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_avoids_nested_loops_python_udfs_and_single_partition(
    spark, sample_dir, job
):
    plan = get_query_plan(job(spark, sample_dir))

    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)


def test_parsing_splits_each_line_once_without_shuffle(spark, sample_dir):
    plan = get_query_plan(
        accepted(GROUP_LOG.parse(read(spark, sample_dir, "landing_lines")))
    )

    assert (plan.count("split("), count_operators("Exchange", plan)) == (1, 0)


def test_hub_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_query_plan(entities.hub_groups(spark, sample_dir))

    assert "EqualTo(event,create)" in plan
    assert (
        "ReadSchema: struct<group_id:bigint,event:string,datetime:timestamp_ntz>"
        in plan
    )


def test_hub_is_not_broadcast_above_threshold(at_scale, sample_dir):
    plan = get_query_plan(entities.join_hub_lookup(at_scale, sample_dir))

    assert count_operators("SortMergeJoin", plan) == 2


def test_membership_windows_share_one_shuffle(spark, sample_dir):
    plan = get_query_plan(entities.sat_membership_effectivity(spark, sample_dir))

    assert count_operators("Exchange", plan) == 1


def test_top_n_applies_partial_limit_before_shuffle(spark, sample_dir):
    assert "row_number(), 3, Partial" in get_query_plan(
        reports.mart_top_inviters(spark, sample_dir)
    )


def test_bucketed_hub_and_link_join_without_shuffle(spark, sample_dir):
    assert (
        count_operators(
            "Exchange", get_query_plan(layout.vault_segmented_by_key(spark, sample_dir))
        )
        == 0
    )
