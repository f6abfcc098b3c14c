"""Tests that tasks stay small with few shuffle partitions, even with a hot group or member key."""

from __future__ import annotations

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.support import bag, get_query_plan
from tests.test_skew import largest_task_share
from vaultloom.learning.leave_risk import build_join_examples
from vaultloom.marts.groups import daily_members
from vaultloom.marts.members import messages_outside_membership, survival
from vaultloom.network.membership import MEMBERSHIP_KEY, first_membership_periods
from vaultloom.operators.skew import HOT_KEY_ROWS_CONF
from vaultloom.operators.tasks import TASK_BYTES_CONF
from vaultloom.operators.timeline import Timeline


@pytest.fixture(scope="module")
def small_tasks(spark) -> SparkSession:
    """Return a session with two shuffle partitions where `generate_skewed_log` needs 20 tasks."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set(HOT_KEY_ROWS_CONF, "40")
    session.conf.set(TASK_BYTES_CONF, "4000")
    return session


def generate_skewed_log(
    spark: SparkSession, busy_group: int = 0, busy_user: int = 0
) -> DataFrame:
    """Generate 10,000 alternating add and leave events, one hour apart.

    The first `busy_group` events belong to group 0, and the first `busy_user` events to user 0.
    """
    return spark.range(10_000).selectExpr(
        f"IF(id < {busy_group}, 0, 1 + id DIV 2 % 997) AS group_id",
        f"IF(id < {busy_user}, 0, 1 + id DIV 2) AS user_id",
        "nullif(id % 3, 0) AS user_id_from",
        "IF(id % 2 = 0, 'add', 'leave') AS event",
        "timestamp_ntz'2023-01-01 00:00:00' + make_dt_interval(0, int(id)) AS datetime",
    )


def test_join_examples_avoid_task_skew_with_hot_user(spark, small_tasks):
    examples_df = build_join_examples(generate_skewed_log(small_tasks, busy_user=9000))

    assert largest_task_share(examples_df) < 0.2
    assert bag(examples_df) == bag(
        build_join_examples(generate_skewed_log(spark, busy_user=9000))
    )


def test_membership_periods_avoid_task_skew_with_hot_member(spark, small_tasks):
    periods_df = first_membership_periods(generate_skewed_log(small_tasks, 4000, 4000))

    assert largest_task_share(periods_df) < 0.2
    assert bag(periods_df) == bag(
        first_membership_periods(generate_skewed_log(spark, 4000, 4000))
    )


@pytest.mark.parametrize(
    "busy", [(0, 0), (4000, 0), (4000, 4000)], ids=["none", "group", "member"]
)
def test_daily_members_avoids_task_skew(spark, small_tasks, busy):
    daily_df = daily_members(generate_skewed_log(small_tasks, *busy))

    assert largest_task_share(daily_df) < 0.2
    assert bag(daily_df) == bag(daily_members(generate_skewed_log(spark, *busy)))


def test_hot_member_events_are_deduplicated_in_small_tasks(small_tasks):
    log_df = generate_skewed_log(small_tasks, 4000, 4000)
    events_df = Timeline.of(
        log_df.union(log_df), MEMBERSHIP_KEY, ["datetime"], distinct=True
    ).rows

    assert set(
        re.findall(r"hashpartitioning\([^)]*, (\d+)\)", get_query_plan(events_df))
    ) == {"40"}
    assert bag(events_df) == bag(log_df)


def test_heavily_duplicated_event_is_counted_once(spark, small_tasks):
    log_df = generate_skewed_log(small_tasks, 4000, 4000)
    end = datetime(2024, 6, 1)
    explode_expr = (
        "explode(sequence(1, IF(datetime = '2023-01-01 02:00:00', 5000, 1))) AS copy"
    )
    duplicated_df = log_df.selectExpr("*", explode_expr).drop("copy")

    assert bag(
        Timeline.of(duplicated_df, MEMBERSHIP_KEY, ["datetime"], distinct=True).rows
    ) == bag(log_df)
    assert bag(survival(duplicated_df, end)) == bag(
        survival(generate_skewed_log(spark, 4000, 4000), end)
    )


def test_hot_sender_is_split_across_tasks(spark, small_tasks):
    def find_non_member_messages(session):
        # The hot sender has a fifth of all rows, which is less than half a partition's share.
        dialogs_df = generate_skewed_log(session, 4000, 4000).selectExpr(
            "xxhash64(datetime) AS message_id",
            "group_id",
            "user_id AS sender_id",
            "datetime + INTERVAL 1 DAY AS sent_at",
        )
        return messages_outside_membership(
            generate_skewed_log(session, 100, 100), dialogs_df
        )

    messages_df = find_non_member_messages(small_tasks)

    assert largest_task_share(messages_df) < 0.2
    assert bag(messages_df) == bag(find_non_member_messages(spark))
