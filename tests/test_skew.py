"""Tests for joins and window functions on skewed data."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from tests.support import bag, create_df, get_query_plan, collect_tuples
from vaultloom.operators import timeline
from vaultloom.operators.segments import (
    split_by_segments,
    find_stored_matches,
    find_new_rows,
)
from vaultloom.operators.skew import (
    HOT_KEY_ROWS_CONF,
    HotKeys,
    fan_out_skew_join,
    skew_join,
)
from vaultloom.operators.timeline import Timeline
from vaultloom.operators.versions import as_of_join
from vaultloom.sources.layouts import Layout
from vaultloom.sources.tables import Namespace, Table

SCHEMA = "key bigint, place bigint, value bigint"
_rng = random.Random(3)
ROWS = [
    (
        _rng.choice([7, None, _rng.randrange(100)]),
        place,
        _rng.choice([*[None] * 60, 1, 2]),
    )
    for place in _rng.sample(range(1500), 1500)
]


@pytest.fixture(scope="module")
def uncoalesced(at_scale) -> SparkSession:
    """Return a session like `at_scale` with AQE off, so partition coalescing cannot hide skew."""
    session = at_scale.newSession()
    for conf_key in ("spark.sql.autoBroadcastJoinThreshold", HOT_KEY_ROWS_CONF):
        session.conf.set(conf_key, at_scale.conf.get(conf_key))
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = bag(df.withColumn("task", spark_partition_id()), ["task"])
    return max(partition_sizes.values()) / partition_sizes.total()


def test_detects_hot_keys_including_null(at_scale):
    df = create_df(at_scale, SCHEMA, ROWS)
    regular_df, hot_df = HotKeys.of(df, ["key"]).split(df)

    assert bag(hot_df) == bag(row for row in ROWS if row[0] in (7, None))
    assert bag(regular_df) + bag(hot_df) == bag(ROWS)
    assert not HotKeys.of(df, ["place"])


def test_hot_key_detection_skips_small_inputs(spark):
    assert not HotKeys.of(
        create_df(spark, SCHEMA, ROWS).where("raise_error('read') IS NULL"), ["key"]
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(at_scale, how):
    facts_df = create_df(at_scale, SCHEMA, ROWS + ROWS[:100])
    lookup_df = create_df(
        at_scale, "key int, name string", [(7, "a"), (7, "b"), (8, "c"), (None, "d")]
    )

    assert bag(skew_join(facts_df, lookup_df, ["key"], how)) == bag(
        facts_df.join(lookup_df, "key", how)
    )


def test_skew_join_spreads_hot_key_across_partitions(uncoalesced):
    facts_df = create_df(uncoalesced, SCHEMA, ROWS)
    counts_df = facts_df.groupBy("key").count()

    assert largest_task_share(facts_df.join(counts_df, "key", "left")) > 0.3
    assert largest_task_share(skew_join(facts_df, counts_df, ["key"])) < 0.2


@pytest.mark.parametrize("wide_key", [7, 500])
def test_high_fan_out_key_is_distributed_without_losing_matches(uncoalesced, wide_key):
    facts_df = create_df(uncoalesced, SCHEMA, [*ROWS, *[(500, 0, 1)] * 30])
    lookup_rows = [(key, n) for key in (wide_key, None) for n in range(120)] + [
        (8, 1),
        (8, None),
    ]
    lookup_df = create_df(uncoalesced, "key int, name int", lookup_rows)

    joined_df = fan_out_skew_join(facts_df, lookup_df, ["key"])

    assert joined_df.columns == [*facts_df.columns, "name"]
    assert bag(joined_df) == bag(facts_df.join(lookup_df, "key", "left"))
    assert largest_task_share(joined_df) < 0.3
    assert (
        wide_key == 7
        or largest_task_share(skew_join(facts_df, lookup_df, ["key"])) > 0.6
    )


@pytest.mark.parametrize("key, segments", [("place", 4), ("key", 6), ("place", 1)])
def test_split_preserves_bucketing_for_any_bucket_count(at_scale, key, segments):
    namespace = Namespace.fresh(at_scale, "test", segments)
    table = namespace.store(
        "t", create_df(at_scale, SCHEMA, ROWS), Layout(segment_by=key)
    )

    ((table_df,),) = split_by_segments(table)

    assert "Exchange" not in get_query_plan(table_df.groupBy(key).count())
    assert bag(table_df) == bag(ROWS)


@pytest.fixture(scope="module")
def crowded_table(small_splits) -> Table:
    df = small_splits.range(30_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 900) AS key", "id"
    )
    return Namespace.fresh(small_splits, "test", 6).store(
        "t", df, Layout(segment_by="key")
    )


def test_only_skewed_bucket_is_excluded_from_bucketed_join(crowded_table):
    keys_df = crowded_table.read().select("key").distinct()
    hub = crowded_table.namespace.store("hub", keys_df, crowded_table.layout)

    regular_df, skewed_df = (
        df.join(hub_df, "key") for df, hub_df in split_by_segments(crowded_table, hub)
    )

    assert "Exchange" not in get_query_plan(regular_df)
    assert regular_df.count() > 15_000
    assert bag(regular_df) + bag(skewed_df) == bag(crowded_table.read())
    assert skewed_df.where("key = -1").count() == 10_000


def test_finds_new_and_existing_rows_against_skewed_table(small_splits, crowded_table):
    existing_rows = [(-1, 3), (1, 1), (2, 902)]
    new_rows = [(-1, 4), (1, None), *((7, -n) for n in range(99))]
    batch_df = create_df(
        small_splits, "key bigint, id bigint", existing_rows + new_rows
    )

    assert bag(find_new_rows(crowded_table, batch_df, ["id"])) == bag(new_rows)
    assert bag(find_stored_matches(crowded_table, batch_df, ["id"])) == bag(
        existing_rows
    )


def test_deferred_join_is_exact_for_skewed_batch(small_splits, crowded_table):
    existing_rows = [(-1, 3), (1, 1)]
    new_rows = [(1, None), (1, None), *((7, -n) for n in range(9_000))]
    batch_df = create_df(
        small_splits, "key bigint, id bigint", existing_rows + new_rows
    )

    assert bag(find_new_rows(crowded_table, batch_df, ["id"], deferred=True)) == bag(
        new_rows
    )
    assert bag(
        find_stored_matches(crowded_table, batch_df, ["id"], deferred=True)
    ) == bag(existing_rows)


def test_timeline_matches_window_functions_and_distributes_hot_keys(uncoalesced):
    df = create_df(uncoalesced, SCHEMA, ROWS)
    scanned = Timeline.of(df.union(df), ["key"], ["-place"], distinct=True).scan(
        before=timeline.lag("value"),
        after=timeline.lead("place"),
        total=timeline.running_sum("place"),
        number=timeline.row_number(),
        known=timeline.last_non_null("value"),
        has_first=timeline.bool_or("place = 0"),
    )
    over_clause = "OVER (PARTITION BY key ORDER BY place DESC)"
    window_exprs = [
        f"lag(value) {over_clause}",
        f"lead(place) {over_clause}",
        f"sum(place) {over_clause}",
        f"row_number() {over_clause}",
        f"lag(value) IGNORE NULLS {over_clause} AS known",
        "any(place = 0) OVER (PARTITION BY key)",
    ]

    assert bag(scanned.rows) == bag(df.selectExpr("*", *window_exprs))
    assert largest_task_share(scanned.rows) < 0.2


def test_lag_and_lead_skip_blocks_emptied_by_filter(at_scale):
    df = create_df(at_scale, SCHEMA, ROWS)
    numbered = Timeline.of(df, ["key"], ["place"]).scan(number=timeline.row_number())
    filtered = numbered.where("key = 7 AND number IN (1, 200, 450)")

    scanned = filtered.scan(
        before=timeline.lag("number"), after=timeline.lead("number")
    )

    assert sorted(collect_tuples(scanned.rows, ["number", "before", "after"])) == [
        (1, None, 200),
        (200, 1, 450),
        (450, 200, None),
    ]


def test_as_of_join_selects_effective_version(any_session):
    facts = [(1, time) for time in (None, 9, 10, 19, 20, 99) for _ in range(50)] + [
        (2, 15)
    ]
    versions = [(1, 10, "first"), (1, 20, None), (3, 0, "other")]
    joined_df = as_of_join(
        create_df(any_session, "key bigint, time bigint", facts),
        create_df(any_session, "key bigint, since bigint, name string", versions),
        ["key"],
        "time",
        "since",
        "version",
    )

    expected_versions = {
        10: (10, "first"),
        19: (10, "first"),
        20: (20, None),
        99: (20, None),
    }
    assert bag(joined_df.select("key", "time", "version.*")) == bag(
        (key, time, *expected_versions.get(time, (None, None))) for key, time in facts
    )
