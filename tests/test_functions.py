"""Tests for hash keys and time arithmetic."""

from __future__ import annotations

import hashlib
from datetime import date, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql.functions import expr

from tests.support import bag, create_df, collect_tuples
from vaultloom.functions import keys, times


def test_portable_keys_match_published_values(spark):
    ids_df = create_df(spark, "user bigint, club bigint", [(1, 10)])
    hub_keys_df = ids_df.withColumns(
        {column: keys.portable_key(column) for column in ids_df.columns}
    )
    link_key = keys.portable_key("user", "club")
    result_df = hub_keys_df.select(
        "user", link_key, keys.portable_key_as_bigint("user")
    )

    assert collect_tuples(result_df) == [
        (
            "d0bd571dc19c083d82f023c9666c5574",
            "392ae3a54160135778070e5b7cc52c9b",
            940079632237576323,
        )
    ]


def test_portable_keys_are_reproducible_outside_spark(spark):
    rows = list(
        product([None, 1, 12, -3, 2**63 - 1], [None, "", "-", "23", "3", "ёж😀"])
    )

    def compute_expected_key(row: tuple) -> str:
        parts = ["-" if part is None else f"{len(str(part))}:{part}" for part in row]
        return hashlib.md5("".join(parts).encode()).hexdigest()

    keyed_df = create_df(spark, "a bigint, b string", rows).withColumn(
        "key", keys.portable_key("a", "b")
    )
    assert bag(keyed_df) == bag((*row, compute_expected_key(row)) for row in rows)
    assert len(set(map(compute_expected_key, rows))) == len(rows)


def test_fingerprints_distinguish_null_positions(spark):
    df = create_df(spark, "a bigint, b bigint", product([None, 0, 1], repeat=2))
    assert len(bag(df.select(keys.row_fingerprint("a", "b")))) == 9


def test_collision_risk_follows_the_birthday_bound():
    assert keys.COMPACT.collision_risk(1) == 0
    assert keys.COMPACT.collision_risk(10**8) == pytest.approx(1 / 3690, rel=0.01)
    assert keys.COMPACT.collision_risk(10**12) == 1
    assert keys.PORTABLE.collision_risk(10**12) < 1e-14


def test_tiers_are_assigned_by_calendar_boundaries(spark):
    expected = [
        (date(2024, 7, 4), "day", date(2024, 7, 4), date(2024, 7, 5)),
        (date(2024, 4, 1), "day", date(2024, 4, 1), date(2024, 4, 2)),
        (date(2024, 3, 31), "month", date(2024, 3, 1), date(2024, 4, 1)),
        (date(2023, 1, 1), "month", date(2023, 1, 1), date(2023, 2, 1)),
        (date(2022, 12, 31), "year", date(2022, 1, 1), date(2023, 1, 1)),
        (None, None, None, None),
    ]
    days_df = create_df(spark, "day date", [row[:1] for row in expected])
    tiered_df = days_df.withColumn(
        "tier", times.calendar_tier("day", date(2024, 6, 15))
    )
    bounds_df = tiered_df.select("*", times.tier_start("day", "tier").alias("start"))

    assert bag(bounds_df.select("*", times.tier_end("start", "tier"))) == bag(expected)


@pytest.mark.parametrize(
    "moment",
    [
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(2023, 11, 5, 1, 30),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime.min,
        datetime.max,
    ],
)
def test_timestamp_arithmetic_ignores_session_time_zone(spark, moment):
    df = create_df(spark, "t timestamp_ntz", [(moment,)]).withColumn(
        "utc", times.ntz_to_instant("t")
    )
    bucket = expr(times.time_bucket("t", timedelta(minutes=30)))
    result_df = df.select(
        times.instant_to_ntz("utc"), times.truncate_to_hour("t"), bucket
    )

    assert collect_tuples(result_df) == [
        (
            moment,
            moment.replace(minute=0, second=0, microsecond=0),
            (moment - datetime.min) // timedelta(minutes=30),
        )
    ]
