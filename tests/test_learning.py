"""Tests for data leakage and model quality. All accounts and messages are synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

import pytest

from tests.support import bag, create_df, collect_tuples
from vaultloom.learning.forecast import forecast_activity, compute_forecast_errors
from vaultloom.learning.leave_risk import build_join_examples
from vaultloom.learning.outliers import compute_account_signals, score_outliers
from vaultloom.network.inputs import read
from vaultloom.network.schema import DIALOGS, GROUP_LOG

NOON = datetime(2024, 1, 1, 12)


def test_join_features_do_not_leak_future_data(spark, awkward_dir):
    log_df = read(spark, awkward_dir, "group_log")
    cutoff = "TIMESTAMP_NTZ '2024-01-01'"
    full_history_df = build_join_examples(log_df).where(f"joined_at <= {cutoff}")
    point_in_time_df = build_join_examples(log_df.where(f"datetime <= {cutoff}"))

    assert bag(full_history_df.drop("left_soon")) == bag(
        point_in_time_df.drop("left_soon")
    )


def test_forecast_does_not_leak_future_data(spark, sample_dir):
    log_df = read(spark, sample_dir, "group_log")
    start = date(2024, 5, 1)
    full_history_forecast, point_in_time_forecast = (
        dict(collect_tuples(forecast_activity(df, start), ["group_id", "forecast"]))
        for df in (log_df, log_df.where(f"datetime < DATE '{start}'"))
    )

    assert full_history_forecast == pytest.approx(point_in_time_forecast, abs=1e-6)


def test_forecast_beats_naive_baseline_with_one_period_of_history(spark, sample_dir):
    short_history_df = read(spark, sample_dir, "group_log").where(
        "datetime >= DATE '2024-04-03'"
    )

    errors = compute_forecast_errors(
        forecast_activity(short_history_df, date(2024, 5, 1))
    )

    assert errors["forecast"] <= 0.9 * errors["recent_events"]


@pytest.mark.parametrize("days", [1, 2, 400])
def test_forecast_is_finite_for_single_event_of_any_age(spark, days):
    log_df = create_df(
        spark, GROUP_LOG.schema, [(1, 1, None, "add", NOON - timedelta(days=days))]
    )

    ((forecast,),) = collect_tuples(
        forecast_activity(log_df, NOON.date()), ["forecast"]
    )

    assert 0 <= forecast <= 2


def test_bot_has_higher_outlier_score_than_active_user(spark):
    def make_join_events(user_id: int, count: int, interval: timedelta) -> list[tuple]:
        return [(n, user_id, None, "add", NOON + n * interval) for n in range(count)]

    day = timedelta(days=1)
    second = timedelta(seconds=1)
    casual_events = [
        row
        for user_id in range(10, 60)
        for row in make_join_events(user_id, 1 + user_id % 3, day)
    ]
    log_df = create_df(
        spark,
        GROUP_LOG.schema,
        casual_events + make_join_events(1, 30, second) + make_join_events(2, 40, day),
    )
    spam_messages = [
        (n, NOON + n * second, 1, 10 + n, None, "buy now") for n in range(20)
    ]
    normal_messages = [
        (100 + n, NOON + n * day, 2, 10, None, f"day {n}") for n in range(30)
    ]
    signals_df = compute_account_signals(
        log_df, create_df(spark, DIALOGS.schema, spam_messages + normal_messages)
    )

    ranking = sorted(
        collect_tuples(score_outliers(signals_df, "user_id")), key=lambda row: -row[1]
    )

    assert [row[0] for row in ranking[:2]] == [1, 2]
    assert ranking[0][3:] == (30, 0, 20, 30, 0, 20, 20)
