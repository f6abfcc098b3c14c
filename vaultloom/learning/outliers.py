"""Score accounts for bot-like join, invitation and messaging activity."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vaultloom.functions.times import time_bucket
from vaultloom.learning.deeds import extract_actions
from vaultloom.operators.frames import union_all
from vaultloom.operators.skew import skew_join
from vaultloom.operators.tasks import (
    repartition_if_needed,
    repartition_skew_aware,
    estimate_task_count,
)
from vaultloom.sources.scratch import Materialized

_HOUR = timedelta(hours=1)

# Reach signals count an action's distinct targets; peak signals take its maximum count per target.
_REACH_SIGNALS = ("groups_joined", "users_invited", "recipients")
_PEAK_SIGNALS = (
    "joins_in_an_hour",
    "invitations_in_an_hour",
    "messages_in_an_hour",
    "sends_of_one_text",
)


def compute_account_signals(events: DataFrame, dialogs: DataFrame) -> DataFrame:
    """Compute bot detection signals for each account with events, invitations or sent messages.

    Three measure reach: distinct groups joined, users invited and recipients. Four measure peaks:
    the maximum joins, invitations and messages per hour, and the maximum sends of the same text.
    """
    messages = dialogs.withColumn(
        "message", expr("IF(message <> '', xxhash64(message), NULL)")
    )
    actions = _extract_account_actions(
        *(repartition_if_needed(df, df.columns).distinct() for df in (events, messages))
    )
    parts = repartition_skew_aware(
        actions,
        ["user_id"],
        estimate_task_count(actions),
        probe=_extract_account_actions(events, messages),
    )
    return union_all(map(_aggregate_signals, parts))


def _extract_account_actions(events: DataFrame, messages: DataFrame) -> DataFrame:
    hour_of_add = f"IF(event = 'add', {time_bucket('datetime', _HOUR)}, NULL)"
    event_actions = extract_actions(
        events,
        groups_joined=("user_id", "IF(event = 'add', group_id, NULL)"),
        users_invited=(
            "user_id_from",
            "IF(event = 'add', nullif(user_id, user_id_from), NULL)",
        ),
        joins_in_an_hour=("user_id", hour_of_add),
        invitations_in_an_hour=("user_id_from", hour_of_add),
    )
    message_actions = extract_actions(
        messages,
        recipients=("sender_id", "recipient_id"),
        messages_in_an_hour=("sender_id", time_bucket("sent_at", _HOUR)),
        sends_of_one_text=("sender_id", "message"),
    )
    return event_actions.union(message_actions)


def _aggregate_signals(done: DataFrame) -> DataFrame:
    return (
        done.groupBy("user_id", "deed", "object")
        .agg(expr("count(object) AS times"))
        .groupBy("user_id")
        .agg(
            *(
                expr(f"count_if(deed = '{name}' AND times > 0) AS {name}")
                for name in _REACH_SIGNALS
            ),
            *(
                expr(f"max(IF(deed = '{name}', times, 0)) AS {name}")
                for name in _PEAK_SIGNALS
            ),
        )
    )


def score_outliers(signals: DataFrame, key: str) -> DataFrame:
    """Add an outlier `score` and its top contributor, `main_signal`, to a table of counts per key.

    Each count contributes the negative log of its tail probability, the fraction of keys with a
    count at least as high (based on ECOD: Li et al., 2022). This requires no labels, thresholds or
    scaling.
    """
    signal_columns = [column for column in signals.columns if column != key]
    materialized = Materialized(signals, keys="count(*)")
    counts = repartition_if_needed(
        materialized.rows,
        [key],
        estimate_task_count(materialized.rows, len(signal_columns)),
    )
    values = counts.unpivot(key, signal_columns, "signal", "value").where("value > 0")
    # Counts that sum to n have fewer than sqrt(2n) distinct values, so this window is small.
    tail_count = "sum(count) OVER (PARTITION BY signal ORDER BY value DESC)"
    tail_scores = Materialized(
        values.groupBy("signal", "value")
        .count()
        .selectExpr(
            "signal", "value", f"ln({materialized['keys']} / {tail_count}) AS surprise"
        )
    )
    scores = (
        skew_join(values, tail_scores.rows, ["signal", "value"], "inner")
        .groupBy(key)
        .agg(
            expr("round(sum(surprise), 6) AS score"),
            expr("max_by(signal, struct(surprise, signal)) AS main_signal"),
        )
    )
    scored = counts.join(scores, key, "left").fillna({"score": 0.0})
    return scored.select(key, "score", "main_signal", *signal_columns)
