"""Reports on the user base over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vaultloom.network.membership import MEMBERSHIP_KEY, dated_events
from vaultloom.operators.versions import as_of_join, latest_per_key


def active_users(
    log: DataFrame, dialogs: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Count exact distinct active users over each trailing window, for every date with activity.

    Each user is counted once per date, based on their latest active day. Active days are therefore
    aggregated by the gap to the user's next one, and only those counts are exploded across dates.
    """
    max_days = max(window_days)
    activity = log.selectExpr("user_id", "to_date(datetime) AS day").union(
        dialogs.selectExpr("sender_id", "to_date(sent_at)")
    )
    # Each window partition has at most one row per calendar day, regardless of user activity.
    next_day = "lead(day) OVER (PARTITION BY user_id ORDER BY day)"
    gap_counts = (
        activity.where("user_id IS NOT NULL AND day IS NOT NULL")
        .distinct()
        .selectExpr("day", f"least(datediff({next_day}, day), {max_days}) AS gap")
        .groupBy("day", "gap")
        .count()
    )
    totals = [
        expr(f"sum(IF(age < {days}, count, 0)) AS users_{days}d")
        for days in window_days
    ]
    return (
        gap_counts.selectExpr("*", "explode(sequence(0, gap - 1)) AS age")
        .groupBy(expr("date_add(day, age) AS activity_date"))
        .agg(expr("min(age) AS _youngest"), *totals)
        .where("_youngest = 0")
        .drop("_youngest")
    )


def cohort_retention(log: DataFrame) -> DataFrame:
    """Compute retention for each monthly cohort of new users, by months since first activity."""
    months = dated_events(log).selectExpr(
        "user_id", "trunc(to_date(datetime), 'month') AS month"
    )
    # In both windows, each partition has at most one row per calendar month.
    active_counts = (
        months.distinct()
        .selectExpr("month", "min(month) OVER (PARTITION BY user_id) AS cohort_month")
        .groupBy(
            "cohort_month",
            expr(
                """12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month)
                   AS months_since"""
            ),
        )
        .agg(expr("count(*) AS active_users"))
    )
    with_cohort_size = active_counts.selectExpr(
        "*", "max(active_users) OVER (PARTITION BY cohort_month) AS cohort_users"
    )
    return with_cohort_size.selectExpr("*", "active_users / cohort_users AS retention")


def joins_by_country(log: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count distinct 'add' events by month and the user's profile country as of the event."""
    adds = dated_events(log).where("event = 'add'").select(*MEMBERSHIP_KEY, "datetime")
    exports = profiles.where("user_id IS NOT NULL").select(
        "user_id", "exported_at", "line_id", "country"
    )
    versions = latest_per_key(exports, ["user_id", "exported_at"], ["line_id"]).drop(
        "line_id"
    )
    probe = adds.select("user_id").union(exports.select("user_id"))
    enriched_adds = as_of_join(
        adds.distinct(),
        versions,
        ["user_id"],
        "datetime",
        "exported_at",
        "profile",
        probe,
    )
    return enriched_adds.groupBy(
        expr("trunc(to_date(datetime), 'month') AS month_start"),
        expr("profile.country AS country"),
    ).agg(
        expr("count(*) AS joins"),
        expr("count(DISTINCT user_id) AS user_count"),
        expr("count_if(profile IS NULL) AS unprofiled_joins"),
    )
