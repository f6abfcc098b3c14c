"""Forecast event counts per group."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from vaultloom.operators.frames import union_all
from vaultloom.sources.scratch import Materialized, self_cleaning

# Lookback windows for the event count features, in days before the forecast start.
_LOOKBACKS = (3, 7, 14, 28, 56, 112)


@self_cleaning
def forecast_activity(log: DataFrame, start: date, days: int = 28) -> DataFrame:
    """Forecast each group's distinct event count for the period of `days` beginning on `start`.

    The result also includes the actual counts for that period and the previous one.

    A linear regression predicts the period-over-period change in log count. Training examples use
    cutoffs at the start of each group's earlier periods, and at a half, a quarter and so on of a
    period before `start`. Counts for these partial periods are scaled to a full period and
    down-weighted; they provide training data when the log is shorter than two periods.
    """
    examples = Materialized(
        _build_examples(log, start, days), examples="count_if(day < 0)"
    )
    feature_columns = [name for name in examples.rows.columns if name.startswith("x_")]
    assembled = VectorAssembler(
        inputCols=feature_columns, outputCol="features"
    ).transform(examples.rows)
    current = assembled.where("day = 0")
    if examples["examples"]:
        observed_fraction = f"least(-day / {days}, 1)"
        label = f"log1p(actual_events / {observed_fraction}) - log1p(recent_events) AS label"
        training = assembled.where("day < 0").selectExpr(
            "features", label, f"pow({observed_fraction}, 3) AS weight"
        )
        regression = LinearRegression(
            solver="normal", regParam=1e-3, weightCol="weight"
        )
        current = regression.fit(training).transform(current)
    else:
        # A single day of history provides no training examples, so predict no change.
        current = current.withColumn("prediction", lit(0.0))
    forecast = "expm1(greatest(0, log1p(recent_events) + prediction)) AS forecast"
    return current.selectExpr("group_id", "recent_events", "actual_events", forecast)


def _build_examples(log: DataFrame, start: date, days: int) -> DataFrame:
    """Build features and event counts per group and cutoff `day`, where day 0 is `start`.

    Each window partition has at most two rows per day, regardless of the group's event volume.
    """
    daily_counts = (
        log.where("datetime IS NOT NULL")
        .distinct()
        .groupBy(
            "group_id", expr(f"datediff(to_date(datetime), DATE '{start}') AS day")
        )
        .count()
    )
    daily_counts = Materialized(daily_counts).rows
    partial_offsets = ", ".join(
        str(-(days >> shift)) for shift in range(1, days.bit_length() + 1)
    )
    cutoff_expr = f"explode(array_union(sequence(0, first, -{days}), array({partial_offsets}))) AS day"
    first_days = (
        daily_counts.where("day < 0")
        .groupBy("group_id")
        .agg(F.min("day").alias("first"))
    )
    cutoffs = first_days.selectExpr("*", cutoff_expr).where("day > first")

    def over_window(aggregate: str, lower: str, upper: str = "1 PRECEDING") -> str:
        window_spec = "PARTITION BY group_id ORDER BY day"
        return f"{aggregate} OVER ({window_spec} RANGE BETWEEN {lower} AND {upper})"

    def sum_lookback(lookback: int | str) -> str:
        return f"coalesce({over_window('sum(count)', f'{lookback} PRECEDING')}, 0)"

    def sum_horizon(count_expr: str) -> str:
        return f"coalesce({over_window(f'sum({count_expr})', 'CURRENT ROW', f'{days - 1} FOLLOWING')}, 0)"

    last_active = over_window("max(IF(count > 0, day, NULL))", "UNBOUNDED PRECEDING")
    max_age_days = 2 * max(_LOOKBACKS)
    return (
        union_all([daily_counts, cutoffs])
        .selectExpr(
            "*",
            f"{sum_lookback(days)} AS recent_events",
            f"IF(day = 0, {sum_horizon('count')}, {sum_horizon('IF(day < 0, count, 0)')}) AS actual_events",
            *(
                f"log1p({sum_lookback(lookback)}) AS x_last_{lookback}"
                for lookback in _LOOKBACKS
            ),
            f"log1p({sum_lookback('UNBOUNDED')}) AS x_ever",
            f"log1p(log1p({sum_lookback(days)})) AS x_bend",
            f"ln(least(day - first, {max_age_days})) AS x_age",
            f"ln(least(day - {last_active}, {max_age_days})) AS x_silence",
        )
        .where("first IS NOT NULL")
    )


def compute_forecast_errors(forecasts: DataFrame) -> dict[str, float | None]:
    """Return the mean squared log error of the forecast and of a naive previous-period baseline."""
    error_exprs = [
        f"avg(pow(log1p({column}) - log1p(actual_events), 2)) AS {column}"
        for column in ("forecast", "recent_events")
    ]
    return forecasts.selectExpr(*error_exprs).first().asDict()
