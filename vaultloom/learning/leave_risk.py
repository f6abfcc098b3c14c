"""Predict early churn risk at the time a user joins a group."""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from vaultloom.functions.literals import interval_literal
from vaultloom.network.membership import MEMBERSHIP_KEY, first_membership_periods
from vaultloom.operators.timeline import Timeline, running_sum
from vaultloom.sources.scratch import Materialized, materialize_if_large

# Running counts per group and per user, each with a pseudo-count to smooth short histories.
_TALLIES = {"joins": 4, "quick_leaves": 1, "leaves": 2}
_FEATURES = [
    "invited",
    *(f"{key}_{counter}" for key in MEMBERSHIP_KEY for counter in _TALLIES),
]


def build_join_examples(
    events: DataFrame, churn_window: timedelta = timedelta(days=30)
) -> DataFrame:
    """Build the `left_soon` label and point-in-time features for each membership's first 'add'.

    The features are whether the user was invited, and running join and leave counts for the group
    and the user. A leave is counted at its own timestamp rather than its join's, which prevents
    target leakage.
    """
    periods = Materialized(first_membership_periods(events)).rows
    label_expr = f"(left_at - joined_at <= {interval_literal(churn_window)}) IS TRUE AS left_soon"
    transitions = periods.selectExpr(
        *MEMBERSHIP_KEY,
        "invited",
        label_expr,
        "stack(2, joined_at, false, left_at, true) AS (time, is_leave)",
    ).where("time IS NOT NULL")
    for key in MEMBERSHIP_KEY:
        order_by = [
            "time",
            "is_leave",
            *(other for other in MEMBERSHIP_KEY if other != key),
        ]
        running_counts = Timeline.of(transitions, [key], order_by, probe=periods).scan(
            joins=running_sum("int(NOT is_leave)"),
            quick_leaves=running_sum("int(is_leave AND left_soon)"),
            leaves=running_sum("int(is_leave)"),
        )
        log_counts = [
            f"ln({counter} + {prior}) AS {key}_{counter}"
            for counter, prior in _TALLIES.items()
        ]
        transitions = running_counts.rows.selectExpr(*transitions.columns, *log_counts)
        if key != MEMBERSHIP_KEY[-1]:
            transitions = materialize_if_large(transitions)
    join_events = transitions.where("NOT is_leave")
    return join_events.selectExpr(
        *MEMBERSHIP_KEY, "time AS joined_at", "left_soon", *_FEATURES
    )


def predict_risk(training: DataFrame, unscored: DataFrame) -> DataFrame:
    """Fit a logistic regression on `training` and add its probability to `unscored` as `risk`.

    Fall back to the smoothed base rate if the training data does not contain both classes.
    """
    num_examples, num_positives = training.selectExpr(
        "count(*)", "count_if(left_soon)"
    ).first()
    if num_positives in (0, num_examples):
        return unscored.withColumn(
            "risk", lit((num_positives + 1) / (num_examples + 2))
        )
    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=1 / num_examples, tol=1e-3, predictionCol="risk"
    )
    labelled = training.selectExpr("*", "double(left_soon) AS label")
    model = regression.fit(assembler.transform(labelled))
    return model.transform(assembler.transform(unscored)).drop("features")


def area_under_roc(scored: DataFrame) -> float:
    """Return the ROC AUC of `risk` against `left_soon`: 0.5 is chance, 1 is perfect."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    return evaluator.evaluate(scored.selectExpr("risk", "double(left_soon) AS label"))
