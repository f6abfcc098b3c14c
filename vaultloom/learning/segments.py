"""Behavioural segmentation of users."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, lit, log1p

from vaultloom.concurrency import run_concurrently
from vaultloom.learning.deeds import extract_actions
from vaultloom.sources.scratch import Materialized

log = logging.getLogger(__name__)

_BEHAVIOUR_FEATURES = ("groups_seen", "groups_left", "invitees", "messages")
_SEEDS = (1, 2, 3)

# Cap each point's weight at 1 / _WEIGHT_SHARES of the total.
_WEIGHT_SHARES = 20_000


def build_behaviour_features(events: DataFrame, dialogs: DataFrame) -> DataFrame:
    """Count distinct groups seen, groups left, invitees and messages sent per user in `events`."""
    event_actions = extract_actions(
        events,
        groups_seen=("user_id", "group_id"),
        groups_left=("user_id", "IF(event = 'leave', group_id, NULL)"),
        invitees=("user_id_from", "user_id"),
    )
    return (
        event_actions.union(
            extract_actions(dialogs, messages=("sender_id", "message_id"))
        )
        .where("object IS NOT NULL")
        .distinct()
        .groupBy("user_id")
        .agg(
            *(
                expr(f"count_if(deed = '{name}') AS {name}")
                for name in _BEHAVIOUR_FEATURES
            )
        )
        .where("groups_seen > 0")
    )


def segment(counts: DataFrame, key: str, num_segments: int = 5) -> DataFrame:
    """Add `segment` by running k-means on the standardized log of every column except `key`.

    K-means can converge to a poor local optimum, so fit several seeds and keep the lowest cost.
    """
    feature_columns = [column for column in counts.columns if column != key]
    moments = {f"mean_{column}": f"avg(log1p({column}))" for column in feature_columns}
    moments.update(
        {
            f"spread_{column}": f"stddev_pop(log1p({column}))"
            for column in feature_columns
        }
    )
    materialized = Materialized(counts, size="count(*)", **moments)
    standardized = [
        (log1p(column) - materialized[f"mean_{column}"])
        / materialized[f"spread_{column}"]
        for column in feature_columns
        if (materialized[f"spread_{column}"] or 0) > 1e-12
    ]
    if not standardized:
        return materialized.rows.withColumn("segment", lit(0))

    features = array_to_vector(array(*standardized)).alias("features")
    weighted = _build_weighted_points(
        materialized.rows.select(*feature_columns), materialized["size"]
    )
    estimators = [
        KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01, weightCol="weight")
        for seed in _SEEDS
    ]
    with Materialized(weighted.select(features, "weight")) as points:
        models = run_concurrently(
            counts.sparkSession, estimators, lambda kmeans: kmeans.fit(points.rows)
        )
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    unexplained_variance = best_model.summary.trainingCost / (
        materialized["size"] * len(standardized)
    )
    log.info(
        "%.0f%% of the variance is left within the segments", 100 * unexplained_variance
    )
    predictions = best_model.transform(materialized.rows.select("*", features))
    return predictions.selectExpr(*counts.columns, "prediction AS segment")


def _build_weighted_points(vectors: DataFrame, row_count: int) -> DataFrame:
    """Aggregate duplicate vectors into weighted points with the same k-means cost.

    Most rows are duplicates, so this greatly reduces the input. Spark ignores weights when
    initializing centroids, so frequent vectors are split into several points of similar weight.
    """
    return (
        vectors.groupBy(*vectors.columns)
        .count()
        .selectExpr("*", f"ceil(count / {row_count} * {_WEIGHT_SHARES}) AS parts")
        .selectExpr("*", "count / parts AS weight")
        .selectExpr("*", "explode(sequence(1, parts)) AS part")
    )
