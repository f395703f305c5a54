"""Prediction history audits: prediction changes between model versions and each version's most confident errors."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.functions.sql_text import aliased_exprs
from coppice.operators.metrics import (
    get_distinct_valid_scores,
    compute_metrics,
    filter_valid_scores,
)
from coppice.runtime import broadcast_if_small, get_shuffle_partitions

_SCORES_PER_TASK = 250_000


def compute_version_metrics(history_df: DataFrame) -> DataFrame:
    """Compute the five metrics for each version in the history. Versions with no valid rows get null metrics."""
    metrics_df = compute_metrics(get_distinct_valid_scores(history_df), ["version_id"])
    return (
        history_df.select("version_id")
        .distinct()
        .join(metrics_df, "version_id", "left")
    )


def compute_prediction_flips(
    history_df: DataFrame, versions_df: DataFrame
) -> DataFrame:
    """Compare each registered version with the previous version of its model, on the passengers scored by both."""
    scores_df = filter_valid_scores(history_df)
    version_window = "OVER (PARTITION BY model_name ORDER BY int(model_version))"
    pairs_df = versions_df.join(
        scores_df.select("version_id").distinct(), "version_id"
    ).selectExpr(
        "model_name",
        "model_version",
        f"lag(model_version) {version_window} AS previous_version",
        "version_id AS pair_id",
        f"lag(version_id) {version_window} AS previous_id",
    )
    pair_versions_df = broadcast_if_small(
        pairs_df.dropna().selectExpr(
            "*", "stack(2, previous_id, false, pair_id, true) AS (version_id, is_new)"
        )
    )

    # A single aggregation pivots each passenger's two scores and deduplicates rows, so the history is shuffled once.
    new_aggs = {
        name: f"max({name}) FILTER (WHERE is_new)"
        for name in ("label", "prediction", "probability")
    }
    old_aggs = {
        f"old_{name}": f"max({name}) FILTER (WHERE NOT is_new)"
        for name in ("prediction", "probability")
    }
    # There are nearly as many groups as rows, so aggregate only after the shuffle, in partitions of bounded size.
    num_partitions = max(
        get_shuffle_partitions(history_df.sparkSession),
        math.ceil(history_df.count() / _SCORES_PER_TASK),
    )
    paired_df = scores_df.join(pair_versions_df, "version_id").repartition(
        num_partitions, "pair_id", "passenger_id"
    )
    pivoted_df = paired_df.groupBy("pair_id", "passenger_id").agg(
        *aliased_exprs(**new_aggs, **old_aggs)
    )
    flip_aggs = {
        "shared_count": "count(prediction + old_prediction)",
        "flipped_count": "count_if(prediction != old_prediction)",
        "fixed_count": "count_if(prediction != old_prediction AND prediction = label)",
        "broken_count": "count_if(prediction != old_prediction AND prediction != label)",
        "mean_abs_shift": "avg(abs(probability - old_probability))",
    }
    flips_df = (
        pivoted_df.groupBy("pair_id")
        .agg(*aliased_exprs(**flip_aggs))
        .join(pair_versions_df.filter("is_new"), "pair_id")
    )
    return flips_df.select(
        "model_name", "model_version", "previous_version", *flip_aggs
    )


def find_top_errors(
    history_df: DataFrame, raw_df: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return each version's `top_n` most confident false positives and negatives, with passenger name and class."""
    errors_df = get_distinct_valid_scores(history_df.filter("label != prediction"))
    order_by_confidence = (
        "ORDER BY if(label = 0, -probability, probability), passenger_id"
    )
    ranked_df = errors_df.selectExpr(
        "version_id",
        "if(label = 0, 'false_positive', 'false_negative') AS error_kind",
        f"row_number() OVER (PARTITION BY version_id, label {order_by_confidence}) AS error_rank",
        "passenger_id",
        "probability",
    )
    # Spark applies the rank limit within each task before the shuffle, so even a large version shuffles only top rows.
    top_errors_df = broadcast_if_small(ranked_df.filter(F.col("error_rank") <= top_n))

    # An outer join cannot broadcast its preserved side, so use an inner join and union unmatched passengers back in.
    matched_df = raw_df.select("passenger_id", "full_name", "pclass").join(
        top_errors_df, "passenger_id"
    )
    unioned_df = matched_df.unionByName(top_errors_df, allowMissingColumns=True)
    return unioned_df.groupBy(top_errors_df.columns).agg(
        *aliased_exprs(full_name="max(full_name)", pclass="max(pclass)")
    )
