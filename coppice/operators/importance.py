"""Impurity-based and permutation feature importances for random forests."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.config import SEED
from coppice.forest import Forest
from coppice.functions.confusion import DECISION_CUTOFF
from coppice.functions.sql_text import aliased_exprs
from coppice.operators.features import input_array
from coppice.operators.reshape import value_at
from coppice.operators.scoring import make_forest_udf
from coppice.runtime import collect_small

NUM_PERMUTATIONS = 8

_WEIGHTED_IMPURITIES = "transform(nodes, node -> node.weight * 2D * node.class1_share * (1 - node.class1_share))"
_SPLIT_GAINS = """
    transform(nodes, (node, at) -> struct(
        node.feature AS input_name,
        greatest(masses[at] - masses[node.left_pos] - masses[node.right_pos], 0D) AS gain
    ))"""


def compute_impurity_importances(trees: DataFrame, signatures: DataFrame) -> DataFrame:
    """Compute each feature's normalized Gini decrease, averaged over the trees of each `version_id`.

    `signatures` provides each version's `input_names`; its other columns are preserved. Unused features get 0.
    """
    nodes = trees.withColumn("masses", F.expr(_WEIGHTED_IMPURITIES)).selectExpr(
        "version_id", "tree_id", f"inline_outer({_SPLIT_GAINS})"
    )
    feature_gains = (
        nodes.withColumn(
            "portion", F.expr("try_divide(gain, sum(gain) OVER (PARTITION BY tree_id))")
        )
        .groupBy("version_id", "input_name")
        .agg(*aliased_exprs(portions="sum(portion)", split_count="count(*)"))
    )
    inputs = signatures.join(trees, "version_id", "left_semi").withColumn(
        "input_name", F.explode("input_names")
    )
    # Normalized gains sum to 1 for each tree with any gain, so their total is the number of such trees.
    importance = F.expr(
        "try_divide(portions, rint(sum(portions) OVER (PARTITION BY version_id)))"
    )
    joined = inputs.join(
        feature_gains, ["version_id", "input_name"], "left"
    ).withColumn("importance", importance)
    return joined.fillna(0, ["importance", "split_count"]).drop(
        "portions", "input_names"
    )


def compute_permutation_importances(
    forest: Forest, labelled: DataFrame, key: str = "passenger_id", seed: int = SEED
) -> DataFrame:
    """Estimate the drop in accuracy from permuting each feature.

    Rows are never shuffled. Predictions depend only on which split thresholds a value lies between, so the first pass
    builds a histogram over those intervals. The second takes `NUM_PERMUTATIONS` evenly spaced samples per row from
    that histogram, starting at an offset hashed from the row's key. The estimate is unbiased and deterministic, with a
    standard error below 0.18 / sqrt(rows).
    """
    input_names = forest.input_names
    histograms = _count_rows_per_interval(forest, labelled)

    def count_correct(
        forests: Sequence[Forest],
        rows: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        return _count_correct_predictions(forests[0], histograms, rows, labels, offsets)

    offset = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(2**32)) / 2**32
    correct_counts = make_forest_udf(
        labelled.sparkSession, [forest], "array<bigint>", count_correct
    )(input_array(input_names), "label", offset)
    permuted_sums = ", ".join(
        f"sum(hits[{position}])" for position in range(len(input_names))
    )
    totals = labelled.select(correct_counts.alias("hits")).agg(
        *aliased_exprs(
            test_rows="count(*)",
            unshuffled=f"sum(hits[{len(input_names)}])",
            shuffled=f"array({permuted_sums})",
        )
    )
    per_feature = totals.filter("test_rows > 0").selectExpr(
        "*", "posexplode(shuffled) AS (position, hits)"
    )
    num_samples = f"(test_rows * {NUM_PERMUTATIONS})"
    accuracies = aliased_exprs(
        base_accuracy=f"unshuffled / {num_samples}",
        accuracy_drop=f"(unshuffled - hits) / {num_samples}",
    )
    return per_feature.select(
        value_at(input_names).alias("input_name"), "test_rows", *accuracies
    )


def _count_rows_per_interval(forest: Forest, df: DataFrame) -> list[np.ndarray]:
    """Count rows per feature and threshold interval. The result size depends only on the forest."""
    spark = df.sparkSession
    inputs = input_array(forest.input_names)
    interval_udf = make_forest_udf(
        spark,
        [forest],
        "array<bigint>",
        lambda forests, batch: _assign_intervals(forests[0], batch),
    )
    interval_counts = (
        df.select(F.posexplode_outer(interval_udf(inputs)))
        .groupBy("pos", "col")
        .count()
    )
    histograms = [np.zeros(len(bounds)) for bounds in _interval_upper_bounds(forest)]
    for position, interval, count in collect_small(
        interval_counts, sum(map(len, histograms))
    ):
        histograms[position][interval] = count
    return histograms


def _interval_upper_bounds(forest: Forest) -> list[np.ndarray]:
    """Return the inclusive upper bounds of the intervals between each feature's split thresholds."""
    features = forest.feature[forest.splits]
    thresholds = forest.threshold[forest.splits]
    return [
        np.union1d(thresholds[features == position], [np.inf])
        for position in range(len(forest.input_names))
    ]


def _assign_intervals(forest: Forest, rows: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [
            np.searchsorted(bounds, values)
            for bounds, values in zip(_interval_upper_bounds(forest), rows.T)
        ]
    )


def _count_correct_predictions(
    forest: Forest,
    histograms: Sequence[np.ndarray],
    rows: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    """Count correct predictions per row, with one column per permuted feature and a final column for the baseline.

    A row is rescored only for samples outside its original interval, and only once per distinct interval.
    """
    baseline_correct = ((forest.probability(rows) > DECISION_CUTOFF) == labels).astype(
        np.int64
    )
    correct_counts = np.repeat(
        baseline_correct[:, None] * NUM_PERMUTATIONS, len(histograms) + 1, axis=1
    )
    quantiles = (offsets[:, None] + np.arange(NUM_PERMUTATIONS)) / NUM_PERMUTATIONS
    original_intervals = _assign_intervals(forest, rows)
    for position, (bounds, histogram) in enumerate(
        zip(_interval_upper_bounds(forest), histograms)
    ):
        sampled_intervals = np.searchsorted(
            histogram.cumsum(), quantiles * histogram.sum(), side="right"
        )
        row_idx, sample_idx = np.nonzero(
            sampled_intervals != original_intervals[:, [position]]
        )
        pair_keys, pair_counts = np.unique(
            row_idx * len(bounds) + sampled_intervals[row_idx, sample_idx],
            return_counts=True,
        )
        row_idx, interval = np.divmod(pair_keys, len(bounds))
        permuted_rows = rows[row_idx]
        permuted_rows[:, position] = bounds[interval]
        permuted_correct = (
            forest.probability(permuted_rows) > DECISION_CUTOFF
        ) == labels[row_idx]
        np.add.at(
            correct_counts[:, position],
            row_idx,
            pair_counts * (permuted_correct - baseline_correct[row_idx]),
        )
    return correct_counts
