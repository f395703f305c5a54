"""Queries on the archived predictions of retired model versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coppice.operators import curves, gate, score_history, uncertainty
from coppice.operators.metrics import (
    compute_class_metrics,
    get_distinct_valid_scores,
    roc_auc,
)
from coppice.operators.segments import compute_segment_metrics
from coppice.runtime import broadcast_if_small
from coppice.sources.tables import read_environments, read_table

_BY_VERSION = ["version_id"]


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1 for each version."""
    return compute_class_metrics(
        _read_distinct_valid_scores(spark, data_dir), _BY_VERSION
    )


def roc_auc_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each version."""
    return roc_auc(_read_distinct_valid_scores(spark, data_dir), _BY_VERSION)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each version's ROC AUC with guaranteed bounds, without sorting its scores."""
    return uncertainty.estimate_auc_with_bounds(
        _read_distinct_valid_scores(spark, data_dir), "version_id"
    )


def metric_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each version's five metrics."""
    return uncertainty.compute_bootstrap_intervals(
        _read_distinct_valid_scores(spark, data_dir), "version_id"
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all ROC curve points for each version."""
    return curves.compute_roc_curve(
        _read_distinct_valid_scores(spark, data_dir), _BY_VERSION
    )


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each version's precision-recall curve across all cutoffs."""
    return curves.summarize_precision_recall(
        _read_distinct_valid_scores(spark, data_dir), _BY_VERSION
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each version's classification metrics at cutoffs in 1% increments."""
    return curves.sweep_cutoffs(
        _read_distinct_valid_scores(spark, data_dir), _BY_VERSION
    )


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each version's predicted probabilities with the observed survival rate per bin."""
    return curves.compute_calibration(
        _read_distinct_valid_scores(spark, data_dir), _BY_VERSION
    )


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each version's metrics by passenger class and sex to find weak segments that overall metrics mask."""
    return compute_segment_metrics(
        _read_distinct_valid_scores(spark, data_dir),
        read_table(spark, data_dir, "passengers"),
    )


def prediction_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions that changed class between consecutive versions, split into fixes and regressions."""
    return score_history.compute_prediction_flips(
        _read_history(spark, data_dir), read_table(spark, data_dir, "model_versions")
    )


def worst_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version's top 20 false positives and top 20 false negatives by confidence."""
    return score_history.find_top_errors(
        _read_history(spark, data_dir), read_table(spark, data_dir, "passengers")
    )


def gate_all_presets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each version against every environment's thresholds."""
    metrics = score_history.compute_version_metrics(_read_history(spark, data_dir))
    return gate.evaluate_all_gates(metrics, read_environments(spark, data_dir).values())


def gate_passing_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each version's highest-F1 cutoff that meets its environment's classification metric thresholds."""
    cutoffs = curves.confusion_counts_by_cutoff(
        _read_distinct_valid_scores(spark, data_dir), _BY_VERSION
    )
    return gate.find_best_passing_cutoff(
        cutoffs.join(_read_version_thresholds(spark, data_dir), "version_id")
    )


def champion_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay promotions to determine the expected Champion after each version and flag regressions."""
    metrics = score_history.compute_version_metrics(_read_history(spark, data_dir))
    return gate.replay_promotions(
        metrics.join(_read_version_thresholds(spark, data_dir), "version_id")
    )


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_history")


def _read_distinct_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_distinct_valid_scores(_read_history(spark, data_dir))


def _read_version_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each registered version to the thresholds of every environment that uses its model."""
    versions = read_table(spark, data_dir, "model_versions").select(
        "version_id", "model_name", "model_version"
    )
    return broadcast_if_small(
        versions.join(read_table(spark, data_dir, "environments"), "model_name")
    )
