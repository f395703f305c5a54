"""Queries over the trial history of past hyperparameter searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coppice.operators import trial_history
from coppice.sources.tables import read_table


def best_trial_per_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best trial for each search."""
    return trial_history.find_best_trials(read_table(spark, data_dir, "tuning_trials"))


def setting_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each hyperparameter configuration's results across searches, to help narrow the search space."""
    return trial_history.rank_settings(read_table(spark, data_dir, "tuning_trials"))


def search_budget_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean best ROC AUC by trial budget, to compare budgets of 10, 20 and 30 trials."""
    return trial_history.compute_budget_curve(
        read_table(spark, data_dir, "tuning_trials")
    )
