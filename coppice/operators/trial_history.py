"""Analyse hyperparameter search history to compare settings and trial budgets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coppice.config import Hyperparameters
from coppice.operators.ordered import median_from_totals, add_running_totals
from coppice.operators.salting import aggregate_salted_groups, with_salt


def is_finished() -> Column:
    """Return a predicate matching trials with status 'ok' and a ROC AUC between 0 and 1."""
    return (F.col("trial_status") == "ok") & F.col("roc_auc").between(0.0, 1.0)


def find_best_trials(trials_df: DataFrame) -> DataFrame:
    """Return the highest-scoring trial of each search, breaking ties by lowest `trial_no`, then lowest `trial_id`."""
    trial_struct = F.struct(
        _trial_sort_key().alias("standing"),
        "trial_id",
        "trial_no",
        *Hyperparameters._fields,
        "roc_auc",
    )
    searches_df = (
        _deduplicate_trials(trials_df)
        .groupBy("search_id")
        .agg(
            F.count("*").alias("trial_count"),
            F.count_if(is_finished()).alias("finished_count"),
            F.min(F.when(is_finished(), trial_struct)).alias("winner"),
        )
    )
    return searches_df.select(
        "search_id", "trial_count", "finished_count", "winner.*"
    ).drop("standing")


def rank_settings(trials_df: DataFrame) -> DataFrame:
    """Return each setting's trial, search and win counts, mean AUC, and median shortfall from its search's best trial."""
    param_cols = list(Hyperparameters._fields)
    finished_df = with_salt(
        _deduplicate_trials(trials_df.filter(is_finished())), "trial_id"
    )
    best_trials_df = aggregate_salted_groups(
        finished_df, ["search_id"], F.min, {"best": _trial_sort_key()}
    )
    shortfall = -F.col("best.loss") - F.col("roc_auc")
    shortfall_counts_df = (
        finished_df.join(best_trials_df, ["search_id", "salt"])
        .groupBy(*param_cols, shortfall.alias("shortfall"))
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("trial_id") == F.col("best.trial_id")).alias("wins"),
            F.sum("roc_auc").alias("auc_sum"),
        )
    )
    stats_df = (
        add_running_totals(shortfall_counts_df, param_cols, "shortfall", ["rows"])
        .groupBy(param_cols)
        .agg(
            F.sum("rows").alias("trial_count"),
            F.sum("wins").alias("win_count"),
            (F.sum("auc_sum") / F.sum("rows")).alias("mean_auc"),
            median_from_totals("shortfall").alias("median_shortfall"),
        )
    )
    search_counts_df = (
        trials_df.filter(is_finished())
        .groupBy(param_cols)
        .agg(F.count_distinct("search_id").alias("search_count"))
    )
    return stats_df.join(search_counts_df, param_cols).select(
        *param_cols,
        "trial_count",
        "search_count",
        "win_count",
        "mean_auc",
        "median_shortfall",
    )


def compute_budget_curve(trials_df: DataFrame, max_budget: int = 30) -> DataFrame:
    """For each environment and trial budget, return the mean best AUC so far and the fraction of searches at their final best."""
    budgets = range(1, max_budget + 1)
    best_auc_by_budget = F.expr(
        f"array({', '.join(f'max(roc_auc) FILTER (WHERE trial_no <= {budget})' for budget in budgets)})"
    )
    searches_df = (
        trials_df.filter(is_finished())
        .groupBy("env_name", "search_id")
        .agg(best_auc_by_budget.alias("bests"), F.max("roc_auc").alias("final"))
    )
    exploded_df = searches_df.select(
        "env_name", "final", F.posexplode("bests").alias("position", "best")
    )
    return (
        exploded_df.filter(F.col("best").isNotNull())
        .groupBy("env_name", (F.col("position") + 1).alias("budget"))
        .agg(
            F.count("*").alias("search_count"),
            F.avg("best").alias("mean_best_auc"),
            F.avg((F.col("best") == F.col("final")).cast("int")).alias("settled_share"),
        )
    )


def _deduplicate_trials(trials_df: DataFrame) -> DataFrame:
    return trials_df.select(
        "trial_id",
        "search_id",
        "trial_no",
        *Hyperparameters._fields,
        "trial_status",
        "roc_auc",
    ).distinct()


def _trial_sort_key() -> Column:
    """Return a sort key that orders trials from best to worst."""
    return F.struct((-F.col("roc_auc")).alias("loss"), "trial_no", "trial_id")
