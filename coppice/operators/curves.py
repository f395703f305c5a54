"""Classifier evaluation across decision cutoffs: ROC curves, average precision, cutoff sweeps and calibration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coppice.functions.confusion import class_metrics, f1_score, precision
from coppice.functions.sql_text import aliased_exprs
from coppice.operators.metrics import aggregate_score_counts
from coppice.operators.ordered import partition_by_clause, add_running_totals

GRID_STEPS = 100
CALIBRATION_BINS = 10
LOG_LOSS_EPSILON = 1e-15


def confusion_counts_by_cutoff(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute confusion counts with each distinct probability as the `cutoff`, predicting 1 at or above it.

    `point_no` ranks a group's cutoffs in descending order; `positives` and `negatives` count rows exactly at the cutoff.
    """
    counts_df = aggregate_score_counts(scored_df, group_cols).select(
        *group_cols, "probability", "positives", "negatives", F.lit(1).alias("points")
    )
    totals_df = add_running_totals(
        counts_df,
        group_cols,
        "probability",
        ["positives", "negatives", "points"],
        descending=True,
    )
    return totals_df.select(
        *group_cols,
        F.col("points_through").alias("point_no"),
        F.col("probability").alias("cutoff"),
        "positives",
        "negatives",
        F.col("positives_through").alias("tp"),
        F.col("negatives_through").alias("fp"),
        (F.col("positives_total") - F.col("positives_through")).alias("fn"),
        (F.col("negatives_total") - F.col("negatives_through")).alias("tn"),
    )


def compute_roc_curve(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute every point of each group's ROC curve. A rate is null when its class is missing."""
    return confusion_counts_by_cutoff(scored_df, group_cols).select(
        *group_cols,
        "point_no",
        "cutoff",
        "tp",
        "fp",
        F.try_divide("tp", F.col("tp") + F.col("fn")).alias("true_positive_rate"),
        F.try_divide("fp", F.col("fp") + F.col("tn")).alias("false_positive_rate"),
    )


def summarize_precision_recall(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute non-interpolated average precision and the best F1 over all cutoffs. Both are null with no positives."""
    positives = F.sum("positives")
    agg_exprs = [
        (positives / (positives + F.sum("negatives"))).alias("positive_share"),
        F.try_divide(F.sum(precision() * F.col("positives")), positives).alias(
            "average_precision"
        ),
        F.when(positives > 0, F.max(f1_score())).alias("best_f1"),
    ]
    return (
        confusion_counts_by_cutoff(scored_df, group_cols)
        .groupBy(*group_cols)
        .agg(*agg_exprs)
    )


def sweep_cutoffs(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute classification metrics at each cutoff from 0 to 100 percent, predicting 1 strictly above the cutoff.

    Each row is bucketed at the first cutoff it does not exceed. Confusion counts are running sums over the 101 buckets.
    """
    nearest = _nearest_grid_index(GRID_STEPS)
    step = nearest + (F.col("probability") > nearest / GRID_STEPS).cast("int")
    histograms_df = (
        scored_df.groupBy(*group_cols, step.alias("step"))
        .agg(
            *aliased_exprs(
                counts="struct(count_if(label = 1) AS positives, count_if(label = 0) AS negatives)"
            )
        )
        .groupBy(*group_cols)
        .agg(
            *aliased_exprs(steps="map_from_entries(collect_list(struct(step, counts)))")
        )
    )
    grid_df = histograms_df.selectExpr(
        "*", f"explode(sequence(0, {GRID_STEPS})) AS cutoff_percent"
    ).selectExpr(
        "* EXCEPT (steps)",
        "coalesce(steps[cutoff_percent], (0L AS positives, 0L AS negatives)) AS here",
    )
    group_window = f"OVER ({partition_by_clause(*group_cols)})"
    running_window = (
        f"OVER ({partition_by_clause(*group_cols)} ORDER BY cutoff_percent)"
    )
    confusion_exprs = aliased_exprs(
        tp=f"sum(here.positives) {group_window} - sum(here.positives) {running_window}",
        fp=f"sum(here.negatives) {group_window} - sum(here.negatives) {running_window}",
        fn=f"sum(here.positives) {running_window}",
        tn=f"sum(here.negatives) {running_window}",
    )
    return grid_df.select(*group_cols, "cutoff_percent", *confusion_exprs).withColumns(
        class_metrics()
    )


def compute_calibration(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the mean predicted probability, observed rate, Brier score and log loss in ten probability bins."""
    probability = F.col("probability")
    label = F.col("label")
    nearest = _nearest_grid_index(CALIBRATION_BINS)
    bin_no = F.least(
        nearest - (probability < nearest / CALIBRATION_BINS).cast("int"),
        F.lit(CALIBRATION_BINS - 1),
    )
    likelihood = F.when(label == 1, probability).otherwise(1 - probability)
    return scored_df.groupBy(*group_cols, bin_no.alias("bin_no")).agg(
        F.count("*").alias("row_count"),
        F.avg(probability).alias("mean_probability"),
        F.avg(label).alias("observed_rate"),
        F.avg((probability - label) * (probability - label)).alias("brier_score"),
        F.avg(-F.log(F.greatest(likelihood, F.lit(LOG_LOSS_EPSILON)))).alias(
            "mean_log_loss"
        ),
    )


def _nearest_grid_index(steps: int) -> Column:
    """Return the index k for which k / steps is closest to the probability.

    Callers compare against k / steps to avoid floating-point error: 0.29 * 100 is not exactly 29.
    """
    return F.rint(F.col("probability") * steps).cast("int")
