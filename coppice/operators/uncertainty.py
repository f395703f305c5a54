"""Quantify metric uncertainty: ROC AUC bounds, bootstrap intervals, and the standard error of an AUC difference."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.config import METRICS, SEED
from coppice.functions.confusion import DECISION_CUTOFF
from coppice.functions.sql_text import literal, aliased_exprs
from coppice.operators.metrics import COUNT_EXPRS, aggregate_score_counts
from coppice.operators.ordered import partition_by_clause, add_running_totals
from coppice.operators.salting import with_salt
from coppice.runtime import broadcast_if_small, checkpoint_partitions

_SEARCH_STEPS = 8
_CUT_POINTS = 2**_SEARCH_STEPS - 1
_SKETCH_ACCURACY = 1000
_MAX_BROADCAST_SKETCHES = 10_000

RESAMPLES = 1000
CI_QUANTILES = (0.025, 0.975)
_BANDS_PER_CLASS = 64


def estimate_auc_with_bounds(scored_df: DataFrame, group_col: str) -> DataFrame:
    """Estimate each group's ROC AUC without sorting its scores, with guaranteed bounds less than 0.01 apart.

    A quantile sketch of the positive-class scores gives 255 cut points. Rows are then counted exactly at each cut point
    and in each bin between them. Only pairs within the same bin have unknown order, and a bin holds under 0.6% of the
    positives, regardless of ties or skew in the scores.
    """
    quantile_levels = ", ".join(map(literal, np.linspace(0, 1, _CUT_POINTS)))
    cut_points_sql = (
        f"percentile_approx(probability, array({quantile_levels}), {_SKETCH_ACCURACY})"
    )
    sketches_df = (
        scored_df.where("label = 1")
        .groupBy(group_col)
        .agg(*aliased_exprs(cuts=cut_points_sql))
    )

    binned_df = scored_df.join(
        broadcast_if_small(sketches_df, _MAX_BROADCAST_SKETCHES), group_col, "left"
    )
    binned_df = binned_df.withColumn("below", F.lit(0))
    for step in reversed(range(_SEARCH_STEPS)):
        stride = f"if(get(cuts, below + {2**step - 1}) < probability, {2**step}, 0)"
        binned_df = binned_df.withColumn("below", F.expr(f"below + {stride}"))
    bin_counts_df = binned_df.groupBy(
        group_col, "below", *aliased_exprs(on_cut="get(cuts, below) <=> probability")
    ).agg(
        *aliased_exprs(
            positives=COUNT_EXPRS["positives"], negatives=COUNT_EXPRS["negatives"]
        )
    )

    negatives_below = f"sum(negatives) OVER ({partition_by_clause(group_col)} ORDER BY below, on_cut) - negatives / 2"
    concordant_pairs = "sum(positives * beaten)"
    max_error = "sum(if(on_cut, 0, positives / 2 * negatives))"
    total_pairs = "double(sum(positives)) * sum(negatives)"
    agg_exprs = aliased_exprs(
        positive_count="sum(positives)",
        negative_count="sum(negatives)",
        auc_estimate=f"try_divide({concordant_pairs}, {total_pairs})",
        auc_low=f"try_divide({concordant_pairs} - {max_error}, {total_pairs})",
        auc_high=f"try_divide({concordant_pairs} + {max_error}, {total_pairs})",
    )
    return (
        bin_counts_df.withColumn("beaten", F.expr(negatives_below))
        .groupBy(group_col)
        .agg(*agg_exprs)
    )


def compute_bootstrap_intervals(
    scored_df: DataFrame,
    group_col: str,
    num_resamples: int = RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Compute each group's five exact metrics with 95% bootstrap confidence intervals.

    Resampling rows is equivalent to a multinomial draw of their bin counts. Spark therefore aggregates each group into
    at most 129 score bands that divide both classes evenly, and only those counts are resampled. This is exact for the
    confusion matrix metrics; for ROC AUC, the few pairs within a band are assumed concordant at its observed rate.
    """
    class_cols = ["positives", "negatives"]
    totals_df = add_running_totals(
        aggregate_score_counts(scored_df, [group_col]),
        [group_col],
        "probability",
        class_cols,
    )
    band_exprs = (
        f"{_BANDS_PER_CLASS} * ({col}_through - {col}) DIV greatest({col}_total, 1)"
        for col in class_cols
    )
    bands_df = totals_df.groupBy(
        group_col, *aliased_exprs(band=" + ".join(band_exprs))
    ).agg(
        *aliased_exprs(wins="sum(positives * (negatives_through - negatives / 2))"),
        *aliased_exprs(**{col: f"sum({col})" for col in COUNT_EXPRS}),
    )

    def compute_group_intervals(group: pa.Table) -> pa.Table:
        samples = _resample_metrics(
            group.sort_by("band"), num_resamples, np.random.default_rng(seed)
        )
        stat_arrays = (
            pa.array(np.array(stat), from_pandas=True)
            for stat in zip(*map(_value_and_interval, samples))
        )
        columns = [pa.repeat(group[group_col][0], len(METRICS)), METRICS, *stat_arrays]
        return pa.table(
            columns,
            [group_col, "metric", "metric_value", "interval_low", "interval_high"],
        )

    key_field = f"{group_col} {dict(scored_df.dtypes)[group_col]}"
    schema = f"{key_field}, metric string, metric_value double, interval_low double, interval_high double"
    num_partitions = scored_df.sparkSession.sparkContext.defaultParallelism
    return (
        bands_df.repartition(num_partitions, group_col)
        .groupBy(group_col)
        .applyInArrow(compute_group_intervals, schema)
    )


def compare_paired(
    scored_df: DataFrame, group_col: str, first_col: str, second_col: str
) -> DataFrame:
    """Compare two probability columns on the same labelled rows, per group.

    Returns a contingency table of correct predictions, both ROC AUCs, and the standard error of their difference by
    DeLong's method. This uses each row's placement value: the fraction of the other class it is ranked correctly against.
    The placement join is salted to handle skew, since most rows may share one score.
    """
    score_cols = [first_col, second_col]
    counts_df = checkpoint_partitions(
        with_salt(
            scored_df.groupBy(group_col, "label", *score_cols).agg(
                *aliased_exprs(rows="count(*)")
            ),
            *score_cols,
        )
    )
    placements_df = _compute_placements(
        counts_df.unpivot(
            [group_col, "label", "rows", "salt"], score_cols, "side", "score"
        ),
        [group_col, "side"],
    )
    for col in score_cols:
        lookup_df = placements_df.where(F.col("side") == col).selectExpr(
            group_col, "label", "salt", f"score AS {col}", "placement"
        )
        counts_df = counts_df.join(
            lookup_df.withColumnRenamed("placement", f"{col}_placement"),
            [group_col, col, "label", "salt"],
        )

    def count_where(condition: str) -> str:
        return f"sum(if({condition}, rows, 0))"

    def mean_diff_variance_sql(label: int) -> str:
        class_size = count_where(f"label = {label}")
        diff_sum, sum_of_squares = (
            f"sum(if(label = {label}, rows * {term}, 0))"
            for term in ("gap", "gap * gap")
        )
        return f"try_divide(greatest({sum_of_squares} - try_divide({diff_sum} * {diff_sum}, {class_size}), 0), {class_size} * ({class_size} - 1D))"

    is_correct = {
        col: f"(int({col} > {DECISION_CUTOFF}) = label)" for col in score_cols
    }
    placement_sums = {
        col: f"sum(rows * {col}_placement) FILTER (WHERE label = 1)"
        for col in score_cols
    }
    agg_exprs = {
        "both_right": count_where(
            f"{is_correct[first_col]} AND {is_correct[second_col]}"
        ),
        f"only_{first_col}_right": count_where(
            f"{is_correct[first_col]} AND NOT {is_correct[second_col]}"
        ),
        f"only_{second_col}_right": count_where(
            f"NOT {is_correct[first_col]} AND {is_correct[second_col]}"
        ),
        "both_wrong": count_where(
            f"NOT {is_correct[first_col]} AND NOT {is_correct[second_col]}"
        ),
        **{
            f"{col}_auc": f"try_divide({placement_sums[col]}, {count_where('label = 1')})"
            for col in score_cols
        },
        "auc_gap_error": f"sqrt({mean_diff_variance_sql(1)} + {mean_diff_variance_sql(0)})",
    }
    placement_diff = F.col(f"{first_col}_placement") - F.col(f"{second_col}_placement")
    return (
        counts_df.withColumn("gap", placement_diff)
        .groupBy(group_col)
        .agg(*aliased_exprs(**agg_exprs))
    )


def _compute_placements(scores_df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Compute the placement value for each observed (`score`, `label`, `salt`); null if the other class is absent."""
    count_exprs = aliased_exprs(
        positives="sum(label * rows)", negatives="sum((1 - label) * rows)"
    )
    counts_df = scores_df.groupBy(*group_cols, "score").agg(
        *count_exprs, *aliased_exprs(holders="collect_set(struct(label, salt))")
    )
    totals_df = add_running_totals(
        counts_df, group_cols, "score", ["positives", "negatives"]
    ).selectExpr("*", "inline(holders)")
    fraction_below = {
        col: f"try_divide({col}_through - {col} / 2, {col}_total)"
        for col in ("positives", "negatives")
    }
    return totals_df.withColumn(
        "placement",
        F.expr(
            f"if(label = 1, {fraction_below['negatives']}, 1 - {fraction_below['positives']})"
        ),
    )


def _resample_metrics(
    bands: pa.Table, num_resamples: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return one group's five metrics, each as the observed value followed by its resamples. An undefined ROC AUC is NaN."""
    positives, negatives, true_positives, false_positives = (
        bands[col].to_numpy() for col in COUNT_EXPRS
    )

    def with_resamples(counts: np.ndarray) -> np.ndarray:
        return np.vstack(
            [
                counts,
                rng.multinomial(counts.sum(), counts / counts.sum(), num_resamples),
            ]
        ).astype(float)

    confusion = np.array(
        [
            true_positives,
            false_positives,
            positives - true_positives,
            negatives - false_positives,
        ]
    ).sum(axis=1)
    tp, fp, fn, tn = with_resamples(confusion).T
    ratios = [
        (tp + tn, tp + fp + fn + tn),
        (tp, tp + fp),
        (tp, tp + fn),
        (2 * tp, 2 * tp + fp + fn),
    ]

    pos_counts, neg_counts = np.hsplit(
        with_resamples(np.concatenate([positives, negatives])), 2
    )
    cross_band_concordant = pos_counts * (neg_counts.cumsum(axis=1) - neg_counts)
    within_band_rate = (
        bands["wins"].to_numpy() - cross_band_concordant[0]
    ) / np.maximum(pos_counts[0] * neg_counts[0], 1)
    concordant_pairs = (
        cross_band_concordant + pos_counts * neg_counts * within_band_rate
    ).sum(axis=1)
    total_pairs = pos_counts.sum(axis=1) * neg_counts.sum(axis=1)
    auc = np.clip(
        concordant_pairs / np.where(total_pairs > 0, total_pairs, np.nan), 0, 1
    )
    return [
        *(numerator / np.maximum(denominator, 1) for numerator, denominator in ratios),
        auc,
    ]


def _value_and_interval(values: np.ndarray) -> list[float]:
    valid_samples = values[1:][~np.isnan(values[1:])]
    return [
        values[0],
        *(
            np.quantile(valid_samples, CI_QUANTILES)
            if valid_samples.size
            else [values[0]] * 2
        ),
    ]
