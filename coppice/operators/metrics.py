"""Exact per-group accuracy, precision, recall, F1 and ROC AUC for scored rows (`label`, `prediction`, `probability`)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coppice.functions.confusion import (
    CONFUSION,
    class_metrics,
    confusion_counts,
    row_count,
)
from coppice.functions.sql_text import aliased_exprs, quoted
from coppice.operators.ordered import (
    assign_range_slices,
    repartition_by_slice,
    partition_by_clause,
)

_COUNT_PREDICATES = {
    "positives": "label = 1",
    "negatives": "label = 0",
    "tp": "label = 1 AND prediction = 1",
    "fp": "label = 0 AND prediction = 1",
}
COUNT_EXPRS = {
    name: f"count_if({predicate})" for name, predicate in _COUNT_PREDICATES.items()
}


def get_distinct_valid_scores(history: DataFrame) -> DataFrame:
    """Return the deduplicated archived predictions that are valid for computing metrics."""
    return filter_valid_scores(history).distinct()


def filter_valid_scores(history: DataFrame) -> DataFrame:
    """Keep rows with a valid label, prediction and probability. Deduplication is left to the caller's aggregation."""
    valid_scores = history.filter(
        "label IN (0, 1) AND prediction IN (0, 1) AND probability BETWEEN 0 AND 1"
    )
    return valid_scores.select(
        "version_id", "passenger_id", "label", "prediction", "probability"
    )


def compute_class_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the row count, confusion counts, accuracy, precision, recall and F1 per group."""
    counts = scored.groupBy(*by).agg(*confusion_counts())
    return counts.select(*by, row_count().alias("row_count"), *CONFUSION).withColumns(
        class_metrics()
    )


def roc_auc(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC, counting ties as 0.5. The AUC is null if either class is missing."""
    counts = aliased_exprs(positive_count="positives", negative_count="negatives")
    return compute_metrics(scored, by).select(*by, *counts, "roc_auc")


def compute_metrics(
    scored: DataFrame,
    by: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute all five metrics and their counts in one pass over `scored`. Any `extra_aggs` must be additive.

    `weight` names a frequency weight column: the number of rows that each row represents.
    """
    return compute_metrics_from_slices(
        slice_score_counts(aggregate_score_counts(scored, by, extra_aggs, weight), by),
        by,
    )


def aggregate_score_counts(
    scored: DataFrame,
    by: Sequence[str],
    extra_aggs: Sequence[Column] = (),
    weight: str | None = None,
) -> DataFrame:
    """Aggregate counts per group and distinct probability. Ties are combined map-side, before the shuffle."""
    weighted_exprs = weight and {
        name: f"sum(if({predicate}, {quoted(weight)}, 0))"
        for name, predicate in _COUNT_PREDICATES.items()
    }
    return scored.groupBy(*by, "probability").agg(
        *aliased_exprs(**(weighted_exprs or COUNT_EXPRS)), *extra_aggs
    )


def slice_score_counts(score_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Range-partition each group's scores to avoid sorting a large group in a single task."""
    return repartition_by_slice(
        assign_range_slices(score_counts, by, "probability"), "probability"
    )


def compute_metrics_from_slices(sliced: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate sliced score counts into one row of metrics per group. A probability may repeat within a group.

    ROC AUC is derived from the *margin*: concordant minus discordant positive-negative pairs. Pairs within a slice are
    counted with running totals over that slice, and pairs across slices with the same formula over slice totals.
    """
    count_columns = [
        column
        for column in sliced.columns
        if column not in (*by, "slice", "probability")
    ]
    sums = aliased_exprs(
        **{column: f"sum({quoted(column)})" for column in count_columns}
    )

    def build_margin_sql(window: str) -> str:
        over_clause = f"OVER ({window})"
        return f"double(positives) * sum(negatives) {over_clause} - double(negatives) * sum(positives) {over_clause}"

    slice_totals = (
        sliced.withColumn(
            "within",
            F.expr(
                build_margin_sql(
                    f"{partition_by_clause(*by, 'slice')} ORDER BY probability"
                )
            ),
        )
        .groupBy(*by, "slice")
        .agg(*sums, *aliased_exprs(within="sum(within)"))
    )
    pair_count = "double(sum(positives)) * sum(negatives)"
    group_totals = (
        slice_totals.withColumn(
            "across",
            F.expr(build_margin_sql(f"{partition_by_clause(*by)} ORDER BY slice")),
        )
        .groupBy(*by)
        .agg(
            *sums,
            *aliased_exprs(
                roc_auc=f"try_divide({pair_count} + sum(within + across), 2 * {pair_count})"
            ),
        )
    )
    derived_counts = aliased_exprs(
        fn="positives - tp", tn="negatives - fp", row_count="positives + negatives"
    )
    return group_totals.select("*", *derived_counts).withColumns(class_metrics())
