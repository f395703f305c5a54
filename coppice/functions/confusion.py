"""Binary classification metrics computed from the confusion matrix columns `tp`, `fp`, `fn` and `tn`.

Class 1 is the positive class, metrics are not class-weighted, and division by zero returns 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coppice.functions.sql_text import aliased_exprs

CONFUSION = ("tp", "fp", "fn", "tn")
DECISION_CUTOFF = 0.5


def predicted_class(probability: Column) -> Column:
    """Return 1 if the class 1 probability exceeds 0.5, otherwise 0."""
    return (probability > DECISION_CUTOFF).cast("int")


def confusion_counts() -> list[Column]:
    """Return aggregates for the confusion matrix counts, excluding rows with a null `label` or `prediction`."""
    return aliased_exprs(
        tp="count_if(label = 1 AND prediction = 1)",
        fp="count_if(label = 0 AND prediction = 1)",
        fn="count_if(label = 1 AND prediction = 0)",
        tn="count_if(label = 0 AND prediction = 0)",
    )


def row_count() -> Column:
    return F.expr("tp + fp + fn + tn")


def accuracy() -> Column:
    return _safe_divide("tp + tn", "tp + fp + fn + tn")


def precision() -> Column:
    return _safe_divide("tp", "tp + fp")


def recall() -> Column:
    return _safe_divide("tp", "tp + fn")


def f1_score() -> Column:
    return _safe_divide("2 * tp", "2 * tp + fp + fn")


def class_metrics() -> dict[str, Column]:
    """Return all four metrics keyed by name, for use with `withColumns`."""
    return {
        "accuracy": accuracy(),
        "precision": precision(),
        "recall": recall(),
        "f1_score": f1_score(),
    }


def _safe_divide(numerator: str, denominator: str) -> Column:
    return F.expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)")
