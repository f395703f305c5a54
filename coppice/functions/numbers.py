"""Numeric expressions that handle NaN and infinity safely."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from coppice.functions.sql_text import aliased_exprs, quoted


def nan_to_null(column: Column | str) -> Column:
    """Replace NaN with null.

    Spark sorts NaN above every number, so apply this before any comparison where NaN represents a missing value.
    """
    return F.nanvl(column, F.lit(None))


def is_finite(column: Column | str) -> Column:
    """Check whether the value is finite: false for NaN and infinities, null for null input."""
    return F.abs(column) < math.inf


def finite_or_null(column: Column) -> Column:
    return F.when(is_finite(column), column)


def summary_statistics(column: str) -> list[Column]:
    """Return aggregates for the count, mean, sample standard deviation, minimum and maximum.

    Merging partial aggregates can give a constant column a tiny nonzero deviation, so detect that case with min = max.
    """
    value = quoted(column)
    return aliased_exprs(
        value_count=f"count({value})",
        mean_value=f"avg({value})",
        stddev_value=f"if(min({value}) = max({value}) AND count({value}) > 1, 0D, stddev_samp({value}))",
        min_value=f"min({value})",
        max_value=f"max({value})",
    )
