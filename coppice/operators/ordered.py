"""Exact running totals and quantiles over groups of any size.

A window over a whole group would sort that group in one task. Instead, rows are pre-aggregated into value counts, the
counts are range-partitioned into evenly sized *slices*, and windows run within slices and over slice totals.
Grouping columns must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coppice.functions.sql_text import listed, aliased_exprs, quoted
from coppice.runtime import checkpoint_partitions, get_shuffle_partitions


def assign_range_slices(
    value_counts: DataFrame, by: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Add `slice`, a range partition ID that is non-decreasing in `order_by` within a group. Ties share a slice.

    Range boundaries are sampled, so they adapt to large groups and skewed values but may differ between
    evaluations. Use the result once, or checkpoint it.
    """
    return value_counts.repartitionByRange(*by, order_by).withColumn(
        "slice", F.spark_partition_id()
    )


def repartition_by_slice(sliced: DataFrame, order_by: Column | str) -> DataFrame:
    """Repartition by slice ID and sort for per-slice windows. Hash partitioning could put several slices in one task.

    Sorting by a single key uses a fast radix sort, which leaves little work for the window's sort by group and value.
    """
    return sliced.repartitionById(
        get_shuffle_partitions(sliced.sparkSession), "slice"
    ).sortWithinPartitions(order_by)


def partition_by_clause(*columns: str) -> str:
    """Return a window's PARTITION BY clause, or an empty string if there are no columns."""
    return f"PARTITION BY {listed(columns)}" if columns else ""


def add_running_totals(
    value_counts: DataFrame,
    by: Sequence[str],
    order_by: str,
    measures: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add an inclusive running total (`<measure>_through`) and a group total (`<measure>_total`) for each measure."""
    sort_order = F.desc(order_by) if descending else F.asc(order_by)
    sliced = checkpoint_partitions(assign_range_slices(value_counts, by, sort_order))
    group_window = partition_by_clause(*by)
    preceding_window = f"{group_window} ORDER BY slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    slice_window = f"{partition_by_clause(*by, 'slice')} ORDER BY {quoted(order_by)} {'DESC' if descending else 'ASC'}"

    slice_totals = sliced.groupBy(*by, "slice").agg(
        *aliased_exprs(**{measure: f"sum({measure})" for measure in measures})
    )
    offsets = slice_totals.selectExpr(
        *map(quoted, by),
        "slice",
        *(
            f"coalesce(sum({measure}) OVER ({preceding_window}), 0) AS {measure}_offset"
            for measure in measures
        ),
        *(
            f"sum({measure}) OVER ({group_window}) AS {measure}_total"
            for measure in measures
        ),
    )
    local_totals = repartition_by_slice(sliced, sort_order).selectExpr(
        "*",
        *(
            f"sum({measure}) OVER ({slice_window}) AS {measure}_local"
            for measure in measures
        ),
    )
    return local_totals.join(
        repartition_by_slice(offsets, "slice"), [*by, "slice"]
    ).selectExpr(
        *map(quoted, value_counts.columns),
        *(
            f"{measure}_offset + {measure}_local AS {measure}_through"
            for measure in measures
        ),
        *(f"{measure}_total" for measure in measures),
    )


def count_values(df: DataFrame, by: Sequence[str], value_column: str) -> DataFrame:
    """Count the occurrences of each distinct value per group, in a `rows` column."""
    return df.groupBy(*by, value_column).agg(*aliased_exprs(rows="count(*)"))


def median_from_totals(value_column: str) -> Column:
    """Return a median aggregate over the running totals of `rows`. For even counts, the middle two values are averaged."""
    lower = f"min({quoted(value_column)}) FILTER (WHERE 2 * rows_through >= rows_total)"
    upper = f"min({quoted(value_column)}) FILTER (WHERE 2 * rows_through > rows_total)"
    return F.expr(f"if({lower} = {upper}, {lower}, {lower} / 2 + {upper} / 2)")


def is_quantile(num_bins: int) -> Column:
    """Return a predicate that selects quantile boundaries using the running totals of `rows`.

    It matches the values at rank ceil(k * n / num_bins), for k from 1 to num_bins - 1.
    """
    preceding_quantiles = f"(rows_through - rows) * {num_bins} DIV rows_total"
    return F.expr(
        f"{preceding_quantiles} < least(rows_through * {num_bins} DIV rows_total, {num_bins - 1})"
    )
