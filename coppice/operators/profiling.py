"""Counts, statistics, quantiles and correlations of numeric columns. Null, NaN and infinite values are skipped."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coppice.functions.numbers import finite_or_null, is_finite, summary_statistics
from coppice.functions.sql_text import aliased_exprs, quoted
from coppice.operators import comoments
from coppice.operators.ordered import (
    median_from_totals,
    add_running_totals,
    count_values,
)
from coppice.operators.reshape import stack_values, value_at, append_null_row

_RANKING_DECIMALS = 9


def count_rows(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows overall, or per group if `by` is given."""
    return df.groupBy(*by).agg(F.count("*").alias("row_count"))


def profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute the count, mean, sample standard deviation, minimum and maximum of each column in one pass."""
    columns = columns or df.columns
    return _aggregate_per_column(
        _stack_finite_values(df, columns), columns, *summary_statistics("value")
    )


def compute_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact `median` of each column that has at least one finite value."""
    value_counts = count_values(
        stack_values(df, columns).filter(is_finite("value")), ["position"], "value"
    )
    cumulative = add_running_totals(value_counts, ["position"], "value", ["rows"])
    return _aggregate_per_column(
        cumulative, columns, median_from_totals("value").alias("median")
    )


def compute_approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate quantiles with one mergeable sketch per column.

    Each result is an observed value with a relative rank error of at most `rank_error`.
    """
    quantiles_expr = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], round(1 / rank_error)
    )
    column_quantiles = _aggregate_per_column(
        _stack_finite_values(df, columns),
        columns,
        F.count("value").alias("value_count"),
        quantiles_expr.alias("quantiles"),
    )
    exploded = column_quantiles.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("point", "percent_point")
    )
    return exploded.selectExpr(
        "column_name",
        "percent_point",
        "value_count",
        "quantiles[point] AS quantile_value",
    )


def compute_label_correlation(
    df: DataFrame, label: str = "label", exclude: Sequence[str] = ("passenger_id",)
) -> DataFrame:
    """Compute each column's Pearson correlation with the label, ranked in descending order with nulls last."""
    columns = [column for column in df.columns if column not in exclude]
    stacked = stack_values(
        append_null_row(df),
        columns,
        keep=aliased_exprs(target=f"double({quoted(label)})"),
    )
    both_finite = is_finite("value") & is_finite("target")
    pairs = stacked.withColumns(
        {
            "a": F.when(both_finite, F.col("value")),
            "b": F.when(both_finite, F.col("target")),
        }
    )
    correlation_sql = _pearson_sql(
        "covar_pop(a, b)",
        "var_pop(a) * var_pop(b)",
        varies="min(a) < max(a) AND min(b) < max(b)",
    )
    correlations = _aggregate_per_column(
        pairs,
        columns,
        *aliased_exprs(correlation=correlation_sql, pair_count="count(a)"),
    )

    # An unpartitioned window is safe here because there is only one row per column.
    rank_window = Window.orderBy(
        F.round("correlation", _RANKING_DECIMALS).desc_nulls_last(), "column_name"
    )
    return correlations.withColumn("sort_position", F.row_number().over(rank_window))


def compute_correlation_matrix(
    df: DataFrame, exclude: Sequence[str] = ("passenger_id",)
) -> DataFrame:
    """Compute the Pearson correlation of every column pair, using pairwise complete observations.

    Each task reduces its rows to partial moments per column pair, and only those are shuffled. They are merged with
    a correction for the difference between each task's means and the global means.
    """
    columns = [column for column in df.columns if column not in exclude]
    numeric_df = append_null_row(
        df.select(
            *aliased_exprs(
                **{column: f"double({quoted(column)})" for column in columns}
            )
        )
    )
    partials = numeric_df.mapInArrow(
        lambda batches: comoments.compute_comoments(batches, len(columns)),
        comoments.SCHEMA,
    )

    pair_window = "OVER (PARTITION BY a, b)"
    mean_deltas = (
        f"mean_{x} - try_divide(sum(rows * mean_{x}) {pair_window}, sum(rows) {pair_window}) AS gap_{x}"
        for x in "ab"
    )
    ab, aa, bb = (
        f"sum(moment_{x}{y} + rows * (gap_{x} * gap_{y}))"
        for x, y in ("ab", "aa", "bb")
    )
    correlation_sql = _pearson_sql(
        ab, f"{aa} * {bb}", varies="min(min_a) < max(max_a) AND min(min_b) < max(max_b)"
    )
    pairs = (
        partials.selectExpr("*", *mean_deltas)
        .groupBy("a", "b")
        .agg(*aliased_exprs(correlation=correlation_sql, pair_count="sum(rows)"))
    )
    return pairs.select(
        *(value_at(columns, x).alias(f"column_{x}") for x in "ab"),
        "correlation",
        "pair_count",
    )


def _stack_finite_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return stack_values(append_null_row(df), columns).withColumn(
        "value", finite_or_null(F.col("value"))
    )


def _aggregate_per_column(
    stacked: DataFrame, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    summary = stacked.groupBy("position").agg(*aggregates)
    return summary.select(value_at(columns).alias("column_name"), *summary.columns[1:])


def _pearson_sql(covariance: str, variance_product: str, varies: str) -> str:
    """Build SQL for Pearson's r, clamped to [-1, 1]. It yields null instead of NaN, or if either column is constant."""
    coefficient = f"try_divide({covariance}, sqrt({variance_product}))"
    return f"if({varies} AND abs({coefficient}) < 2, greatest(-1D, least(1D, {coefficient})), NULL)"
