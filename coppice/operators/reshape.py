"""DataFrame reshaping helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coppice.functions.sql_text import listed, literal, quoted


def with_pushdown_barrier(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns behind a predicate pushdown barrier, so downstream filters do not re-evaluate them.

    The optimizer inlines a projection into every predicate it pushes down, but cannot push them through a generator.
    """
    passthrough_columns = (quoted(name) for name in df.columns if name not in columns)
    return df.withColumns(dict(columns)).selectExpr(
        *passthrough_columns, f"inline(array(struct({listed(columns)})))"
    )


def to_double_array(columns: Sequence[str]) -> Column:
    """Combine numeric columns into an array of doubles."""
    return F.expr(
        f"array({', '.join(f'double({quoted(column)})' for column in columns)})"
    )


def stack_values(
    df: DataFrame, columns: Sequence[str], keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Unpivot numeric columns into (`position`, `value`) rows, so one grouped aggregation covers all columns."""
    return df.select(
        *keep, F.posexplode(to_double_array(columns)).alias("position", "value")
    )


def value_at(values: Sequence[str | int], position_column: str = "position") -> Column:
    """Look up the element of `values` at the zero-based index in `position_column`."""
    return F.expr(
        f"get(array({', '.join(map(literal, values))}), {quoted(position_column)})"
    )


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row. Aggregates ignore it, but it keeps per-column reports populated for an empty table."""
    return df.unionByName(
        df.sparkSession.range(0, 1, numPartitions=1).drop("id"),
        allowMissingColumns=True,
    )


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert `updates` into `target`, replacing rows that match on `keys`."""
    return (
        target.join(updates, list(keys), "left_anti")
        .select(updates.columns)
        .unionByName(updates)
    )
