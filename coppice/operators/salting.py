"""Key salting helpers for joining group aggregates back to rows under heavy data skew."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coppice.runtime import collect_small, get_shuffle_partitions

_SALTS_PER_PARTITION = 16
_NEVER_CROWDED_ROWS = 100


def find_skewed_keys(df: DataFrame, key: str, row_count: int) -> list:
    """Return the skewed values of `key`: those exceeding one salt bucket's share of the `row_count` rows in `df`.

    There are fewer skewed keys than salts, regardless of table size. Other groups are tiny or a small part of a task.
    """
    num_salts = _salt_count(df)
    skewed_keys = (
        df.groupBy(key)
        .count()
        .filter(F.col("count") > max(row_count / num_salts, _NEVER_CROWDED_ROWS))
    )
    return [row[key] for row in collect_small(skewed_keys, num_salts)]


def with_salt(df: DataFrame, *row_key: str) -> DataFrame:
    """Add a `salt` column that spreads a group's rows across all shuffle partitions and is stable across task retries."""
    return df.withColumn("salt", F.pmod(F.xxhash64(*row_key), F.lit(_salt_count(df))))


def aggregate_salted_groups(
    salted: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[Column], Column],
    values: Mapping[str, Column],
) -> DataFrame:
    """Aggregate each value per group with `agg_func` (sum, min or max), repeating the result for each salt in the group.

    Join the result back on the keys and `salt`. Small groups are not replicated, and no task processes all rows of a
    large group.
    """
    partials = salted.groupBy(*keys, "salt").agg(
        *(agg_func(value).alias(name) for name, value in values.items())
    )
    return partials.withColumns(
        {name: agg_func(F.col(name)).over(Window.partitionBy(*keys)) for name in values}
    )


def _salt_count(df: DataFrame) -> int:
    return _SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
