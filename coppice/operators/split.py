"""Deterministic stratified splits with exact class proportions.

Within each class, rows are ordered by the MD5 of `<seed>:<key>`, and a split selects the first N. No sort is needed:
counting digests by prefix locates the boundary digest, after which each row is assigned with a single comparison. The
table is therefore never shuffled, and the result is independent of row order and file layout.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from copy import copy
from dataclasses import dataclass
from fractions import Fraction
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coppice.config import SEED, TEST_SIZE
from coppice.functions.sql_text import listed, literal, quoted
from coppice.operators.features import filter_usable_rows
from coppice.runtime import broadcast_if_small, cached, collect_small, materialize

_DIGITS_PER_PASS = 3
_DIGEST_DIGITS = 32
_FULL_DIGITS = _DIGEST_DIGITS + 16 + _DIGEST_DIGITS


@dataclass(frozen=True)
class Split:
    """A train/test split: the rows tagged with `split_side`, and the per-class row counts of each set."""

    rows: DataFrame
    train_classes: Counter[int]
    test_classes: Counter[int]

    @property
    def train_rows(self) -> int:
        return self.train_classes.total()

    @property
    def test_rows(self) -> int:
        return self.test_classes.total()

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("split_side = 'train'").drop("split_side")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter("split_side = 'test'").drop("split_side")


def stratified_split(
    df: DataFrame,
    label: str = "label",
    key: str = "passenger_id",
    test_size: float = TEST_SIZE,
    seed: int = SEED,
) -> Split:
    """Hold out a `test_size` fraction of the rows, rounded up and allocated across classes by largest remainder.

    `label` and the integer `key` must not be null. Rows with duplicate keys are counted separately.
    """
    split_order = SplitOrder(df, label, key, seed)
    quotas = allocate_class_quotas(split_order.class_sizes, test_size)
    split_df = (
        split_order.mark_first(quotas)
        .withColumn("split_side", F.expr("if(is_first, 'test', 'train')"))
        .drop("is_first")
    )
    return Split(
        split_df, Counter(split_order.class_sizes) - Counter(quotas), Counter(quotas)
    )


def split_holdout(
    features_df: DataFrame, test_size: float = TEST_SIZE, seed: int = SEED
) -> Split:
    """Return the canonical train/test split of a feature table, shared by training, validation and all reports."""
    return stratified_split(
        filter_usable_rows(features_df), test_size=test_size, seed=seed
    )


def allocate_class_quotas(
    class_sizes: Mapping[int, int], fraction: float
) -> dict[int, int]:
    """Allocate ceil(fraction * row count) rows across classes by largest remainder. Ties go to the lower label."""
    row_count = sum(class_sizes.values())
    total_quota = math.ceil(row_count * Fraction(str(fraction)))
    quotas = {
        label: total_quota * size // row_count for label, size in class_sizes.items()
    }
    labels_by_remainder = sorted(
        class_sizes,
        key=lambda label: (-(total_quota * class_sizes[label] % row_count), label),
    )
    for label in labels_by_remainder[: total_quota - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def assign_folds(
    df: DataFrame,
    num_folds: int,
    label: str = "label",
    key: str = "passenger_id",
    seed: int = SEED,
) -> DataFrame:
    """Add a 1-based `fold_no` by assigning each class's rows to folds round-robin, in split order.

    `key` should be unique. Rows of a class with duplicate keys go to the same fold to prevent data leakage.
    Digests are uniformly distributed, so rows are ranked within each prefix and offset by cumulative prefix counts.
    """
    hashed_df = df.withColumn("digest", _digest(key, seed)).withColumn(
        "prefix", F.substring("digest", 1, _DIGITS_PER_PASS)
    )
    offset = F.sum("count").over(Window.partitionBy(label).orderBy("prefix")) - F.col(
        "count"
    )
    offsets_df = (
        hashed_df.groupBy("prefix", label)
        .count()
        .select("prefix", label, offset.alias("rows_before"))
    )
    rank_in_prefix = F.count("*").over(
        Window.partitionBy("prefix", label).orderBy("digest", key)
    )
    ranked_df = hashed_df.withColumn("rows_within", rank_in_prefix).join(
        broadcast_if_small(offsets_df), ["prefix", label]
    )
    return ranked_df.selectExpr(
        *map(quoted, df.columns),
        f"int((rows_before + rows_within - 1) % {num_folds}) + 1 AS fold_no",
    )


def build_nested_samples(
    df: DataFrame, fractions: Iterable[Fraction]
) -> dict[Fraction, tuple[DataFrame, int]]:
    """Materialize `SplitOrder.first_share` per fraction. Only the largest reads `df`; the rest read the next larger."""
    source_df = materialize(df)
    split_order, samples = SplitOrder(source_df), {}
    for fraction in sorted(set(fractions), reverse=True):
        sample_df, sample_size = split_order.among(source_df).first_share(fraction)
        source_df = source_df if fraction == 1 else materialize(sample_df)
        samples[fraction] = source_df, sample_size
    return samples


class _SplitBoundary(NamedTuple):
    """The location of the last selected row: position `rank` among the `rows` whose sort key starts with `prefix`."""

    prefix: str
    rank: int
    rows: int

    @property
    def is_clean(self) -> bool:
        return self.rank == self.rows


class SplitOrder:
    """A seeded ordering of the rows in each class. Construction takes one counting pass, and each selection another."""

    def __init__(
        self,
        df: DataFrame,
        label: str = "label",
        key: str = "passenger_id",
        seed: int = SEED,
    ):
        self._df = df
        self._label = label
        self._digest = _digest(key, seed)
        self._full_order = _full_order(df, key, seed)
        prefix = F.substring(self._digest, 1, _DIGITS_PER_PASS).alias("first")
        counts_df = df.groupBy(F.col(self._label).alias("label"), prefix).agg(
            F.count("*").alias("rows")
        )
        self._ranges = materialize(counts_df.withColumn("last", F.col("first")))
        self.class_sizes = dict(
            collect_small(self._ranges.groupBy("label").agg(F.sum("rows")))
        )

    def among(self, subset_df: DataFrame) -> SplitOrder:
        """Return a copy that scans only `subset_df`, an earlier selection that must contain all later selections."""
        subset_order = copy(self)
        subset_order._df = subset_df
        return subset_order

    def first_share(self, fraction: Fraction) -> tuple[DataFrame, int]:
        """Return the first `fraction` of each class, rounded up per class, and the total number of rows selected."""
        quotas = {
            label: math.ceil(size * fraction)
            for label, size in self.class_sizes.items()
        }
        return self.mark_first(quotas).filter("is_first").drop("is_first"), sum(
            quotas.values()
        )

    def mark_first(self, quotas: Mapping[int, int]) -> DataFrame:
        """Add an `is_first` flag that is true for exactly the first `quotas[label]` rows of each class."""
        sort_key = self._digest
        boundaries = _locate_boundaries(
            self._ranges, {label: quota for label, quota in quotas.items() if quota}
        )
        boundaries = self._narrow(boundaries, sort_key, _DIGEST_DIGITS)
        if tied_digests := [
            boundary.prefix for boundary in boundaries.values() if not boundary.is_clean
        ]:
            # A boundary falls among duplicate keys. Hashing row content is expensive, so break only those ties with it.
            sort_key = F.when(sort_key.isin(tied_digests), self._full_order).otherwise(
                sort_key
            )
            boundaries = self._narrow(boundaries, sort_key, _FULL_DIGITS)
        # 'g' sorts after every hex digit, so this upper bound includes every sort key that starts with the prefix.
        upper_bound = _case_by_class(
            self._label,
            {label: boundary.prefix + "g" for label, boundary in boundaries.items()},
            otherwise="",
        )
        flagged_df = self._df.withColumn("is_first", sort_key < upper_bound)
        for boundary in boundaries.values():
            if not boundary.is_clean:
                flagged_df = flagged_df.filter(sort_key != boundary.prefix).unionByName(
                    self._divide_copies(sort_key, boundary)
                )
        return flagged_df

    def _narrow(
        self, boundaries: dict[int, _SplitBoundary], sort_key: Column, max_digits: int
    ) -> dict[int, _SplitBoundary]:
        """Extend each prefix until the boundary falls between two prefixes or the prefix reaches `max_digits`."""

        def get_unresolved_prefixes() -> dict[int, str]:
            return {
                label: boundary.prefix
                for label, boundary in boundaries.items()
                if not boundary.is_clean and len(boundary.prefix) < max_digits
            }

        if not get_unresolved_prefixes():
            return boundaries
        sort_keys_df = self._df.select(
            F.col(self._label).alias("label"), sort_key.alias("order")
        )
        with cached(
            sort_keys_df.filter(
                F.col("order").startswith(
                    _case_by_class("label", get_unresolved_prefixes())
                )
            )
        ) as candidates_df:
            while prefixes := get_unresolved_prefixes():
                prefix = _case_by_class("label", prefixes)
                ranges_df = (
                    candidates_df.filter(F.col("order").startswith(prefix))
                    .groupBy(
                        "label",
                        F.left("order", F.length(prefix) + _DIGITS_PER_PASS).alias(
                            "prefix"
                        ),
                    )
                    .agg(
                        F.count("*").alias("rows"),
                        F.min("order").alias("first"),
                        F.max("order").alias("last"),
                    )
                )
                boundaries = boundaries | _locate_boundaries(
                    ranges_df, {label: boundaries[label].rank for label in prefixes}
                )
        return boundaries

    def _divide_copies(self, sort_key: Column, boundary: _SplitBoundary) -> DataFrame:
        """Split exact duplicates at a boundary. No comparison can separate them, so rebuild them as numbered copies."""
        [row] = self._df.filter(sort_key == boundary.prefix).take(1)
        values = [
            F.lit(row[field.name]).cast(field.dataType).alias(field.name)
            for field in self._df.schema
        ]
        return self._df.sparkSession.range(boundary.rows).select(
            *values, (F.col("id") < boundary.rank).alias("is_first")
        )


def _digest(key: str, seed: int) -> Column:
    return F.expr(f"md5('{seed}:' || string({quoted(key)}))")


def _seeded_sort_key(key: str, seed: int) -> Column:
    """Concatenate the digest and the hex-encoded key. Flipping the sign bit makes negative keys sort first."""
    return F.concat(
        _digest(key, seed),
        F.expr(f"lower(lpad(hex(bigint({quoted(key)}) ^ shiftleft(1L, 63)), 16, '0'))"),
    )


def _full_order(df: DataFrame, key: str, seed: int) -> Column:
    """Append a hash of the row's content to the seeded sort key, so that only identical rows tie."""
    return F.concat(
        _seeded_sort_key(key, seed),
        F.expr(f"md5(to_json(struct({listed(sorted(df.columns))})))"),
    )


def _case_by_class(
    label: str, values_by_class: Mapping[int, str | int], otherwise: str | None = None
) -> Column:
    when_clauses = " ".join(
        f"WHEN {literal(class_label)} THEN {literal(value)}"
        for class_label, value in values_by_class.items()
    )
    return F.expr(
        f"CASE {quoted(label)} {when_clauses} ELSE {literal(otherwise)} END"
        if values_by_class
        else literal(otherwise)
    )


def _locate_boundaries(
    ranges_df: DataFrame, ranks: Mapping[int, int]
) -> dict[int, _SplitBoundary]:
    """Find the prefix range that contains each class's target rank. Each class has at most 4,096 ranges."""
    offset = F.sum("rows").over(Window.partitionBy("label").orderBy("first")) - F.col(
        "rows"
    )
    matched_df = ranges_df.withColumn(
        "rank", _case_by_class("label", ranks) - offset
    ).filter("rank BETWEEN 1 AND rows")
    boundaries = {
        row.label: _SplitBoundary(
            commonprefix([row.first, row.last]), row.rank, row.rows
        )
        for row in collect_small(matched_df)
    }
    if boundaries.keys() != ranks.keys():
        raise RuntimeError("The table changed while it was being split.")
    return boundaries
