"""Compare stratified splits and fold assignment with a sort-based Python reference."""

import hashlib
import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from coppice.operators.split import (
    SplitOrder,
    assign_folds,
    allocate_class_quotas,
    stratified_split,
)
from coppice.runtime import create_local_df
from tests.helpers import collect_column

SCHEMA = "passenger_id bigint, label int, age double"


def ids_in_split_order(rows, label, seed=42):
    ids = [row[0] for row in rows if row[1] == label]
    return sorted(
        ids, key=lambda key: (hashlib.md5(f"{seed}:{key}".encode()).hexdigest(), key)
    )


@pytest.mark.parametrize(
    ("sizes", "places"),
    [
        ({0: 549, 1: 342}, {0: 110, 1: 69}),
        ({0: 1, 1: 1}, {0: 1, 1: 0}),
        ({0: 1, 1: 2}, {0: 0, 1: 1}),
        ({1: 15}, {1: 3}),
        ({0: 6 * 10**17 + 1, 1: 4 * 10**17}, {0: 12 * 10**16 + 1, 1: 8 * 10**16}),
        ({}, {}),
    ],
)
def test_class_quotas_use_largest_remainder_method(sizes, places):
    assert allocate_class_quotas(sizes, 0.2) == places


@pytest.mark.parametrize(
    ("size", "seed", "test_size"), [(1, 42, 0.2), (7, 42, 0.2), (60_000, 43, 0.35)]
)
def test_split_holds_out_first_rows_of_each_class_in_hash_order(
    spark, size, seed, test_size
):
    rows = [(key * 7919 - 2**40, key % 7 % 3, 0.0) for key in range(size)]
    split = stratified_split(
        create_local_df(spark, rows, SCHEMA).repartition(5),
        seed=seed,
        test_size=test_size,
    )
    quotas = allocate_class_quotas(Counter(row[1] for row in rows), test_size)
    expected = {
        key
        for label, count in quotas.items()
        for key in ids_in_split_order(rows, label, seed)[:count]
    }
    assert sorted(collect_column(split.test, "passenger_id")) == sorted(expected)
    assert sorted(collect_column(split.train, "passenger_id")) == sorted(
        {row[0] for row in rows} - expected
    )
    assert (split.train_rows, split.test_rows) == (size - len(expected), len(expected))


@pytest.mark.parametrize("kinds", [1, 3, 5000])
def test_split_is_exact_and_deterministic_with_skewed_key(spark, kinds):
    rows = [(key, key % 2, 0.0) for key in range(200)] + [
        (7, i % 2, float(i % kinds)) for i in range(5000)
    ]
    df = create_local_df(spark, rows, SCHEMA)
    first_split = stratified_split(df)
    second_split = stratified_split(df.repartition(3).orderBy(F.desc("age")))
    test_counts = Counter(map(tuple, first_split.test.collect()))
    assert Counter(row[1] for row in test_counts.elements()) == {0: 520, 1: 520}
    assert test_counts + Counter(map(tuple, first_split.train.collect())) == Counter(
        rows
    )
    assert test_counts == Counter(map(tuple, second_split.test.collect()))


def test_split_stratifies_multiclass_labels(spark):
    split = stratified_split(
        spark.range(600_000).selectExpr("id AS passenger_id", "int(id % 30) AS label")
    )
    assert collect_column(split.test.groupBy("label").count(), "count") == [4000] * 30


def test_stratified_subsamples_are_nested(spark):
    rows = [(key, int(key % 3 == 0), 0.0) for key in range(1001)]
    order = SplitOrder(create_local_df(spark, rows, SCHEMA))
    for fraction in (Fraction(1, 9), Fraction(1, 3), Fraction(1)):
        ids_by_class = [ids_in_split_order(rows, label) for label in (0, 1)]
        expected = [
            key
            for keys in ids_by_class
            for key in keys[: math.ceil(len(keys) * fraction)]
        ]
        sample_df, count = order.first_share(fraction)
        assert (sorted(collect_column(sample_df, "passenger_id")), count) == (
            sorted(expected),
            len(expected),
        )


@pytest.mark.usefixtures("many_slices")
def test_folds_are_assigned_round_robin_and_duplicate_keys_share_a_fold(spark):
    rows = [(key, int(key % 3 == 0), None) for key in range(503)] + [(5, 0, None)] * 12
    folds_df = assign_folds(create_local_df(spark, rows, SCHEMA), 5)
    fold_by_id = {
        key: rank % 5 + 1
        for label in (0, 1)
        for rank, key in enumerate(ids_in_split_order(rows, label))
    }
    assert sorted(folds_df.select("passenger_id", "fold_no").collect()) == sorted(
        (key, fold_by_id[key]) for key, *_ in rows
    )
