"""Compare shared-ticket leakage counts with a pairwise reference, and check shuffle volume and skew handling."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from coppice.operators import salting
from coppice.operators.features import INPUT_NAMES
from coppice.operators.split import Split, stratified_split
from coppice.operators.split_checks import compute_ticket_leakage
from coppice.runtime import create_local_df
from tests.helpers import collect_column, measure_shuffle_write


def with_default_inputs(df):
    return df.withColumns(
        {name: F.lit(0) for name in INPUT_NAMES if name not in df.columns}
    )


def pairwise_reference(rows):
    for passenger_id, label, ticket, age, split_side in rows:
        if split_side == "test" and age is not None:
            companions = [
                row for row in rows if ticket and row[2] == ticket and row[4] == "train"
            ]
            survival_rate = (
                sum(row[1] for row in companions) / len(companions)
                if companions
                else None
            )
            yield passenger_id, label, len(companions), survival_rate, sum(
                row[3] is age or row[3] == age for row in companions
            )


@pytest.mark.parametrize(
    ("size", "never_crowded"), [(0, 0), (900, 0), (900, 12), (900, 1000)]
)
def test_edge_cases_match_reference_for_skewed_and_unskewed_tickets(
    spark, monkeypatch, size, never_crowded
):
    monkeypatch.setattr(salting, "_NEVER_CROWDED_ROWS", never_crowded)
    rng = random.Random(size)
    # These ticket values are synthetic.
    tickets = [None, "", " ", "a1", "A1", "A1 ", "01", "1", *["charter"] * 4]
    rows = [
        (
            rng.choice([None, 7, i]),
            rng.randrange(2),
            rng.choice(
                [*tickets, f"family {i // 9}", f"family {i // 9}", f"single {i}"]
            ),
            rng.choice([None, math.nan, -0.0, 0.0, 30.0, math.nextafter(30.0, 31)]),
            "train" if i % 5 else "test",
        )
        for i in range(size)
    ]
    rows += rows[:50]
    df = create_local_df(
        spark,
        rows,
        "passenger_id bigint, label int, ticket string, age double, split_side string",
    )
    class_counts = (
        Counter(row[1] for row in rows if row[4] == split_side)
        for split_side in ("train", "test")
    )
    leakage_df = compute_ticket_leakage(Split(with_default_inputs(df), *class_counts))
    assert Counter(map(tuple, leakage_df.collect())) == Counter(
        pairwise_reference(rows)
    )


def passengers(spark, ticket_expr, age_expr):
    columns = [
        "id AS passenger_id",
        "int(id % 2) AS label",
        f"{ticket_expr} AS ticket",
        f"double({age_expr}) AS age",
    ]
    return stratified_split(
        with_default_inputs(spark.range(20_000).selectExpr(*columns))
    )


def test_rows_with_unskewed_tickets_are_shuffled_once(spark):
    split = passengers(spark, "string(id DIV 3)", "id")
    assert (
        measure_shuffle_write(compute_ticket_leakage(split))["shuffleRecordsWritten"]
        == 20_000
    )


@pytest.mark.parametrize("ticket", ["'charter'", "NULL"])
def test_skewed_ticket_with_identical_features_is_distributed_across_partitions(
    spark, many_slices, ticket
):
    leakage_df = compute_ticket_leakage(
        passengers(
            spark, f"if(id % 5 < 3, {ticket}, string(id))", "if(id % 5 < 3, 30, id)"
        )
    )
    sizes = collect_column(
        leakage_df.groupBy(F.spark_partition_id()).agg(
            F.count("identical_companions").alias("rows")
        ),
        "rows",
    )
    assert sum(sizes) == 4_000 and max(sizes) < 0.2 * 4_000


def test_skewed_key_list_does_not_grow_with_table_size(spark):
    for size in (2_000, 400_000):
        df = spark.range(size).selectExpr("if(id % 5 = 0, -1, id % 1000) AS ticket")
        assert salting.find_skewed_keys(df, "ticket", size) == [-1]
