"""Tests for forest training on pre-aggregated bin counts against row-level results."""

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from coppice.config import Hyperparameters
from coppice.operators import growing
from coppice.operators.binning import MAX_BINS, find_bins
from coppice.operators.features import input_array
from coppice.operators.training import train_forest, training_vectors

INPUTS = ("narrow", "gapped", "fractional")


@pytest.fixture(scope="module")
def rows(spark):
    inputs = spark.range(6000, numPartitions=5).selectExpr(
        "id",
        "int(pmod(xxhash64(id, 1), 7)) - 3 AS narrow",
        "int(pmod(xxhash64(id, 2), 5)) * 40 AS gapped",
        "pmod(xxhash64(id, 3), 9) / 4 AS fractional",
    )
    return inputs.selectExpr(
        "*",
        "int(narrow * fractional + gapped / 40 > pmod(xxhash64(id), 9) - 2) AS label",
    )


def test_tree_matches_mllib_when_sampling_is_disabled(rows, monkeypatch):
    monkeypatch.setattr(growing, "_BLOCK_CELLS", 200)
    monkeypatch.setattr(growing, "_draw_rows", lambda _, counts: counts.astype(float))
    monkeypatch.setattr(
        growing,
        "_draw_inputs",
        lambda _, num_nodes, num_inputs: np.tile(np.arange(num_inputs), (num_nodes, 1)),
    )
    forest = train_forest(rows, Hyperparameters(1, 5, 59), INPUTS)

    vectors = rows.withColumn("features", array_to_vector(input_array(INPUTS)))
    model = DecisionTreeClassifier(maxDepth=5, minInstancesPerNode=30).fit(vectors)
    scored = model.transform(vectors).collect()
    assert len(forest.share) == model.numNodes > 15
    actual = forest.probability(np.array([row.features.toArray() for row in scored]))
    assert actual == pytest.approx([row.probability[1] for row in scored], abs=1e-12)


def test_training_blocks_are_balanced_and_preserve_row_count(spark, monkeypatch):
    monkeypatch.setattr(growing, "_BLOCK_CELLS", 512)
    distinct_df = spark.range(100_000).selectExpr(
        "int(id % 2) AS label", "sqrt(id) AS rising", "sin(id) AS waving"
    )
    with training_vectors(distinct_df, ["rising", "waving"]) as vectors:
        blocks = vectors.blocks.select(
            "rows", F.spark_partition_id().alias("task")
        ).collect()
    sizes = [len(block.rows) for block in blocks]
    assert (
        sum(sizes) == 2 * MAX_BINS**2
        and max(sizes) < 600
        and len({block.task for block in blocks}) == 4
    )
    assert sum(sum(block.rows) for block in blocks) == 100_000


def test_bins_are_balanced_and_separate_rare_values(spark):
    df = spark.range(100_000).selectExpr(
        "id * 1D AS wide", "if(id = 7, -1, 4) AS rare", "0.5D AS constant"
    )
    wide, rare, constant = find_bins(df, 100_000, df.columns).edges
    assert np.diff([0, *wide, 100_000]) == pytest.approx(
        [100_000 / MAX_BINS] * MAX_BINS, rel=0.25
    )
    assert (list(rare), list(constant)) == ([1.5], [])


@pytest.mark.parametrize(
    ("name", "value"), [("label", 2), ("label", None), ("fractional", float("nan"))]
)
def test_training_rejects_invalid_rows(rows, name, value):
    invalid_df = rows.withColumn(
        name, F.when(F.col("id") == 0, value).otherwise(F.col(name))
    )
    with pytest.raises(ValueError, match="finite inputs and a label"):
        train_forest(invalid_df, Hyperparameters(1, 1, 2), INPUTS)


def test_bootstrap_samples_are_reused_across_levels_and_fits(spark, rows, monkeypatch):
    sample_counter = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        growing, "_draw_rows", lambda _, counts: sample_counter.add(1) or counts * 17.0
    )
    with training_vectors(rows, INPUTS) as vectors:
        forests = [vectors.fit(Hyperparameters(60, depth, 2)) for depth in (2, 3)]
    assert sample_counter.value == 60
    assert all(
        list(forest.weight[forest.starts[:-1]]) == [6000 * 17] * 60
        for forest in forests
    )
