"""Tests for forest scoring and explanations against a reference tree traversal."""

import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from coppice.operators import scoring, shapley
from coppice.operators.features import INPUT_NAMES, assemble_inputs, filter_usable_rows
from coppice.operators.importance import compute_permutation_importances
from coppice.operators.shapley import compute_shapley_values
from coppice.plans import models
from coppice.plans.features import passenger_features
from coppice.runtime import create_local_df
from coppice.sources import registry
from tests.awkward_tables import random_tree
from tests.helpers import assert_same_rows, make_forest, predict_forest

LEAF = [{"weight": 3, "class1_share": 0.25}]


def random_trees(count, depth, seed=0):
    rng = random.Random(seed)
    return [random_tree(rng, depth) for _ in range(count)]


def extract_inputs(row):
    return {name: row[name] for name in INPUT_NAMES}


@pytest.fixture
def complete(spark, awkward_dir):
    return assemble_inputs(passenger_features(spark, awkward_dir))


def test_trees_round_trip_through_arrays(spark):
    trees = [LEAF, *random_trees(5, 4)]
    restored = make_forest(trees).to_nodes().to_pylist()
    null_fields = dict.fromkeys(["feature", "threshold", "left_pos", "right_pos"])
    assert restored == [[null_fields | node for node in nodes] for nodes in trees]


def test_predict_averages_leaf_probabilities(complete):
    trees = [*random_trees(6, 9), LEAF]
    for row in scoring.predict(make_forest(trees), complete).collect():
        assert row.probability == predict_forest(trees, extract_inputs(row))
        assert row.prediction == (row.probability > 0.5)


def test_forests_with_different_signatures_are_scored_in_one_pass(complete):
    trees = {7: random_trees(3, 3, seed=1), 2**40: random_trees(4, 3, seed=2)}
    forests = {
        7: make_forest(trees[7]),
        2**40: make_forest(trees[2**40], INPUT_NAMES[::-1]),
    }
    scored = scoring.predict_each(forests, complete, "key").collect()
    assert len(scored) == 2 * complete.count()
    assert all(
        row.probability == predict_forest(trees[row.key], extract_inputs(row))
        for row in scored
    )

    routed = complete.withColumn(
        "key", F.expr(f"array(7, {2**40}, 8, NULL)[pmod(passenger_id, 4)]")
    )
    for row in routed.withColumn(
        "score", scoring.predict_routed_probability(forests, routed, F.col("key"))
    ).collect():
        assert row.score == (
            predict_forest(trees[row.key], extract_inputs(row))
            if row.key in trees
            else None
        )


def test_oversized_and_mismatched_forests_are_rejected(complete, monkeypatch):
    with pytest.raises(ValueError, match="not in the model's signature"):
        make_forest(random_trees(5, 4), ["age"])
    monkeypatch.setattr(scoring, "MAX_NODES", 10)
    with pytest.raises(ValueError, match="too large to broadcast"):
        scoring.predict(make_forest(random_trees(5, 4)), complete)


@pytest.mark.parametrize(
    "query", [models.evaluate_stored_versions, models.forest_size_curve]
)
def test_registry_over_broadcast_limit_is_evaluated_in_batches(
    spark, awkward_dir, monkeypatch, query
):
    expected = query(spark, awkward_dir).toArrow()
    model_registry = registry.Registry.read(spark, awkward_dir)
    max_nodes = max(
        len(forest.share)
        for forest in model_registry.forests(model_registry.entries).values()
    )
    for module in (registry, scoring):
        monkeypatch.setattr(module, "MAX_NODES", max_nodes)
    assert len(list(model_registry.forests_in_groups())) > 1
    assert_same_rows(query(spark, awkward_dir), expected)


@pytest.mark.parametrize("depth", [0, 3, 11])
def test_shapley_values_match_brute_force(complete, depth):
    trees = [LEAF, *random_trees(2, depth, seed=depth)]
    used_features = sorted(
        {node["feature"] for nodes in trees for node in nodes if "feature" in node}
    )
    explanations = {
        row.passenger_id: row
        for row in compute_shapley_values(make_forest(trees), complete).collect()
    }
    for row in explanations.values():
        assert row.base_value + sum(row[3:]) == pytest.approx(
            row.probability, abs=1e-12
        )

    for passenger in complete.take(4):
        subsets = [
            frozenset(subset)
            for size in range(len(used_features) + 1)
            for subset in combinations(used_features, size)
        ]
        scores = {
            subset: predict_forest(trees, {name: passenger[name] for name in subset})
            for subset in subsets
        }
        row = explanations[passenger.passenger_id]
        assert row.base_value == pytest.approx(scores[frozenset()], abs=1e-12)
        for name in used_features:
            contributions = (
                (scores[subset | {name}] - scores[subset])
                / len(used_features)
                / math.comb(len(used_features) - 1, len(subset))
                for subset in subsets
                if name not in subset
            )
            assert row[f"from_{name}"] == pytest.approx(sum(contributions), abs=1e-12)
        assert all(
            row[f"from_{name}"] == 0 for name in set(INPUT_NAMES) - set(used_features)
        )


def test_rows_in_same_threshold_interval_are_explained_once(spark, monkeypatch):
    row_counter = spark.sparkContext.accumulator(0)
    original_explain = shapley._explain

    def explain_spy(forest, rows):
        row_counter.add(len(rows))
        return original_explain(forest, rows)

    monkeypatch.setattr(shapley, "_explain", explain_spy)
    root = {
        "feature": "age",
        "threshold": 30.0,
        "left_pos": 1,
        "right_pos": 2,
        "weight": 4,
        "class1_share": 0.4375,
    }
    forest = make_forest([[root, *LEAF, {"weight": 1, "class1_share": 1.0}]], ["age"])
    df = spark.range(1, 120_001, numPartitions=1).selectExpr(
        "id AS passenger_id", "id / 1000 AS age"
    )
    counts = dict(
        compute_shapley_values(forest, df).groupBy("from_age").count().collect()
    )
    assert counts == {0.25 - 0.4375: 30_000, 1 - 0.4375: 90_000}
    assert row_counter.value == 2


@pytest.mark.parametrize("limit", [None, "_CELLS_PER_WALK", "_ROWS_PER_WALK"])
def test_batched_shapley_values_match_unbatched_on_edge_cases(
    spark, monkeypatch, limit
):
    session = spark.newSession()
    rng = random.Random(3)
    forest = make_forest([LEAF, *random_trees(4, 5)])
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    monkeypatch.setattr(shapley, "_ROWS_PER_BATCH", 10)
    if limit:
        monkeypatch.setattr(shapley, limit, 30)
    values = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        -0.0,
        0.0,
        0.5,
        1.0,
        2.5,
        14.45,
        28.0,
        math.nextafter(28.0, 29),
    ]
    inputs = rng.choices(
        [rng.choices(values, k=len(INPUT_NAMES)) for _ in range(60)], k=200
    )
    keys = rng.choices([None, 1, 2, 2**63 - 1], k=len(inputs))
    schema = ", ".join(
        ["passenger_id bigint", *(f"{name} double" for name in INPUT_NAMES)]
    )
    df = create_local_df(
        session, [(key, *row) for key, row in zip(keys, inputs)], schema
    ).coalesce(1)
    assert compute_shapley_values(forest, df).collect() == list(
        zip(keys, *shapley._explain(forest, np.array(inputs, float)))
    )


def test_permutation_importance_approximates_mean_over_all_permutations(
    spark, awkward_dir
):
    trees = random_trees(3, 5)
    labelled = filter_usable_rows(passenger_features(spark, awkward_dir))
    rows = labelled.collect()
    importances = compute_permutation_importances(make_forest(trees), labelled)
    assert_same_rows(
        importances,
        compute_permutation_importances(make_forest(trees), labelled.repartition(5)),
    )

    def compute_accuracy(overrides):
        return sum(
            (predict_forest(trees, extract_inputs(row) | overrides) > 0.5) == row.label
            for row in rows
        ) / len(rows)

    for name, test_rows, base_accuracy, accuracy_drop in importances.collect():
        accuracy_by_value = {
            value: compute_accuracy({name: value})
            for value in {row[name] for row in rows}
        }
        permuted_accuracy = sum(accuracy_by_value[row[name]] for row in rows) / len(
            rows
        )
        assert (test_rows, base_accuracy) == (len(rows), compute_accuracy({}))
        assert accuracy_drop == pytest.approx(
            base_accuracy - permuted_accuracy, abs=0.4 / math.sqrt(len(rows))
        )
        assert accuracy_drop == 0 or any(
            node.get("feature") == name for nodes in trees for node in nodes
        )


@pytest.mark.parametrize(
    "query", [models.permutation_importance, models.shapley_explanations]
)
def test_explanations_are_empty_without_models_or_passengers(
    spark, awkward_dir, no_rows_dir, no_models_dir, query
):
    result = query(spark, awkward_dir)
    assert result.collect()
    for data_dir in (no_rows_dir, no_models_dir):
        empty = query(spark, data_dir)
        assert (empty.dtypes, empty.collect()) == (result.dtypes, [])
