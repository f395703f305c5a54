"""Tests for feature engineering edge cases and feature statistics."""

import math

import numpy as np
import pandas as pd
import pytest

from coppice.config import PRESETS, SEARCH_SPACE, Environment, Hyperparameters
from coppice.jobs.features import fit_fill_values, load_fill_values
from coppice.operators import profiling
from coppice.operators.features import (
    FEATURE_COLUMNS,
    INPUT_NAMES,
    assemble_inputs,
    build_features,
    find_incomplete_rows,
)
from coppice.plans.features import approx_feature_quantiles
from coppice.sources.tables import read_table
from tests.helpers import collect_column, make_table_df

NO_AGE_BAND = {"is_child": 0, "is_teen": 0, "is_senior": 0}
NO_TITLE = {"title_mr": 0, "title_mrs": 0, "title_miss": 0, "title_master": 0}

# Pairs of (synthetic raw values, expected features).
FEATURE_CASES = [
    ({"age": None}, {"age": 28.0, **NO_AGE_BAND}),
    ({"age": math.nan}, {"age": 28.0, **NO_AGE_BAND}),
    ({"age": 11.9}, NO_AGE_BAND | {"is_child": 1}),
    ({"age": 12.0}, NO_AGE_BAND | {"is_teen": 1}),
    ({"age": 18.0}, NO_AGE_BAND),
    ({"age": 60.0}, NO_AGE_BAND | {"is_senior": 1}),
    ({"fare": None}, {"fare": 14.45, "fare_log": pytest.approx(math.log(15.45))}),
    ({"fare": 0.0}, {"fare_log": 0.0}),
    ({"fare": -1.0}, {"fare": -1.0, "fare_log": None}),
    ({"sex": "male"}, {"sex_male": 1}),
    ({"sex": "Male"}, {"sex_male": 0}),
    ({"sibsp": None, "parch": 0}, {"family_size": None, "is_alone": 0}),
    ({"sibsp": 0, "parch": 0}, {"family_size": 1, "is_alone": 1}),
    ({"sibsp": 2**31 - 1, "parch": 1}, {"family_size": 2**31 + 1}),
    (
        {"sibsp": 2**31, "parch": 1, "survived": 2**32 + 1},
        {"sibsp": None, "family_size": None, "label": None},
    ),
    ({"embarked": " C"}, {"embarked_c": 0, "embarked_q": 0, "embarked_s": 0}),
    ({"embarked": "Q"}, {"embarked_c": 0, "embarked_q": 1, "embarked_s": 0}),
    ({"full_name": "Doe, Mrs. A"}, NO_TITLE | {"title_mrs": 1}),
    ({"full_name": "Doe, Mrs. A (Mr. B)"}, NO_TITLE | {"title_mr": 1}),
    ({"full_name": "Doe, Dr. A"}, NO_TITLE),
    ({"cabin": ""}, {"has_cabin": 1}),
    ({"cabin": None}, {"has_cabin": 0, **NO_TITLE}),
]
REQUIRED_INPUTS = {"pclass": 3, "sibsp": 0, "parch": 0}


def test_build_features_handles_edge_cases(spark):
    features = build_features(
        make_table_df(spark, "passengers", [raw for raw, _ in FEATURE_CASES])
    )
    assert tuple(features.columns) == FEATURE_COLUMNS
    for row, (raw, expected) in zip(features.collect(), FEATURE_CASES, strict=True):
        assert {name: row[name] for name in expected} == expected, raw


def test_incomplete_rows_are_reported_not_imputed(spark):
    overrides = [
        {"age": -4.0},
        {"pclass": None},
        {"sibsp": None},
        {"fare": math.inf},
        {"fare": -2.0},
    ]
    raw = [
        REQUIRED_INPUTS | override | {"passenger_id": i}
        for i, override in enumerate(overrides)
    ]
    features = build_features(make_table_df(spark, "passengers", raw))
    [complete_row] = assemble_inputs(features).collect()
    assert complete_row.inputs == [complete_row[name] for name in INPUT_NAMES]
    expected_missing = {
        1: "pclass",
        2: "sibsp,family_size",
        3: "fare,fare_log",
        4: "fare_log",
    }
    assert dict(find_incomplete_rows(features).collect()) == expected_missing


def test_assemble_inputs_validates_signature(spark):
    features = build_features(make_table_df(spark, "passengers", []))
    with pytest.raises(ValueError, match="age is absent; fare is string"):
        assemble_inputs(
            features.drop("age").withColumn("fare", features.fare.cast("string"))
        )


def test_fitted_fill_values_are_saved_for_scoring(spark, warehouse):
    raw = make_table_df(
        spark,
        "passengers",
        [{"age": age} for age in (1.0, 2.0, 4.0, 9.0, math.inf, math.nan, None)],
    )
    assert (
        fit_fill_values(warehouse, raw)
        == load_fill_values(warehouse)
        == {"age": 3.0, "fare": None}
    )
    assert collect_column(build_features(raw, load_fill_values(warehouse)), "age")[
        -2:
    ] == [3.0, 3.0]


def test_correlations_are_numerically_stable_for_large_means_and_many_partitions(spark):
    rng = np.random.default_rng(0)
    signal = rng.normal(size=3000)
    pdf = pd.DataFrame(
        {"label": signal, "far": 1e9 + signal + rng.normal(size=3000), "flat": 0.1}
    )
    pdf["holed"] = np.where(
        rng.random(3000) < 0.3, np.nan, -signal + rng.normal(size=3000)
    )
    pdf["flat_in_pairs"] = np.where(pdf.holed.isna(), rng.normal(size=3000), 14.45)
    expected = pdf.assign(far=pdf.far - 1e9).corr()
    df = spark.createDataFrame(pdf).repartition(7)

    matrix = {
        (row.column_a, row.column_b): row.correlation
        for row in profiling.compute_correlation_matrix(df).collect()
    }
    for (a, b), value in matrix.items():
        assert value == matrix[b, a]
        assert value == (
            None
            if math.isnan(expected[a][b])
            else pytest.approx(expected[a][b], abs=1e-7)
        )
    for row in profiling.compute_label_correlation(df).collect():
        assert row.correlation == pytest.approx(
            matrix[row.column_name, "label"], abs=1e-7
        )


def test_approximate_quantiles_are_within_rank_error(spark, medium_dir):
    raw = read_table(spark, medium_dir, "passengers").toPandas()
    rows = approx_feature_quantiles(spark, medium_dir).collect()
    assert len(rows) == 28
    for row in rows:
        values = raw[row.column_name][np.isfinite(raw[row.column_name])]
        quantile = row.percent_point / 100
        assert row.value_count == len(values) and (values == row.quantile_value).any()
        assert (values < row.quantile_value).sum() <= (quantile + 0.001) * len(
            values
        ) + 1
        assert (values <= row.quantile_value).sum() >= (quantile - 0.001) * len(
            values
        ) - 1


def test_approximate_quantiles_are_null_for_empty_input(spark, no_rows_dir):
    rows = approx_feature_quantiles(spark, no_rows_dir).collect()
    assert [(row.value_count, row.quantile_value) for row in rows] == [(0, None)] * 28


def test_presets_get_stricter_towards_production():
    dev, staging, prod = map(Environment.preset, PRESETS)
    assert (dev.max_evals, staging.max_evals, prod.max_evals) == (10, 20, 30)
    assert all(
        low < middle < high
        for low, middle, high in zip(dev.criteria, staging.criteria, prod.criteria)
    )
    assert len({env.schema_name for env in (dev, staging, prod)}) == 3
    assert len(set(SEARCH_SPACE)) == 36 and max(SEARCH_SPACE) == Hyperparameters(
        150, 10, 10
    )
