"""Tests for model training, hyperparameter search and the experiments built on them."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from coppice.config import SEARCH_SPACE, Hyperparameters, Trial
from coppice.errors import EmptyTrainingSetError
from coppice.operators import search
from coppice.operators.features import INPUT_NAMES, assemble_inputs
from coppice.operators.growing import in_blocks
from coppice.operators.scoring import predict, build_predictions_table
from coppice.operators.training import TrainingVectors, train_forest, training_vectors
from coppice.plans import training
from coppice.plans.features import passenger_features
from coppice.plans.manifests_sql import RECORD_VIEWS
from coppice.plans.serving_sql import REQUEST_VIEWS
from coppice.plans.splits import passenger_holdout
from coppice.sources.experiments import TrialLog
from coppice.sources.registry import ModelStore
from tests.helpers import (
    assert_same_rows,
    collect_column,
    drop_catalog_entries,
    pairwise_auc,
    run_sql,
)

SMALL_SEARCH_SPACE = [
    Hyperparameters(trees, depth, split)
    for trees in (2, 4)
    for depth in (1, 3)
    for split in (2, 200)
]


@pytest.fixture(scope="module")
def split(spark, small_dir):
    return passenger_holdout(spark, small_dir)


@pytest.fixture(scope="module")
def medium_split(spark, medium_dir):
    return passenger_holdout(spark, medium_dir)


@pytest.fixture
def fits(monkeypatch):
    """Record the hyperparameters and resulting forest of every fit during the test."""
    calls, original_fit = [], TrainingVectors.fit

    def fit_spy(vectors, setting, seed):
        calls.append((setting, forest := original_fit(vectors, setting, seed)))
        return forest

    monkeypatch.setattr(TrainingVectors, "fit", fit_spy)
    return calls


@pytest.fixture
def counted(monkeypatch):
    """Record the source row count of each aggregated training set built during the test."""
    row_counts = []

    def in_blocks_spy(cells):
        row_counts.append(cells.agg(F.sum("rows")).first()[0])
        return in_blocks(cells)

    monkeypatch.setattr("coppice.operators.training.in_blocks", in_blocks_spy)
    return row_counts


def compute_auc(rows):
    return pairwise_auc([row.label for row in rows], [row.probability for row in rows])


def setting_of(row):
    return Hyperparameters(row.n_estimators, row.max_depth, row.min_samples_split)


def test_saved_forest_generalizes_to_test_set(spark, medium_dir, medium_split, counted):
    rows = training.train_forest(spark, medium_dir).collect()
    test_df = passenger_holdout(spark, medium_dir).test
    assert sorted(row[:2] for row in rows) == sorted(
        test_df.select("passenger_id", "label").collect()
    )
    assert all(
        0 <= row.probability <= 1 and row.prediction == (row.probability > 0.5)
        for row in rows
    )
    assert compute_auc(rows) >= 0.85
    assert np.mean([row.prediction == row.label for row in rows]) >= 0.75
    assert counted == [medium_split.train_rows]


def test_forest_respects_hyperparameters_and_is_independent_of_partitioning(split):
    forest = train_forest(split.train, Hyperparameters(30, 4, 60))
    assert (forest.tree_count, forest.depth.max()) == (30, 4)
    assert forest.weight[forest.splits].min() >= 60
    assert (
        forest.weight[forest.children[forest.splits]].sum(axis=1)
        == forest.weight[forest.splits]
    ).all()
    assert len({str(tree) for tree in forest.to_nodes().to_pylist()}) == 30
    assert (
        train_forest(split.train.repartition(5), Hyperparameters(30, 4, 60)).to_nodes()
        == forest.to_nodes()
    )


def test_trial_forest_matches_standalone_fit(split, fits):
    result = search.tune(split.train, split.test, SMALL_SEARCH_SPACE, 3)
    forests_by_params = dict(fits)
    assert len(fits) == len(forests_by_params) == 3
    for trial in result.trials:
        standalone_forest = train_forest(split.train, trial.setting)
        assert (
            forests_by_params[trial.setting].to_nodes() == standalone_forest.to_nodes()
        )
        assert trial.roc_auc == compute_auc(
            predict(standalone_forest, split.test).collect()
        )


def test_bootstrap_samples_individual_rows_of_large_skewed_table(split):
    num_copies = F.when(
        F.col("passenger_id") == split.train.first().passenger_id, 20_000
    ).otherwise(50)
    skewed_df = split.train.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), num_copies))
    )
    num_rows, positive_rate = skewed_df.agg(F.count("*"), F.avg("label")).first()
    with training_vectors(skewed_df) as vectors:
        partition_sizes = collect_column(
            vectors.rows.groupBy(F.spark_partition_id()).count(), "count"
        )
        forest = vectors.fit(Hyperparameters(200, 1, 2))
    assert sum(partition_sizes) == num_rows > 50_000 and max(
        partition_sizes
    ) < 1.3 * num_rows / len(partition_sizes)
    assert forest.share[forest.starts[:-1]].std() == pytest.approx(
        (positive_rate * (1 - positive_rate) / num_rows) ** 0.5, rel=0.2
    )


def test_single_class_predicts_constant_and_empty_training_set_raises(split):
    for label in (0, 1):
        forest = train_forest(
            split.train.filter(F.col("label") == label), Hyperparameters(3, 3, 2)
        )
        assert set(collect_column(predict(forest, split.test), "probability")) == {
            float(label)
        }
    with pytest.raises(EmptyTrainingSetError):
        train_forest(split.train.limit(0))


@pytest.mark.parametrize("tune", [search.tune, search.tune_adaptively])
def test_resumed_search_runs_only_remaining_trials(
    split, warehouse, monkeypatch, fits, tune
):
    class InterruptingTrialLog(TrialLog):
        def record(self, trial, leading_forest):
            if trial.trial_no > 3:
                raise InterruptedError
            super().record(trial, leading_forest)

    monkeypatch.setattr(search, "RANDOM_START", 2)
    with pytest.raises(InterruptedError):
        tune(
            split.train,
            split.test,
            SMALL_SEARCH_SPACE,
            5,
            InterruptingTrialLog(warehouse, "experiment", "run"),
        )
    drop_catalog_entries(warehouse)
    fits.clear()

    log = TrialLog(warehouse, "experiment", "run")
    result, rerun_result = (
        tune(split.train, split.test, SMALL_SEARCH_SPACE, 5, log) for _ in range(2)
    )
    assert sorted(params for params, _ in fits) == sorted(
        trial.setting for trial in result.trials[3:]
    )
    assert (
        result.trials == log.trials()
        and TrialLog(warehouse, "experiment", "another run").trials() == []
    )
    assert len({trial.setting for trial in result.trials}) == 5

    best_trial, forest = search.get_best_model(rerun_result)
    assert best_trial.roc_auc == max(trial.roc_auc for trial in result.trials)
    assert best_trial.roc_auc == compute_auc(predict(forest, split.test).collect())


def test_rank_trials_breaks_ties_by_trial_number_and_puts_missing_scores_last():
    scores = {1: None, 2: 0.0, 3: 0.9, 4: 0.9}
    trials = [
        Trial(trial_no, SMALL_SEARCH_SPACE[0], score)
        for trial_no, score in reversed(scores.items())
    ]
    assert [trial.trial_no for trial in search.rank_trials(trials)] == [3, 4, 2, 1]


def test_candidates_similar_to_high_scoring_trials_rank_first():
    tried_params = search.draw_settings(SEARCH_SPACE, 10)
    for best_depth in (3, 10):
        scores = [
            0.9 - abs(params.max_depth - best_depth) / 100 for params in tried_params
        ]
        trials = list(map(Trial, range(10), tried_params, scores))
        candidates = search.rank_untried_settings(SEARCH_SPACE, trials)
        assert candidates[0].max_depth == best_depth and set(candidates) == set(
            SEARCH_SPACE
        ) - set(tried_params)


def test_random_search_runs_ten_distinct_trials_and_flags_best(
    spark, medium_dir, medium_split, fits, counted
):
    rows = training.forest_search(spark, medium_dir).collect()
    split = medium_split
    assert sorted(params for params, _ in fits) == sorted(map(setting_of, rows))
    assert [(row.trial_no, setting_of(row)) for row in rows] == [
        *enumerate(search.draw_settings(SEARCH_SPACE, 10), 1)
    ]
    assert {(row.train_rows, row.test_rows) for row in rows} == {
        (split.train_rows, split.test_rows)
    }
    assert [row for row in rows if row.is_best] == [
        max(rows, key=lambda row: row.roc_auc)
    ]
    assert (
        min(row.roc_auc for row in rows) >= 0.8
        and max(row.roc_auc for row in rows) >= 0.85
    )
    assert counted == [split.train_rows]


def test_nested_search_evaluates_only_best_trial_on_test_set(
    spark, medium_dir, medium_split, counted
):
    rows = training.nested_holdout_search(spark, medium_dir).collect()
    split = medium_split
    [best_trial] = [row for row in rows if row.is_best or row.test_auc is not None]
    assert (
        best_trial == max(rows, key=lambda row: row.selection_auc)
        and best_trial.test_auc >= 0.85
    )
    assert (
        best_trial.selection_rows
        == -(-split.train_rows // 5)
        == split.train_rows - best_trial.fit_rows
    )
    assert counted == [best_trial.fit_rows]


def test_adaptive_search_uses_full_production_trial_budget(spark, medium_dir, fits):
    rows = training.adaptive_search(spark, medium_dir).collect()
    assert (
        len(set(map(setting_of, rows))) == len(fits) == 30
        and rows[-1].best_so_far >= 0.85
    )
    assert [row.chosen_by for row in rows] == ["random"] * 10 + ["earlier_scores"] * 20
    assert [row.best_so_far for row in rows] == list(
        np.maximum.accumulate([row.roc_auc for row in rows])
    )


def test_successive_halving_advances_top_candidates_each_round(
    spark, medium_dir, medium_split, fits
):
    rows = training.halving_search(spark, medium_dir).collect()
    split = medium_split
    rounds = [
        [row for row in rows if row.round_no == round_no] for round_no in (1, 2, 3)
    ]
    assert len(fits) == 52 and rounds[2][0].roc_auc >= 0.85
    class_sizes = collect_column(split.train.groupBy("label").count(), "count")
    for round_rows, num_candidates, sample_divisor in zip(
        rounds, (36, 12, 4), (9, 3, 1)
    ):
        assert [row.round_rank for row in round_rows] == list(
            range(1, num_candidates + 1)
        )
        assert round_rows == sorted(
            round_rows, key=lambda row: (-row.roc_auc, setting_of(row))
        )
        assert {row.fit_rows for row in round_rows} == {
            sum(-(-size // sample_divisor) for size in class_sizes)
        }
    for previous_round, next_round in zip(rounds, rounds[1:]):
        assert set(map(setting_of, next_round)) == set(
            map(setting_of, previous_round[: len(next_round)])
        )


def test_training_job_scores_all_passengers_with_registered_model(
    spark, medium_dir, medium_split, warehouse, monkeypatch
):
    train_dfs = []
    original_training_vectors = search.training_vectors
    monkeypatch.setattr(
        search,
        "training_vectors",
        lambda df: train_dfs.append(df) or original_training_vectors(df),
    )
    monkeypatch.setattr(training, "scratch_warehouse", lambda *_: warehouse)
    predictions_df = training.training_job(spark, medium_dir)
    registry = ModelStore(warehouse).registry()

    [forest], [train_df] = registry.forests(registry.entries).values(), train_dfs
    assert_same_rows(
        predictions_df,
        build_predictions_table(forest, passenger_features(spark, medium_dir)),
    )
    test_ids = set(collect_column(medium_split.test, "passenger_id"))
    assert train_df.count() == medium_split.train_rows and test_ids.isdisjoint(
        collect_column(train_df, "passenger_id")
    )
    assert (
        compute_auc(
            [row for row in predictions_df.collect() if row.passenger_id in test_ids]
        )
        >= 0.85
    )


def test_daily_retrain_promotes_first_model_version(spark, medium_dir, fits, counted):
    metrics = {
        row.metric: row
        for row in training.daily_retrain_job(spark, medium_dir).collect()
    }
    num_records = run_sql(f"WITH {RECORD_VIEWS} FROM records", medium_dir).num_rows
    assert {
        (row.model_version, row.promoted, row.feature_rows) for row in metrics.values()
    } == {("1", True, num_records)}
    assert (
        len(metrics) == 5
        and len(fits) == 10
        and metrics["roc_auc"].metric_value >= 0.85
    )
    assert counted == [metrics["roc_auc"].train_rows]


def test_outcome_retrain_holds_out_one_fifth_of_labelled_requests(
    spark, medium_dir, medium_split, counted
):
    metrics = {
        row.metric: row
        for row in training.outcome_retrain_job(spark, medium_dir).collect()
    }
    has_label = "request_id IN (SELECT request_id FROM request_outcomes WHERE survived IN (0, 1))"
    num_labelled = run_sql(
        f"WITH {REQUEST_VIEWS} FROM requests WHERE is_valid AND {has_label}", medium_dir
    ).num_rows
    test_size = -(-num_labelled // 5)
    assert {row[-2:] for row in metrics.values()} == {
        (medium_split.train_rows + num_labelled - test_size, test_size)
    }
    assert (
        metrics["roc_auc"].metric_value >= 0.84
        and metrics["accuracy"].metric_value >= 0.75
    )
    assert counted == [metrics["roc_auc"].train_rows]


def test_packaged_model_returns_all_records_and_scores_complete_ones(spark, medium_dir):
    rows = training.packaged_model_job(spark, medium_dir).collect()
    records = run_sql(f"WITH {RECORD_VIEWS} FROM records", medium_dir)
    assert sorted(row.line_id for row in rows) == sorted(records["line_id"].to_pylist())
    assert all(
        row.is_complete == (row.probability is not None) == (row.prediction is not None)
        for row in rows
    )
    assert compute_auc([row for row in rows if row.is_complete]) >= 0.85


def test_cross_validation_scores_each_passenger_once(
    spark, medium_dir, medium_split, counted
):
    rows = training.cross_validated_forest(spark, medium_dir).collect()
    split = medium_split
    assert sorted(row.passenger_id for row in rows) == sorted(
        collect_column(split.rows, "passenger_id")
    )
    assert all(
        compute_auc([row for row in rows if row.fold_no == fold_no]) >= 0.85
        for fold_no in range(1, 6)
    )
    assert sorted(counted) == sorted(
        sum(row.fold_no != fold_no for row in rows) for fold_no in range(1, 6)
    )


def test_cross_validation_cannot_learn_random_labels(spark, awkward_dir):
    assert (
        compute_auc(training.cross_validated_forest(spark, awkward_dir).collect()) < 0.6
    )


def test_learning_curve_sample_sizes_increase_to_full_training_set(
    spark, medium_dir, medium_split, counted
):
    rows = training.learning_curve(spark, medium_dir).collect()
    split = medium_split
    class_sizes = collect_column(split.train.groupBy("label").count(), "count")
    sizes = [
        (percent, sum(-(-size * percent // 100) for size in class_sizes))
        for percent in (5, 10, 25, 50, 100)
    ]
    assert [row[:2] for row in rows] == sizes
    assert all(
        row.test_rows == split.test_rows and row.fit_auc > row.test_auc >= 0.8
        for row in rows
    )
    assert rows[-1].test_auc >= 0.85
    assert sorted(counted) == [row.fit_rows for row in rows]


def test_feature_elimination_drops_four_least_important_features_per_round(
    spark, medium_dir
):
    rows = training.input_elimination(spark, medium_dir).collect()
    expected_features = set(INPUT_NAMES)
    for round_no in range(1, 6):
        ranking = [row for row in rows if row.round_no == round_no]
        assert {row.input_name for row in ranking} == expected_features
        assert ranking == sorted(
            ranking, key=lambda row: (-row.importance, row.input_name)
        )
        assert (
            sum(row.importance for row in ranking) == pytest.approx(1)
            and ranking[0].test_auc > 0.75
        )
        expected_features = {row.input_name for row in ranking[:-4]}
    assert len(rows) == 60 and all(
        row.test_auc >= 0.85 for row in rows if row.round_no <= 2
    )


def test_logistic_baseline_matches_newton_method_solution(spark, small_dir, split):
    train_rows, test_rows = (
        assemble_inputs(df).collect() for df in (split.train, split.test)
    )
    feature_std = np.std([row.inputs for row in train_rows], axis=0, ddof=1)

    def build_design_matrix(rows):
        return np.column_stack(
            [np.ones(len(rows)), np.array([row.inputs for row in rows]) / feature_std]
        )

    x = build_design_matrix(train_rows)
    labels = np.array([row.label for row in train_rows])
    penalty = np.diag([0.0] + [0.01] * len(INPUT_NAMES))
    weights = np.zeros(x.shape[1])
    for _ in range(20):
        probabilities = 1 / (1 + np.exp(-x @ weights))
        hessian = x.T * (probabilities * (1 - probabilities)) @ x / len(x) + penalty
        weights -= np.linalg.solve(
            hessian, x.T @ (probabilities - labels) / len(x) + penalty @ weights
        )

    actual = dict(training.logistic_baseline(spark, small_dir).drop("label").collect())
    expected = dict(
        zip(
            (row.passenger_id for row in test_rows),
            1 / (1 + np.exp(-build_design_matrix(test_rows) @ weights)),
        )
    )
    assert actual == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    "query",
    [
        training.training_job,
        training.daily_retrain_job,
        training.outcome_retrain_job,
        training.packaged_model_job,
        training.train_forest,
        training.forest_search,
        training.nested_holdout_search,
        training.adaptive_search,
        training.halving_search,
        training.cross_validated_forest,
        training.learning_curve,
        training.input_elimination,
        training.logistic_baseline,
    ],
)
def test_empty_training_set_returns_no_rows(spark, no_rows_dir, query):
    assert query(spark, no_rows_dir).collect() == []
