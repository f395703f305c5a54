"""Queries that train new models. Each returns an empty DataFrame when there is no training data."""

from __future__ import annotations

import logging
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from coppice.config import (
    DEFAULT_HYPERPARAMETERS,
    METRICS,
    SEED,
    HYPERPARAMETER_COLUMNS,
    Environment,
)
from coppice.errors import ValidationFailedError, EmptyTrainingSetError
from coppice.jobs.deployment import ENDPOINTS
from coppice.jobs.features import FEATURES
from coppice.jobs.outcome_retraining import run_outcome_retraining
from coppice.jobs.packaging import run_packaging_job
from coppice.jobs.retraining import retraining_summary, run_retraining
from coppice.jobs.scoring import Model
from coppice.jobs.training import run_training_job
from coppice.operators import search, studies, training
from coppice.operators.features import INPUT_NAMES, filter_usable_rows
from coppice.operators.metrics import compute_metrics
from coppice.operators.scoring import PREDICTION_SCHEMA, build_predictions_table
from coppice.operators.split import stratified_split
from coppice.plans.features import passenger_features
from coppice.plans.manifests import read_manifest_lines
from coppice.plans.splits import passenger_holdout
from coppice.runtime import collect_small, create_local_df, materialize, spread
from coppice.sources.experiments import TrialLog
from coppice.sources.manifests import select_valid_records, parse_lines
from coppice.sources.registry import VERSIONS, ModelStore
from coppice.sources.tables import read_environments, read_table
from coppice.sources.warehouse import scratch_schema, scratch_warehouse

log = logging.getLogger(__name__)

MODEL_NAME = "survival_forest"
_GATE_COLUMNS = "metric string, model_version string, metric_value double, threshold double, passed boolean, promoted boolean"


def training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job on the passenger table and return the best model's predictions for all passengers."""
    warehouse = scratch_warehouse(spark, "training")
    warehouse.save_table(FEATURES, spread(passenger_features(spark, data_dir)))
    try:
        return run_training_job(
            spark, warehouse.schema_name, "survival", MODEL_NAME
        ).drop("model_version")
    except EmptyTrainingSetError:
        return create_local_df(spark, [], PREDICTION_SCHEMA)


def daily_retrain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three retraining tasks for 'dev' on the manifests and return the new version's validation results."""
    if dev_env := read_environments(spark, data_dir).get("dev"):
        environment = replace(dev_env, schema_name=scratch_schema(spark, "retraining"))
        try:
            return run_retraining(
                spark,
                environment,
                read_manifest_lines(spark, data_dir),
                uuid.uuid4().hex,
            )
        except ValidationFailedError as exc:
            log.warning("%s", exc)
            return retraining_summary(spark, environment)
        except EmptyTrainingSetError as exc:
            log.warning("%s", exc)
    return create_local_df(
        spark,
        [],
        f"{_GATE_COLUMNS}, feature_rows bigint, train_rows bigint, test_rows bigint",
    )


def outcome_retrain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the 'prod' model with labelled live requests, using copies of the registry and the endpoint table."""
    if prod_env := read_environments(spark, data_dir).get("prod"):
        warehouse = scratch_warehouse(spark, "relearning")
        warehouse.save_table(FEATURES, passenger_features(spark, data_dir))
        for table in (VERSIONS, ENDPOINTS):
            warehouse.save_table(table, read_table(spark, data_dir, table))
        requests_df, outcomes_df = (
            read_table(spark, data_dir, table)
            for table in ("scoring_requests", "request_outcomes")
        )
        try:
            environment = replace(prod_env, schema_name=warehouse.schema_name)
            return run_outcome_retraining(
                spark, environment, spread(requests_df), outcomes_df
            )
        except EmptyTrainingSetError as exc:
            log.warning("%s", exc)
    return create_local_df(
        spark,
        [],
        f"{_GATE_COLUMNS}, served_version string, train_rows bigint, test_rows bigint",
    )


def packaged_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a forest with its fitted imputation values and score the manifests using only that saved version."""
    empty_df = create_local_df(
        spark,
        [],
        "line_id bigint, passenger_id bigint, label int, age double, fare double, is_complete boolean, "
        "prediction int, probability double",
    )
    warehouse = scratch_warehouse(spark, "package")
    try:
        version = run_packaging_job(
            spark,
            warehouse.schema_name,
            MODEL_NAME,
            read_table(spark, data_dir, "passengers"),
        )
    except EmptyTrainingSetError:
        return empty_df
    model = Model(
        version, ModelStore(warehouse).registry().forests([version])[version.version_id]
    )
    records_df = select_valid_records(
        parse_lines(read_manifest_lines(spark, data_dir)), keep=["line_id"]
    )
    return model.score_records(records_df).select(empty_df.columns)


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest with the default hyperparameters, save it, and score the holdout set with the reloaded model."""
    split = passenger_holdout(spark, data_dir)
    if not split.train_rows:
        return create_local_df(spark, [], PREDICTION_SCHEMA)
    store = ModelStore(scratch_warehouse(spark, "forest"))
    forest = training.train_forest(split.train)
    version = store.register(
        MODEL_NAME, forest, DEFAULT_HYPERPARAMETERS, uuid.uuid4().hex, split.train
    )
    return build_predictions_table(
        store.registry().forests([version])[version.version_id], spread(split.test)
    )


def forest_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten hyperparameter trials, log each trial's holdout ROC AUC, and register the best forest."""
    schema = f"trial_no int, {HYPERPARAMETER_COLUMNS}, train_rows bigint, test_rows bigint, roc_auc double, is_best boolean"
    split = passenger_holdout(spark, data_dir)
    if not split.train_rows:
        return create_local_df(spark, [], schema)
    warehouse = scratch_warehouse(spark, "search")
    run_id = uuid.uuid4().hex
    result = search.tune(
        split.train, split.test, log=TrialLog(warehouse, "survival", run_id)
    )
    best_trial, forest = search.get_best_model(result)
    ModelStore(warehouse).register(
        MODEL_NAME, forest, best_trial.setting, run_id, split.train
    )
    row_counts = (split.train_rows, split.test_rows)
    rows = [
        (
            trial.trial_no,
            *trial.setting,
            *row_counts,
            trial.roc_auc,
            trial == best_trial,
        )
        for trial in result.trials
    ]
    return create_local_df(spark, rows, schema)


def nested_holdout_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ten trials on a 20% validation split of the training set, then evaluate only the best on the holdout."""
    schema = (
        f"trial_no int, {HYPERPARAMETER_COLUMNS}, fit_rows bigint, selection_rows bigint, test_rows bigint, "
        "selection_auc double, is_best boolean, test_auc double"
    )
    outer_split = passenger_holdout(spark, data_dir)
    inner_split = stratified_split(materialize(outer_split.train), seed=SEED + 1)
    if not inner_split.train_rows:
        return create_local_df(spark, [], schema)
    result = search.tune(inner_split.train, inner_split.test)
    best_trial, forest = search.get_best_model(result)
    test_auc = search.compute_binned_holdout_auc(
        {best_trial.trial_no: forest}, spread(outer_split.test)
    )
    row_counts = (inner_split.train_rows, inner_split.test_rows, outer_split.test_rows)
    rows = [
        (
            trial.trial_no,
            *trial.setting,
            *row_counts,
            trial.roc_auc,
            trial == best_trial,
            test_auc.get(trial.trial_no),
        )
        for trial in result.trials
    ]
    return create_local_df(spark, rows, schema)


def adaptive_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune hyperparameters with the production trial budget, guided by earlier scores, and register the best forest."""
    schema = f"trial_no int, {HYPERPARAMETER_COLUMNS}, chosen_by string, roc_auc double, best_so_far double, is_best boolean"
    split = passenger_holdout(spark, data_dir)
    if not split.train_rows:
        return create_local_df(spark, [], schema)
    prod_env = read_environments(spark, data_dir).get("prod") or Environment.preset(
        "prod"
    )
    warehouse = scratch_warehouse(spark, "search")
    run_id = uuid.uuid4().hex
    trial_log = TrialLog(warehouse, prod_env.experiment, run_id)
    result = search.tune_adaptively(
        split.train, split.test, max_evals=prod_env.max_evals, log=trial_log
    )
    best_trial, forest = search.get_best_model(result)
    ModelStore(warehouse).register(
        MODEL_NAME, forest, best_trial.setting, run_id, split.train
    )
    rows = [
        (
            trial.trial_no,
            *trial.setting,
            "random" if trial.trial_no <= search.RANDOM_START else "earlier_scores",
            trial.roc_auc,
            search.rank_trials(result.trials[: trial.trial_no])[0].roc_auc,
            trial == best_trial,
        )
        for trial in result.trials
    ]
    return create_local_df(spark, rows, schema)


def halving_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all 36 configurations by successive halving on growing training samples and register the best forest."""
    schema = f"round_no int, round_rank int, {HYPERPARAMETER_COLUMNS}, fit_rows bigint, roc_auc double"
    split = passenger_holdout(spark, data_dir)
    if not split.train_rows:
        return create_local_df(spark, [], schema)
    rounds = search.tune_by_halving(split.train, split.test)
    best_trial, forest = search.get_best_model(rounds[-1][1])
    store = ModelStore(scratch_warehouse(spark, "search"))
    store.register(
        MODEL_NAME, forest, best_trial.setting, uuid.uuid4().hex, split.train
    )
    rows = [
        (round_no, rank, *trial.setting, fit_rows, trial.roc_auc)
        for round_no, (fit_rows, result) in enumerate(rounds, start=1)
        for rank, trial in enumerate(search.rank_trials(result.trials), start=1)
    ]
    return create_local_df(spark, rows, schema)


def cross_validated_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold scores for labelled passengers from five stratified folds, and save the per-fold metrics."""
    warehouse = scratch_warehouse(spark, "folds")
    scored_df = studies.compute_out_of_fold_scores(
        filter_usable_rows(passenger_features(spark, data_dir))
    )
    columns = ["passenger_id", "label", "fold_no", "prediction", "probability"]
    fold_scores_df = warehouse.save_table("fold_scores", scored_df.select(columns))
    metrics_df = warehouse.save_table(
        "fold_metrics",
        compute_metrics(fold_scores_df, ["fold_no"]).select("fold_no", *METRICS),
    )
    for fold_metrics in sorted(collect_small(metrics_df)):
        log.info("Out-of-fold metrics: %s", fold_metrics.asDict())
    return fold_scores_df


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the learning curve to show whether more training data improves the forest."""
    return studies.compute_learning_curve(passenger_holdout(spark, data_dir))


def input_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run feature elimination to find how many of the 20 input features the forest needs."""
    return studies.eliminate_inputs(passenger_holdout(spark, data_dir))


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic regression baseline, save its weights and metrics, and return its holdout scores."""
    split = passenger_holdout(spark, data_dir)
    if len(split.train_classes) < 2:
        return create_local_df(
            spark, [], "passenger_id bigint, label int, probability double"
        )
    model = training.train_logistic(split.train)
    scored_df = training.predict_logistic(model, split.test)

    warehouse = scratch_warehouse(spark, "baseline")
    weights = [
        ("(intercept)", model.intercept),
        *zip(INPUT_NAMES, model.coefficients.toArray()),
    ]
    warehouse.save_table(
        "baseline_weights",
        create_local_df(spark, weights, "input_name string, weight double"),
    )
    [metrics] = collect_small(
        warehouse.save_table(
            "baseline_metrics", compute_metrics(scored_df).select(*METRICS)
        )
    )
    log.info(
        "Baseline metrics: %s; weights are in %s.",
        metrics.asDict(),
        warehouse.name("baseline_weights"),
    )
    return scored_df.select("passenger_id", "label", "probability")
