"""Queries that apply, evaluate, deploy and explain the saved models."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coppice.config import METRICS
from coppice.forest import Forest
from coppice.jobs.deployment import ENDPOINTS, deploy
from coppice.jobs.features import FEATURES
from coppice.jobs.scoring import PREDICTIONS, Model, load_models, save_predictions
from coppice.jobs.upserts import upsert_predictions
from coppice.jobs.validation import validate_and_promote
from coppice.operators import importance, what_if
from coppice.operators.features import INPUT_NAMES, assemble_inputs, build_features
from coppice.operators.scoring import (
    PREDICTION_COLUMNS,
    PREDICTION_SCHEMA,
    predict_probabilities,
    evaluate,
)
from coppice.operators.shapley import compute_shapley_values
from coppice.operators.uncertainty import compare_paired
from coppice.plans.features import passenger_features
from coppice.plans.splits import passenger_holdout
from coppice.runtime import run_concurrently, create_local_df, materialize, spread
from coppice.sources.registry import ModelStore, Registry, ModelVersion
from coppice.sources.tables import read_environments, read_table
from coppice.sources.warehouse import scratch_warehouse

PRODUCTION = "prod"


def validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each environment's latest version, promoting those that pass in a copy of the registry."""
    store = ModelStore(scratch_warehouse(spark, "validation")).copy_from(
        Registry.read(spark, data_dir)
    )
    environments = list(read_environments(spark, data_dir).values())
    return validate_and_promote(
        store, passenger_features(spark, data_dir), environments
    )


def deployment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy each environment's selected version to a copy of the endpoint table."""
    warehouse = scratch_warehouse(spark, "deployment")
    warehouse.save_table(ENDPOINTS, read_table(spark, data_dir, ENDPOINTS))
    return deploy(
        warehouse,
        Registry.read(spark, data_dir),
        read_environments(spark, data_dir).values(),
    )


def bulk_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each environment's predictions table using its selected version, and return their union."""
    models = load_models(
        Registry.read(spark, data_dir),
        list(read_environments(spark, data_dir).values()),
    )
    features = materialize(_load_repartitioned_features(spark, data_dir))

    def score_environment(env_name: str) -> DataFrame:
        predictions = save_predictions(
            scratch_warehouse(spark, "scoring"), features, models[env_name]
        )
        return predictions.withColumn("env_name", F.lit(env_name))

    tables = run_concurrently(
        spark, [partial(score_environment, env_name) for env_name in models]
    )
    schema = "env_name string, passenger_id bigint, model_version string, label int, prediction int, probability double"
    return reduce(DataFrame.unionByName, tables, create_local_df(spark, [], schema))


def predictions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the production model's predictions, then upsert them from the passenger change records."""
    if not (model := load_production_model(spark, data_dir)):
        return create_local_df(spark, [], f"{PREDICTION_SCHEMA}, rescored boolean")
    warehouse = scratch_warehouse(spark, "refresh")
    run_concurrently(
        spark,
        [
            lambda: warehouse.save_table(FEATURES, passenger_features(spark, data_dir)),
            lambda: warehouse.save_table(
                PREDICTIONS, model.score(_load_repartitioned_features(spark, data_dir))
            ),
        ],
    )
    upserted_df = upsert_predictions(
        warehouse, read_table(spark, data_dir, "passenger_changes"), model
    )
    return upserted_df.select(*PREDICTION_COLUMNS, "rescored")


def evaluate_stored_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every version with stored trees on the current test set, ranking by ROC AUC within each model."""
    registry = Registry.read(spark, data_dir)
    metrics = _evaluate_all_versions(registry, data_dir, evaluate)
    version_number = F.col("model_version").cast("int")
    rank_window = Window.partitionBy("model_name").orderBy(
        F.desc_nulls_last("roc_auc"), version_number
    )
    return metrics.join(registry.names(), "version_id").select(
        "model_name",
        "model_version",
        F.col("row_count").alias("test_rows"),
        *METRICS,
        F.row_number().over(rank_window).alias("auc_rank"),
        "is_champion",
    )


def champion_vs_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's latest version to its Champion on the same test set, with the AUC gap's standard error."""
    registry = Registry.read(spark, data_dir)
    champions = sorted(
        {registry.champion(version.model_name) for version in registry.entries} - {None}
    )
    pairs = [
        (old, new)
        for old in champions
        if (new := registry.latest(old.model_name)) != old
    ]
    forests, test_df = _load_forests_and_test_rows(
        registry, [version for pair in pairs for version in pair], data_dir
    )
    pairs = [
        pair for pair in pairs if all(version.version_id in forests for version in pair)
    ]

    scores = predict_probabilities(
        [forests[version.version_id] for pair in pairs for version in pair], test_df
    )
    pair_ids = F.lit(list(range(len(pairs)))).cast("array<int>")
    paired_scores = (
        test_df.select("label", scores.alias("scores"))
        .withColumn("duel", F.explode(pair_ids))
        .selectExpr(
            "duel",
            "label",
            "get(scores, 2 * duel) AS champion",
            "get(scores, 2 * duel + 1) AS challenger",
        )
    )
    pair_metadata = create_local_df(
        spark,
        [
            (pair_id, old.model_name, old.model_version, new.model_version)
            for pair_id, (old, new) in enumerate(pairs)
        ],
        "duel int, model_name string, champion_version string, challenger_version string",
    )
    return pair_metadata.join(
        compare_paired(paired_scores, "duel", "champion", "challenger"), "duel"
    ).drop("duel")


def forest_size_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test metrics by tree count to show how many trees are needed for scoring."""
    registry = Registry.read(spark, data_dir)
    curve = _evaluate_all_versions(registry, data_dir, what_if.size_curve)
    return curve.join(registry.names(), "version_id").select(
        "model_name",
        "model_version",
        "tree_count",
        "accuracy",
        "roc_auc",
        "changed_count",
    )


def impurity_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute impurity-based feature importances for each saved forest."""
    registry = Registry.read(spark, data_dir)
    importances = importance.compute_impurity_importances(
        registry.trees, registry.versions
    )
    return importances.select(
        "model_name", "model_version", "input_name", "importance", "split_count"
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production model's drop in test accuracy when each feature is permuted."""
    if not (model := load_production_model(spark, data_dir)):
        return create_local_df(
            spark,
            [],
            "input_name string, test_rows bigint, base_accuracy double, accuracy_drop double",
        )
    return importance.compute_permutation_importances(
        model.forest, _load_test_rows(spark, data_dir)
    )


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production model's mean prediction with class, age or fare fixed for all passengers."""
    if not (model := load_production_model(spark, data_dir)):
        stats_schema = (
            "passenger_count bigint, mean_probability double, positive_share double"
        )
        return create_local_df(
            spark, [], f"input_name string, set_value int, {stats_schema}"
        )
    return what_if.compute_partial_dependence(
        model.forest, assemble_inputs(_load_repartitioned_features(spark, data_dir))
    )


def shapley_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each passenger's production model score into a base value and one Shapley value per feature."""
    if not (model := load_production_model(spark, data_dir)):
        shapley_schema = ", ".join(f"from_{name} double" for name in INPUT_NAMES)
        return create_local_df(
            spark,
            [],
            f"passenger_id bigint, probability double, base_value double, {shapley_schema}",
        )
    return compute_shapley_values(
        model.forest, assemble_inputs(_load_repartitioned_features(spark, data_dir))
    )


def load_production_model(spark: SparkSession, data_dir: str) -> Model | None:
    """Load the model used by the 'prod' environment, or return None if there is none."""
    environment = read_environments(spark, data_dir).get(PRODUCTION)
    return environment and load_models(
        Registry.read(spark, data_dir), [environment]
    ).get(PRODUCTION)


def _load_repartitioned_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_features(spread(read_table(spark, data_dir, "passengers")))


def _load_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(passenger_holdout(spark, data_dir).test)


def _evaluate_all_versions(
    registry: Registry,
    data_dir: str,
    evaluate_fn: Callable[[Mapping[int, Forest], DataFrame], DataFrame],
) -> DataFrame:
    """Evaluate the forests on the test set in batches, materializing each result before the next batch is broadcast."""
    test_df = _load_test_rows(registry.trees.sparkSession, data_dir)
    results = []
    for forests in registry.forests_in_groups():
        results[-1:] = map(materialize, results[-1:])
        results.append(evaluate_fn(forests, test_df))
    return reduce(DataFrame.union, results)


def _load_forests_and_test_rows(
    registry: Registry, versions: list[ModelVersion], data_dir: str
) -> list:
    spark = registry.trees.sparkSession
    return run_concurrently(
        spark,
        [
            partial(registry.forests, versions),
            partial(_load_test_rows, spark, data_dir),
        ],
    )
