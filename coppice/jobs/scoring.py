"""Batch scoring of a feature table with a registered model."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.config import Environment
from coppice.errors import NotFoundError
from coppice.forest import Forest
from coppice.jobs.deployment import choose_version, with_pinned_version
from coppice.jobs.features import FEATURES, report_incomplete
from coppice.operators.features import (
    DEFAULT_FILL_VALUES,
    build_features,
    check_signature,
    is_complete,
    get_lineage_columns,
)
from coppice.operators.scoring import (
    build_predictions_table,
    predict_routed_probability,
    with_prediction,
)
from coppice.runtime import run_concurrently
from coppice.sources.registry import ModelStore, Registry, ModelVersion
from coppice.sources.warehouse import Warehouse

PREDICTIONS = "predictions"


class Model(NamedTuple):
    """A registered model version and its forest."""

    version: ModelVersion
    forest: Forest

    def score(self, features: DataFrame) -> DataFrame:
        """Validate `features` against the signature and score complete rows, adding version and lineage columns."""
        check_signature(features, self.version.input_names, self.version.input_types)
        model_version = F.lit(self.version.model_version).alias("model_version")
        return build_predictions_table(
            self.forest, features, [model_version, *get_lineage_columns(features)]
        )

    def features_of(self, raw_df: DataFrame) -> DataFrame:
        """Build features from raw records using the fill values this version was trained with."""
        return build_features(
            raw_df,
            DEFAULT_FILL_VALUES | dict(self.version.fills),
            keep=get_lineage_columns(raw_df),
        )

    def score_records(self, raw_df: DataFrame) -> DataFrame:
        """Return features and `is_complete` for each raw record, plus `prediction` and `probability` if complete."""
        features = self.features_of(raw_df)
        check_signature(features, self.version.input_names, self.version.input_types)
        flagged_df = features.withColumn(
            "is_complete", is_complete(features, self.version.input_names)
        )
        probability = predict_routed_probability(
            {0: self.forest}, flagged_df, F.when(F.col("is_complete"), 0)
        )
        return with_prediction(flagged_df.withColumn("probability", probability))


def run_scoring_job(
    spark: SparkSession, environment: Environment, version: str | None = None
) -> DataFrame:
    """Overwrite the environment's predictions table. `version` defaults to the one the environment would deploy."""
    warehouse = Warehouse(spark, environment.schema_name)
    model = load_model(
        ModelStore(warehouse).registry(), with_pinned_version(environment, version)
    )
    return save_predictions(warehouse, warehouse.load_table(FEATURES), model)


def score_with_saved_model(
    features: DataFrame,
    registry: Registry,
    environment: Environment,
    version: str | None = None,
) -> DataFrame:
    """Score batch or streaming features without saving the result. Resolves the version like `run_scoring_job`."""
    return load_model(registry, with_pinned_version(environment, version)).score(
        features
    )


def save_predictions(
    warehouse: Warehouse, features: DataFrame, model: Model
) -> DataFrame:
    """Overwrite and return the predictions table, and report the rows skipped as incomplete."""
    predictions = model.score(features)
    saved_predictions, _ = run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.save_table(PREDICTIONS, predictions),
            lambda: report_incomplete(warehouse, features),
        ],
    )
    return saved_predictions


def load_model(registry: Registry, environment: Environment) -> Model:
    """Load the environment's model. Raises `NotFoundError` if it has no version or the version's trees are missing."""
    if model := load_models(registry, [environment]).get(environment.env_name):
        return model
    raise NotFoundError(
        f"Environment {environment.env_name} has no version of {environment.model_name} to score with."
    )


def load_models(
    registry: Registry, environments: Iterable[Environment]
) -> dict[str, Model]:
    """Load models keyed by environment name, skipping environments that have none."""
    choices = {
        environment.env_name: choose_version(registry, environment)
        for environment in environments
    }
    versions = {
        env_name: choice.version for env_name, choice in choices.items() if choice
    }
    forests = registry.forests(versions.values())
    return {
        env_name: Model(version, forests[version.version_id])
        for env_name, version in versions.items()
        if version.version_id in forests
    }
