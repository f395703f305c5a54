"""Register a model with the typed signature and fitted fill values needed to score raw records."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.config import DEFAULT_HYPERPARAMETERS, Hyperparameters
from coppice.operators.features import (
    DEFAULT_FILL_VALUES,
    build_features,
    filter_usable_rows,
)
from coppice.operators.profiling import compute_medians
from coppice.operators.split import split_holdout
from coppice.operators.training import train_forest
from coppice.runtime import collect_small
from coppice.sources.registry import ModelStore, ModelVersion
from coppice.sources.warehouse import Warehouse


def run_packaging_job(
    spark: SparkSession,
    schema_name: str,
    model_name: str,
    raw: DataFrame,
    params: Hyperparameters = DEFAULT_HYPERPARAMETERS,
    run_id: str | None = None,
) -> ModelVersion:
    """Fit age and fare medians, then a forest, on the training split of `raw`, and register them as a model version.

    A column with no finite values keeps its default fill value. Use `Model.score_records` to score with the version.
    """
    split = split_holdout(
        build_features(raw.withColumn("record", F.struct("*")), keep=["record"])
    )
    records = split.train.select("record.*")
    fill_values = DEFAULT_FILL_VALUES | dict(
        collect_small(compute_medians(records, list(DEFAULT_FILL_VALUES)))
    )
    train = filter_usable_rows(build_features(records, fill_values))
    store = ModelStore(Warehouse(spark, schema_name))
    return store.register(
        model_name,
        train_forest(train, params),
        params,
        run_id or uuid.uuid4().hex,
        train,
        fill_values,
    )
