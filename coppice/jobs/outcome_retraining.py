"""Retrain on scoring requests with ground-truth outcomes, and deploy the new version if it passes validation."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.config import DEFAULT_HYPERPARAMETERS, Environment, Hyperparameters, Trial
from coppice.jobs.deployment import load_endpoints, run_deployment_job
from coppice.jobs.features import FEATURES
from coppice.jobs.scoring import Model
from coppice.jobs.training import record_run
from coppice.jobs.validation import REPORT, validate_versions
from coppice.operators.features import INPUT_NAMES
from coppice.operators.monitoring import label_requests
from coppice.operators.split import Split, split_holdout, stratified_split
from coppice.operators.training import train_forest
from coppice.runtime import materialize
from coppice.sources.registry import ModelStore
from coppice.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_outcome_retraining(
    spark: SparkSession,
    environment: Environment,
    requests: DataFrame,
    outcomes: DataFrame,
    params: Hyperparameters = DEFAULT_HYPERPARAMETERS,
    run_id: str | None = None,
) -> DataFrame:
    """Train on the saved features and labelled requests, then validate the new version on held-out requests.

    The version is always registered, but is only promoted to Champion and deployed if it passes. Return the validation
    report with the version that the endpoint serves afterwards and the train and test row counts.
    """
    run_id = run_id or uuid.uuid4().hex
    warehouse = Warehouse(spark, environment.schema_name)
    store = ModelStore(warehouse)
    split = _build_combined_split(
        environment, warehouse.load_table(FEATURES), requests, outcomes
    )
    forest = train_forest(split.train, params, seed=environment.seed)
    version = store.register(
        environment.model_name, forest, params, run_id, split.train
    )
    record_run(
        warehouse,
        environment.experiment,
        run_id,
        Model(version, forest),
        Trial(1, params, None),
        split,
    )

    report = warehouse.save_table(
        REPORT,
        validate_versions(store.registry(), [version], split.test, [environment]),
    )
    if report.filter("promoted").isEmpty():
        log.warning(
            "%s version %s failed its gate, and is not deployed.",
            version.model_name,
            version.model_version,
        )
    else:
        store.promote([version])
        run_deployment_job(spark, environment, version.model_version)

    endpoint = (
        load_endpoints(warehouse)
        .filter(F.col("endpoint_name") == environment.endpoint_name)
        .first()
    )
    return report.drop("env_name").withColumns(
        {
            "served_version": F.lit(endpoint and endpoint.model_version).cast("string"),
            "train_rows": F.lit(split.train_rows).cast("bigint"),
            "test_rows": F.lit(split.test_rows).cast("bigint"),
        }
    )


def _build_combined_split(
    environment: Environment,
    features: DataFrame,
    requests: DataFrame,
    outcomes: DataFrame,
) -> Split:
    """Union the passenger and request training sets, using only held-out requests as the test set."""
    passenger_split = split_holdout(features, environment.test_size, environment.seed)
    examples = materialize(label_requests(requests, outcomes))
    request_split = stratified_split(
        examples,
        key="request_id",
        test_size=environment.test_size,
        seed=environment.seed,
    )
    columns = ["split_side", "label", *INPUT_NAMES]
    # A literal split_side lets Spark prune the passenger scan from queries on the test set.
    passenger_train = passenger_split.train.withColumn("split_side", F.lit("train"))
    combined = request_split.rows.select(columns).union(passenger_train.select(columns))
    return Split(
        combined,
        request_split.train_classes + passenger_split.train_classes,
        request_split.test_classes,
    )
