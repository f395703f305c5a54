"""Second retraining task: tune a forest, register the best model and score the feature table with it."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.config import METRICS, SEED, TEST_SIZE, Trial
from coppice.jobs.features import FEATURES
from coppice.jobs.scoring import Model, save_predictions
from coppice.operators.scoring import evaluate
from coppice.operators.search import get_best_model, tune
from coppice.operators.split import Split, split_holdout
from coppice.runtime import run_concurrently
from coppice.sources.experiments import TrialLog
from coppice.sources.registry import ModelStore
from coppice.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TRAINING_RUNS = "training_runs"


def run_training_job(
    spark: SparkSession,
    schema_name: str,
    experiment_name: str,
    model_name: str,
    max_evals: int = 10,
    run_id: str | None = None,
    test_size: float = TEST_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Train on the schema's saved feature table and return the new predictions table.

    Writes trials to `trials`, the best trial's hyperparameters and five holdout metrics to `training_runs`, and five
    training rows to `input_examples`. Pass the `run_id` of an interrupted run to resume it without repeating trials
    or registering the model twice.
    """
    run_id = run_id or uuid.uuid4().hex
    warehouse = Warehouse(spark, schema_name)
    features = warehouse.load_table(FEATURES)
    split = split_holdout(features, test_size, seed)

    trial_log = TrialLog(warehouse, experiment_name, run_id)
    best_trial, forest = get_best_model(
        tune(split.train, split.test, max_evals=max_evals, log=trial_log, seed=seed)
    )
    model = Model(
        ModelStore(warehouse).register(
            model_name, forest, best_trial.setting, run_id, split.train
        ),
        forest,
    )
    log.info(
        "Registered %s version %s: %s, ROC AUC %s.",
        model_name,
        model.version.model_version,
        *best_trial[1:],
    )
    predictions, _ = run_concurrently(
        spark,
        [
            lambda: save_predictions(warehouse, features, model),
            lambda: record_run(
                warehouse, experiment_name, run_id, model, best_trial, split
            ),
        ],
    )
    return predictions


def record_run(
    warehouse: Warehouse,
    experiment_name: str,
    run_id: str,
    model: Model,
    trial: Trial,
    split: Split,
) -> None:
    """Idempotently append a version's hyperparameters, split sizes and five test metrics to `training_runs`."""
    run_metadata = {
        "experiment_name": experiment_name,
        "run_id": run_id,
        "model_name": model.version.model_name,
        "model_version": model.version.model_version,
        "trial_no": trial.trial_no,
        **trial.setting._asdict(),
    }
    run_df = warehouse.spark.range(1).select(
        F.lit(model.version.version_id).alias("version_id"),
        *(F.lit(value).alias(name) for name, value in run_metadata.items()),
        F.lit(split.train_rows).cast("bigint").alias("train_rows"),
        F.lit(split.test_rows).cast("bigint").alias("test_rows"),
    )
    metrics_df = evaluate({model.version.version_id: model.forest}, split.test).select(
        "version_id", *METRICS
    )
    summary_df = run_df.join(metrics_df, "version_id", "left")
    warehouse.append_once(
        TRAINING_RUNS, summary_df, {"version_id": model.version.version_id}
    )
