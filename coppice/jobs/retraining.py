"""The scheduled end-to-end retraining pipeline: feature engineering, training and validation."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.config import Environment
from coppice.errors import JobError
from coppice.jobs.features import FEATURES, run_feature_job
from coppice.jobs.training import TRAINING_RUNS, run_training_job
from coppice.jobs.validation import REPORT, run_validation_job
from coppice.sources.folders import Folder
from coppice.sources.registry import stable_id
from coppice.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_retraining(
    spark: SparkSession,
    environment: Environment,
    lines: DataFrame,
    run_id: str | None = None,
) -> DataFrame:
    """Retrain and validate the environment's model from manifest lines, writing only to the environment's schema.

    Each task writes a success marker. If the last run was interrupted, it resumes from its first unfinished task.
    If it succeeded or raised a `JobError`, a new run starts. Pass `run_id` to start or resume a specific run instead.
    Raises `ValidationFailedError` if the version does not meet the acceptance thresholds.
    """
    runs_dir = (
        Warehouse(spark, environment.schema_name).folder
        / "_runs"
        / str(stable_id(environment.model_name))
    )
    run_id = run_id or _find_unfinished_run(runs_dir) or uuid.uuid4().hex
    runs_dir.write_note("latest", run_id)
    tasks = {
        "features": lambda: run_feature_job(spark, environment.schema_name, lines),
        "training": lambda: train_for_environment(spark, environment, run_id),
        "validation": lambda: run_validation_job(spark, environment),
    }
    marker_dir = runs_dir / str(stable_id(run_id))
    try:
        for name, task in tasks.items():
            if (marker_dir / name).exists():
                log.info("Run %s has already finished its %s task.", run_id, name)
                continue
            task()
            (marker_dir / name).create()
    except JobError:
        (marker_dir / "ended").create()
        raise
    (marker_dir / "ended").create()
    return retraining_summary(spark, environment)


def train_for_environment(
    spark: SparkSession, env: Environment, run_id: str | None = None
) -> DataFrame:
    """Run the training job with the environment's resource names, trial limit and split configuration."""
    names = env.schema_name, env.experiment, env.model_name
    return run_training_job(
        spark, *names, env.max_evals, run_id, env.test_size, env.seed
    )


def retraining_summary(spark: SparkSession, environment: Environment) -> DataFrame:
    """Return the environment's latest validation report with the feature table, train and test row counts."""
    warehouse = Warehouse(spark, environment.schema_name)
    runs = warehouse.load_table(TRAINING_RUNS).filter(
        F.col("model_name") == environment.model_name
    )
    feature_rows = F.lit(warehouse.load_table(FEATURES).count()).cast("bigint")
    row_counts = runs.select(
        "model_version", feature_rows.alias("feature_rows"), "train_rows", "test_rows"
    )
    report = warehouse.load_table(REPORT).drop("env_name")
    return report.join(row_counts, "model_version").select(
        *report.columns, *row_counts.columns[1:]
    )


def _find_unfinished_run(runs_dir: Folder) -> str | None:
    latest_run_id = (
        runs_dir.read_note("latest") if (runs_dir / "latest").exists() else None
    )
    return (
        None
        if latest_run_id
        and (runs_dir / str(stable_id(latest_run_id)) / "ended").exists()
        else latest_run_id
    )
