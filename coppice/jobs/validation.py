"""Third retraining task: evaluate the latest version on the holdout set and promote it to Champion if it passes."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from coppice.config import SEED, TEST_SIZE, Environment
from coppice.errors import ValidationFailedError, NotFoundError
from coppice.jobs.features import FEATURES
from coppice.operators.gate import build_gate_report, build_thresholds
from coppice.operators.scoring import evaluate
from coppice.operators.split import split_holdout
from coppice.runtime import collect_small, create_local_df
from coppice.sources.registry import ModelStore, Registry, ModelVersion
from coppice.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REPORT = "validation_report"


def run_validation_job(spark: SparkSession, environment: Environment) -> DataFrame:
    """Validate the latest version in the environment's own schema and return the saved report.

    Raises `ValidationFailedError`, after saving the report, if any metric misses its threshold. Raises
    `NotFoundError` if there is no version to validate.
    """
    warehouse = Warehouse(spark, environment.schema_name)
    report = validate_and_promote(
        ModelStore(warehouse), warehouse.load_table(FEATURES), [environment]
    )
    rows = collect_small(report)
    if not rows:
        raise NotFoundError(
            f"{environment.model_name} has no version with saved trees to validate."
        )
    if failures := [
        f"{row.metric} {row.metric_value} < {row.threshold}"
        for row in rows
        if not row.passed
    ]:
        raise ValidationFailedError(
            f"{environment.model_name} version {rows[0].model_version} failed: {'; '.join(failures)}."
        )
    return report


def validate_and_promote(
    store: ModelStore, features: DataFrame, environments: Sequence[Environment]
) -> DataFrame:
    """Validate multiple environments, save the report and move the Champion alias wherever all metrics pass."""
    registry = store.registry()
    report = store.warehouse.save_table(
        REPORT, validate(registry, features, environments)
    )
    passed_envs = {row.env_name for row in collect_small(report.filter("promoted"))}
    versions_to_promote = {
        registry.latest(env.model_name)
        for env in environments
        if env.env_name in passed_envs
    }
    store.promote(versions_to_promote)
    for version in versions_to_promote:
        log.info(
            "%s version %s is now Champion.", version.model_name, version.model_version
        )
    return report


def validate(
    registry: Registry, features: DataFrame, environments: Sequence[Environment]
) -> DataFrame:
    """Return five report rows, one per metric, for each environment's latest version.

    Environments with the same test size and seed are evaluated in a single pass.
    """
    reports = []
    for split_params in sorted({(env.test_size, env.seed) for env in environments}) or [
        (TEST_SIZE, SEED)
    ]:
        env_group = [
            env for env in environments if (env.test_size, env.seed) == split_params
        ]
        versions = {registry.latest(env.model_name) for env in env_group} - {None}
        reports.append(
            validate_versions(
                registry,
                versions,
                split_holdout(features, *split_params).test,
                env_group,
            )
        )
    return reduce(DataFrame.union, reports)


def validate_versions(
    registry: Registry,
    versions: Collection[ModelVersion],
    test_df: DataFrame,
    environments: Sequence[Environment],
) -> DataFrame:
    """Evaluate each version on `test_df` against the thresholds of the environments that use its model."""
    spark = test_df.sparkSession
    forests = registry.forests(versions)
    versions_df = create_local_df(
        spark,
        [version[:3] for version in versions if version.version_id in forests],
        "version_id bigint, model_name string, model_version string",
    )
    metrics_df = versions_df.join(evaluate(forests, test_df), "version_id", "left")
    return build_gate_report(
        metrics_df.join(build_thresholds(spark, environments), "model_name")
    )
