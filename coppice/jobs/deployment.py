"""Resolve each environment's model version and record it in the endpoint table that scoring streams read."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.config import Environment
from coppice.runtime import create_local_df
from coppice.sources.registry import VersionSelection, ModelStore, Registry
from coppice.sources.tables import SCHEMAS
from coppice.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ENDPOINTS = "serving_endpoints"
LAST_DEPLOYMENT = "last_deployment"

# Compute configuration for deployed endpoints.
WORKLOAD_SIZE = "Small"
SCALE_TO_ZERO = True


def run_deployment_job(
    spark: SparkSession, environment: Environment, version: str | None = None
) -> DataFrame:
    """Deploy `version` to the environment's endpoint, defaulting to the pinned, then Champion, then latest version."""
    warehouse = Warehouse(spark, environment.schema_name)
    return deploy(
        warehouse,
        ModelStore(warehouse).registry(),
        [with_pinned_version(environment, version)],
    )


def deploy(
    warehouse: Warehouse, registry: Registry, environments: Iterable[Environment]
) -> DataFrame:
    """Upsert each environment's selected version into the endpoint table; return all endpoints with the action taken.

    If environments share an endpoint, the first by name takes precedence. The upsert is idempotent.
    """
    rows = {}
    for environment in sorted(
        environments, key=lambda environment: environment.env_name
    ):
        if selection := choose_version(registry, environment):
            config = (
                environment.model_name,
                selection.version.model_version,
                WORKLOAD_SIZE,
                SCALE_TO_ZERO,
            )
            rows.setdefault(
                environment.endpoint_name,
                (environment.endpoint_name, *config, selection.chosen_by),
            )
    updates = create_local_df(
        warehouse.spark, rows.values(), f"{SCHEMAS[ENDPOINTS]}, chosen_by string"
    ).alias("wanted")
    existing = load_endpoints(warehouse).alias("listed")

    is_deployed = F.col("chosen_by").isNotNull()
    action = (
        F.when(~is_deployed, "untouched")
        .when(F.col("listed.model_name").isNull(), "created")
        .otherwise("updated")
    )
    merged = existing.join(updates, "endpoint_name", "full").select(
        "endpoint_name",
        *(
            F.coalesce(f"wanted.{name}", f"listed.{name}").alias(name)
            for name in existing.columns[1:]
        ),
        "chosen_by",
        action.alias("deploy_action"),
    )
    result = warehouse.save_table(LAST_DEPLOYMENT, merged)
    warehouse.save_table(ENDPOINTS, result.select(existing.columns))
    return result


def load_endpoints(warehouse: Warehouse) -> DataFrame:
    """Load the current endpoint table, which is empty before the first deployment."""
    return warehouse.load_or_empty(ENDPOINTS, SCHEMAS[ENDPOINTS])


def choose_version(
    registry: Registry, environment: Environment
) -> VersionSelection | None:
    """Resolve the environment's model version, warning if none is found or the fallback may be unvalidated."""
    selection = registry.choose(environment.model_name, environment.pinned_version)
    if selection is None:
        requested = (
            "version"
            if environment.pinned_version is None
            else f"version {environment.pinned_version!r}"
        )
        log.warning(
            "Environment %s is skipped: %s has no %s.",
            environment.env_name,
            environment.model_name,
            requested,
        )
    elif selection.chosen_by == "latest":
        log.warning(
            "%s has no Champion; environment %s falls back on version %s, which may never have passed validation.",
            environment.model_name,
            environment.env_name,
            selection.version.model_version,
        )
    return selection


def with_pinned_version(environment: Environment, version: str | None) -> Environment:
    """Return the environment with its pinned version overridden by `version`, if provided."""
    return (
        environment if version is None else replace(environment, pinned_version=version)
    )
