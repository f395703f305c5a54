"""Incrementally update saved features and predictions from change records, computing and writing only what changed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.config import Environment
from coppice.jobs.deployment import with_pinned_version
from coppice.jobs.features import FEATURES
from coppice.jobs.scoring import PREDICTIONS, Model, load_model
from coppice.operators.changes import CHANGE_ORDER, get_latest_changes
from coppice.runtime import materialize
from coppice.sources.registry import ModelStore
from coppice.sources.warehouse import Batch, Warehouse


def run_refresh_job(
    spark: SparkSession, environment: Environment, changes: DataFrame
) -> DataFrame:
    """Merge changes into the environment's features and predictions, using the existing predictions' model version."""
    warehouse = Warehouse(spark, environment.schema_name)
    row = warehouse.load_table(PREDICTIONS).select("model_version").first()
    model = load_model(
        ModelStore(warehouse).registry(),
        with_pinned_version(environment, row and row.model_version),
    )
    return upsert_predictions(warehouse, changes, model)


def upsert_features(
    warehouse: Warehouse, changes: DataFrame, batch: Batch | None = None
) -> DataFrame:
    """Merge changes into the saved feature table and return it. Upserted rows have a `changed_at` and a `change_id`.

    The merge is idempotent and ignores changes older than those already applied.
    """
    warehouse.merge(
        FEATURES, get_latest_changes(changes), "passenger_id", CHANGE_ORDER, batch
    )
    return warehouse.load_table(FEATURES)


def upsert_predictions(
    warehouse: Warehouse, changes: DataFrame, model: Model
) -> DataFrame:
    """Merge changes into the saved predictions produced by `model`, then into the underlying feature table.

    Only new passengers and those with changed inputs are scored; the returned table flags them as `rescored`.
    Features are merged last so that a retry of an interrupted run can still detect which inputs changed.
    """
    features = warehouse.load_table(FEATURES)
    predictions = warehouse.load_table(PREDICTIONS)

    # Materialize the small tables so Spark knows their size and can broadcast them instead of shuffling the large ones.
    new_changes = materialize(
        _filter_newer_changes(
            warehouse.load_changes(FEATURES), get_latest_changes(changes)
        )
    )
    upserts = new_changes.filter("NOT deleted")
    unchanged_df = _filter_unchanged_inputs(features, upserts, model.forest.input_names)
    existing_scores = predictions.select(
        "passenger_id", "prediction", "probability", "model_version"
    )
    reused_scores = materialize(
        existing_scores.join(materialize(unchanged_df), "passenger_id")
    )
    to_score_df = upserts.join(reused_scores, "passenger_id", "left_anti")

    scored_df = model.score(to_score_df).unionByName(reused_scores)
    updates = new_changes.select("passenger_id").join(scored_df, "passenger_id", "left")
    warehouse.merge(
        PREDICTIONS,
        updates.withColumn("deleted", F.col("probability").isNull()),
        "passenger_id",
    )
    warehouse.merge(FEATURES, new_changes, "passenger_id", CHANGE_ORDER)
    rescored_df = to_score_df.selectExpr("passenger_id", "true AS rescored")
    return (
        warehouse.load_table(PREDICTIONS)
        .join(rescored_df, "passenger_id", "left")
        .fillna({"rescored": False})
    )


def _filter_newer_changes(applied: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Drop incoming changes that were already applied or are superseded by an applied change."""
    if applied is None:
        return incoming
    stale = "old.passenger_id = new.passenger_id AND (old.changed_at, old.change_id) >= (new.changed_at, new.change_id)"
    return incoming.alias("new").join(applied.alias("old"), F.expr(stale), "left_anti")


def _filter_unchanged_inputs(
    features: DataFrame, upserts: DataFrame, input_names: Sequence[str]
) -> DataFrame:
    """Return the passenger ID, new label and change ID of upserts whose existing score can be reused.

    Duplicate passenger IDs are excluded because they have no single score to reuse.
    """
    inputs_match = " AND ".join(f"old.{name} <=> new.{name}" for name in input_names)
    joined_df = features.alias("old").join(upserts.alias("new"), "passenger_id")
    grouped = joined_df.groupBy("passenger_id", "new.label", "new.change_id")
    return (
        grouped.agg(F.expr(f"count(*) = 1 AND bool_and({inputs_match}) AS kept"))
        .filter("kept")
        .drop("kept")
    )
