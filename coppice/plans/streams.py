"""Queries that run a stream over all available input and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coppice.jobs.deployment import ENDPOINTS
from coppice.jobs.features import FEATURES
from coppice.jobs.scoring import save_predictions
from coppice.operators.features import FEATURE_COLUMNS
from coppice.operators.scoring import PREDICTION_COLUMNS, PREDICTION_SCHEMA
from coppice.operators.serving import RESPONSE_COLUMNS
from coppice.plans.features import passenger_features
from coppice.plans.models import load_production_model
from coppice.runtime import create_local_df
from coppice.sources.registry import Registry
from coppice.sources.tables import read_table, stream_table
from coppice.sources.warehouse import scratch_warehouse
from coppice.streaming import changes, manifests, monitors, outcomes, scoring


def stream_manifest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append features from incoming manifest lines to the feature table."""
    warehouse = scratch_warehouse(spark, "deliveries")
    manifests.start_manifest_loading(
        stream_table(spark, data_dir, "manifest_lines"), warehouse
    ).awaitTermination()
    return warehouse.load_table(FEATURES)


def stream_manifest_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score passengers in incoming manifests with the production model. Return no rows if there is no such model."""
    if not (model := load_production_model(spark, data_dir)):
        return create_local_df(
            spark,
            [],
            f"{PREDICTION_SCHEMA}, model_version string, line_id bigint, file_name string",
        )
    warehouse = scratch_warehouse(spark, "arrivals")
    lines_df = stream_table(spark, data_dir, "manifest_lines")
    manifests.start_manifest_scoring(lines_df, warehouse, model).awaitTermination()
    return warehouse.load_table(manifests.ARRIVAL_PREDICTIONS)


def stream_feature_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply upserts and deletes from the passenger change stream to the feature table."""
    warehouse = scratch_warehouse(spark, "corrections")
    changes_df = stream_table(spark, data_dir, "passenger_changes")
    warehouse.save_table(FEATURES, passenger_features(spark, data_dir))
    changes.start_feature_upserts(changes_df, warehouse).awaitTermination()
    return warehouse.load_table(FEATURES).selectExpr(
        *FEATURE_COLUMNS, "change_id AS last_change_id"
    )


def shared_feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one feature table, stream manifests and then changes into it, and score it with the production model.

    Each prediction includes its lineage: `origin` ('base', 'manifest' or 'change') and the source row's `origin_id`.
    """
    if not (model := load_production_model(spark, data_dir)):
        return create_local_df(
            spark, [], f"origin string, origin_id bigint, {PREDICTION_SCHEMA}"
        )
    warehouse = scratch_warehouse(spark, "shared")
    warehouse.save_table(FEATURES, passenger_features(spark, data_dir))
    manifests.start_manifest_loading(
        stream_table(spark, data_dir, "manifest_lines"), warehouse
    ).awaitTermination()
    changes.start_feature_upserts(
        stream_table(spark, data_dir, "passenger_changes"), warehouse
    ).awaitTermination()
    return save_predictions(
        warehouse, warehouse.load_table(FEATURES), model
    ).selectExpr(
        "nvl2(change_id, 'change', nvl2(line_id, 'manifest', 'base')) AS origin",
        "coalesce(change_id, line_id, passenger_id) AS origin_id",
        *PREDICTION_COLUMNS,
    )


def stream_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response per request, using the model version deployed to its endpoint."""
    warehouse = scratch_warehouse(spark, "serving")
    registry = Registry.read(spark, data_dir)
    warehouse.save_table(ENDPOINTS, read_table(spark, data_dir, ENDPOINTS))
    scoring.start_scoring(
        _stream_requests(spark, data_dir), warehouse, lambda: registry
    ).awaitTermination()
    return warehouse.load_table(scoring.RESPONSES).select(*RESPONSE_COLUMNS)


def stream_endpoint_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, invalid payloads, late arrivals and distinct callers per endpoint and hour."""
    warehouse = scratch_warehouse(spark, "traffic")
    monitors.start_traffic_monitor(
        _stream_requests(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.load_table(monitors.TRAFFIC)


def stream_input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily summary statistics for the input features in scoring requests."""
    warehouse = scratch_warehouse(spark, "profile")
    monitors.start_input_profile(
        _stream_requests(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.load_table(monitors.INPUT_PROFILE)


def stream_shadow_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shadow-score live requests with the latest model version and compare against the served predictions."""
    warehouse = scratch_warehouse(spark, "shadow")
    serving_args = read_table(spark, data_dir, ENDPOINTS), Registry.read(
        spark, data_dir
    )
    monitors.start_shadow_scoring(
        _stream_requests(spark, data_dir), warehouse, *serving_args
    ).awaitTermination()
    return warehouse.load_table(monitors.SHADOW_COMPARISON)


def stream_outcome_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily classification metrics for predictions whose outcome is reported within three days."""
    warehouse = scratch_warehouse(spark, "outcomes")
    outcomes_df = stream_table(spark, data_dir, "request_outcomes")
    serving_args = read_table(spark, data_dir, ENDPOINTS), Registry.read(
        spark, data_dir
    )
    outcomes.start_outcome_metrics(
        _stream_requests(spark, data_dir), outcomes_df, warehouse, *serving_args
    ).awaitTermination()
    return warehouse.load_table(outcomes.OUTCOME_METRICS)


def _stream_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "scoring_requests")
