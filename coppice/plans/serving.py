"""Batch queries on the scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coppice.operators import monitoring
from coppice.operators.serving import (
    score_requests,
    invalid_requests,
    is_scored,
    filter_valid_requests,
)
from coppice.plans.splits import passenger_holdout
from coppice.runtime import spread
from coppice.sources.registry import Registry
from coppice.sources.tables import read_table
from coppice.sources.warehouse import scratch_warehouse


def request_signature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine requests that do not match the input signature, and report which inputs are invalid."""
    invalid_df = invalid_requests(_read_requests(spark, data_dir))
    return (
        scratch_warehouse(spark, "quarantine")
        .save_table("invalid_requests", invalid_df)
        .drop("payload")
    )


def request_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily feature drift between the scoring requests and the training set."""
    valid_df = filter_valid_requests(
        _read_requests(spark, data_dir).select("request_id", "requested_at", "payload")
    )
    return monitoring.compute_input_drift(
        valid_df.distinct(), passenger_holdout(spark, data_dir).train
    )


def live_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check weekly metrics for scored requests with known outcomes against each environment's thresholds."""
    endpoints = read_table(spark, data_dir, "serving_endpoints")
    registry = Registry.read(spark, data_dir)
    return monitoring.evaluate_weekly_gate(
        score_requests(_read_requests(spark, data_dir), endpoints, registry).filter(
            is_scored()
        ),
        read_table(spark, data_dir, "request_outcomes"),
        read_table(spark, data_dir, "environments"),
    )


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "scoring_requests"))
