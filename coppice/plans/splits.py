"""Queries on the train/test split of the passenger table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coppice.operators import split_checks
from coppice.operators.changes import apply_changes, get_latest_changes
from coppice.operators.features import build_features
from coppice.operators.split import Split, split_holdout
from coppice.plans.features import passenger_features
from coppice.runtime import materialize
from coppice.sources.tables import read_table


def passenger_holdout(spark: SparkSession, data_dir: str) -> Split:
    return split_holdout(passenger_features(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled passenger with complete features to 'train' or 'test'."""
    return passenger_holdout(spark, data_dir).rows.select(
        "passenger_id", "label", "split_side"
    )


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and class proportions for training, test and excluded passengers."""
    return split_checks.summarize_split_counts(passenger_features(spark, data_dir))


def split_feature_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's distribution between the training and test sets."""
    return split_checks.compute_split_balance(passenger_holdout(spark, data_dir))


def split_shared_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure leakage from tickets shared by test and training passengers, which inflates validation metrics."""
    features = build_features(
        read_table(spark, data_dir, "passengers"), keep=["ticket"]
    )
    return split_checks.compute_ticket_leakage(split_holdout(features))


def split_moves_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passengers whose assignment changes when the split is rebuilt after applying the change records."""
    features = passenger_features(spark, data_dir)
    latest_changes = materialize(
        get_latest_changes(read_table(spark, data_dir, "passenger_changes"))
    )
    return split_checks.find_split_changes(
        features, apply_changes(features, latest_changes), latest_changes
    )
