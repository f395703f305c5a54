"""Queries on the incoming manifest files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coppice.jobs.features import REJECTS, ingest, run_feature_job
from coppice.runtime import spread
from coppice.sources.manifests import infer_types, parse_lines, rejected_lines
from coppice.sources.tables import read_table
from coppice.sources.warehouse import scratch_schema, scratch_warehouse


def read_manifest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "manifest_lines"))


def ingest_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manifests into a typed raw table, and return that table."""
    return ingest(
        scratch_warehouse(spark, "ingest"), read_manifest_lines(spark, data_dir)
    )


def manifest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that cannot be loaded so they can be fixed upstream."""
    rejects = rejected_lines(parse_lines(read_manifest_lines(spark, data_dir)))
    return scratch_warehouse(spark, "quarantine").save_table(REJECTS, rejects)


def manifest_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column types that schema inference would produce for each file."""
    return infer_types(read_manifest_lines(spark, data_dir))


def feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job on the manifests, and return its feature table."""
    return run_feature_job(
        spark, scratch_schema(spark, "features"), read_manifest_lines(spark, data_dir)
    )
