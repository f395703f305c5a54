"""Queries on the passenger table and its features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coppice.functions.numbers import nan_to_null
from coppice.jobs.features import FEATURES, fit_fill_values, report_incomplete
from coppice.jobs.upserts import upsert_features
from coppice.operators import profiling, quality
from coppice.operators.features import (
    FEATURE_COLUMNS,
    assemble_inputs,
    build_features,
    find_incomplete_rows,
)
from coppice.operators.segments import build_survival_cube
from coppice.sources.tables import read_table
from coppice.sources.warehouse import scratch_warehouse

QUANTILE_COLUMNS = ("age", "fare", "sibsp", "parch")
PERCENT_POINTS = (1, 5, 25, 50, 75, 95, 99)


def passenger_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 22-column numeric feature table."""
    return build_features(read_table(spark, data_dir, "passengers"))


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and 20 ordered inputs for each complete passenger record, and report the incomplete ones."""
    features_df = passenger_features(spark, data_dir)
    report_incomplete(scratch_warehouse(spark, "inputs"), features_df)
    return assemble_inputs(features_df).select("passenger_id", "label", "inputs")


def incomplete_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passengers that cannot be scored and their missing inputs, so the records can be corrected."""
    return find_incomplete_rows(passenger_features(spark, data_dir))


def median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages and fares with the column medians instead of the fixed defaults."""
    raw_df = read_table(spark, data_dir, "passengers")
    fill_values = fit_fill_values(scratch_warehouse(spark, "fills"), raw_df)
    missing_flags = {
        f"{name}_was_missing": nan_to_null(name).isNull() for name in fill_values
    }
    features_df = build_features(
        raw_df.withColumns(missing_flags), fill_values, keep=list(missing_flags)
    )
    return features_df.select("passenger_id", "age", "fare", "fare_log", *missing_flags)


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each raw column that feature engineering would silently impute or misinterpret."""
    return quality.build_quality_report(read_table(spark, data_dir, "passengers"))


def title_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the titles found in passenger names with the four that title extraction supports."""
    return quality.compute_title_coverage(read_table(spark, data_dir, "passengers"))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for every column of the feature table."""
    return profiling.profile(passenger_features(spark, data_dir))


def label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their correlation with survival, from most positive to most negative."""
    return profiling.compute_label_correlation(passenger_features(spark, data_dir))


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations to identify redundant inputs."""
    return profiling.compute_correlation_matrix(passenger_features(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the raw numeric columns, for validating the default fill values and age bands."""
    return profiling.compute_approx_quantiles(
        read_table(spark, data_dir, "passengers"), QUANTILE_COLUMNS, PERCENT_POINTS
    )


def survival_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate survival by class, sex, age band and port, including all subtotals."""
    return build_survival_cube(read_table(spark, data_dir, "passengers"))


def feature_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the feature table, merge the passenger changes into it, and return the updated table."""
    warehouse = scratch_warehouse(spark, "upsert")
    warehouse.save_table(FEATURES, passenger_features(spark, data_dir))
    return upsert_features(
        warehouse, read_table(spark, data_dir, "passenger_changes")
    ).select(*FEATURE_COLUMNS)
