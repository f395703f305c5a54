"""Schemas and readers for the input tables stored at `<data_dir>/<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coppice.config import (
    METRICS,
    HYPERPARAMETER_COLUMNS,
    MetricThresholds,
    Environment,
)
from coppice.runtime import collect_small

# Column types of a raw passenger record, in the field order of a manifest line.
PASSENGER_TYPES = {
    "passenger_id": "bigint",
    "survived": "bigint",
    "pclass": "bigint",
    "full_name": "string",
    "sex": "string",
    "age": "double",
    "sibsp": "bigint",
    "parch": "bigint",
    "ticket": "string",
    "fare": "double",
    "cabin": "string",
    "embarked": "string",
}
_PASSENGER_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in PASSENGER_TYPES.items()
)
NODE_COLUMNS = "feature string, threshold double, left_pos int, right_pos int, weight bigint, class1_share double"

SCHEMAS = {
    "passengers": _PASSENGER_SCHEMA,
    "manifest_lines": "line_id bigint, file_name string, line_no int, line_text string, delivered_at timestamp",
    "passenger_changes": (
        f"change_id bigint, change_kind string, changed_at timestamp, received_at timestamp, {_PASSENGER_SCHEMA}"
    ),
    "score_history": (
        "passenger_id bigint, version_id bigint, label int, prediction int, probability double, scored_at timestamp"
    ),
    "scoring_requests": (
        "request_id bigint, endpoint_name string, caller_id bigint, requested_at timestamp, received_at timestamp, "
        "payload string"
    ),
    "request_outcomes": "outcome_id bigint, request_id bigint, survived bigint, reported_at timestamp",
    "tuning_trials": (
        f"trial_id bigint, search_id bigint, env_name string, trial_no int, {HYPERPARAMETER_COLUMNS}, trial_status string, "
        "roc_auc double, started_at timestamp"
    ),
    "environments": (
        "env_name string, schema_name string, model_name string, endpoint_name string, pinned_version string, "
        "max_evals int, min_accuracy double, min_precision double, min_recall double, min_f1_score double, "
        "min_roc_auc double"
    ),
    "serving_endpoints": (
        "endpoint_name string, model_name string, model_version string, workload_size string, scale_to_zero boolean"
    ),
    "model_versions": (
        "version_id bigint, model_name string, model_version string, aliases array<string>, "
        f"input_names array<string>, {HYPERPARAMETER_COLUMNS}, created_at timestamp"
    ),
    "forest_trees": f"tree_id bigint, version_id bigint, tree_no int, nodes array<struct<{NODE_COLUMNS}>>",
}
OPTIONAL_SETTINGS = {
    "experiment_name": "string",
    "test_size": "double",
    "seed": "bigint",
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from a single Parquet file or a directory of files."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a stream, processing each new file once."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source rejects a plain path to a single file, but accepts a glob that matches a file or a directory.
    return reader.parquet(f"{data_dir}/{{{table}}}.parquet")


def read_environments(spark: SparkSession, data_dir: str) -> dict[str, Environment]:
    """Return the environments, keyed and sorted by name. The `OPTIONAL_SETTINGS` columns may be missing or null."""
    schema = ", ".join(
        [SCHEMAS["environments"], *map(" ".join, OPTIONAL_SETTINGS.items())]
    )
    environments_df = spark.read.schema(schema).parquet(
        f"{data_dir}/environments.parquet"
    )
    rows = sorted(collect_small(environments_df), key=lambda row: row.env_name)
    return {
        row.env_name: Environment(
            env_name=row.env_name,
            schema_name=row.schema_name,
            model_name=row.model_name,
            endpoint_name=row.endpoint_name,
            max_evals=row.max_evals,
            criteria=MetricThresholds(*(row[f"min_{metric}"] for metric in METRICS)),
            pinned_version=row.pinned_version,
            **{name: row[name] for name in OPTIONAL_SETTINGS if row[name] is not None},
        )
        for row in rows
    }
