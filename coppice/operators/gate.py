"""Model quality gate: a metric passes if its unrounded value meets the threshold. Null metrics always fail."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coppice.config import CLASS_METRICS, METRICS, Environment
from coppice.functions.confusion import class_metrics
from coppice.runtime import create_local_df

_THRESHOLD_COLUMNS = ", ".join(f"min_{metric} double" for metric in METRICS)


def build_thresholds(
    spark: SparkSession, environments: Iterable[Environment]
) -> DataFrame:
    """Return one row per environment with its model name and a `min_<metric>` column per metric."""
    rows = [(env.env_name, env.model_name, *env.criteria) for env in environments]
    return create_local_df(
        spark, rows, f"env_name string, model_name string, {_THRESHOLD_COLUMNS}"
    )


def meets_all_thresholds(metrics: Sequence[str] = METRICS) -> Column:
    """Return a predicate that is true when every metric meets its `min_<metric>` threshold."""
    return F.expr(" AND ".join(map(_meets_threshold_sql, metrics)))


def build_gate_report(metrics_df: DataFrame) -> DataFrame:
    """Unpivot metric and threshold columns into one row per environment and metric."""
    stack_args = ", ".join(
        f"'{metric}', model_version, {metric}, min_{metric}, {_meets_threshold_sql(metric)}"
        for metric in METRICS
    )
    stack_expr = F.expr(
        f"stack({len(METRICS)}, {stack_args}) AS (metric, model_version, metric_value, threshold, passed)"
    )
    return metrics_df.select(
        "env_name", stack_expr, meets_all_thresholds().alias("promoted")
    )


def evaluate_all_gates(
    version_metrics: DataFrame, environments: Iterable[Environment]
) -> DataFrame:
    """Evaluate every version against every environment's thresholds, regardless of which model it belongs to."""
    thresholds = F.array(
        *(F.struct(*map(F.lit, (env.env_name, *env.criteria))) for env in environments)
    )
    metrics_df = version_metrics.select(
        "*",
        F.inline(
            thresholds.cast(f"array<struct<env_name string, {_THRESHOLD_COLUMNS}>>")
        ),
    )
    failures = ", ".join(
        f"if({_meets_threshold_sql(metric)}, NULL, '{metric}')" for metric in METRICS
    )
    return metrics_df.withColumn(
        "failed", F.expr(f"array_compact(array({failures}))")
    ).selectExpr(
        "version_id",
        "env_name",
        "size(failed) = 0 AS passed",
        "size(failed) AS failed_count",
        "array_join(failed, ',') AS failed_metrics",
    )


def find_best_passing_cutoff(cutoffs: DataFrame) -> DataFrame:
    """Select the passing cutoff with the highest F1, given each cutoff's confusion counts and thresholds."""
    passed = meets_all_thresholds(CLASS_METRICS)
    candidate = F.when(
        passed, F.struct("f1_score", "cutoff", "accuracy", "precision", "recall")
    )
    versions = (
        cutoffs.withColumns(class_metrics())
        .groupBy("env_name", "model_version")
        .agg(
            F.count_if(passed).alias("qualifying_count"), F.max(candidate).alias("best")
        )
    )
    best_columns = (
        F.col("best")[name].alias(name) for name in ("cutoff", *CLASS_METRICS)
    )
    return versions.select(
        "env_name", "model_version", "qualifying_count", *best_columns
    )


def replay_promotions(metrics_df: DataFrame) -> DataFrame:
    """Replay each environment's versions in numeric order, promoting every version that passes the gate."""
    running_window = Window.partitionBy("env_name").orderBy(
        F.col("model_version").cast("int")
    )
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    passed = meets_all_thresholds()
    champion = F.last(F.when(passed, F.col("model_version")), ignorenulls=True).over(
        running_window
    )
    previous_champion_auc = F.last(
        F.when(passed, F.col("roc_auc")), ignorenulls=True
    ).over(preceding_window)
    return metrics_df.select(
        "env_name",
        "model_version",
        "roc_auc",
        passed.alias("passed"),
        champion.alias("champion_after"),
        F.coalesce(champion, "model_version").alias("served_after"),
        (passed & (F.col("roc_auc") < previous_champion_auc))
        .eqNullSafe(True)
        .alias("is_regression"),
    )


def _meets_threshold_sql(metric: str) -> str:
    return f"({metric} >= min_{metric}) IS TRUE"
