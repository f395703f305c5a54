"""Integration tests for jobs run in sequence, from the CLI, and after an interruption."""

import json
import math
import statistics
from dataclasses import replace
from itertools import groupby

import pytest

from coppice import cli
from coppice.config import METRICS, MetricThresholds, Environment, Hyperparameters
from coppice.errors import ValidationFailedError, NotFoundError, SignatureMismatchError
from coppice.jobs import retraining, training
from coppice.jobs.deployment import ENDPOINTS, run_deployment_job
from coppice.jobs.features import (
    CORRELATIONS,
    FEATURES,
    INCOMPLETE,
    RAW,
    REJECTS,
    STATISTICS,
    run_feature_job,
)
from coppice.jobs.outcome_retraining import run_outcome_retraining
from coppice.jobs.packaging import run_packaging_job
from coppice.jobs.scoring import (
    PREDICTIONS,
    load_model,
    run_scoring_job,
    score_with_saved_model,
)
from coppice.jobs.upserts import run_refresh_job, upsert_features
from coppice.jobs.validation import REPORT, run_validation_job
from coppice.operators.features import INPUT_NAMES, build_features
from coppice.operators.split import split_holdout
from coppice.plans.features import passenger_features
from coppice.sources.experiments import TRIALS
from coppice.sources.registry import INPUT_EXAMPLES, VERSIONS, ModelStore, Registry
from coppice.sources.tables import read_table, stream_table
from coppice.sources.warehouse import Warehouse
from coppice.streaming.scoring import RESPONSES
from tests.awkward_tables import START
from tests.helpers import (
    assert_same_rows,
    collect_column,
    drop_catalog_entries,
    stop,
    make_table_df,
)

PERFECT = MetricThresholds(1.0, 1.0, 1.0, 1.0, 1.0)
TINY = Hyperparameters(3, 3, 2)


@pytest.fixture
def store(spark, warehouse, awkward_dir):
    """Return a model store whose schema is prepopulated with features and models."""
    warehouse.save_table(FEATURES, passenger_features(spark, awkward_dir))
    return ModelStore(warehouse).copy_from(Registry.read(spark, awkward_dir))


@pytest.fixture
def environment(warehouse):
    return Environment(
        "trial",
        warehouse.schema_name,
        "first",
        "main",
        2,
        MetricThresholds(0.0, 0.0, 0.0, 0.0, 0.0),
    )


def test_feature_job_is_idempotent_and_row_counts_reconcile(
    spark, warehouse, awkward_dir
):
    lines = read_table(spark, awkward_dir, "manifest_lines")
    first_result = run_feature_job(spark, warehouse.schema_name, lines).toArrow()
    assert_same_rows(
        run_feature_job(spark, warehouse.schema_name, lines.repartition(3)),
        first_result,
    )
    raw_count, reject_count, stats_count, correlation_count = (
        warehouse.load_table(table).count()
        for table in (RAW, REJECTS, STATISTICS, CORRELATIONS)
    )
    assert (raw_count, stats_count, correlation_count) == (
        first_result.num_rows,
        22,
        21,
    )
    assert (
        raw_count + reject_count + lines.filter("line_no = 1 OR line_text = ''").count()
        == lines.count()
    )


def test_validation_promotes_only_passing_versions(
    spark, warehouse, store, environment
):
    strict_env = replace(
        environment, criteria=environment.criteria._replace(roc_auc=0.99)
    )
    with pytest.raises(ValidationFailedError, match="version 10 failed: roc_auc"):
        run_validation_job(spark, strict_env)
    assert sorted(collect_column(warehouse.load_table(REPORT), "passed")) == [
        False,
        True,
        True,
        True,
        True,
    ]
    assert store.registry().champion("first").model_version == "9"

    assert set(collect_column(run_validation_job(spark, environment), "promoted")) == {
        True
    }
    assert [
        version.is_champion for version in store.registry().newest_first("first")
    ] == [True, False, False, False]
    with pytest.raises(NotFoundError):
        run_validation_job(spark, replace(environment, model_name="unknown"))


def test_deployment_upserts_endpoint_and_logs_warnings(
    spark, warehouse, store, environment, caplog
):
    def deploy(environment, version=None):
        result = run_deployment_job(spark, environment, version).select(
            "model_version", "chosen_by", "deploy_action"
        )
        return result.collect()

    assert deploy(environment) == [("9", "champion", "created")] and not caplog.text
    endpoints = warehouse.load_table(ENDPOINTS).collect()
    assert deploy(environment) == [("9", "champion", "updated")]
    assert (
        warehouse.load_table(ENDPOINTS).collect()
        == endpoints
        == [("main", "first", "9", "Small", True)]
    )
    assert deploy(environment, "10") == [("10", "pinned", "updated")]
    assert (
        deploy(environment, "77") == [("10", None, "untouched")]
        and "no version '77'" in caplog.text
    )
    assert deploy(replace(environment, model_name="second")) == [
        ("100", "latest", "updated")
    ]
    assert "no Champion" in caplog.text


def test_scoring_reports_incomplete_rows_and_validates_signature(
    spark, warehouse, store, environment
):
    predictions = run_scoring_job(spark, environment, "10").collect()
    features = warehouse.load_table(FEATURES)
    all_ids = [row.passenger_id for row in predictions] + collect_column(
        warehouse.load_table(INCOMPLETE), "passenger_id"
    )
    assert sorted(all_ids) == sorted(collect_column(features, "passenger_id"))
    assert {row.model_version for row in predictions} == {"10"}

    with pytest.raises(NotFoundError):
        run_scoring_job(spark, environment, "2")
    warehouse.save_table(FEATURES, features.drop("has_cabin"))
    with pytest.raises(ValueError, match="has_cabin"):
        run_scoring_job(spark, environment)
    assert warehouse.load_table(PREDICTIONS).collect() == predictions


def test_saved_model_streaming_scores_match_batch(
    spark, store, environment, awkward_dir, tmp_path
):
    features = build_features(stream_table(spark, awkward_dir, "passengers"))
    writer = score_with_saved_model(
        features, store.registry(), environment
    ).writeStream.trigger(availableNow=True)
    writer.start(
        str(tmp_path / "scores"), checkpointLocation=str(tmp_path / "progress")
    ).awaitTermination()
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "scores")),
        run_scoring_job(spark, environment),
    )


def test_refresh_rescores_only_changed_inputs_with_same_version(
    spark, warehouse, store, environment
):
    base_record = {"survived": 0, "pclass": 3, "sibsp": 0, "parch": 0, "age": None}
    corrections = {
        1: {"survived": 1, "ticket": "new"},
        2: {"age": 28.0},
        3: {"age": 5.0},
        4: {"pclass": None},
        5: {"change_kind": "delete"},
        6: {},
        9: {},
    }
    duplicate = base_record | {"passenger_id": 6, "age": 70.0}
    raw = make_table_df(
        spark,
        "passengers",
        [*(base_record | {"passenger_id": key} for key in range(7)), duplicate],
    )
    change = base_record | {"change_kind": "upsert", "changed_at": START}
    rows = [
        change | {"change_id": key, "passenger_id": key} | values
        for key, values in corrections.items()
    ]
    changes = make_table_df(spark, "passenger_changes", rows)
    warehouse.save_table(FEATURES, build_features(raw))
    run_scoring_job(spark, environment, "10")

    refreshed = run_refresh_job(spark, environment, changes).toArrow()
    rescored = dict(
        zip(refreshed["passenger_id"].to_pylist(), refreshed["rescored"].to_pylist())
    )
    assert rescored == {0: False, 1: False, 2: False, 3: True, 6: True, 9: True}
    assert_same_rows(
        refreshed.drop("rescored"), run_scoring_job(spark, environment, "10")
    )
    merged_once = warehouse.load_table(FEATURES).toArrow()
    assert_same_rows(upsert_features(warehouse, changes), merged_once)
    stale_changes = make_table_df(
        spark,
        "passenger_changes",
        [change | {"change_id": 0, "passenger_id": key} for key in (3, 5)],
    )
    assert_same_rows(
        run_refresh_job(spark, environment, stale_changes).drop("rescored"),
        refreshed.drop("rescored"),
    )


def test_interrupted_retraining_resumes_and_registers_one_version(
    spark, warehouse, environment, small_dir, monkeypatch
):
    lines = read_table(spark, small_dir, "manifest_lines")
    for module, step in (
        (training, "save_predictions"),
        (retraining, "run_validation_job"),
    ):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(module, step, stop)
            retraining.run_retraining(spark, environment, lines)
        monkeypatch.setattr(
            retraining,
            "run_feature_job",
            lambda *_: pytest.fail("The features were built again."),
        )
        drop_catalog_entries(warehouse)
        assert ModelStore(warehouse).registry().champion("first") is None

    monkeypatch.setattr(
        retraining,
        "run_training_job",
        lambda *_: pytest.fail("The model was trained again."),
    )
    summary = retraining.run_retraining(spark, environment, lines).collect()
    [version], [run] = (
        ModelStore(warehouse).registry().entries,
        warehouse.load_table(training.TRAINING_RUNS).collect(),
    )
    assert (version.model_version, version.is_champion, version.input_names) == (
        "1",
        True,
        INPUT_NAMES,
    )
    assert {row.metric: row.metric_value for row in summary} == {
        metric: run[metric] for metric in METRICS
    }
    assert run.roc_auc == max(collect_column(warehouse.load_table(TRIALS), "roc_auc"))
    assert (
        warehouse.load_table(TRIALS).count(),
        warehouse.load_table(INPUT_EXAMPLES).count(),
    ) == (2, 5)


def test_retraining_after_finished_run_loads_new_manifests(
    spark, warehouse, environment, small_dir
):
    lines = read_table(spark, small_dir, "manifest_lines")
    custom_env = replace(
        environment, max_evals=1, test_size=0.5, seed=7, experiment_name="halves"
    )
    with pytest.raises(ValidationFailedError):
        retraining.run_retraining(
            spark,
            replace(custom_env, criteria=PERFECT),
            lines.filter("line_id % 2 = 0"),
        )
    auc_row = (
        retraining.run_retraining(spark, custom_env, lines)
        .filter("metric = 'roc_auc'")
        .first()
    )
    first_run, second_run = (
        warehouse.load_table(training.TRAINING_RUNS).sort("model_version").collect()
    )
    assert (auc_row.model_version, auc_row.promoted, auc_row.metric_value) == (
        "2",
        True,
        second_run.roc_auc,
    )
    assert (
        second_run.experiment_name == "halves"
        and first_run.train_rows < second_run.train_rows <= second_run.test_rows
    )


def test_outcome_retraining_deploys_only_when_validation_passes(
    spark, warehouse, store, environment, awkward_dir
):
    serving_dfs = [
        read_table(spark, awkward_dir, table)
        for table in ("scoring_requests", "request_outcomes")
    ]
    run_deployment_job(spark, environment)
    for criteria, version, served_version in (
        (PERFECT, "11", "9"),
        (environment.criteria, "12", "12"),
    ):
        summary = run_outcome_retraining(
            spark, replace(environment, criteria=criteria), *serving_dfs, TINY
        ).collect()
        assert {
            (row.model_version, row.served_version, row.promoted) for row in summary
        } == {(version, served_version, version == served_version)}
        assert store.registry().champion("first").model_version == served_version
    run = (
        warehouse.load_table(training.TRAINING_RUNS)
        .filter("model_version = '12'")
        .first()
    )
    assert {row.metric: row.metric_value for row in summary} == {
        metric: run[metric] for metric in METRICS
    }


def test_packaged_model_includes_signature_and_fill_values(
    spark, warehouse, environment, small_dir
):
    raw = read_table(spark, small_dir, "passengers").selectExpr(
        "* EXCEPT (fare)", "double('NaN') AS fare"
    )
    run_packaging_job(spark, warehouse.schema_name, "first", raw, TINY)
    train_df = raw.join(
        split_holdout(build_features(raw)).train, "passenger_id", "left_semi"
    )
    median_age = statistics.median(
        age
        for age in collect_column(train_df, "age")
        if age is not None and math.isfinite(age)
    )

    model = load_model(ModelStore(warehouse).registry(), environment)
    version_row = warehouse.load_table(VERSIONS).first()
    assert (
        version_row.fills == {"age": median_age, "fare": 14.45}
        and "probability:double" in version_row.output_type
    )
    assert version_row.signature[:3] == [
        ("pclass", 0, "int"),
        ("sex_male", 1, "int"),
        ("age", 2, "double"),
    ]
    examples = collect_column(warehouse.load_table(INPUT_EXAMPLES), "payload")
    assert [tuple(json.loads(payload)) for payload in examples] == [INPUT_NAMES] * 5

    complete_record = {"passenger_id": 1, "pclass": 1, "sibsp": 0, "parch": 0}
    records = make_table_df(spark, "passengers", [complete_record, {"passenger_id": 2}])
    scored = [
        (row.age, row.is_complete, row.probability is None)
        for row in model.score_records(records).collect()
    ]
    assert scored == [(median_age, True, False), (median_age, False, True)]
    features = model.features_of(records)
    with pytest.raises(
        SignatureMismatchError, match="pclass is double instead of int; age is absent"
    ):
        model.score(features.withColumn("pclass", features.pclass / 2).drop("age"))


def test_cli_runs_end_to_end_from_csv_to_serving(spark, medium_dir, tmp_path):
    lines = (
        read_table(spark, medium_dir, "manifest_lines")
        .orderBy("file_name", "line_no")
        .collect()
    )
    for file_name, file_lines in groupby(lines, key=lambda line: line.file_name):
        (tmp_path / file_name).write_text(
            "".join(f"{line.line_text}\n" for line in file_lines), encoding="utf-8"
        )

    assert cli.main(["validate", "dev"], spark) == 1
    assert cli.main(["retrain", "dev", "--manifests", str(tmp_path)], spark) == 0
    data_dir_jobs = (
        [job, "--data-dir", medium_dir]
        for job in ("refresh", "serve", "load", "correct")
    )
    for job in (["deploy"], ["score"], *data_dir_jobs):
        assert cli.main([*job, "dev"], spark) == 0

    dev = Warehouse(spark, Environment.preset("dev").schema_name)
    assert (
        dev.load_table(REPORT)
        .filter("metric = 'roc_auc' AND promoted")
        .first()
        .metric_value
        >= 0.85
    )
    assert dev.load_table(ENDPOINTS).first()[:3] == (
        "survival-dev",
        "survival_dev.forest",
        "1",
    )
    assert (
        dev.load_table(RESPONSES).count()
        == read_table(spark, medium_dir, "scoring_requests").distinct().count()
    )


def test_cli_runs_report(spark, small_dir, tmp_path):
    output = str(tmp_path / "counts")
    assert (
        cli.main(
            [
                "report",
                "splits.split_counts",
                "--data-dir",
                small_dir,
                "--output",
                output,
            ],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(output).count() == 5
    assert cli.main(["report", "splits.unknown", "--data-dir", small_dir], spark) == 1
