"""Test that streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import random
import subprocess
import sys
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from coppice.config import Environment
from coppice.jobs.deployment import ENDPOINTS, deploy
from coppice.jobs.features import FEATURES, RAW, REJECTS, run_feature_job
from coppice.jobs.scoring import run_scoring_job
from coppice.operators.changes import apply_changes, get_latest_changes
from coppice.operators.serving import RESPONSE_COLUMNS, score_requests
from coppice.plans import manifests_sql, streams_sql
from coppice.plans.features import passenger_features
from coppice.plans.models import load_production_model
from coppice.sources import warehouse as storage
from coppice.sources.registry import ModelStore, Registry
from coppice.sources.tables import read_environments, read_table, stream_table
from coppice.streaming import changes, manifests, monitors, outcomes, scoring
from tests import awkward_tables
from tests.helpers import (
    assert_same_rows,
    collect_column,
    drop_catalog_entries,
    run_sql,
)

NUM_DELIVERIES = 3


class StreamFeeder:
    """Write the edge-case tables' rows to streaming source directories in random order, one third per delivery."""

    def __init__(self, spark, source_dir, *tables):
        self.spark = spark
        self.folder = source_dir
        self.delivered = 0
        rows_by_table = awkward_tables.build_tables()
        self.rows = {
            table: random.Random(7).sample(
                rows_by_table[table], len(rows_by_table[table])
            )
            for table in tables
        }
        for table in tables:
            (source_dir / f"{table}.parquet").mkdir()

    def deliver(self):
        for table, rows in self.rows.items():
            path = self.folder / f"{table}.parquet" / f"{self.delivered}.parquet"
            awkward_tables.write_rows(
                self.folder / "arriving", table, rows[self.delivered :: NUM_DELIVERIES]
            )
            (self.folder / "arriving").rename(path)
        self.delivered += 1

    def stream(self, table, **options):
        return stream_table(self.spark, str(self.folder), table, **options)


def delete_last_commit(warehouse):
    """Simulate a failure after the last micro-batch was written but before it was committed to the checkpoint."""
    [commits_dir] = Path(warehouse.folder.path.removeprefix("file:")).glob(
        "_checkpoints/*/commits"
    )
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink()


def run_with_restarts(feeder, warehouse, start_query):
    """Run the query once per delivery. The last run starts with an empty catalog and replays the second batch."""
    for delivery in range(NUM_DELIVERIES):
        feeder.deliver()
        start_query().awaitTermination()
        if delivery == 1:
            delete_last_commit(warehouse)
            drop_catalog_entries(warehouse)


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    """Reduce shuffle partitions: each micro-batch commits one state store per partition, which dominates test time."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture
def requests(spark, tmp_path):
    return StreamFeeder(spark, tmp_path, "scoring_requests", "request_outcomes")


@pytest.fixture
def endpoints(spark, awkward_dir):
    return read_table(spark, awkward_dir, ENDPOINTS)


@pytest.fixture
def registry(spark, awkward_dir):
    return Registry.read(spark, awkward_dir)


def test_each_request_gets_exactly_one_response(
    warehouse, awkward_dir, requests, endpoints, registry
):
    warehouse.save_table(ENDPOINTS, endpoints)
    stream = requests.stream("scoring_requests")
    run_with_restarts(
        requests,
        warehouse,
        lambda: scoring.start_scoring(stream, warehouse, lambda: registry),
    )

    responses_df = warehouse.load_table(scoring.RESPONSES)
    assert_same_rows(
        responses_df.select(*RESPONSE_COLUMNS),
        run_sql(streams_sql.STREAM_SCORING_JOB, awkward_dir),
    )
    payload_by_id = {
        request["request_id"]: request["payload"]
        for request in requests.rows["scoring_requests"]
    }
    for row in responses_df.collect():
        assert row.refused_payload == (
            None if row.score_status == "ok" else payload_by_id[row.request_id]
        )


def test_running_stream_picks_up_deployment_from_another_process(
    spark, warehouse, awkward_dir, requests, endpoints, registry, monkeypatch
):
    warehouse.save_table(ENDPOINTS, endpoints)
    load_calls, load_forests = [], registry.forests
    monkeypatch.setattr(
        registry,
        "forests",
        lambda versions: load_calls.append(versions) or load_forests(versions),
    )
    query = scoring.start_scoring(
        requests.stream("scoring_requests"),
        warehouse,
        lambda: registry,
        every="1 second",
    )
    try:
        for delivery in range(NUM_DELIVERIES):
            requests.deliver()
            query.processAllAvailable()
            if delivery == 0:
                command = [
                    sys.executable,
                    "-m",
                    "tests.deploy_elsewhere",
                    warehouse.folder.path,
                    awkward_dir,
                ]
                subprocess.run(
                    command, check=True, timeout=600, cwd=Path(__file__).parent.parent
                )
    finally:
        query.stop()
    assert len(load_calls) == 2

    deployed = warehouse.load_table(ENDPOINTS).collect()
    deploy(
        warehouse, registry, [replace(Environment.preset("dev"), model_name="first")]
    )
    assert set(deployed) != set(endpoints.collect()) and set(deployed) < set(
        warehouse.load_table(ENDPOINTS).collect()
    )

    responses_df = warehouse.load_table(scoring.RESPONSES)
    requests_df = read_table(spark, awkward_dir, "scoring_requests")
    assert sorted(collect_column(responses_df, "request_id")) == sorted(
        set(collect_column(requests_df, "request_id"))
    )
    for batch_filter, endpoints_df in (
        ("batch_id = 0", endpoints),
        ("batch_id > 0", warehouse.load_table(ENDPOINTS)),
    ):
        actual = responses_df.filter(batch_filter).select(*RESPONSE_COLUMNS)
        expected = score_requests(
            requests_df.distinct().join(actual, "request_id", "left_semi"),
            endpoints_df,
            registry,
        )
        assert_same_rows(actual, expected.select(*RESPONSE_COLUMNS))


def test_batch_retried_after_deployment_keeps_original_responses(
    spark, warehouse, awkward_dir, requests, endpoints, registry
):
    def run_query():
        scoring.start_scoring(
            requests.stream("scoring_requests"), warehouse, lambda: registry
        ).awaitTermination()
        return warehouse.load_table(scoring.RESPONSES).toArrow()

    warehouse.save_table(ENDPOINTS, endpoints)
    requests.deliver()
    original_responses = run_query()
    delete_last_commit(warehouse)
    deploy(warehouse, registry, read_environments(spark, awkward_dir).values())
    assert_same_rows(run_query(), original_responses)


def test_scheduled_deployment_applies_at_batch_boundary(
    spark, warehouse, awkward_dir, requests, endpoints, registry
):
    warehouse.save_table(ENDPOINTS, endpoints)
    for _ in range(NUM_DELIVERIES):
        requests.deliver()
    stream = requests.stream("scoring_requests", files_per_batch=1)
    environments = list(read_environments(spark, awkward_dir).values())
    scoring.start_scoring_with_deployment(
        stream, warehouse, registry, environments, before_batch=2
    ).awaitTermination()
    responses_df = warehouse.load_table(scoring.RESPONSES).filter(
        "endpoint_name = 'side'"
    )
    assert set(responses_df.select("batch_id", "model_version").collect()) == {
        (0, "3"),
        (1, "3"),
        (2, "100"),
    }


def test_manifest_lines_are_loaded_exactly_once(
    spark, warehouse, awkward_dir, tmp_path
):
    feeder = StreamFeeder(spark, tmp_path, "manifest_lines")
    stream = feeder.stream("manifest_lines")
    run_with_restarts(
        feeder, warehouse, lambda: manifests.start_manifest_loading(stream, warehouse)
    )
    sql_by_table = {
        RAW: manifests_sql.INGEST_MANIFESTS,
        FEATURES: streams_sql.STREAM_MANIFEST_FEATURES,
        REJECTS: manifests_sql.MANIFEST_REJECTS,
    }
    for table, sql in sql_by_table.items():
        expected = run_sql(sql, awkward_dir)
        assert_same_rows(
            warehouse.load_table(table).select(expected.column_names), expected
        )


def test_manifest_records_are_scored_exactly_once_per_line(
    spark, warehouse, awkward_dir, tmp_path
):
    feeder = StreamFeeder(spark, tmp_path, "manifest_lines")
    model = load_production_model(spark, awkward_dir)
    stream = feeder.stream("manifest_lines")
    run_with_restarts(
        feeder,
        warehouse,
        lambda: manifests.start_manifest_scoring(stream, warehouse, model),
    )
    expected = run_sql(streams_sql.STREAM_MANIFEST_SCORING, awkward_dir)
    assert_same_rows(warehouse.load_table(manifests.ARRIVAL_PREDICTIONS), expected)


@pytest.mark.parametrize("settle_bytes", [0, 1 << 30])
def test_upsert_keeps_latest_change_in_any_arrival_order(
    spark, warehouse, awkward_dir, tmp_path, monkeypatch, settle_bytes
):
    monkeypatch.setattr(storage, "SETTLE_BYTES", settle_bytes)
    warehouse.save_table(FEATURES, passenger_features(spark, awkward_dir))
    feeder = StreamFeeder(spark, tmp_path, "passenger_changes")
    stream = feeder.stream("passenger_changes")
    run_with_restarts(
        feeder, warehouse, lambda: changes.start_feature_upserts(stream, warehouse)
    )
    features_df = (
        warehouse.load_table(FEATURES)
        .drop("changed_at")
        .withColumnRenamed("change_id", "last_change_id")
    )
    assert_same_rows(
        features_df, run_sql(streams_sql.STREAM_FEATURE_UPSERT, awkward_dir)
    )


def test_scoring_job_reads_output_of_feature_job_and_both_streams(
    spark, warehouse, awkward_dir, registry
):
    environment = replace(
        read_environments(spark, awkward_dir)["prod"], schema_name=warehouse.schema_name
    )
    ModelStore(warehouse).copy_from(registry)
    features_df = run_feature_job(
        spark, warehouse.schema_name, read_table(spark, awkward_dir, "manifest_lines")
    )
    manifests.start_manifest_loading(
        stream_table(spark, awkward_dir, "manifest_lines"), warehouse
    ).awaitTermination()
    changes.start_feature_upserts(
        stream_table(spark, awkward_dir, "passenger_changes"), warehouse
    ).awaitTermination()

    updated_df = apply_changes(
        features_df.union(features_df),
        get_latest_changes(read_table(spark, awkward_dir, "passenger_changes")),
    )
    expected = load_production_model(spark, awkward_dir).score(updated_df)
    predictions_df = run_scoring_job(spark, environment)
    assert_same_rows(predictions_df.select(expected.columns), expected)
    assert all(predictions_df.selectExpr("count(line_id)", "count(change_id)").first())


@pytest.mark.parametrize(
    ("start", "table", "sql"),
    [
        (
            monitors.start_traffic_monitor,
            monitors.TRAFFIC,
            streams_sql.STREAM_ENDPOINT_TRAFFIC,
        ),
        (
            monitors.start_input_profile,
            monitors.INPUT_PROFILE,
            streams_sql.STREAM_INPUT_PROFILE,
        ),
    ],
    ids=["traffic", "input_profile"],
)
def test_monitors_count_each_request_once(
    warehouse, awkward_dir, requests, start, table, sql
):
    run_with_restarts(
        requests,
        warehouse,
        lambda: start(requests.stream("scoring_requests"), warehouse),
    )
    assert_same_rows(warehouse.load_table(table), run_sql(sql, awkward_dir))


def test_shadow_scoring_counts_each_request_once(
    warehouse, awkward_dir, requests, endpoints, registry
):
    stream = requests.stream("scoring_requests")
    run_with_restarts(
        requests,
        warehouse,
        lambda: monitors.start_shadow_scoring(stream, warehouse, endpoints, registry),
    )
    expected = run_sql(streams_sql.STREAM_SHADOW_SCORING, awkward_dir)
    assert_same_rows(warehouse.load_table(monitors.SHADOW_COMPARISON), expected)


def test_outcomes_join_to_requests_in_any_arrival_order(
    warehouse, awkward_dir, requests, endpoints, registry
):
    streams = requests.stream("scoring_requests"), requests.stream("request_outcomes")
    serving_args = endpoints, registry
    run_with_restarts(
        requests,
        warehouse,
        lambda: outcomes.start_outcome_metrics(*streams, warehouse, *serving_args),
    )
    expected = run_sql(streams_sql.STREAM_OUTCOME_METRICS, awkward_dir)
    assert_same_rows(warehouse.load_table(outcomes.OUTCOME_METRICS), expected)


def test_late_outcome_updates_state_only_for_matching_request(
    spark, warehouse, requests, endpoints, registry
):
    def run_query():
        streams = requests.stream("scoring_requests"), requests.stream(
            "request_outcomes"
        )
        query = outcomes.start_outcome_metrics(*streams, warehouse, endpoints, registry)
        query.awaitTermination()
        return query.recentProgress[0], sum(
            collect_column(
                warehouse.load_table(outcomes.OUTCOME_METRICS), "labelled_count"
            )
        )

    requests.rows["request_outcomes"] = []
    requests.deliver()
    assert run_query()[1] == 0
    requests_df = read_table(spark, str(requests.folder), "scoring_requests")
    [request] = (
        score_requests(requests_df, endpoints, registry)
        .filter("score_status = 'ok'")
        .limit(1)
        .toArrow()
        .to_pylist()
    )
    outcome = request | {
        "outcome_id": 1,
        "survived": 1,
        "reported_at": request["requested_at"] + timedelta(hours=72),
    }
    requests.rows = {"request_outcomes": [outcome] * NUM_DELIVERIES}
    requests.deliver()

    progress, labelled_count = run_query()
    assert (
        progress.numInputRows,
        progress.stateOperators[0].numRowsUpdated,
        labelled_count,
    ) == (1, 1, 1)
    assert sorted(warehouse.folder.names("[a-z]*")) == [
        outcomes.OUTCOME_COUNTS,
        outcomes.OUTCOME_METRICS,
    ]


def test_uses_rocksdb_state_store_without_changing_session_conf(
    spark, warehouse, requests
):
    requests.deliver()
    original_conf = spark.conf.getAll
    query = monitors.start_traffic_monitor(
        requests.stream("scoring_requests"), warehouse
    )
    query.awaitTermination()
    assert any(
        "rocksdb" in metric
        for metric in query.recentProgress[0].stateOperators[0].customMetrics
    )
    assert spark.conf.getAll == original_conf
