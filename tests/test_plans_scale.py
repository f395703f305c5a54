"""Test physical plan properties that determine how queries scale on large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from coppice.operators import score_history
from coppice.operators.metrics import aggregate_score_counts, slice_score_counts
from coppice.operators.salting import aggregate_salted_groups, with_salt
from coppice.plans import features, history, manifests, models, serving, splits, trials
from coppice.runtime import spread
from coppice.sources.manifests import select_valid_records, parse_lines
from coppice.sources.tables import read_table
from tests.helpers import assert_same_rows, collect_column


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def large(spark):
    """Return a session that simulates large tables by disabling automatic broadcast joins and partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


def largest_partition_fraction(df):
    sizes = collect_column(df.groupBy(F.spark_partition_id()).count(), "count")
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    "query", [features.passenger_features, features.model_inputs, splits.holdout_split]
)
def test_feature_and_split_plans_have_no_shuffles_or_python_udfs(
    large, small_dir, plan_of, query
):
    assert not re.search("Exchange|Python|Arrow", plan_of(query(large, small_dir)))


def test_holdout_split_prunes_string_columns(large, small_dir, plan_of):
    [read_schema] = re.findall(
        "ReadSchema: (.*)", plan_of(splits.holdout_split(large, small_dir))
    )
    assert "string" not in read_schema


def test_score_history_filters_are_pushed_down(large, small_dir, plan_of):
    plan = plan_of(history.classification_metrics(large, small_dir))
    assert (
        re.search(r"PushedFilters: .*In\(label.*LessThanOrEqual\(probability", plan)
        and "scored_at" not in plan
    )


@pytest.mark.parametrize(
    ("query", "passes"),
    [
        (models.evaluate_stored_versions, 1),
        (models.forest_size_curve, 1),
        (models.permutation_importance, 1),
        (models.partial_dependence, 3),
        (serving.live_gate, 1),
    ],
)
def test_rows_are_scored_once(large, small_dir, plan_of, query, passes):
    plan = plan_of(query(large, small_dir))
    assert plan.count("apply_forests(") == passes and "BatchEvalPython" not in plan


def test_text_is_parsed_once(large, small_dir, plan_of):
    assert (
        plan_of(serving.request_input_drift(large, small_dir)).count("from_json") == 1
    )
    assert (
        plan_of(
            select_valid_records(
                parse_lines(manifests.read_manifest_lines(large, small_dir))
            )
        ).count("extract_all")
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        history.gate_all_presets,
        history.threshold_sweep,
        history.metrics_by_segment,
        history.prediction_flips,
        splits.split_shared_tickets,
        trials.setting_leaderboard,
        trials.search_budget_curve,
        features.feature_correlation_matrix,
    ],
)
def test_plans_avoid_cross_joins_and_single_partition_shuffles(
    large, small_dir, plan_of, query
):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition", plan_of(query(large, small_dir))
    )


def test_running_totals_add_only_one_shuffle(large, small_dir, plan_of):
    main_branch = plan_of(history.roc_curve(large, small_dir)).split("ExistingRDD")[0]
    assert main_branch.count("Exchange") == 1


def test_prediction_flips_aggregates_only_after_shuffle_sized_by_row_count(
    large, small_dir, plan_of, monkeypatch
):
    expected = history.prediction_flips(large, small_dir).toArrow()
    monkeypatch.setattr(score_history, "_SCORES_PER_TASK", 100)
    flips_df = history.prediction_flips(large, small_dir)
    num_scores = read_table(large, small_dir, "score_history").count()
    _, num_partitions, child_plan = re.split(
        r"Exchange hashpartitioning\(pair_id\S+ passenger_id\S+ (\d+)\)",
        plan_of(flips_df),
    )
    assert (
        int(num_partitions) == -(-num_scores // 100) > 8
        and "Aggregate" not in child_plan
    )
    assert_same_rows(flips_df, expected)


def test_skewed_version_with_clustered_scores_is_distributed_across_partitions(large):
    scored_df = large.range(60_000).selectExpr(
        "if(id % 2 = 0, 0, id % 31) AS version_id",
        "1 AS label",
        "1 AS prediction",
        "0.5D + id * 1e-15 AS probability",
    )
    assert (
        largest_partition_fraction(
            slice_score_counts(
                aggregate_score_counts(scored_df, ["version_id"]), ["version_id"]
            )
        )
        < 0.2
    )


def test_salted_join_distributes_hot_key_across_partitions(large):
    salted_df = with_salt(
        large.range(60_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS ticket"), "id"
    )
    joined_df = salted_df.join(
        aggregate_salted_groups(salted_df, ["ticket"], F.sum, {"size": F.lit(1)}),
        ["ticket", "salt"],
    )
    assert set(collect_column(joined_df.filter("ticket = 0"), "size")) == {30_000}
    assert largest_partition_fraction(joined_df) < 0.2


def test_spread_repartitions_only_scans_with_too_few_partitions(large, small_dir):
    passengers_df = read_table(large, small_dir, "passengers")
    assert (
        spread(passengers_df).rdd.getNumPartitions()
        == large.sparkContext.defaultParallelism
    )
    large.conf.set("spark.sql.files.maxPartitionBytes", "100")
    passengers_df = read_table(large, small_dir, "passengers")
    assert spread(passengers_df) is passengers_df


@pytest.mark.parametrize(
    "query",
    [history.roc_auc_by_version, history.roc_curve, splits.split_shared_tickets],
)
def test_results_are_recomputed_identically_after_shuffle_output_loss(
    large, small_dir, query
):
    result_df = query(large, small_dir)
    expected = result_df.toArrow()
    spark_env = large.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result_df, expected)
