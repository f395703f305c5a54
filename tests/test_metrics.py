"""Tests for metrics, their bounds and their standard errors against reference implementations."""

import numpy as np
import pytest

from coppice.config import METRICS, MetricThresholds, Environment
from coppice.operators import uncertainty
from coppice.operators.gate import evaluate_all_gates
from coppice.operators.metrics import compute_class_metrics, compute_metrics, roc_auc
from coppice.plans.history import (
    approx_roc_auc,
    metric_confidence_intervals,
    roc_auc_by_version,
)
from coppice.runtime import create_local_df
from tests.helpers import pairwise_auc

pytestmark = pytest.mark.usefixtures("many_slices")


def make_scored_df(spark, groups):
    rows = [
        (name, int(label), int(score > 0.5), float(score))
        for name, (labels, scores) in groups.items()
        for label, score in zip(labels, scores)
    ]
    return create_local_df(
        spark, rows, "kind string, label int, prediction int, probability double"
    ).repartition(4)


def make_score_distributions(size):
    rng = np.random.default_rng(1)
    labels = (rng.random(size) < 0.4).astype(int)
    imbalanced_labels = (np.arange(size) < 55).astype(int)
    scores = 1 / (1 + np.exp(-rng.normal(2 * labels - 1)))
    return {
        "smooth": (labels, scores),
        "tied": (labels, scores.round(1)),
        "one_large_tie": (labels, np.where(rng.random(size) < 0.4, 0.45, scores)),
        "crowded": (labels, 0.5 + (scores - 0.5) * 1e-10),
        "constant": (labels, np.full(size, 0.38)),
        "inverted": (labels, 1 - scores),
        "rare_class": (
            imbalanced_labels,
            1 / (1 + np.exp(-rng.normal(3 * imbalanced_labels - 2))),
        ),
        "one_class": (np.ones(size, dtype=int), scores),
    }


def reference_metrics(labels, scores):
    predictions = scores > 0.5
    pos_scores = scores[labels == 1]
    neg_scores = np.sort(scores[labels == 0])
    tp = (predictions & (labels == 1)).sum()
    u_statistic = (
        neg_scores.searchsorted(pos_scores, "left")
        + neg_scores.searchsorted(pos_scores, "right")
    ).sum() / 2
    ratios = [
        (tp, predictions.sum()),
        (tp, labels.sum()),
        (2 * tp, predictions.sum() + labels.sum()),
    ]
    auc = u_statistic / pos_scores.size / neg_scores.size
    return [
        (predictions == labels).mean(),
        *(numerator / max(denominator, 1) for numerator, denominator in ratios),
        auc,
    ]


def test_class_metrics_match_known_confusion_matrix(spark):
    labels = [1] * 51 + [0] * 13 + [1] * 18 + [0] * 97
    [report] = compute_class_metrics(
        make_scored_df(spark, {"known": (labels, [0.9] * 64 + [0.1] * 115)})
    ).collect()
    assert report == pytest.approx(
        (179, 51, 13, 18, 97, 0.8268, 0.7969, 0.7391, 0.7669), abs=5e-5
    )


def test_auc_counts_ties_as_half(spark):
    assert roc_auc(
        make_scored_df(spark, {"tie": ([0, 0, 1, 1], [0.1, 0.5, 0.5, 0.9])})
    ).first() == (2, 2, 0.875)


def test_auc_matches_pairwise_reference(spark):
    distributions = make_score_distributions(500)
    actual = {
        row.kind: row.roc_auc
        for row in roc_auc(make_scored_df(spark, distributions), ["kind"]).collect()
    }
    assert actual == {kind: pairwise_auc(*data) for kind, data in distributions.items()}


def test_metric_equal_to_threshold_passes(spark):
    df = make_scored_df(
        spark, {"tie": ([0, 0, 1, 1], [0.1, 0.5, 0.5, 0.9])}
    ).withColumnRenamed("kind", "version_id")
    thresholds = MetricThresholds(0.75, 1.0, 0.5, 2 / 3, 0.875)
    presets = {
        "exact": thresholds,
        "strict": thresholds._replace(recall=0.5000001, roc_auc=0.9),
    }
    environments = [
        Environment(name, "", "", "", 1, criteria) for name, criteria in presets.items()
    ]
    gate_results = evaluate_all_gates(
        compute_metrics(df, ["version_id"]), environments
    ).drop("version_id")
    assert sorted(gate_results.collect()) == [
        ("exact", True, 0, ""),
        ("strict", False, 2, "recall,roc_auc"),
    ]


def test_auc_bounds_are_tight_and_contain_exact_value(spark):
    distributions = make_score_distributions(8000)
    for row in uncertainty.estimate_auc_with_bounds(
        make_scored_df(spark, distributions), "kind"
    ).collect():
        labels, scores = distributions[row.kind]
        assert (row.positive_count, row.negative_count) == (
            labels.sum(),
            (1 - labels).sum(),
        )
        if row.kind == "one_class":
            assert row[3:] == (None, None, None)
            continue
        assert (
            0
            <= row.auc_low
            <= row.auc_estimate
            <= row.auc_high
            <= min(1, row.auc_low + 0.01)
        )
        assert (
            row.auc_low - 1e-12
            <= reference_metrics(labels, scores)[-1]
            <= row.auc_high + 1e-12
        )
        assert row.kind != "constant" or row.auc_estimate == 0.5


def test_confidence_intervals_match_row_level_bootstrap(spark):
    distributions = make_score_distributions(900)
    rng = np.random.default_rng(2)
    actual = {
        row[:2]: row[2:]
        for row in uncertainty.compute_bootstrap_intervals(
            make_scored_df(spark, distributions), "kind"
        ).collect()
    }
    assert actual["one_class", "roc_auc"] == (None, None, None)
    del distributions["one_class"]
    for kind, (labels, scores) in distributions.items():
        samples = np.array(
            [
                reference_metrics(labels[idx], scores[idx])
                for idx in rng.integers(0, 900, (1500, 900))
            ]
        )
        bounds = np.quantile(samples, [0.025, 0.975], axis=0).T
        for metric, value, (low, high) in zip(
            METRICS, reference_metrics(labels, scores), bounds
        ):
            assert actual[kind, metric][0] == pytest.approx(value, abs=1e-12)
            assert actual[kind, metric][1:] == pytest.approx(
                (low, high), abs=(high - low) / 8 + 1e-9
            ), (kind, metric)


def test_historical_estimates_are_deterministic_and_close_to_exact_auc(
    spark, awkward_dir, no_rows_dir
):
    exact_auc = {
        row.version_id: row.roc_auc
        for row in roc_auc_by_version(spark, awkward_dir).collect()
    }
    intervals = sorted(metric_confidence_intervals(spark, awkward_dir).collect())
    assert intervals == sorted(
        metric_confidence_intervals(spark, awkward_dir).collect()
    )
    assert {
        row.version_id: row.metric_value for row in intervals if row.metric == "roc_auc"
    } == pytest.approx(exact_auc)
    estimates = {
        row.version_id: row.auc_estimate
        for row in approx_roc_auc(spark, awkward_dir).collect()
    }
    assert estimates == pytest.approx(exact_auc, abs=0.005)
    assert (
        metric_confidence_intervals(spark, no_rows_dir).isEmpty()
        and approx_roc_auc(spark, no_rows_dir).isEmpty()
    )


def test_auc_difference_standard_error_matches_pairwise_delong(spark):
    distributions = make_score_distributions(600)
    labels, old_scores, new_scores = (
        *distributions["one_large_tie"],
        distributions["smooth"][1],
    )
    rows = [
        ("many", int(label), a, b)
        for label, a, b in zip(labels, old_scores, new_scores)
    ]
    rows += [("few", 1, 0.9, 0.2), ("few", 0, 0.1, 0.3), ("few", 0, 0.2, 0.1)]
    paired = create_local_df(
        spark, rows, "kind string, label int, old double, new double"
    )
    small_group, large_group = sorted(
        uncertainty.compare_paired(paired, "kind", "old", "new").collect()
    )

    concordance = [
        (np.sign(scores[labels == 1, None] - scores[labels == 0]) + 1) / 2
        for scores in (old_scores, new_scores)
    ]
    diffs = [(concordance[0] - concordance[1]).mean(axis=axis) for axis in (0, 1)]
    assert (large_group.old_auc, large_group.new_auc) == pytest.approx(
        (concordance[0].mean(), concordance[1].mean())
    )
    assert large_group.auc_gap_error == pytest.approx(
        np.sqrt(sum(diff.var(ddof=1) / diff.size for diff in diffs))
    )
    assert small_group == ("few", 2, 1, 0, 0, 1.0, 0.5, None)
