"""Monitor a served model for input drift, and for performance once ground-truth labels are available."""

from __future__ import annotations

import math
from itertools import groupby, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.config import METRICS
from coppice.functions.calendar import utc_date, utc_week
from coppice.functions.sql_text import aliased_exprs
from coppice.operators.features import INPUT_NAMES
from coppice.operators.gate import meets_all_thresholds
from coppice.operators.metrics import compute_metrics
from coppice.operators.ordered import is_quantile, add_running_totals, count_values
from coppice.operators.reshape import stack_values, value_at
from coppice.operators.serving import filter_valid_requests
from coppice.runtime import collect_small, create_local_df

DRIFT_BINS = 10
PSI_EPSILON = 0.0001

# Fields are ordered so that max() selects the latest reported outcome.
_OUTCOME_STRUCT = "struct(reported_at, outcome_id, survived AS label)"


def compute_input_drift(live: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compute the daily population stability index (PSI) of each feature, binned by the baseline's exact deciles.

    `live` must contain `requested_at` and the features. The baseline is aggregated to one row per feature and broadcast.
    """
    profile = F.broadcast(_build_decile_profile(baseline))
    bin_sql = " + ".join(f"int(value > cuts[{cut}])" for cut in range(DRIFT_BINS - 1))
    live_shares = ", ".join(
        f"count_if(bin_no = {bin_no}) / count(*)" for bin_no in range(DRIFT_BINS)
    )
    daily_stats = (
        stack_values(
            live.withColumn("request_date", utc_date("requested_at")),
            INPUT_NAMES,
            keep=["request_date"],
        )
        .join(profile, "position")
        .withColumn("bin_no", F.expr(bin_sql))
        .groupBy("request_date", "position")
        .agg(
            *aliased_exprs(
                request_count="count(*)",
                live_mean="avg(value)",
                live_shares=f"array({live_shares})",
            )
        )
    )
    actual, expected = (
        f"greatest({share}, {PSI_EPSILON}D)" for share in ("live", "base")
    )
    psi_terms = f"zip_with(live_shares, shares, (live, base) -> ({actual} - {expected}) * ln({actual} / {expected}))"
    return daily_stats.join(profile, "position").select(
        "request_date",
        value_at(INPUT_NAMES).alias("input_name"),
        "request_count",
        "live_mean",
        "baseline_mean",
        F.expr(
            f"aggregate({psi_terms}, 0D, (total, term) -> total + term) AS stability_index"
        ),
    )


def evaluate_weekly_gate(
    responses: DataFrame, outcomes: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Compute each environment's weekly metrics and gate result from its endpoint's responses with a known outcome.

    Responses and outcomes are unioned and grouped by request, so a single shuffle joins them, selects the latest
    outcome and deduplicates. Partial aggregation limits the skew from requests with many outcome records.
    """
    labels = outcomes.filter("survived IN (0, 1)").selectExpr(
        "request_id", f"{_OUTCOME_STRUCT} AS report"
    )
    response = F.struct(
        "endpoint_name",
        utc_week("requested_at").alias("week_start"),
        "prediction",
        "probability",
    )
    matched = (
        responses.select("request_id", response.alias("answer"))
        .unionByName(labels, allowMissingColumns=True)
        .groupBy("request_id")
        .agg(*aliased_exprs(answer="max(answer)", report="max(report)"))
        .dropna()
    )
    weekly_metrics = compute_metrics(
        matched.select("answer.*", "report.label"), ["endpoint_name", "week_start"]
    )
    return weekly_metrics.join(thresholds, "endpoint_name").select(
        "env_name",
        "week_start",
        F.col("row_count").alias("labelled_count"),
        *METRICS,
        meets_all_thresholds().alias("passed"),
    )


def label_requests(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the ID, raw inputs and latest label of each distinct request with a valid payload and a known outcome."""
    labels = (
        outcomes.filter("survived IN (0, 1)")
        .groupBy("request_id")
        .agg(*aliased_exprs(label=f"max({_OUTCOME_STRUCT}).label"))
    )
    return (
        filter_valid_requests(requests.select("request_id", "payload"))
        .distinct()
        .join(labels, "request_id")
    )


def _build_decile_profile(baseline: DataFrame) -> DataFrame:
    """Compute each feature's distinct decile boundaries (`cuts`), bin proportions (`shares`) and mean.

    Features with fewer distinct boundaries are padded to ten bins with bins that are always empty.
    """
    value_counts = count_values(
        stack_values(baseline, INPUT_NAMES), ["position"], "value"
    )
    cumulative = add_running_totals(
        value_counts.selectExpr("*", "value * rows AS mass"),
        ["position"],
        "value",
        ["rows", "mass"],
    )
    deciles = cumulative.filter(is_quantile(DRIFT_BINS)).selectExpr(
        "position",
        "value",
        "rows_through / rows_total AS reached",
        "mass_total / rows_total AS mean",
    )
    rows = []
    for position, decile_rows in groupby(
        sorted(collect_small(deciles)), key=lambda row: row.position
    ):
        _, cuts, cdf, means = zip(*decile_rows)
        padding = DRIFT_BINS - 1 - len(cuts)
        shares = [high - low for low, high in pairwise([0.0, *cdf, 1.0])]
        rows.append(
            (
                position,
                [*cuts] + [math.inf] * padding,
                shares + [0.0] * padding,
                means[0],
            )
        )
    schema = (
        "position int, cuts array<double>, shares array<double>, baseline_mean double"
    )
    return create_local_df(baseline.sparkSession, rows, schema)
