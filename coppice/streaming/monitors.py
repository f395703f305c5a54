"""Monitoring tables aggregated from the request stream. Each request is counted once, however late it arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coppice.functions.calendar import micros_between, utc_date, utc_hour
from coppice.functions.confusion import predicted_class
from coppice.functions.numbers import summary_statistics
from coppice.functions.sql_text import aliased_exprs
from coppice.operators.features import INPUT_NAMES
from coppice.operators.reshape import stack_values, value_at
from coppice.operators.serving import (
    validate_payloads,
    compute_shadow_scores,
    filter_valid_requests,
)
from coppice.sources.registry import Registry
from coppice.sources.warehouse import Warehouse
from coppice.streaming.common import deduplicate_stream, start_summary_sink

TRAFFIC = "hourly_traffic"
INPUT_PROFILE = "daily_input_profile"
SHADOW_COMPARISON = "shadow_comparison"
LATE_AFTER_MINUTES = 10


def start_traffic_monitor(
    requests: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Count requests, invalid payloads, late arrivals and exact distinct callers per endpoint and hour.

    Each request is unpivoted into two rows, one for its request ID and one for its caller ID. A single deduplication
    then yields both distinct counts, without collecting a set of callers in one place.
    """
    keys = ["endpoint_name", "hour_start"]
    events = validate_payloads(requests).select(
        F.expr("coalesce(endpoint_name, '(none)') AS endpoint_name"),
        utc_hour("requested_at").alias("hour_start"),
        F.expr("problem IS NOT NULL AS invalid"),
        (
            micros_between("requested_at", "received_at")
            > LATE_AFTER_MINUTES * 60 * 10**6
        ).alias("late"),
        F.expr("stack(2, true, request_id, false, caller_id) AS (is_request, id)"),
    )
    count_exprs = aliased_exprs(
        request_count="count_if(is_request)",
        invalid_count="count_if(is_request AND invalid)",
        late_count="count_if(is_request AND late)",
        caller_count="count_if(NOT is_request)",
    )
    distinct_events = deduplicate_stream(
        events.filter("id IS NOT NULL"), [*keys, "is_request", "id"]
    )
    return start_summary_sink(
        distinct_events.groupBy(keys).agg(*count_exprs), warehouse, TRAFFIC, keys, every
    )


def start_input_profile(
    requests: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Compute each input's daily count, mean, standard deviation, minimum and maximum over valid payloads."""
    values = stack_values(
        _deduplicate_and_validate_requests(requests), INPUT_NAMES, keep=["request_date"]
    )
    daily_stats = values.groupBy("request_date", "position").agg(
        *summary_statistics("value")
    )
    profile = daily_stats.select(
        "request_date",
        value_at(INPUT_NAMES).alias("input_name"),
        *daily_stats.columns[2:],
    )
    return start_summary_sink(
        profile, warehouse, INPUT_PROFILE, ["request_date", "input_name"], every
    )


def start_shadow_scoring(
    requests: DataFrame,
    warehouse: Warehouse,
    endpoints: DataFrame,
    registry: Registry,
    every: str | None = None,
) -> StreamingQuery:
    """Compare served predictions with those of the model's latest version with stored trees, per endpoint and day.

    Both versions are fixed when the stream starts. A restart with different versions produces separate rows.
    """
    keys = ["endpoint_name", "request_date", "served_version", "shadow_version"]
    served, shadow = F.col("served"), F.col("shadow")
    class_diff = predicted_class(shadow) - predicted_class(served)
    abs_score_diff = F.abs(shadow - served)
    scored = compute_shadow_scores(
        _deduplicate_and_validate_requests(requests), endpoints, registry
    )
    daily_stats = scored.groupBy(keys).agg(
        F.count("*").alias("request_count"),
        F.count_if(class_diff > 0).alias("to_positive"),
        F.count_if(class_diff < 0).alias("to_negative"),
        F.avg(abs_score_diff).alias("mean_abs_gap"),
        F.max(abs_score_diff).alias("max_abs_gap"),
    )
    return start_summary_sink(daily_stats, warehouse, SHADOW_COMPARISON, keys, every)


def _deduplicate_and_validate_requests(requests: DataFrame) -> DataFrame:
    dated_requests = requests.select(
        "request_id",
        "endpoint_name",
        utc_date("requested_at").alias("request_date"),
        "payload",
    )
    return filter_valid_requests(deduplicate_stream(dated_requests, ["request_id"]))
