"""Daily classification metrics from two streams: scored requests and outcomes reported up to three days later.

Either side may arrive arbitrarily late, and a later report supersedes an earlier one. A stream-stream join cannot
retract its output, so each request's prediction and latest valid report are kept as keyed state instead. A micro-batch
updates only the state for its own requests and emits signed deltas to the daily confusion matrix counts, without
rereading earlier rows.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from coppice.config import CLASS_METRICS
from coppice.functions.calendar import SECONDS_PER_DAY, SECONDS_PER_HOUR
from coppice.functions.confusion import CONFUSION, class_metrics, row_count
from coppice.operators.serving import score_requests, is_scored
from coppice.sources.registry import Registry
from coppice.sources.warehouse import Batch, Warehouse
from coppice.streaming.common import start, deduplicate_within_batches

OUTCOME_METRICS = "daily_outcome_metrics"
OUTCOME_COUNTS = "daily_outcome_counts"
OUTCOME_WINDOW_HOURS = 72

# Requests whose IDs differ only in this many low bits share a state row, which reduces the number of Python calls.
_REQUEST_BUCKET_BITS = 8
_DAILY_KEYS = ("endpoint_name", "request_date")
_CONFUSION_CELLS = {(1, 1): "tp", (0, 1): "fp", (1, 0): "fn", (0, 0): "tn"}
_COUNT_COLUMNS = ("unlabelled", *CONFUSION)


def start_outcome_metrics(
    requests: DataFrame,
    reports: DataFrame,
    warehouse: Warehouse,
    endpoints: DataFrame,
    registry: Registry,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update `daily_outcome_metrics`. Unmatched rows are buffered in state, so they survive restarts."""
    responses = score_requests(requests, endpoints, registry).where(is_scored())
    events = responses.selectExpr(
        "request_id",
        "endpoint_name",
        "unix_micros(requested_at) AS at",
        "0L AS outcome_id",
        "prediction AS class",
    ).union(
        reports.where("survived IN (0, 1)").selectExpr(
            "request_id",
            "string(NULL)",
            "unix_micros(reported_at)",
            "outcome_id",
            "int(survived)",
        )
    )
    bucketed_events = deduplicate_within_batches(events, events.columns).withColumn(
        "near", F.shiftright("request_id", _REQUEST_BUCKET_BITS)
    )
    deltas = bucketed_events.groupBy("near").applyInPandasWithState(
        _compute_count_deltas,
        "endpoint_name string, day int, cell string, amount bigint",
        "requests string",
        "update",
        GroupStateTimeout.NoTimeout,
    )

    def save_batch(batch_df: DataFrame, batch: Batch) -> None:
        delta_exprs = (
            f"if(cell = '{cell}', amount, 0) AS {cell}" for cell in _COUNT_COLUMNS
        )
        counts = batch_df.selectExpr(
            "endpoint_name", "date_from_unix_date(day) AS request_date", *delta_exprs
        )
        if warehouse.has_table(OUTCOME_COUNTS):
            counts = counts.unionByName(warehouse.load_table(OUTCOME_COUNTS))
        totals = counts.groupBy(*_DAILY_KEYS).agg(
            *(F.sum(cell).alias(cell) for cell in _COUNT_COLUMNS)
        )
        warehouse.save_table(
            OUTCOME_METRICS,
            _compute_metrics(warehouse.save_table(OUTCOME_COUNTS, totals, batch)),
        )

    return start(
        deltas, warehouse, OUTCOME_METRICS, save_batch, every, output_mode="update"
    )


def _compute_count_deltas(
    _: tuple, events: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Emit count deltas that move each updated request from its previous confusion matrix cell to its current one.

    The state holds each request's response and outcome reports. All reports are buffered until the response arrives
    and fixes the outcome window; after that, only the latest report within the window is kept.
    """
    request_states = json.loads(state.get[0]) if state.exists else {}
    deltas = Counter()
    for chunk in events:
        columns = (
            chunk[name].tolist()
            for name in ("request_id", "endpoint_name", "at", "outcome_id", "class")
        )
        for request_id, endpoint_name, event_time, outcome_id, class_label in zip(
            *columns
        ):
            response, reports = request_states.get(str(request_id), (None, []))
            if response:
                deltas[_get_confusion_cell(response, reports)] -= 1
            if isinstance(endpoint_name, str):
                response = endpoint_name, event_time, class_label
            else:
                reports.append([event_time, outcome_id, class_label])
            if response:
                window_end = (
                    response[1] + OUTCOME_WINDOW_HOURS * SECONDS_PER_HOUR * 10**6
                )
                reports = sorted(
                    report
                    for report in reports
                    if response[1] <= report[0] <= window_end
                )[-1:]
                deltas[_get_confusion_cell(response, reports)] += 1
            request_states[str(request_id)] = response, reports
    state.update((json.dumps(request_states),))
    if rows := [(*cell, delta) for cell, delta in deltas.items() if delta]:
        yield pd.DataFrame(rows, columns=["endpoint_name", "day", "cell", "amount"])


def _get_confusion_cell(
    response: tuple[str, int, int], reports: list[list[int]]
) -> tuple[str, int, str]:
    endpoint_name, requested_at, prediction = response
    cell = _CONFUSION_CELLS[reports[0][2], prediction] if reports else "unlabelled"
    return endpoint_name, requested_at // (SECONDS_PER_DAY * 10**6), cell


def _compute_metrics(counts: DataFrame) -> DataFrame:
    with_totals = counts.withColumns(
        {
            "scored_count": row_count() + F.col("unlabelled"),
            "labelled_count": row_count(),
        }
    )
    metrics = {
        name: F.when(row_count() > 0, metric)
        for name, metric in class_metrics().items()
    }
    return with_totals.withColumns(metrics).select(
        *_DAILY_KEYS, "scored_count", "labelled_count", *CLASS_METRICS
    )
