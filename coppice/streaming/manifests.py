"""Ingest and score manifest lines as they arrive. Lines are independent, so these streams are stateless."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from coppice.jobs.features import FEATURES, RAW, REJECTS
from coppice.jobs.scoring import Model
from coppice.operators.features import build_features
from coppice.runtime import cached, run_concurrently, spread
from coppice.sources.manifests import (
    LINE_LINEAGE_COLUMNS,
    select_valid_records,
    parse_lines,
    rejected_lines,
)
from coppice.sources.warehouse import Batch, Warehouse
from coppice.streaming.common import start

ARRIVAL_PREDICTIONS = "arrival_predictions"


def start_manifest_loading(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append valid records, with their `line_id` and `file_name`, to the raw and feature tables used by batch jobs.

    Invalid lines are appended to the rejects table.
    """

    def save_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(parse_lines(spread(batch_df))) as parsed:
            raw = select_valid_records(parsed, keep=LINE_LINEAGE_COLUMNS)
            outputs = {
                RAW: raw,
                FEATURES: build_features(raw, keep=LINE_LINEAGE_COLUMNS),
                REJECTS: rejected_lines(parsed),
            }
            run_concurrently(
                warehouse.spark,
                [
                    partial(warehouse.append, *output, batch)
                    for output in outputs.items()
                ],
            )

    return start(lines, warehouse, "manifest_loading", save_batch, every)


def start_manifest_scoring(
    lines: DataFrame, warehouse: Warehouse, model: Model, every: str | None = None
) -> StreamingQuery:
    """Score each complete record on arrival, keyed by `line_id`, instead of waiting for the next batch scoring run."""

    def save_batch(batch_df: DataFrame, batch: Batch) -> None:
        warehouse.append(ARRIVAL_PREDICTIONS, batch_df, batch)

    predictions = model.score(
        model.features_of(
            select_valid_records(parse_lines(lines), keep=LINE_LINEAGE_COLUMNS)
        )
    )
    return start(predictions, warehouse, ARRIVAL_PREDICTIONS, save_batch, every)
