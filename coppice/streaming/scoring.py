"""Streaming model serving: each request gets exactly one response, from the model version its endpoint serves."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coppice.config import Environment
from coppice.jobs.deployment import deploy, load_endpoints
from coppice.operators.serving import (
    RESPONSE_COLUMNS,
    Router,
    is_scored,
    resolve_routes,
)
from coppice.sources.registry import ModelStore, Registry
from coppice.sources.warehouse import Batch, Warehouse
from coppice.streaming.common import deduplicate_stream, start

RESPONSES = "responses"


def start_scoring(
    requests: DataFrame,
    warehouse: Warehouse,
    registry: Callable[[], Registry] | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Score requests and append the results to `responses`. Rejected requests keep their payload in `refused_payload`.

    The warehouse's endpoint table and `registry` (by default the warehouse's own) are reloaded for each batch, so a
    deployment from any application takes effect in the next batch. Trees are reloaded only when a route changes.
    """
    save_batch = _ResponseWriter(warehouse, registry or ModelStore(warehouse).registry)
    return start(
        _deduplicate_requests(requests), warehouse, RESPONSES, save_batch, every
    )


def start_scoring_with_deployment(
    requests: DataFrame,
    warehouse: Warehouse,
    registry: Registry,
    environments: Sequence[Environment],
    before_batch: int,
    every: str | None = None,
) -> StreamingQuery:
    """Like `start_scoring`, but deploy `environments` immediately before batch `before_batch`.

    Earlier batches are scored by the old versions, and that batch onwards by the new ones, even across restarts.
    """
    write_responses = _ResponseWriter(warehouse, lambda: registry)

    def save_batch(batch_df: DataFrame, batch: Batch) -> None:
        if batch.number == before_batch:
            deploy(warehouse, registry, environments)
        write_responses(batch_df, batch)

    return start(
        _deduplicate_requests(requests), warehouse, RESPONSES, save_batch, every
    )


def _deduplicate_requests(requests: DataFrame) -> DataFrame:
    return deduplicate_stream(
        requests.select("request_id", "endpoint_name", "payload"), ["request_id"]
    )


class _ResponseWriter:
    """Writes a micro-batch's responses. Once committed, they are not changed by a replay, even after a deployment."""

    def __init__(self, warehouse: Warehouse, registry: Callable[[], Registry]):
        self._warehouse = warehouse
        self._registry = registry
        self._router: Router | None = None

    def __call__(self, requests: DataFrame, batch: Batch) -> None:
        endpoints = load_endpoints(self._warehouse)
        registry = self._registry()
        routes = resolve_routes(endpoints, registry)
        if not self._router or self._router.routes != routes:
            self._router = Router(routes, registry)
        responses = self._router.answer(requests).select(
            *RESPONSE_COLUMNS,
            F.when(~is_scored(), F.col("payload")).alias("refused_payload"),
            F.lit(batch.number).cast("bigint").alias("batch_id"),
        )
        self._warehouse.append(RESPONSES, responses, batch)
