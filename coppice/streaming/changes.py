"""Update the feature table from change events that may be late, duplicated or out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from coppice.jobs.upserts import upsert_features
from coppice.sources.warehouse import Batch, Warehouse
from coppice.streaming.common import start


def start_feature_upserts(
    changes: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert each micro-batch into the `features` table used for training and scoring, writing only the batch's rows.

    The table retains each passenger's latest change, including deletes, so the result is independent of arrival order.
    """

    def save_batch(batch_df: DataFrame, batch: Batch) -> None:
        upsert_features(warehouse, batch_df, batch)

    return start(changes, warehouse, "feature_upserts", save_batch, every)
