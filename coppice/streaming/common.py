"""Shared streaming helpers for starting queries, deduplicating rows and maintaining summary tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coppice.operators.reshape import upsert
from coppice.runtime import cached
from coppice.sources.warehouse import Batch, Warehouse

# No stream drops late rows, so state is never evicted. Keep it on disk in RocksDB and checkpoint only the changelog.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    save_batch: Callable[[DataFrame, Batch], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `save_batch` on each micro-batch and checkpoints under `name` in the warehouse.

    An interrupted batch is replayed with the same batch ID and rows, so `save_batch` must be idempotent.
    """
    writer = (
        stream.writeStream.foreachBatch(
            lambda batch_df, batch_id: save_batch(batch_df, Batch(name, batch_id))
        )
        .outputMode(output_mode)
        .option("checkpointLocation", (warehouse.folder / "_checkpoints" / name).path)
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )

    # A query copies the session config when it starts, so the defaults can be unset immediately afterwards.
    conf = stream.sparkSession.conf
    temporary_conf = {
        key: value
        for key, value in _STATE_DEFAULTS.items()
        if conf.get(key, None) is None
    }
    try:
        for key, value in temporary_conf.items():
            conf.set(key, value)
        return writer.start()
    finally:
        for key in temporary_conf:
            conf.unset(key)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by `keys`, regardless of how late duplicates arrive.

    Spark's streaming deduplication sends all rows with the same key to one task. Deduplicating each Arrow batch first
    reduces shuffle volume and skew from heavily duplicated keys.
    """
    return deduplicate_within_batches(stream, keys).dropDuplicates(list(keys))


def deduplicate_within_batches(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by `keys` within each Arrow batch, with no shuffle or state. Only the key columns leave the JVM."""

    @F.arrow_udf("boolean")
    def is_first_occurrence(key_structs: pa.Array) -> pa.Array:
        table = pa.Table.from_struct_array(key_structs)
        mask = np.zeros(len(key_structs), bool)
        indexed = table.append_column("row", pa.array(np.arange(len(key_structs))))
        mask[
            indexed.group_by(table.column_names, use_threads=False).aggregate(
                [("row", "min")]
            )["row_min"]
        ] = True
        return pa.array(mask)

    return stream.filter(is_first_occurrence.asNondeterministic()(F.struct(*keys)))


def start_summary_sink(
    summary: DataFrame,
    warehouse: Warehouse,
    table: str,
    keys: Sequence[str],
    every: str | None = None,
) -> StreamingQuery:
    """Write a streaming aggregate to a table, upserting the groups updated by each micro-batch."""

    def save_batch(updates: DataFrame, _: Batch) -> None:
        upsert_summary(warehouse, table, updates, keys)

    return start(summary, warehouse, table, save_batch, every, output_mode="update")


def upsert_summary(
    warehouse: Warehouse, table: str, updates: DataFrame, keys: Sequence[str]
) -> None:
    """Upsert aggregates into a summary table. This is idempotent because the updates are totals, not increments."""
    if not warehouse.has_table(table):
        warehouse.save_table(table, updates)
        return
    with cached(updates):
        warehouse.save_table(table, upsert(warehouse.load_table(table), updates, keys))
