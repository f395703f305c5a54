"""Shared DataFrame helpers for corpus operators: deduplication by ID, materialization and size-based broadcasting."""

from __future__ import annotations

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.functions.sql_text import quoted
from coppice.runtime import materialize

BROADCAST_BYTES = 16 << 20
# Estimated per-row overhead, so that rows with empty text still count toward size estimates.
ROW_BYTES = 32
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots."""
    return F.col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def deduplicate_by_id(df: DataFrame, id_col: str, value_col: str) -> DataFrame:
    """Drop rows with a null ID and keep the row with the greatest `value_col` for each ID.

    IDs are usually unique already. The uniqueness check reads only the ID column and avoids shuffling full rows.
    """
    valid_df = df.filter(column(id_col).isNotNull())
    keyed_df = valid_df.select(
        column(id_col).alias("id"),
        column(value_col).alias("value"),
        F.struct("*").alias("row"),
    )
    if keyed_df.groupBy("id").count().filter("count > 1").isEmpty():
        return valid_df
    return (
        keyed_df.groupBy("id")
        .agg(F.max_by("row", F.struct("value", F.to_json("row"))).alias("row"))
        .select("row.*")
    )


def documents(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Select `doc_id` and `text`, replace null text with the empty string, and apply `deduplicate_by_id`."""
    docs = df.select(
        column(id_col).cast("long").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
    )
    return deduplicate_by_id(docs, "doc_id", "text")


def text_bytes(df: DataFrame) -> int:
    """Return the byte size of the `text` column plus row overhead, used to choose block, shard and part counts."""
    return df.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 0


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage so that it survives executor loss, and clean up its shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def join_side(df: DataFrame) -> DataFrame:
    """Materialize the narrow side of a join with the corpus, and broadcast it if it fits in `BROADCAST_BYTES`.

    Larger inputs use a shuffle join, where adaptive query execution (AQE) splits skewed partitions.
    """
    materialized_df = stored(df)
    size_bytes = (
        materialized_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
        or 0
    )
    return (
        F.broadcast(materialized_df)
        if size_bytes <= BROADCAST_BYTES
        else materialized_df
    )


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object with its class definition, so executors do not need this package installed."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


def default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return cloudpickle.loads, (cloudpickle.dumps(self._value),)
