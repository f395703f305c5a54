"""Spark utilities shared by all jobs: scratch storage, size-checked collects and broadcasts, and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coppice.sources.folders import Folder

T = TypeVar("T")

SMALL_TABLE_MAX_ROWS = 100_000
CONCURRENT_ACTIONS = 8


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`), which must be accessible to every executor.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="coppice-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Create an empty, uniquely named directory under the checkpoint directory."""
    return (
        Folder(spark, get_checkpoint_dir(spark)) / f"{prefix}_{uuid.uuid4().hex}"
    ).create()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage as Parquet and return a DataFrame that reads it back.

    Unlike cached data, the files survive executor loss. They are deleted when the application exits.
    """
    path = (
        create_scratch_folder(df.sparkSession, "step").discard_at_exit() / "rows"
    ).path
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_partitions(df: DataFrame) -> DataFrame:
    """Checkpoint `df`. Unlike `materialize`, this preserves partitioning and row order within each partition."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` in executor memory, spilling to disk, for the duration of a `with` block."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def fetch_small(df: DataFrame, max_rows: int = SMALL_TABLE_MAX_ROWS) -> pa.Table:
    """Collect a config table, model or fixed-size summary as an Arrow table. Raise if it exceeds `max_rows`."""
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        raise ValueError(
            f"Expected at most {max_rows} rows of ({', '.join(df.columns)})."
        )
    return arrow_table


def collect_small(df: DataFrame, max_rows: int = SMALL_TABLE_MAX_ROWS) -> list[Row]:
    """Collect `df` as a list of Rows, with the same size check as `fetch_small`."""
    return [Row(**row) for row in fetch_small(df, max_rows).to_pylist()]


def broadcast_if_small(
    df: DataFrame, max_rows: int = SMALL_TABLE_MAX_ROWS
) -> DataFrame:
    """Evaluate a lookup table once for reuse in joins. Its row width must be bounded.

    Tables with up to `max_rows` rows are broadcast. Larger tables are materialized and use a shuffle join, where
    adaptive query execution splits skewed partitions.
    """
    with cached(df):
        arrow_table = df.limit(max_rows + 1).toArrow()
        if arrow_table.num_rows > max_rows:
            return materialize(df)
    return F.broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python tuples, using Arrow so that its plan needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small file scan across all cores before expensive per-row work.

    A few files with one row group each would leave most cores idle. A scan with partitions for more than half the
    cores is returned unchanged, which avoids shuffling large tables.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() > parallelism / 2
        else df.repartition(parallelism)
    )


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = CONCURRENT_ACTIONS,
) -> list[T]:
    """Run independent Spark actions concurrently in the caller's job group and return their results in order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
