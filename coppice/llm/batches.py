"""Helpers for streaming Arrow batches within a task, sized by bytes rather than row count to bound memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coppice.llm.frames import ROW_BYTES

SLICE_BYTES = 1 << 20
_OUTPUT_BYTES = 4 << 20
_ROWS_PER_CHUNK = 128
_INPUT_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_INPUT_BYTES = 4 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes, unless the session already configures it.

    By default a batch holds 10,000 documents, and buffers of that size stay allocated in both the JVM and Python.
    """
    if spark.conf.get(_INPUT_BYTES_SETTING, None) is None:
        spark.conf.set(_INPUT_BYTES_SETTING, _INPUT_BYTES)


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    columns: str,
) -> DataFrame:
    """Apply `mapInArrow` with a capped input batch size."""
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(transform, columns)


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into slices of about `slice_bytes` bytes of `text`, independent of the input batch boundaries."""
    buffer, total_bytes = [], 0
    for batch in filter(len, batches):
        end_offsets = total_bytes + np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_BYTES
        )
        start = 0
        for end in (
            np.flatnonzero(
                np.diff(end_offsets // slice_bytes, prepend=total_bytes // slice_bytes)
            )
            + 1
        ):
            yield pa.concat_batches([*buffer, batch.slice(start, end - start)])
            buffer, start = [], end
        if start < len(batch):
            buffer.append(pa.concat_batches([batch.slice(start)]))
        total_bytes = end_offsets[-1]
    if buffer:
        yield pa.concat_batches(buffer)


def slice_texts(
    texts: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Apply `slice_batches` to a single text column."""
    return (
        batch["text"]
        for batch in slice_batches(pa.table({"text": texts}).to_batches(), slice_bytes)
    )


def arrow_schema(columns: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(columns))


def map_slices(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Sequence],
    columns: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each slice of `df` to one array per field of the DDL schema `columns`. Requires a `text` column."""
    schema = arrow_schema(columns)
    return map_batches(
        df,
        lambda batches: (
            pa.record_batch(list(transform(batch)), schema=schema)
            for batch in slice_batches(batches, slice_bytes)
        ),
        columns,
    )


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterable[tuple]], columns: str
) -> DataFrame:
    """Stream each partition through a generator as tuples. Input and output are serialized as Arrow batches."""
    schema = arrow_schema(columns)
    return map_batches(
        df,
        lambda batches: rows_to_batches(transform(batches_to_rows(batches)), schema),
        columns,
    )


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_CHUNK):
            yield from zip(
                *(
                    values.to_pylist()
                    for values in batch.slice(start, _ROWS_PER_CHUNK).columns
                )
            )


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Buffer tuples into Arrow batches of a few megabytes."""
    var_width_indices = [
        i for i, field in enumerate(schema) if field.type in (pa.string(), pa.binary())
    ]
    fixed_row_bytes = ROW_BYTES * len(schema)
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += fixed_row_bytes
        for i in var_width_indices:
            buffer_bytes += len(row[i] or "")
        if buffer_bytes >= _OUTPUT_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)
