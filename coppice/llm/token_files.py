"""Compressed binary storage for a tokenized corpus, with random access to individual tokens.

A directory holds `tokens-<part>.dac` files in ascending `doc_id` order, and a Parquet `manifest`, written last, that
lists their segments. A segment begins with the 8-byte magic `TOKDAC01`, followed by arrays. Each array is stored as its
length in bytes (8 bytes) and its little-endian values, padded to a multiple of 8 bytes:

    doc ids (int64), document bounds (int64), token ids by descending frequency (uint32), chunk widths (uint8),
    and for each level: chunks (uint8), continuation bitmap (uint64), superblock ranks (int64), word ranks (uint16).

Each token is encoded as its frequency rank (see `dac`), so common tokens take a single chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.llm.batches import arrow_schema, rows_to_batches, batches_to_rows
from coppice.llm.dac import Codes, Level
from coppice.llm.files import create_output_dir, open_file, publishing
from coppice.llm.frames import column, default_parallelism, documents, stored
from coppice.llm.tokenizing import Run, map_tokenized_partitions
from coppice.llm.words import run_start_mask
from coppice.operators.ordered import add_running_totals
from coppice.sources.folders import Folder

MAGIC = b"TOKDAC01"
_SEGMENTS_PER_TASK = 8
_POSITIONS_PER_BUCKET = 1 << 16


@dataclass(frozen=True)
class Segment:
    """The encoded tokens of consecutive documents. Document `i` spans `bounds[i]` to `bounds[i + 1]`."""

    doc_ids: np.ndarray
    bounds: np.ndarray
    by_frequency: np.ndarray
    codes: Codes

    @classmethod
    def of(cls, run: Run) -> Segment:
        counts = np.bincount(run.ids)
        by_frequency = np.argsort(-counts, kind="stable")
        codes = Codes.of(np.argsort(by_frequency).astype(np.uint32)[run.ids])
        return cls(
            run.doc_ids,
            run.bounds,
            by_frequency[: np.count_nonzero(counts)].astype("<u4"),
            codes,
        )

    @classmethod
    def open(cls, uri: str, offset: int, size: int) -> Segment:
        """Open a segment as array views over the file's bytes, without decoding any tokens."""
        with open_file(uri, mapped=True) as file:
            file.seek(offset)
            reader = pa.BufferReader(file.read_buffer(size))
        if reader.size() != size or reader.read(len(MAGIC)) != MAGIC:
            raise ValueError(
                f"There is no whole token segment at byte {offset} of {uri}."
            )

        def read_array(dtype: str) -> np.ndarray:
            length = int.from_bytes(reader.read(8), "little")
            return np.frombuffer(
                reader.read_buffer(length + -length % 8)[:length], dtype
            )

        doc_ids, bounds, by_frequency, widths = map(
            read_array, ("<i8", "<i8", "<u4", "u1")
        )
        levels = [
            Level(width, *map(read_array, Level.TYPES)) for width in widths.tolist()
        ]
        return cls(doc_ids, bounds, by_frequency, Codes(levels))

    def to_bytes(self) -> bytes:
        widths = np.array([level.width for level in self.codes.levels], np.uint8)
        arrays = [self.doc_ids, self.bounds, self.by_frequency, widths]
        arrays += [array for level in self.codes.levels for array in level.arrays()]
        return MAGIC + b"".join(
            a.nbytes.to_bytes(8, "little") + a.tobytes() + bytes(-a.nbytes % 8)
            for a in arrays
        )

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self.by_frequency[self.codes.at(positions)]

    def between(self, start: int, stop: int) -> np.ndarray:
        return self.by_frequency[self.codes.between(start, stop)]


class TokenFiles:
    """Reader for a directory written by `write_token_files`.

    `manifest` has each segment's `file`, byte `offset` and `size`, `n_docs`, `n_tokens` and `first_token`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.uri = Folder(spark, path).uri()
        self.manifest = spark.read.parquet(f"{self.uri}/manifest")

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start` in the stream, `n_tokens`, and `ids` as little-endian uint32."""
        uri = self.uri
        schema_ddl = "doc_id long, start long, n_tokens long, ids binary"
        schema = arrow_schema(schema_ddl)

        def decode_segments(batches):
            for file, offset, size, first_token in batches_to_rows(batches):
                segment = Segment.open(f"{uri}/{file}", offset, size)
                bounds = segment.bounds
                ids = pack_token_ids(segment.between(0, int(bounds[-1])), bounds)
                yield pa.record_batch(
                    [segment.doc_ids, first_token + bounds[:-1], np.diff(bounds), ids],
                    schema=schema,
                )

        num_partitions = max(
            self.manifest.count() // _SEGMENTS_PER_TASK,
            default_parallelism(self.manifest),
        )
        segments = self.manifest.select("file", "offset", "size", "first_token")
        return segments.repartition(num_partitions).mapInArrow(
            decode_segments, schema_ddl
        )

    def tokens_at(
        self, positions: DataFrame, position_col: str = "position"
    ) -> DataFrame:
        """Return `position` and `token_id` per distinct stream position, dropping null and out-of-range positions."""
        uri = self.uri

        def lookup_tokens(batches) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                starts = np.flatnonzero(run_start_mask(batch["first_token"].to_numpy()))
                local_positions = np.split(
                    pc.subtract(batch["position"], batch["first_token"]).to_numpy(),
                    starts[1:],
                )
                locations = batches_to_rows(
                    [batch.select(["file", "offset", "size"]).take(starts)]
                )
                ids = [
                    Segment.open(f"{uri}/{file}", *span).at(pos)
                    for (file, *span), pos in zip(locations, local_positions)
                ]
                yield pa.record_batch(
                    {
                        "position": batch["position"],
                        "token_id": np.concatenate(ids).astype(np.int64),
                    }
                )

        distinct_positions = positions.select(
            column(position_col).cast("long").alias("position")
        ).distinct()
        size = _POSITIONS_PER_BUCKET
        segments = self.manifest.withColumn(
            "bucket",
            F.expr(
                f"explode(sequence(first_token DIV {size}, (first_token + n_tokens - 1) DIV {size}))"
            ),
        )
        joined = distinct_positions.withColumn(
            "bucket", F.expr(f"position DIV {size}")
        ).join(segments, "bucket")
        joined = joined.filter(
            "position >= first_token AND position < first_token + n_tokens"
        )
        sorted_positions = joined.repartition("first_token").sortWithinPartitions(
            "position"
        )
        return sorted_positions.mapInArrow(
            lookup_tokens, "position long, token_id long"
        )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> TokenFiles:
    """Tokenize each text in full, append `end_id`, and write the documents to a new directory in ascending id order.

    A null or empty text yields only `end_id`, and a very long text enlarges its segment. Rows with a null id are
    dropped, and duplicate ids are deduplicated by keeping the maximum text. Empty input produces an empty manifest.
    """
    uri = create_output_dir(docs.sparkSession, path)
    schema_ddl = "first_doc_id long, file string, offset long, size long, n_docs long, n_tokens long"
    schema = arrow_schema(schema_ddl)

    def write_partition(partition_id, runs, _):
        filename = f"tokens-{partition_id:05d}.dac"
        segments = []
        with publishing(f"{uri}/{filename}") as file:
            for run in runs:
                offset, size = file.tell(), file.write(Segment.of(run).to_bytes())
                segments.append(
                    (
                        run.doc_ids[0],
                        filename,
                        offset,
                        size,
                        len(run.doc_ids),
                        len(run.ids),
                    )
                )
        return rows_to_batches(segments, schema)

    segments_df = stored(
        map_tokenized_partitions(
            documents(docs, id_col, text_col),
            tokenizer_path,
            end_id,
            write_partition,
            schema_ddl,
        )
    )
    manifest = add_running_totals(segments_df, [], "first_doc_id", ["n_tokens"])
    manifest = manifest.selectExpr(
        *segments_df.columns, "n_tokens_through - n_tokens AS first_token"
    )
    manifest.coalesce(default_parallelism(docs)).write.parquet(f"{uri}/manifest")
    return TokenFiles(docs.sparkSession, uri)


def pack_token_ids(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Split `ids` at `bounds` and pack each slice into a binary value of little-endian uint32."""
    buffers = [
        None,
        pa.py_buffer((4 * bounds).astype(np.int64)),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )
