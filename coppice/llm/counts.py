"""Count tables of 64-bit keys (words, byte n-grams) that are too large to broadcast, and text scoring against them.

Counts stay sharded. For scoring, documents are partitioned into blocks of a few dozen megabytes. Each block requests
each of its distinct keys from the shards once, and the responses are shuffled back to it. Shuffle volume therefore
scales with a block's vocabulary rather than its length, and even the hottest key costs at most one entry per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.llm.batches import (
    arrow_schema,
    rows_to_batches,
    map_batches,
    map_rows,
    slice_batches,
    slice_texts,
)
from coppice.llm.frames import default_parallelism, stored, text_bytes
from coppice.llm.words import splitmix64, run_start_mask, segment_sums

BLOCK_BYTES = 32 << 20
# Maximum number of blocks served by one shard replica. Above this, tables with skewed shards are replicated.
BLOCKS_PER_COPY = 1 << 14
_MIN_SHARDS = 512
_MAX_TASKS = 1 << 16
_KEYS_PER_ROW = 2048
_KEYS_IN_MEMORY = 1 << 21

KeyCounts = tuple[np.ndarray, np.ndarray]
CountLookup = Callable[[np.ndarray], np.ndarray]


class KeyReader(Protocol):
    """Interface for extracting a model's unsigned 64-bit keys from text."""

    # True if many keys share a stem, which skews lookups toward some shards.
    uneven: bool

    def read(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all keys in `texts` as one or more (keys, bounds) chunks."""

    def stem(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's stem, used as the sharding key: keys with the same stem go to the same shard."""


@dataclass(frozen=True)
class Blocks:
    """Documents (`doc_id`, `text`) hashed into `count` blocks. Models that score the same blocks reuse the shuffle."""

    docs: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame) -> Blocks:
        num_blocks = default_parallelism(docs) * max(
            math.ceil(text_bytes(docs) / BLOCK_BYTES / default_parallelism(docs)), 1
        )
        block_id = F.pmod(F.xxhash64("doc_id"), F.lit(num_blocks)).cast("int")
        return cls(
            docs.select("doc_id", "text", block_id.alias("block")).transform(
                _partition_by_block, "block", num_blocks
            ),
            num_blocks,
        )


@dataclass(frozen=True)
class CountTable:
    """Sharded key counts. `rows` has `shard`, plus `keys` and `counts` as packed little-endian 64-bit integers."""

    rows: DataFrame
    reader: KeyReader
    shards: int

    @classmethod
    def of(cls, texts: DataFrame, reader: KeyReader) -> CountTable:
        """Count all keys in the `text` column, pre-aggregating within each task before the shuffle."""
        shards = max(math.ceil(text_bytes(texts) / BLOCK_BYTES), _MIN_SHARDS)
        columns = "shard int, keys binary, counts binary"
        schema = arrow_schema(columns)

        def count_partition(batches):
            for keys, counts in _count_keys(
                reader, (batch["text"] for batch in slice_batches(batches))
            ):
                yield from rows_to_batches(
                    _split_by_shard(reader, shards, keys, counts), schema
                )

        def sum_counts(rows):
            for _, parts in groupby(rows, itemgetter(0)):
                yield from _split_by_shard(
                    reader, shards, *_total(_unpack_counts(*part[1:]) for part in parts)
                )

        partial_df = map_batches(texts.select("text"), count_partition, columns)
        return cls(
            stored(
                map_rows(
                    _repartition_and_sort(partial_df, "shard"), sum_counts, columns
                )
            ),
            reader,
            shards,
        )

    def map_shards(
        self,
        transform: Callable[[np.ndarray, np.ndarray], Iterable[tuple]],
        columns: str,
    ) -> DataFrame:
        """Apply `transform` to each shard's sorted keys and their counts, and return the resulting rows."""

        def map_partition(rows):
            for _, parts in groupby(rows, itemgetter(0)):
                yield from transform(
                    *_total(_unpack_counts(*part[1:]) for part in parts)
                )

        return map_rows(
            _repartition_and_sort(self.rows, "shard"), map_partition, columns
        )

    def score(
        self,
        blocks: Blocks,
        build_lookup: Callable[[np.ndarray, np.ndarray], CountLookup],
        scorers: Mapping[str, CountLookup],
    ) -> DataFrame:
        """Score each document, returning `doc_id` and one double column per entry in `scorers`.

        `build_lookup(keys, counts)` takes a shard and returns a function that maps any key in that shard to a value.
        Each scorer converts those values to per-key scores, which are summed over all keys in a document.
        """
        reader = self.reader
        columns = ", ".join(["doc_id long", *(f"{name} double" for name in scorers)])
        schema = arrow_schema(columns)

        def score_block(docs: pa.Table, responses: pa.Table) -> pa.Table:
            key_index = pd.Index(
                np.frombuffer(b"".join(responses["keys"].to_pylist()), np.uint64)
            )
            values = np.frombuffer(
                b"".join(responses["numbers"].to_pylist()), np.float64
            )
            key_scores = [
                scorer(values).astype(np.float64) for scorer in scorers.values()
            ]
            slice_scores = []
            for texts in slice_texts(docs["text"]):
                slice_scores.append(np.zeros((len(key_scores), len(texts))))
                for keys, bounds in reader.read(texts):
                    indices = key_index.get_indexer(keys)
                    slice_scores[-1] += [
                        segment_sums(scores[indices], bounds) for scores in key_scores
                    ]
            return pa.table([docs["doc_id"], *np.hstack(slice_scores)], schema=schema)

        responses = _partition_by_block(
            self._answers(blocks, build_lookup), "asker", blocks.count
        )
        return (
            blocks.docs.groupBy("block")
            .cogroup(responses.groupBy("asker"))
            .applyInArrow(score_block, columns)
        )

    def _answers(
        self,
        blocks: Blocks,
        build_lookup: Callable[[np.ndarray, np.ndarray], CountLookup],
    ) -> DataFrame:
        """Serve the blocks' lookup requests. Each task loads one shard at a time and streams its requests."""

        def serve_requests(rows):
            for _, group in groupby(rows, itemgetter(0, 1)):
                parts, lookup_fn = [], None
                for _, _, block_id, keys, counts in group:
                    if block_id is None:
                        parts.append(_unpack_counts(keys, counts))
                        continue
                    lookup_fn = lookup_fn or build_lookup(*_total(parts))
                    yield block_id, keys, lookup_fn(
                        np.frombuffer(keys, np.uint64)
                    ).astype(np.float64).tobytes()

        num_replicas = (
            math.ceil(blocks.count / BLOCKS_PER_COPY) if self.reader.uneven else 1
        )
        replicas = self.rows.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        requests = self._questions(blocks).withColumn(
            "copy", F.col("asker") % num_replicas
        )
        union_df = replicas.unionByName(requests, allowMissingColumns=True).select(
            "shard", "copy", "asker", "keys", "counts"
        )
        sorted_df = union_df.repartition("shard", "copy").sortWithinPartitions(
            "shard", "copy", F.asc_nulls_first("asker")
        )
        return map_rows(
            sorted_df, serve_requests, "asker int, keys binary, numbers binary"
        )

    def _questions(self, blocks: Blocks) -> DataFrame:
        reader = self.reader
        shards = self.shards
        columns = "asker int, shard int, keys binary"
        schema = arrow_schema(columns)

        def build_requests(docs: pa.Table) -> pa.Table:
            block_id = docs["block"][0].as_py()
            keys, _ = _total(_count_keys(reader, slice_texts(docs["text"])))
            rows = ((block_id, *row) for row in _split_by_shard(reader, shards, keys))
            return pa.Table.from_batches(rows_to_batches(rows, schema), schema)

        return blocks.docs.groupBy("block").applyInArrow(build_requests, columns)


def look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Look up `wanted` in ascending `keys` and return the matching `values` (along the last axis), or 0 if missing."""
    if not len(keys):
        return np.zeros((*values.shape[:-1], len(wanted)), values.dtype)
    indices = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return values[..., indices] * (keys[indices] == wanted)


def _partition_by_block(rows: DataFrame, name: str, blocks: int) -> DataFrame:
    """Assign blocks to tasks round-robin, which balances better than hashing. Tasks process blocks sequentially."""
    return rows.repartitionById(min(blocks, _MAX_TASKS), name)


def _repartition_and_sort(rows: DataFrame, key: str) -> DataFrame:
    return rows.repartition(key).sortWithinPartitions(key)


def _unpack_counts(keys: bytes, counts: bytes) -> KeyCounts:
    return np.frombuffer(keys, np.uint64), np.frombuffer(counts, np.int64)


def _merge_counts(parts: list[KeyCounts]) -> KeyCounts:
    keys, counts = (
        np.concatenate(arrays) for arrays in zip(_unpack_counts(b"", b""), *parts)
    )
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(run_start_mask(keys))
    return keys[starts], np.add.reduceat(counts[order], starts)


def _accumulate_counts(
    parts: Iterable[KeyCounts], flush_threshold: float
) -> Iterator[KeyCounts]:
    """Merge partial counts incrementally, flushing whenever the number of distinct keys reaches `flush_threshold`."""
    buffer, num_unmerged = [], 0
    for part in parts:
        buffer.append(part)
        num_unmerged += len(part[0])
        if 2 * num_unmerged >= _KEYS_IN_MEMORY:
            buffer, num_unmerged = [_merge_counts(buffer)], 0
            if len(buffer[0][0]) >= flush_threshold:
                yield buffer.pop()
    yield _merge_counts(buffer)


def _total(parts: Iterable[KeyCounts]) -> KeyCounts:
    return next(_accumulate_counts(parts, math.inf))


def _count_keys(
    reader: KeyReader, text_slices: Iterable[pa.Array]
) -> Iterator[KeyCounts]:
    key_chunks = (keys for texts in text_slices for keys, _ in reader.read(texts))
    return _accumulate_counts(
        (np.unique(keys, return_counts=True) for keys in key_chunks), _KEYS_IN_MEMORY
    )


def _split_by_shard(
    reader: KeyReader, shards: int, keys: np.ndarray, *value_arrays: np.ndarray
) -> Iterator[tuple]:
    """Yield rows of a shard ID, a packed chunk of its keys, and the matching entries of each value array."""
    shard_ids = (splitmix64(reader.stem(keys)) % np.uint64(shards)).astype(
        np.min_scalar_type(shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    for shard_indices in np.split(
        order, np.flatnonzero(run_start_mask(shard_ids[order]))[1:]
    ):
        for start in range(0, len(shard_indices), _KEYS_PER_ROW):
            indices = shard_indices[start : start + _KEYS_PER_ROW]
            yield int(shard_ids[indices[0]]), *(
                values[indices].tobytes() for values in (keys, *value_arrays)
            )
