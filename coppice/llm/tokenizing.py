"""Tokenize documents in ascending id order, for operators that treat a corpus as a single token stream."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coppice.llm.batches import map_batches, slice_batches, slice_texts
from coppice.llm.frames import ROW_BYTES, text_bytes
from coppice.llm.words import as_bytes, run_start_mask
from coppice.runtime import fetch_small

PART_BYTES = 128 << 20
RUN_BYTES = 4 << 20
# A small corpus still gets `_MIN_PARTS` partitions, provided each holds 1 MiB. A huge one gets larger partitions.
_MIN_PARTS = 12
_MIN_PART_BYTES = 1 << 20
_MAX_PARTS = 1 << 16
_SAMPLES_PER_PARTITION = 64
_REMEMBERED_BYTES = 64 << 20
_WORDS_PER_CHUNK = 256
_SEPARATOR = "^"
_PROBE_TEXT = "  It's a  test,\tof\nwhite\v\fspace\r\n: naïve 12 3.5 ^ (done) "


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """Return the path of a tokenizer file in the directory set by the `TOKENIZER_DIR` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Wrapper around a `tokenizers` tokenizer that encodes without special tokens, padding or truncation.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words. Each distinct word is then
    encoded once and cached, which gives the same ids several times faster.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        probe_ids, self._separator, *ids_per_word = self._plain(
            [_PROBE_TEXT, _SEPARATOR, *_PROBE_TEXT.split()]
        )
        self.by_words = len(self._separator) == 1 and probe_ids == list(
            chain(*ids_per_word)
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the bounds of each text."""
        if not self.by_words:
            id_lists = pa.concat_arrays(
                [
                    _to_id_list_array(self._plain(_decode_texts(chunk)))
                    for chunk in slice_texts(texts, 1 << 16)
                ]
            )
            return id_lists.values.to_numpy(), id_lists.offsets.to_numpy().astype(
                np.int64
            )
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.values.dictionary_encode()
        id_lists = self._ids_of(dict_encoded.dictionary.cast(pa.string())).take(
            dict_encoded.indices
        )
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()[
            words.offsets.to_numpy()
        ].astype(np.int64)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        word_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0)
        uncached = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(uncached))
        chunks = (
            _decode_texts(uncached.slice(start, _WORDS_PER_CHUNK))
            for start in range(0, len(uncached), _WORDS_PER_CHUNK)
        )
        self._words = pa.concat_arrays([self._words, uncached])
        self._ids = pa.concat_arrays([self._ids, *map(self._together, chunks)])
        return self._ids.take(cache_idx)

    def _together(self, words: list[str]) -> pa.ListArray:
        """Encode words as one delimited string, falling back to per-word encoding if a word contains the separator."""
        ids = np.array(self._plain([f" {_SEPARATOR} ".join([*words, ""])])[0], np.int32)
        ends = np.flatnonzero(ids == self._separator[0])
        if len(ends) != len(words):
            return _to_id_list_array(self._plain(words))
        return pa.ListArray.from_arrays(
            np.append(0, ends - np.arange(len(ends))), ids[ids != self._separator[0]]
        )

    def _plain(self, texts: list[str]) -> list[list[int]]:
        return [
            encoded.ids
            for encoded in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), _to_id_list_array([])


@dataclass(frozen=True)
class Run:
    """Consecutive documents with their token ids concatenated. Document `i` spans `bounds[i]` to `bounds[i + 1]`."""

    doc_ids: np.ndarray
    ids: np.ndarray
    bounds: np.ndarray


def map_tokenized_partitions(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    transform: Callable[[int, Iterator[Run], Tokenizer], Iterable[pa.RecordBatch]],
    columns: str,
) -> DataFrame:
    """Range-partition `docs` (`doc_id`, `text`) by id, and pass each partition to `transform` as an iterator of runs.

    Every document ends with `end_id`. Partitions and runs depend only on the documents, not on the cluster or the input
    partitioning, so a retried task or a second job produces the same bytes.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches, encoder):
        for batch in slice_batches(batches, RUN_BYTES):
            ids, bounds = encoder.encode(batch["text"])
            pa.default_memory_pool().release_unused()
            yield Run(
                batch["doc_id"].to_numpy(),
                np.insert(ids, bounds[1:], end_id),
                bounds + np.arange(len(bounds)),
            )

    def transform_partitions(batches):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = Encoder(tokenizer_json.value)
        for partition_id, group in groupby(
            _split_at_partitions(batches), lambda batch: batch["part"][0].as_py()
        ):
            yield from transform(
                partition_id, tokenize_batches(group, encoder), encoder.tokenizer
            )

    return map_batches(_range_partition(docs), transform_partitions, columns)


def _range_partition(docs: DataFrame) -> DataFrame:
    """Range-partition and sort by `doc_id`, adding the partition id as `part`. Partitions have similar byte sizes.

    Documents are sampled by id hash with probability proportional to size. The sample's quantiles are the boundaries.
    """
    total_bytes = text_bytes(docs)
    num_partitions = min(
        max(
            math.ceil(total_bytes / PART_BYTES),
            min(total_bytes // _MIN_PART_BYTES, _MIN_PARTS),
            1,
        ),
        _MAX_PARTS,
    )
    bytes_per_sample = total_bytes // (num_partitions * _SAMPLES_PER_PARTITION) + 1
    sample = docs.filter(
        F.pmod(F.xxhash64("doc_id"), F.lit(bytes_per_sample))
        < F.octet_length("text") + ROW_BYTES
    )
    sample_ids = np.sort(
        fetch_small(sample.select("doc_id"), 2 * _MAX_PARTS * _SAMPLES_PER_PARTITION)[
            "doc_id"
        ].to_numpy()
    )
    boundaries = (
        np.unique(
            sample_ids[np.arange(1, num_partitions) * len(sample_ids) // num_partitions]
        )
        if len(sample_ids)
        else sample_ids
    )

    @F.arrow_udf("int")
    def get_partition_id(doc_ids: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(boundaries, doc_ids.to_numpy(), "right"), pa.int32()
        )

    with_partition_id = docs.select(
        "doc_id", "text", get_partition_id("doc_id").alias("part")
    )
    return with_partition_id.repartitionById(
        len(boundaries) + 1, "part"
    ).sortWithinPartitions("doc_id")


def _split_at_partitions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = np.flatnonzero(run_start_mask(batch["part"].to_numpy()))
        yield from (
            batch.slice(start, end - start)
            for start, end in zip(starts, [*starts[1:], len(batch)])
        )


def _decode_texts(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def _to_id_list_array(ids: list[list[int]]) -> pa.ListArray:
    return pa.array(ids, pa.list_(pa.int32()))
