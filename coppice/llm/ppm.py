"""Language-model scoring using prediction by partial matching (PPM; Cleary and Witten, 1984; Moffat, 1990).

Each byte is predicted from the longest observed context. If the byte never followed that context, the model codes an
*escape* and backs off to the next shorter one, *excluding* the bytes that the longer one predicted. After the empty
context it falls back to a uniform distribution over the remaining bytes. A shorter context counts a byte only when it
was new to the longer one (update exclusion), which makes the trained model independent of document order.

Counts from a context seen once or twice are unreliable, and the classic escape methods (`"A"`, `"C"`, `"D"`) overweight
them. The default (`"I"`) lets a pretrained node's bytes *inherit* weight from the shorter context (after Shkarin, 2002).

A document's code length is summed over its bytes and an end marker. Text unlike the training corpus takes many bits per
byte under the pretrained model, and repetitive text takes few under the adaptive model.

All functions treat null text as empty, so only its end marker is coded, and never truncate long text. Rows with a null
id are dropped, and rows are deduplicated by id, keeping the maximum text.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.llm.batches import map_slices
from coppice.llm.counts import Blocks, CountTable, look_up
from coppice.llm.frames import documents, broadcast_with_code
from coppice.llm.words import (
    as_bytes,
    lengths_to_bounds,
    sliding_uint64_view,
    owners,
    run_start_mask,
)
from coppice.runtime import fetch_small
from coppice.sources.folders import Folder

ALPHABET = 256
# This byte never occurs in UTF-8. It marks the end of a document and pads the context before its start.
END = b"\xff"
# The trie is sharded into subtries at this depth. The levels above have at most 256 ** 3 entries and are broadcast.
_STEM_BYTES = 3
_STRETCH = 1 << 21
_ADAPTIVE_SLICE_BYTES = 1 << 16
_BITS_PER_BYTE = np.uint64(8)


class EscapeMethod(NamedTuple):
    """Escape estimator parameters: the discount on each byte count, and escape weights per distinct byte and per node.

    With `inherits`, the escape weight is distributed according to the shorter context's predictions. Bytes seen at the
    node receive their shares, and the escape keeps the shares of all other bytes.
    """

    discount: float
    per_kind: float
    fixed: float
    inherits: bool = False

    def weight(self, n_distinct: np.ndarray) -> np.ndarray:
        return self.per_kind * n_distinct + self.fixed


CLASSIC_ESCAPES = {
    "A": EscapeMethod(0.0, 0.0, 1.0),
    "C": EscapeMethod(0.0, 1.0, 0.0),
    "D": EscapeMethod(0.5, 0.5, 0.0),
}
ESCAPES = CLASSIC_ESCAPES | {"I": EscapeMethod(0.75, 0.75, 1.0, inherits=True)}


@dataclass(frozen=True)
class ByteGrams:
    """Packs each byte and its `order` preceding bytes into one integer, with the oldest byte least significant.

    With `by_words`, text is first split into words, with ASCII letters lowercased and one space after each word.
    """

    order: int
    by_words: bool
    uneven = True

    def __post_init__(self):
        if not 1 <= self.order <= 7:
            raise ValueError("The order must be from 1 to 7.")

    @property
    def stem_bytes(self) -> int:
        return min(self.order, _STEM_BYTES)

    def spelled(self, texts: pa.Array) -> list[bytes]:
        """Return the bytes to encode for each text, including the end marker."""
        if self.by_words:
            return [b" ".join([*text.lower().split(), END]) for text in as_bytes(texts)]
        return [text + END for text in as_bytes(texts)]

    def read(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        views = [
            sliding_uint64_view(END * self.order + text)[: len(text)]
            for text in self.spelled(texts)
        ]
        bounds = lengths_to_bounds([len(view) for view in views])
        for chunk_start in range(0, bounds[-1], _STRETCH):
            chunk_bounds = np.clip(bounds, chunk_start, chunk_start + _STRETCH)
            spans = zip(
                views,
                (chunk_bounds[:-1] - bounds[:-1]).tolist(),
                (chunk_bounds[1:] - bounds[:-1]).tolist(),
            )
            grams = np.concatenate(
                [view[start:end] for view, start, end in spans if start < end]
            )
            yield _low_bytes(grams, self.order + 1), chunk_bounds - chunk_start

    def stem(self, keys: np.ndarray) -> np.ndarray:
        return _low_bytes(
            keys >> np.uint64(8 * (self.order - self.stem_bytes)), self.stem_bytes
        )


class _TrieLevel:
    """All nodes of the context trie at one depth, stored as sorted arrays.

    A node's bytes are a subset of its parent's, so exclusions can be precomputed. For each context, `nodes` holds the
    total weight of its bytes, its escape weight, its distinct byte count, and the weight of those bytes in the parent.
    """

    def __init__(
        self,
        grams: np.ndarray,
        counts: np.ndarray,
        escape: EscapeMethod,
        parent: _TrieLevel | None,
    ):
        self.grams = grams
        self.escape = escape
        self.parent = parent
        self.depth = parent.depth + 1 if parent else 0
        self.contexts, node_idx = np.unique(
            _low_bytes(grams, self.depth), return_inverse=True
        )
        parent_weights = (
            look_up(parent.grams, parent.weights, grams >> _BITS_PER_BYTE)
            if parent
            else np.ones(len(grams))
        )
        n_distinct = np.bincount(node_idx)
        excluded_weight = np.bincount(node_idx, parent_weights)
        self.weights = counts - escape.discount
        escape_weight = escape.weight(n_distinct)
        if escape.inherits:
            parent_total, parent_escape = (
                parent.nodes_of(self.contexts >> _BITS_PER_BYTE)[:2]
                if parent
                else (ALPHABET, 0)
            )
            scale = escape_weight / (parent_total + parent_escape)
            self.weights = self.weights + scale[node_idx] * parent_weights
            escape_weight = scale * (parent_total - excluded_weight + parent_escape)
        self.nodes = np.stack(
            [
                np.bincount(node_idx, self.weights),
                escape_weight,
                n_distinct,
                excluded_weight,
            ]
        )

    @classmethod
    def grow(
        cls,
        grams: np.ndarray,
        counts: np.ndarray,
        depth: int,
        escape: EscapeMethod,
        top: _TrieLevel | None,
    ) -> _TrieLevel:
        """Build the level for these n-grams and all its ancestor levels, attaching them below `top` if given."""
        if depth == (top.depth + 1 if top else 0):
            return cls(grams, counts, escape, top)
        return cls(
            grams,
            counts,
            escape,
            cls.grow(*_shorten_contexts(grams), depth - 1, escape, top),
        )

    def nodes_of(self, contexts: np.ndarray) -> np.ndarray:
        return look_up(self.contexts, self.nodes, contexts)

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram's last byte given its context."""
        probability = np.ones(len(grams))
        pending = np.arange(len(grams))
        level, excluded_weight, n_excluded = self, 0, 0
        while level and len(pending):
            total, escape_weight, n_distinct, parent_weights = level.nodes_of(
                _low_bytes(grams, level.depth)
            )
            weight = look_up(level.grams, level.weights, grams)
            n_candidates = n_distinct - n_excluded
            escape_weight = (
                escape_weight
                if self.escape.inherits
                else self.escape.weight(n_candidates)
            )
            probability[pending] *= _symbol_probability(
                weight, total - excluded_weight, n_candidates, escape_weight
            )

            escaped = weight == 0
            pending = pending[escaped]
            grams = grams[escaped] >> _BITS_PER_BYTE
            level = level.parent
            excluded_weight = parent_weights[escaped]
            n_excluded = n_distinct[escaped]
        probability[pending] /= ALPHABET - n_excluded
        return -np.log2(probability)


@dataclass(frozen=True)
class PpmModel:
    """A pretrained, unpruned context trie. Only the deepest level is stored, sharded by subtrie."""

    counts: CountTable

    def score(
        self,
        docs: DataFrame,
        escape: str = "I",
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Return each document's `doc_id`, `n_symbols` (bytes plus the end marker) and code length in `bits`."""
        return self.score_blocks(Blocks.of(documents(docs, id_col, text_col)), escape)

    def score_blocks(self, blocks: Blocks, escape: str = "I") -> DataFrame:
        """Like `score`, for documents that are already partitioned into blocks."""
        order = self.counts.reader.order
        escape_method = _get_escape_method(escape, ESCAPES)
        top_broadcast = broadcast_with_code(
            blocks.docs.sparkSession, self._top(escape_method)
        )

        def build_scorer(grams, counts):
            return _TrieLevel.grow(
                grams, counts, order, escape_method, top_broadcast.value
            ).bits

        scores = self.counts.score(
            blocks, build_scorer, {"n_symbols": np.ones_like, "bits": np.asarray}
        )
        return scores.withColumn("n_symbols", F.col("n_symbols").cast("long"))

    def save(self, path: str) -> None:
        """Write the model to a new folder."""
        self.counts.rows.write.parquet(path)
        metadata = asdict(self.counts.reader) | {"shards": self.counts.shards}
        Folder(self.counts.rows.sparkSession, path).write_note(
            "_shape", json.dumps(metadata)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PpmModel:
        metadata = json.loads(Folder(spark, path).read_note("_shape"))
        return cls(
            CountTable(
                spark.read.parquet(path),
                ByteGrams(metadata["order"], metadata["by_words"]),
                metadata["shards"],
            )
        )

    def _top(self, escape: EscapeMethod) -> _TrieLevel:
        """Build the trie levels above the sharded subtries."""
        order = self.counts.reader.order
        stem_bytes = self.counts.reader.stem_bytes

        def count_top_grams(grams, _):
            stem_grams, _ = _shorten_contexts(grams, order - stem_bytes)
            return zip(*(values.tolist() for values in _shorten_contexts(stem_grams)))

        partial_counts = self.counts.map_shards(
            count_top_grams, "gram long, count long"
        )
        top_counts = fetch_small(
            partial_counts.groupBy("gram").agg(F.sum("count").alias("count")),
            ALPHABET**stem_bytes,
        )
        top_counts = top_counts.sort_by("gram")
        grams = top_counts["gram"].to_numpy().astype(np.uint64)
        counts = top_counts["count"].to_numpy()
        return _TrieLevel.grow(grams, counts, stem_bytes - 1, escape, None)


def train_ppm(
    docs: DataFrame,
    order: int = 5,
    by_words: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> PpmModel:
    """Train a model by counting each byte in its `order`-byte context. With an empty corpus, a byte costs 8 bits."""
    return PpmModel(
        CountTable.of(documents(docs, id_col, text_col), ByteGrams(order, by_words))
    )


def adaptive_code_lengths(
    docs: DataFrame,
    order: int = 5,
    escape: str = "D",
    by_words: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_symbols` and `bits` under an adaptive model that starts from an empty trie per document.

    Requires no training and no shuffle, and supports only the classic escape methods. Task memory scales with the
    length of the task's longest document.
    """
    reader = ByteGrams(order, by_words)
    escape_method = _get_escape_method(escape, CLASSIC_ESCAPES)

    def score_batch(batch):
        texts = reader.spelled(batch["text"])
        return (
            batch["doc_id"],
            [len(text) for text in texts],
            _adaptive_bits(texts, order, escape_method),
        )

    schema = "doc_id long, n_symbols long, bits double"
    return map_slices(
        documents(docs, id_col, text_col), score_batch, schema, _ADAPTIVE_SLICE_BYTES
    )


class _EventGroups:
    """Events in text order, grouped by text and key. `earlier` is each event's zero-based rank within its group."""

    def __init__(self, texts: np.ndarray, keys: np.ndarray):
        self._order = np.argsort(keys, kind="stable")
        positions = np.arange(len(keys))
        starts = np.maximum.accumulate(
            positions
            * (run_start_mask(keys[self._order]) | run_start_mask(texts[self._order]))
        )
        self._timeline = starts << 32 | self._order
        self._place = np.empty_like(positions)
        self._place[self._order] = positions
        self.earlier = (positions - starts)[self._place]

    def earlier_among(self, mask: np.ndarray) -> np.ndarray:
        """For each event, count the preceding events in its group that are selected by `mask`."""
        prefix_sums = lengths_to_bounds(mask[self._order])
        return prefix_sums[self._place] - prefix_sums[self._place - self.earlier]

    def size_at(self, members: np.ndarray, cutoffs: np.ndarray) -> np.ndarray:
        """Count the events in each member's group that precede the corresponding cutoff event."""
        starts = self._place[members] - self.earlier[members]
        return np.searchsorted(self._timeline, starts << 32 | cutoffs) - starts

    def predecessors(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each lag from 1, yield the events with a same-group predecessor at that lag, and those predecessors."""
        events, lag = self._order, 1
        while len(events := events[self.earlier[events] >= lag]):
            yield events, self._order[self._place[events] - lag]
            lag += 1


def _adaptive_bits(texts: list[bytes], order: int, escape: EscapeMethod) -> np.ndarray:
    """Compute adaptive code lengths, vectorized per level. A node's counts at each byte come from earlier visits to it.

    Only bytes that are new to a node escape to its parent. At the parent, earlier escapes from the same child are
    therefore exactly the bytes to exclude, and there are fewer than 256 of them.
    """
    grams = _low_bytes(
        np.concatenate(
            [sliding_uint64_view(END * order + text)[: len(text)] for text in texts]
        ),
        order + 1,
    )
    text_idx = owners(lengths_to_bounds([len(text) for text in texts]))
    bits = np.zeros(len(texts))
    child_contexts = None
    for depth in range(order, -1, -1):
        by_gram = _EventGroups(text_idx, grams)
        by_context = _EventGroups(text_idx, _low_bytes(grams, depth))
        is_new = by_gram.earlier == 0
        total = by_context.earlier
        n_distinct = by_context.earlier_among(is_new)
        n_candidates = n_distinct
        if child_contexts is not None:
            by_child = _EventGroups(text_idx, child_contexts)
            n_candidates = n_distinct - by_child.earlier
            for events, excluded in by_child.predecessors():
                total[events] -= by_gram.size_at(excluded, events)
        weight = by_gram.earlier - escape.discount * ~is_new
        total = total - escape.discount * n_candidates
        bits -= np.bincount(
            text_idx,
            np.log2(
                _symbol_probability(
                    weight, total, n_candidates, escape.weight(n_candidates)
                )
            ),
            len(texts),
        )
        text_idx = text_idx[is_new]
        child_contexts = _low_bytes(grams[is_new], depth)
        grams = grams[is_new] >> _BITS_PER_BYTE
    return bits + np.bincount(
        text_idx, np.log2(ALPHABET - n_distinct[is_new]), len(texts)
    )


def _symbol_probability(
    weight: np.ndarray,
    total: np.ndarray,
    n_candidates: np.ndarray,
    escape_weight: np.ndarray,
) -> np.ndarray:
    """Return the probability of a byte, or of the escape if `weight` is 0, given the candidate bytes' `total` weight.

    A node with no candidates escapes with probability 1.
    """
    escape_weight = np.where(n_candidates > 0, escape_weight, 1.0)
    return np.where(weight > 0, weight, escape_weight) / (total + escape_weight)


def _low_bytes(values: np.ndarray, n_bytes: int) -> np.ndarray:
    """Return the `n_bytes` least significant bytes of each value."""
    return values & np.uint64((1 << 8 * n_bytes) - 1)


def _shorten_contexts(
    grams: np.ndarray, n_bytes: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Drop `n_bytes` of context and return the distinct n-grams with the number of input n-grams that map to each."""
    return np.unique(grams >> np.uint64(8 * n_bytes), return_counts=True)


def _get_escape_method(name: str, methods: dict[str, EscapeMethod]) -> EscapeMethod:
    if name not in methods:
        raise ValueError(f"The escape method must be one of {', '.join(methods)}.")
    return methods[name]
