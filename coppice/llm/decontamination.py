"""Benchmark decontamination: find exact and approximate matches of benchmark items in documents.

An item of `n` words may differ from a passage by `k = floor(error_rate * n)` word insertions, deletions or
substitutions. If the item is split into `k + 1` pieces, at least one must match exactly (the pigeonhole principle).
Documents are therefore scanned for exact piece matches, and only the window around each hit is verified with Myers'
bit-parallel edit distance (JACM, 1999). No match within `k` edits is missed. Case, punctuation and whitespace are
ignored.

The benchmark is broadcast in blocks of bounded size, so the corpus is never shuffled. Texts are never truncated. Null
texts and texts without words, in either table, produce no matches, nor does an empty benchmark. Benchmark items are
deduplicated. IDs are only passed through and may be null or duplicated.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coppice.llm.batches import arrow_schema, limit_arrow_batch_size, slice_texts
from coppice.llm.frames import (
    ROW_BYTES,
    column,
    broadcast_with_code,
    stored,
    text_bytes,
    text_or_empty,
)
from coppice.llm.words import as_terms, ngram_hashes, concat_ranges, word_hashes
from coppice.runtime import fetch_small

ERROR_RATE = 0.25
BLOCK_BYTES = 16 << 20
_MATCHES = (
    "array<struct<distance int, item_id bigint, item_words int, end_word bigint>>"
)
_PREFILTER_SLOTS_PER_PIECE = 32


def find_closest_match(pattern: Sequence, text: Iterable) -> tuple[int, int]:
    """Return the minimum edit distance from `pattern` to any span of `text`, and the end offset of the first such span.

    Each column of the distance matrix is encoded as two bit vectors: the positive and negative vertical deltas.
    """
    symbol_masks = defaultdict(int)
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << row
    all_rows = (1 << len(pattern)) - 1
    last_row = 1 << len(pattern) - 1
    v_pos, v_neg, distance = all_rows, 0, len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & last_row) - bool(h_neg & last_row)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & all_rows
        v_neg = h_pos << 1 & diag_zero & all_rows
        if distance < best[0]:
            best = distance, end
    return best


class _PieceIndex:
    """Index of the pieces of a block of items, sorted by hash, with a prefilter that rejects most n-grams."""

    def __init__(self, items: pa.Table, error_rate: Fraction):
        self.item_ids = items["item_id"].to_pylist()
        self.words, self.bounds = word_hashes(as_terms(items["text"]))
        lengths = np.diff(self.bounds)
        self.budgets = lengths * error_rate.numerator // error_rate.denominator

        counts = np.where(lengths > 0, self.budgets + 1, 0)
        item = np.repeat(np.arange(len(counts)), counts)
        piece_idx = concat_ranges(np.zeros_like(counts), counts)
        offset = piece_idx * lengths[item] // counts[item]
        width = (piece_idx + 1) * lengths[item] // counts[item] - offset
        self.widths = np.unique(width).tolist()
        pieces = np.zeros(len(item), np.uint64)
        for size in self.widths:
            pieces[width == size] = ngram_hashes(self.words, size)[
                (self.bounds[item] + offset)[width == size]
            ]

        order = np.argsort(pieces)
        self.pieces = pieces[order]
        self.items = item[order]
        self.offsets = offset[order]
        prefilter_bits = max(
            (len(pieces) * _PREFILTER_SLOTS_PER_PIECE).bit_length(), 18
        )
        self.shift = np.uint64(64 - prefilter_bits)
        self.sieve = np.zeros(1 << prefilter_bits, bool)
        self.sieve[pieces >> self.shift] = True

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        """Return each text's closest match for every item found within its maximum edit distance."""
        words, bounds = word_hashes(as_terms(texts))
        results = [[] for _ in range(len(texts))]
        for text_idx, hits in self._hits(words, bounds).items():
            hits_by_item = defaultdict(list)
            for (first, last), positions in hits.items():
                for item, offset in zip(
                    self.items[first:last].tolist(), self.offsets[first:last].tolist()
                ):
                    hits_by_item[item].append((offset, positions))
            for item, item_hits in hits_by_item.items():
                starts = sorted(
                    {
                        pos - offset
                        for offset, positions in item_hits
                        for pos in positions
                    }
                )
                results[text_idx] += self._verified(
                    item, words[bounds[text_idx] : bounds[text_idx + 1]], starts
                )
        return results

    def _hits(
        self, words: np.ndarray, bounds: np.ndarray
    ) -> dict[int, dict[tuple[int, int], list[int]]]:
        """Return the word positions of exact piece matches, keyed by text and then by index range of equal pieces."""
        hits = defaultdict(lambda: defaultdict(list))
        for width in self.widths:
            ngrams = ngram_hashes(words, width)
            starts = np.flatnonzero(self.sieve[(ngrams >> self.shift).view(np.int64)])
            first, last = (
                np.searchsorted(self.pieces, ngrams[starts], side)
                for side in ("left", "right")
            )
            text_idx = np.searchsorted(bounds, starts, "right") - 1
            valid = (first < last) & (starts + width <= bounds[text_idx + 1])
            for idx, low, high, pos in np.stack(
                [text_idx, first, last, starts - bounds[text_idx]], 1
            )[valid].tolist():
                hits[idx][low, high].append(pos)
        return hits

    def _verified(self, item: int, words: np.ndarray, starts: list[int]) -> list[tuple]:
        """Verify the candidate `starts` and return the item's closest match, if it is within the maximum edit distance.

        Overlapping windows are merged so that each word is scanned at most once per item, even in repetitive text.
        """
        pattern = self.words[self.bounds[item] : self.bounds[item + 1]].tolist()
        max_edits = int(self.budgets[item])
        windows = []
        for start in starts:
            low, high = max(start - max_edits, 0), start + len(pattern) + max_edits
            if windows and low <= windows[-1][1]:
                low = windows.pop()[0]
            windows.append((low, high))
        window_matches = (
            (low, *find_closest_match(pattern, words[low:high].tolist()))
            for low, high in windows
        )
        distance, end = min(
            (distance, low + end) for low, distance, end in window_matches
        )
        return (
            [(distance, self.item_ids[item], len(pattern), end)]
            if distance <= max_edits
            else []
        )


class Benchmark:
    """Benchmark items to match against a corpus. `error_rate` must be in [0, 1), where 0 allows only exact matches."""

    def __init__(
        self,
        items: DataFrame,
        error_rate: float = ERROR_RATE,
        id_col: str = "item_id",
        text_col: str = "text",
    ):
        if not 0 <= error_rate < 1:
            raise ValueError("The error rate must be at least 0 and below 1.")
        self._error_rate = Fraction(str(error_rate))
        self._items = items.select(
            column(id_col).cast("long").alias("item_id"),
            text_or_empty(text_col).alias("text"),
        )

    def matches(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return one row per input row and matched item: `doc_id`, `distance`, `item_id`, `item_words`, `end_word`.

        `end_word` is the exclusive end offset, in words, of the closest passage. Ties go to the first passage.
        """
        match_dfs = (
            docs.select(column(id_col).alias("doc_id"), F.inline(matcher(text_col)))
            for matcher in self._finders()
        )
        return reduce(DataFrame.union, match_dfs)

    def report(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Summarize matches per `doc_id`: `contaminated`, `n_items`, and the `closest_item` with its `distance`.

        Ties go to the smallest item ID.
        """
        summary = self.matches(docs, id_col, text_col).groupBy("doc_id")
        summary = summary.agg(
            F.count_distinct(F.struct("item_id")),
            F.min(F.struct("distance", "item_id")),
        )
        ids = docs.select(column(id_col).alias("doc_id")).distinct()
        return ids.join(
            summary.toDF("found_id", "n", "closest"),
            F.expr("doc_id <=> found_id"),
            "left",
        ).selectExpr(
            "doc_id",
            "n IS NOT NULL AS contaminated",
            "coalesce(n, 0) AS n_items",
            "closest.item_id AS closest_item",
            "closest.distance",
        )

    def remove_from(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Drop rows that match any benchmark item, preserving all columns."""
        for block_idx, matcher in enumerate(self._finders()):
            docs = (stored(docs) if block_idx else docs).filter(
                F.size(matcher(text_col)) == 0
            )
        return docs

    def _finders(self) -> Iterator[Callable[[str], Column]]:
        """Yield one matcher per block of items, each mapping a text column name to a column of matches."""
        limit_arrow_batch_size(self._items.sparkSession)
        n_blocks = max(math.ceil(text_bytes(self._items) / BLOCK_BYTES), 1)
        for block_idx in range(n_blocks):
            items = self._items.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_idx
            ).distinct()
            index = _PieceIndex(
                fetch_small(items, 2 * BLOCK_BYTES // ROW_BYTES), self._error_rate
            )
            yield _make_matcher(broadcast_with_code(items.sparkSession, index))


def _make_matcher(index) -> Callable[[str], Column]:
    arrow_type = arrow_schema(f"matches {_MATCHES}").field(0).type

    @F.arrow_udf(_MATCHES)
    def find_matches(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                matches
                for chunk in slice_texts(texts)
                for matches in index.value.matches(chunk)
            ],
            arrow_type,
        )

    return lambda text_col: find_matches(text_or_empty(text_col))
