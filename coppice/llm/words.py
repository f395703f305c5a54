"""Tokenize batches of texts into words and word n-grams stored as flat NumPy arrays.

Values from all texts are concatenated. `bounds` is an offsets array with one more entry than there are texts: text `i`
maps to `values[bounds[i]:bounds[i + 1]]`. Words and n-grams are represented by 64-bit hashes, stable across machines.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

_SPACE = ord(" ")
_FOLD_WORDS = (
    bytes(range(256)).lower().translate(bytes.maketrans(b"\t\n\v\f\r", b"     "))
)
_FOLD_TERMS = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in _FOLD_WORDS
)
# Whitespace and punctuation from the Latin-1, General Punctuation and CJK Unicode blocks.
_WIDE_PUNCTUATION = re.compile(
    r"[\x80-\xbf\N{EN QUAD}-\N{NOMINAL DIGIT SHAPES}\N{IDEOGRAPHIC SPACE}-\N{WAVY DASH}]"
)
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def as_words(texts: pa.Array) -> list[bytes]:
    """Lowercase ASCII letters and replace ASCII whitespace with spaces. Punctuation stays attached to its word."""
    return [text.translate(_FOLD_WORDS) for text in as_bytes(texts)]


def as_terms(texts: pa.Array) -> list[bytes]:
    """Apply Unicode case folding and replace whitespace and punctuation with spaces."""
    normalized = (
        (
            text
            if text.isascii()
            else _WIDE_PUNCTUATION.sub(
                " ", text.decode(errors="replace").casefold()
            ).encode()
        )
        for text in as_bytes(texts)
    )
    return [text.translate(_FOLD_TERMS) for text in normalized]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a view of the eight bytes starting at each offset as a little-endian uint64."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash the space-separated words of each text and return the hashes with their per-text bounds."""
    data = b" ".join([b"", *texts, b""])
    in_word = np.frombuffer(data, np.uint8) != _SPACE
    word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = word_boundaries[::2]
    lengths = word_boundaries[1::2] - word_boundaries[::2]

    blocks = sliding_uint64_view(data)
    hashes = splitmix64(blocks[starts] & _LOW_BYTES[np.minimum(lengths, 8)])
    long_words = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, tail_counts)
    offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
    tail_blocks = (
        blocks[starts[word_idx] + offsets]
        & _LOW_BYTES[np.minimum(lengths[word_idx] - offsets, 8)]
    )
    np.add.at(
        hashes,
        word_idx,
        splitmix64(
            splitmix64(tail_blocks) + offsets.view(np.uint64) * _HASH_MULTIPLIER
        ),
    )
    bounds = np.searchsorted(
        starts, lengths_to_bounds([len(text) + 1 for text in texts])
    )
    return splitmix64(hashes + lengths.view(np.uint64) * _HASH_MULTIPLIER), bounds


def ngram_hashes(words: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every full window of `ngram_size` consecutive words."""
    count = max(len(words) - ngram_size + 1, 0)
    hashes = words[:count].copy()
    for shift in range(1, ngram_size):
        hashes *= _HASH_MULTIPLIER
        hashes += words[shift : shift + count]
    return splitmix64(hashes)


def shingle_sets(
    texts: Sequence[bytes], ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word n-gram hashes in ascending order, with their per-text bounds.

    A text with fewer than `ngram_size` words yields one shingle of all its words. A text with no words yields none.
    """
    words, bounds = word_hashes(texts)
    lengths = np.diff(bounds)
    padding = np.where(lengths > 0, np.maximum(ngram_size - lengths, 0), 0)
    padded = (
        np.insert(words, np.repeat(bounds[1:], padding), 0) if padding.any() else words
    )
    counts = np.maximum(lengths + padding - ngram_size + 1, 0)
    shingles = ngram_hashes(padded, ngram_size)[
        concat_ranges(lengths_to_bounds(lengths + padding)[:-1], counts)
    ]

    bounds = lengths_to_bounds(counts)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        shingles[start:end].sort()
    is_run_start = run_start_mask(shingles)
    is_run_start[bounds[:-1][counts > 0]] = True
    return shingles[is_run_start], lengths_to_bounds(is_run_start)[bounds]


def lengths_to_bounds(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the text that each value belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[i], starts[i] + lengths[i])` for every `i`."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the values of each text, returning 0 for texts with no values."""
    totals = np.zeros(len(bounds) - 1, values.dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    totals[non_empty] = np.add.reduceat(values, bounds[non_empty])
    return totals
