"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length integers with random access.

Each value is split into chunks, least significant bits first. Level 0 holds the first chunk of every value, level 1
the second chunk of those that have one, and so on. Each level has a continuation bitmap and a rank directory over its
set bits, so a value's position in the next level is found in constant time without decoding any other values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from coppice.llm.words import lengths_to_bounds

_MAX_CHUNK_BITS = 8
_WORDS_PER_SUPERBLOCK = 1024
# Bitmap overhead per chunk: one continuation bit, plus a 16-bit rank amortized over 64 chunks.
_BITMAP_BITS = 1.25


@dataclass(frozen=True)
class Level:
    """One level of packed `width`-bit chunks. The last level has an empty continuation bitmap."""

    width: int
    chunks: np.ndarray
    bitmap: np.ndarray
    superblock_ranks: np.ndarray
    word_ranks: np.ndarray

    TYPES = ("u1", "<u8", "<i8", "<u2")

    @classmethod
    def of(cls, width: int, chunks: np.ndarray, has_next: np.ndarray) -> Level:
        bits = np.packbits(has_next, bitorder="little")
        bitmap = np.append(
            bits, np.zeros(8 - len(bits) % 8 if len(bits) else 0, np.uint8)
        ).view("<u8")
        ranks = lengths_to_bounds(np.bitwise_count(bitmap))[:-1]
        superblock_ranks = ranks[::_WORDS_PER_SUPERBLOCK].copy()
        word_ranks = (
            ranks - np.repeat(superblock_ranks, _WORDS_PER_SUPERBLOCK)[: len(ranks)]
        )
        return cls(
            width,
            _pack_chunks(chunks, width),
            bitmap,
            superblock_ranks,
            word_ranks.astype("<u2"),
        )

    def arrays(self) -> tuple[np.ndarray, ...]:
        return self.chunks, self.bitmap, self.superblock_ranks, self.word_ranks

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the continuation bits set before each position, which gives its position in the next level."""
        word_idx = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        base_ranks = (
            self.superblock_ranks[word_idx // _WORDS_PER_SUPERBLOCK]
            + self.word_ranks[word_idx]
        )
        return base_ranks + np.bitwise_count(self.bitmap[word_idx] & low_mask)

    def goes_on_at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.bitmap.view(np.uint8)[positions >> 3] >> (positions & 7) & 1
        ).astype(bool)

    def goes_on_between(self, start: int, stop: int) -> np.ndarray:
        bits = np.unpackbits(
            self.bitmap.view(np.uint8)[start // 8 : stop // 8 + 1], bitorder="little"
        )
        return bits[start % 8 :][: stop - start].view(bool)

    def chunks_at(self, positions: np.ndarray) -> np.ndarray:
        byte_offset, bit_offset = np.divmod(positions * self.width, 8)
        two_bytes = (
            self.chunks[byte_offset]
            | self.chunks[byte_offset + 1].astype(np.uint32) << 8
        )
        return two_bytes >> bit_offset.astype(np.uint32) & (1 << self.width) - 1

    def chunks_between(self, start: int, stop: int) -> np.ndarray:
        packed = self.chunks[
            start // 8 * self.width : (stop + 7) // 8 * self.width
        ].reshape(-1, self.width)
        chunk_groups = np.zeros((len(packed), 8), np.uint8)
        chunk_groups[:, : self.width] = packed
        packed_words = chunk_groups.view("<u8").ravel().copy()
        for i in range(8):
            chunk_groups[:, i] = packed_words >> np.uint64(i * self.width)
        return (
            chunk_groups.ravel()[start % 8 :][: stop - start] & (1 << self.width) - 1
        ).astype(np.uint32)


@dataclass(frozen=True)
class Codes:
    """A DAC-encoded sequence of unsigned 32-bit integers."""

    levels: Sequence[Level]

    @classmethod
    def of(cls, values: np.ndarray) -> Codes:
        widths = optimal_chunk_widths(values)
        levels = []
        remaining = values.astype(np.uint32)
        for level_no, width in enumerate(widths, 1):
            chunks = remaining.astype(np.uint8) & (1 << width) - 1
            remaining = remaining >> width
            has_next = remaining > 0
            levels.append(
                Level.of(
                    width, chunks, has_next if level_no < len(widths) else has_next[:0]
                )
            )
            remaining = remaining.compress(has_next)
        return cls(levels)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Decode the values at `positions`, reading at most one chunk, bit and rank per level for each value."""
        values = np.zeros(len(positions), np.uint32)
        active_idx = np.arange(len(positions))
        shift = 0
        for level in self.levels:
            values[active_idx] |= level.chunks_at(positions) << shift
            if len(level.bitmap):
                has_next = level.goes_on_at(positions)
                active_idx = active_idx[has_next]
                positions = level.rank(positions[has_next])
                shift = shift + level.width
        return values

    def between(self, start: int, stop: int) -> np.ndarray:
        """Decode the range [`start`, `stop`). It is contiguous in every level, so each needs only two rank queries."""
        level, *next_levels = self.levels
        values = level.chunks_between(start, stop)
        if next_levels:
            higher_bits = Codes(next_levels).between(
                *level.rank(np.array([start, stop])).tolist()
            )
            values[np.flatnonzero(level.goes_on_between(start, stop))] |= (
                higher_bits << level.width
            )
        return values


def optimal_chunk_widths(values: np.ndarray) -> list[int]:
    """Find the per-level chunk widths that minimize encoded size, using dynamic programming over bit positions."""
    num_bits = max(int(values.max(initial=0)).bit_length(), 1)
    best = {num_bits: (0.0, [])}
    for low in reversed(range(num_bits)):
        num_chunks = np.count_nonzero(values >= 1 << low) if low else len(values)
        best[low] = min(
            (
                num_chunks * (high - low + _BITMAP_BITS * (high < num_bits))
                + best[high][0],
                [high - low, *best[high][1]],
            )
            for high in range(low + 1, min(low + _MAX_CHUNK_BITS, num_bits) + 1)
        )
    return best[0][1]


def _pack_chunks(chunks: np.ndarray, width: int) -> np.ndarray:
    """Pack each group of eight chunks into `width` bytes, padding the end so that two-byte reads stay in bounds."""
    chunk_groups = np.append(chunks, np.zeros(16 - len(chunks) % 8, np.uint8)).reshape(
        -1, 8
    )
    packed_words = np.zeros(len(chunk_groups), "<u8")
    for i in range(8):
        packed_words |= chunk_groups[:, i].astype(np.uint64) << np.uint64(i * width)
    return packed_words.view(np.uint8).reshape(-1, 8)[:, :width].ravel()
