"""Pack documents, in order, into fixed-length training sequences using minimum-cost cut points.

Cutting the token stream is free at a document boundary, penalized at a sentence boundary, and penalized more inside a
long sentence. Penalties are measured in padding tokens. Dynamic programming minimizes the sum of padding and
penalties. Each step is a sliding-window minimum, so a monotonic queue gives linear running time.

Tasks pack runs of several megabytes independently, which leaves one sequence in several hundred partially filled.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coppice.llm.batches import arrow_schema
from coppice.llm.frames import documents
from coppice.llm.token_files import pack_token_ids
from coppice.llm.tokenizing import Run, map_tokenized_partitions
from coppice.llm.words import concat_ranges

PIECE_COLUMNS = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
# Matches tokens with sentence-ending punctuation, optionally followed by quotes, brackets and the end-of-word suffix.
_SENTENCE_END = re.compile(r"""[.!?]["')\]]*(</w>)?$""")
_PART_SHIFT = 32


@dataclass(frozen=True)
class CutCosts:
    """Penalties for splitting a document. A sentence may be cut every `stride` tokens."""

    between_sentences: int = 16
    inside_sentence: int = 64
    stride: int = 32

    def candidates(
        self, run: Run, ends_sentence: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a run's candidate cut positions, ascending and at most `length` apart, and their penalties."""
        penalty = np.full(len(run.ids) + 1, -1, np.int32)
        penalty[1:][ends_sentence[run.ids]] = self.between_sentences
        penalty[run.bounds[1:] - 1] = -1
        penalty[run.bounds] = 0

        boundaries = np.flatnonzero(penalty >= 0)
        stride = min(self.stride, length)
        n_cuts = (np.diff(boundaries) - 1) // stride
        penalty[
            np.repeat(boundaries[:-1], n_cuts)
            + stride * concat_ranges(np.ones_like(n_cuts), n_cuts)
        ] = self.inside_sentence
        positions = np.flatnonzero(penalty >= 0)
        return positions, penalty[positions]


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], length: int
) -> list[int]:
    """Return the minimum-cost cuts from the first position to the last, with consecutive cuts at most `length` apart.

    Reaching `j` from `i` costs `cost[i] + length - (positions[j] - positions[i]) + penalties[j]`, so the best `i` in
    the window minimizes `cost[i] + positions[i]`. The queue keeps those sums in ascending order. Ties go to the later
    cut, which fills the earlier sequence.
    """
    queue = deque([(positions[0], positions[0])])
    predecessors = {}
    for position, penalty in zip(positions[1:], penalties[1:]):
        while position - queue[0][1] > length:
            queue.popleft()
        total, predecessors[position] = queue[0]
        total += length + penalty
        while queue[-1][0] >= total:
            queue.pop()
        queue.append((total, position))

    cuts = [positions[-1]]
    while cuts[-1] in predecessors:
        cuts.append(predecessors[cuts[-1]])
    return cuts[::-1]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    length: int = 2048,
    costs: CutCosts = CutCosts(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document piece. Every token, including the trailing `end_id`, is in exactly one piece.

    A piece covers `length` of its document's `doc_tokens` tokens from `start` and is placed at `offset` in its
    sequence. Its `ids` are little-endian 32-bit integers. Sequence ids increase with `doc_id`, have gaps, and are
    deterministic across clusters. Null or empty text yields only the end id, and long text spans as many sequences as
    needed. Rows with a null id are dropped, and rows are deduplicated by id, keeping the maximum text. Empty input
    returns no rows.
    """
    if (
        length < 1
        or costs.stride < 1
        or min(costs.between_sentences, costs.inside_sentence) < 0
    ):
        raise ValueError(
            "Length and stride must be positive, and penalties not negative."
        )
    schema = arrow_schema(PIECE_COLUMNS)

    def pack_partition(partition_id, runs, tokenizer):
        ends_sentence = _sentence_end_mask(tokenizer, end_id)
        first_sequence_id = partition_id << _PART_SHIFT
        for run in runs:
            positions, penalties = costs.candidates(run, ends_sentence, length)
            cuts = np.array(
                find_optimal_cuts(positions.tolist(), penalties.tolist(), length)
            )
            yield pa.record_batch(
                _build_piece_columns(run, cuts, first_sequence_id), schema=schema
            )
            first_sequence_id += len(cuts) - 1

    return map_tokenized_partitions(
        documents(docs, id_col, text_col),
        tokenizer_path,
        end_id,
        pack_partition,
        PIECE_COLUMNS,
    )


def padded_sequences(
    pieces: DataFrame, length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: `n_tokens`, `ids` padded to `length`, and its pieces' `doc_ids` and `offsets`."""
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"),
    )
    concat_expr = "aggregate(pieces.ids, X'', (head, piece) -> concat(head, piece))"
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        f"rpad({concat_expr}, {4 * length}, X'{pad_id.to_bytes(4, 'little').hex()}') AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def _sentence_end_mask(tokenizer: Tokenizer, end_id: int) -> np.ndarray:
    vocabulary = tokenizer.get_vocab()
    mask = np.zeros(max(end_id, *vocabulary.values()) + 1, bool)
    mask[
        [
            token_id
            for token, token_id in vocabulary.items()
            if _SENTENCE_END.search(token)
        ]
    ] = True
    return mask


def _build_piece_columns(run: Run, cuts: np.ndarray, first_sequence_id: int) -> list:
    piece_bounds = np.union1d(cuts, run.bounds)
    starts = piece_bounds[:-1]
    doc_idx, sequence_idx = (
        np.searchsorted(bounds, starts, "right") - 1 for bounds in (run.bounds, cuts)
    )
    return [
        run.doc_ids[doc_idx],
        starts - run.bounds[doc_idx],
        np.diff(piece_bounds),
        np.diff(run.bounds)[doc_idx],
        first_sequence_id + sequence_idx,
        starts - cuts[sequence_idx],
        pack_token_ids(run.ids, piece_bounds),
    ]
