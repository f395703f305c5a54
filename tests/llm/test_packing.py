"""Test sequence packing against an exhaustive search of cut points and by reconstructing the documents."""

import math
import zlib
from itertools import accumulate, groupby, pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from coppice.llm import tokenizing
from coppice.llm.packing import (
    CutCosts,
    find_optimal_cuts,
    pack_documents,
    padded_sequences,
)
from coppice.llm.queries import packed_pieces
from coppice.llm.tokenizing import default_tokenizer
from tests.llm.helpers import EDGE_CASE_TEXTS, make_docs_df, prose, read_document_texts


def assert_packed(pieces, tokens, sequence_length):
    """Assert that the ordered pieces reconstruct the documents in id order, and no sequence has gaps or overflows."""
    pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    for _, sequence_pieces in groupby(pieces, lambda piece: piece.sequence_id):
        offsets, lengths = zip(
            *((piece.offset, piece.length) for piece in sequence_pieces)
        )
        assert (
            [0, *accumulate(lengths)][:-1] == list(offsets)
            and sum(lengths) <= sequence_length
            and min(lengths) > 0
        )
    by_doc = [
        (doc_id, list(doc_pieces))
        for doc_id, doc_pieces in groupby(pieces, lambda piece: piece.doc_id)
    ]
    assert [doc_id for doc_id, _ in by_doc] == sorted(tokens)
    for doc_id, doc_pieces in by_doc:
        ids = np.array(tokens[doc_id], "<u4")
        assert [0, *accumulate(piece.length for piece in doc_pieces)] == [
            *(piece.start for piece in doc_pieces),
            len(ids),
        ]
        for piece in doc_pieces:
            checksum = zlib.crc32(piece.ids) if "ids" in piece else piece.ids_crc32
            assert (piece.doc_tokens, checksum) == (
                len(ids),
                zlib.crc32(ids[piece.start :][: piece.length].tobytes()),
            )


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 25)), min_size=1, max_size=40)
)
def test_find_optimal_cuts_minimizes_cost(steps):
    positions = [0, *accumulate(gap for gap, _ in steps)]
    penalties = [0, *(penalty for _, penalty in steps)]
    min_costs = {0: 0}
    for position, penalty in zip(positions[1:], penalties[1:]):
        costs = (
            cost + 10 - (position - start)
            for start, cost in min_costs.items()
            if position - start <= 10
        )
        min_costs[position] = penalty + min(costs)
    cuts = find_optimal_cuts(positions, penalties, 10)
    assert (cuts[0], cuts[-1]) == (0, positions[-1]) and all(
        0 < b - a <= 10 for a, b in pairwise(cuts)
    )
    assert (
        sum(10 - (b - a) + penalties[positions.index(b)] for a, b in pairwise(cuts))
        == min_costs[positions[-1]]
    )


def test_penalties_trade_padding_for_whole_documents_and_sentences(spark):
    docs = make_docs_df(
        spark, {doc_id: "one two three. four five six." for doc_id in range(4)}
    )

    def get_piece_lengths(costs):
        return [
            row.length
            for row in sorted(
                pack_documents(docs, default_tokenizer(), 1, 14, costs).collect()
            )
        ]

    assert get_piece_lengths(CutCosts(100, 200, 1)) == [9, 9, 9, 9]
    assert get_piece_lengths(CutCosts(1, 200, 1)) == [9, 4, 5, 9, 9]
    assert get_piece_lengths(CutCosts(0, 0, 1)) == [9, 5, 4, 9, 1, 8]


def test_packs_and_pads_edge_case_rows_without_token_loss(odd_docs, tokenize):
    pieces = pack_documents(odd_docs, default_tokenizer(), 1, 100)
    tokens = {
        doc_id: tokenize(text) for doc_id, text in sorted(EDGE_CASE_TEXTS.items())
    }
    assert_packed(pieces.collect(), tokens, 100)

    padded = sorted(padded_sequences(pieces, 100, 7).collect())
    sequences = [(row.n_tokens, np.frombuffer(row.ids, "<u4")) for row in padded]
    assert all(
        len(ids) == 100 and (ids[n_tokens:] == 7).all() for n_tokens, ids in sequences
    )
    assert [t for n_tokens, ids in sequences for t in ids[:n_tokens]] == [
        t for doc_tokens in tokens.values() for t in doc_tokens
    ]


def test_result_is_independent_of_partitioning(spark, tokenize, monkeypatch):
    monkeypatch.setattr(tokenizing, "PART_BYTES", 20_000)
    monkeypatch.setattr(tokenizing, "RUN_BYTES", 6000)
    texts = {doc_id * 7919 % 1000: prose(doc_id, doc_id) for doc_id in range(150)}
    docs = make_docs_df(spark, texts)
    pieces = sorted(pack_documents(docs, default_tokenizer(), 1, 64).collect())
    assert_packed(
        pieces, {doc_id: tokenize(text) for doc_id, text in texts.items()}, 64
    )
    assert pieces == sorted(
        pack_documents(docs.repartition(3), default_tokenizer(), 1, 64)
        .coalesce(1)
        .collect()
    )


def test_empty_input_returns_no_pieces(no_docs):
    assert pack_documents(no_docs, default_tokenizer(), 1).collect() == []


def test_query_has_low_padding_overhead(spark, small_dir, tokenize):
    pieces = packed_pieces(spark, small_dir).collect()
    assert_packed(
        pieces,
        {
            doc_id: tokenize(text)
            for doc_id, text in read_document_texts(small_dir).items()
        },
        2048,
    )
    min_sequences = math.ceil(sum(piece.length for piece in pieces) / 2048)
    assert len({piece.sequence_id for piece in pieces}) <= 1.02 * min_sequences
