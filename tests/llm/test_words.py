"""Test word hashing, shingle hashing and batch slicing."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from coppice.llm import frames
from coppice.llm.batches import slice_batches
from coppice.llm.words import as_terms, as_words, shingle_sets, word_hashes
from tests.llm.helpers import EDGE_CASE_TEXTS, words_of

TEXTS = st.lists(st.none() | st.text("aAbé.\x00 \n\t", max_size=60), max_size=6)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None)


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = word_hashes(as_words(pa.array(texts, pa.string())))
    words = [word for text in texts for word in words_of(text)]
    assert np.diff(offsets).tolist() == [len(words_of(text)) for text in texts]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@HYPOTHESIS_SETTINGS
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    shingles, offsets = shingle_sets(as_words(pa.array(texts, pa.string())), width)
    hashed = [set(shingles[start:end]) for start, end in zip(offsets, offsets[1:])]
    expected = [
        {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, 1)) if w}
        for w in map(words_of, texts)
    ]
    assert np.diff(offsets).tolist() == [len(doc_shingles) for doc_shingles in expected]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in expected for b in expected
    ]


def test_long_word_hash_depends_on_chunk_order():
    hashes, _ = word_hashes(
        [b"headheadaaaaaaaabbbbbbbb headheadbbbbbbbbaaaaaaaa aaaaaaaaheadheadbbbbbbbb"]
    )
    assert len(set(hashes)) == 3


def test_terms_ignore_unicode_case_and_punctuation():
    [terms] = as_terms(pa.array(["¿Qué? STRAßE—it’s 42nd_best!"]))
    assert terms.decode().split() == ["qué", "strasse", "it", "s", "42nd", "best"]


def test_slices_are_independent_of_input_batch_size():
    table = pa.table({"text": ["x" * (i * 37 % 500) for i in range(200)]})
    sizes = [
        [len(batch) for batch in slice_batches(table.to_batches(batch_size), 2000)]
        for batch_size in (1, 7, 200)
    ]
    assert (
        sizes[0] == sizes[1] == sizes[2] and sum(sizes[0]) == 200 and len(sizes[0]) > 20
    )


def test_documents_are_deduplicated_by_id(odd_docs):
    assert sorted(frames.documents(odd_docs).collect()) == sorted(
        EDGE_CASE_TEXTS.items()
    )


def test_join_side_is_broadcast_only_below_size_threshold(spark, monkeypatch):
    def has_broadcast_hint():
        return (
            "broadcast"
            in frames.join_side(spark.range(100))
            ._jdf.queryExecution()
            .analyzed()
            .toString()
        )

    assert has_broadcast_hint()
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 100)
    assert not has_broadcast_hint()
