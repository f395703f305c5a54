"""Exact round-trip tests for directly addressable codes (DACs) and token files."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coppice.llm import tokenizing
from coppice.llm.dac import Codes
from coppice.llm.queries import token_file_contents
from coppice.llm.token_files import Segment, write_token_files
from coppice.llm.tokenizing import Encoder, default_tokenizer
from coppice.runtime import create_local_df
from tests.llm.helpers import EDGE_CASE_TEXTS, make_docs_df, prose, read_document_texts


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**32 - 1), max_size=200), st.data())
def test_codes_support_random_access_and_range_reads(values, data):
    codes = Codes.of(np.array(values, np.uint32))
    start, stop = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    assert codes.at(np.arange(len(values))[::-1]).tolist() == values[::-1]
    assert codes.between(start, stop).tolist() == values[start:stop]


def test_ranks_are_correct_across_superblocks_and_skewed_values_compress():
    rng = np.random.default_rng(0)
    values = np.minimum(rng.zipf(1.3, 1 << 18), 60_000)
    codes = Codes.of(values)
    positions = rng.integers(0, len(values), 5000)
    assert len(codes.levels) > 2 and (codes.at(positions) == values[positions]).all()
    assert (codes.between(70_001, len(values)) == values[70_001:]).all()
    assert sum(
        array.nbytes for level in codes.levels for array in level.arrays()
    ) < 1.1 * len(values)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoder(request):
    bpe_encoder = Encoder(Path(default_tokenizer(request.param)).read_text())
    assert bpe_encoder.by_words == request.param.startswith("word")
    return bpe_encoder


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text(max_size=30) | st.text("aΣ's ^\n\x1c\x85\N{COMBINING ACUTE ACCENT}"),
        min_size=1,
        max_size=5,
    )
)
def test_word_cache_does_not_change_token_ids(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_edge_case_rows_round_trip_in_order(odd_docs, tokenize, tmp_path):
    rows = sorted(
        write_token_files(odd_docs, str(tmp_path / "a folder"), default_tokenizer(), 1)
        .documents()
        .collect()
    )
    expected = {
        doc_id: tokenize(text) for doc_id, text in sorted(EDGE_CASE_TEXTS.items())
    }
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ] == list(expected.items())
    assert [row.start for row in rows] == [0, *accumulate(map(len, expected.values()))][
        :-1
    ]


def test_reads_tokens_by_position_across_files_and_segments(
    spark, tokenize, tmp_path, monkeypatch
):
    for name, value in {
        "PART_BYTES": 30_000,
        "RUN_BYTES": 8000,
        "_REMEMBERED_BYTES": 5000,
    }.items():
        monkeypatch.setattr(tokenizing, name, value)
    texts = {doc_id: prose(doc_id, 150) for doc_id in range(150, 0, -1)}
    stream = [token for doc_id in sorted(texts) for token in tokenize(texts[doc_id])]
    files = write_token_files(
        make_docs_df(spark, texts), str(tmp_path), default_tokenizer(), 1
    )
    assert 2 < len(list(tmp_path.glob("*.dac"))) < files.manifest.count()

    valid_positions = [*range(0, len(stream), 97), len(stream) - 1]
    positions_df = create_local_df(
        spark,
        [[pos] for pos in [*valid_positions, 0, -1, len(stream), None]],
        "position long",
    )
    assert sorted(files.tokens_at(positions_df).collect()) == sorted(
        {(pos, stream[pos]) for pos in valid_positions}
    )
    with pytest.raises(ValueError, match="no whole token segment"):
        Segment.open(f"{files.uri}/tokens-00000.dac", 8, 100)


def test_empty_input_writes_empty_output_and_overwrite_raises(no_docs, tmp_path):
    assert (
        write_token_files(no_docs, str(tmp_path), default_tokenizer(), 1)
        .documents()
        .collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_token_files(no_docs, str(tmp_path), default_tokenizer(), 1)


def test_query_reports_every_document(spark, small_dir, tokenize):
    expected, start = [], 0
    for doc_id, text in sorted(read_document_texts(small_dir).items()):
        ids = np.array(tokenize(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(token_file_contents(spark, small_dir).collect()) == expected
