"""Test PPM against a dictionary-based reference trie, and the unigram baseline against its formula."""

import math
import zlib
from collections import Counter, defaultdict

import pytest

from coppice.llm import counts, ppm
from coppice.llm.ppm import PpmModel, adaptive_code_lengths, train_ppm
from coppice.llm.queries import in_fold, language_model_scores, read_corpus_table
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    make_docs_df,
    prose,
    read_document_texts,
    words_of,
)


class ReferencePpm:
    def __init__(self, order, escape="D"):
        self.order = order
        self.escape = escape
        self.trie = defaultdict(Counter)

    def steps(self, data):
        padded = b"\xff" * self.order + data + b"\xff"
        return [
            (padded[pos - self.order : pos], padded[pos])
            for pos in range(self.order, len(padded))
        ]

    def learn(self, context, byte):
        for start in range(self.order + 1):
            self.trie[context[start:]][byte] += 1
            if self.trie[context[start:]][byte] > 1:
                break

    def train(self, texts):
        for text in texts:
            for step in self.steps(text):
                self.learn(*step)
        return self

    def blended(self, context, byte):
        """Return the probability interpolated over all orders.

        Inheritance, escapes and exclusion combined must reproduce this value.
        """
        prob = 1 / 256
        for start in range(self.order, -1, -1):
            if freqs := self.trie[context[start:]]:
                prob = (max(freqs[byte] - 0.75, 0) + (0.75 * len(freqs) + 1) * prob) / (
                    freqs.total() + 1
                )
        return prob

    def probability(self, context, byte):
        if self.escape == "I":
            return self.blended(context, byte)
        prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            freqs = {
                symbol: n
                for symbol, n in self.trie[context[start:]].items()
                if symbol not in excluded
            }
            if freqs:
                n, n_distinct, count = (
                    sum(freqs.values()),
                    len(freqs),
                    freqs.get(byte, 0),
                )
                symbol_prob, escape_prob = {
                    "A": (count / (n + 1), 1 / (n + 1)),
                    "C": (count / (n + n_distinct), n_distinct / (n + n_distinct)),
                    "D": ((2 * count - 1) / (2 * n), n_distinct / (2 * n)),
                }[self.escape]
                if count:
                    return prob * symbol_prob
                prob *= escape_prob
                excluded |= set(freqs)
        return prob / (256 - len(excluded))

    def bits(self, data, adaptive=False):
        total = 0.0
        for step in self.steps(data):
            total -= math.log2(self.probability(*step))
            if adaptive:
                self.learn(*step)
        return total


@pytest.mark.parametrize("escape", ppm.ESCAPES)
def test_reference_probabilities_sum_to_one(escape):
    model = ReferencePpm(2, escape).train([b"abracadabra"])
    assert sum(model.probability(b"ra", byte) for byte in range(256)) == pytest.approx(
        1
    )


@pytest.mark.parametrize(
    "order, escape", [(1, "A"), (3, "C"), (7, "D"), (1, "I"), (7, "I")]
)
def test_pretrained_code_lengths_match_reference_on_edge_cases(
    spark, odd_docs, order, escape
):
    train_texts = {doc_id: prose(doc_id, 80) for doc_id in range(20)} | {
        20: "",
        21: "Ünï 漢",
    }
    reference = ReferencePpm(order, escape).train(
        text.encode() for text in train_texts.values()
    )
    scores = collect_by_key(
        train_ppm(make_docs_df(spark, train_texts), order).score(odd_docs, escape)
    )
    assert scores.keys() == EDGE_CASE_TEXTS.keys()
    for doc_id, text in EDGE_CASE_TEXTS.items():
        assert scores[doc_id].n_symbols == len(text.encode()) + 1
        assert scores[doc_id].bits == pytest.approx(
            reference.bits(text.encode()), rel=1e-9
        )


def test_scores_unchanged_by_small_blocks_replicated_shards_and_reload(
    spark, odd_docs, monkeypatch, tmp_path
):
    expected = collect_by_key(train_ppm(odd_docs).score(odd_docs))
    for name, value in {
        "BLOCK_BYTES": 10_000,
        "BLOCKS_PER_COPY": 5,
        "_KEYS_IN_MEMORY": 500,
        "_MIN_SHARDS": 3,
    }.items():
        monkeypatch.setattr(counts, name, value)
    monkeypatch.setattr(ppm, "_STRETCH", 7001)
    train_ppm(odd_docs.repartition(3)).save(str(tmp_path / "model"))
    scores = collect_by_key(
        PpmModel.load(spark, str(tmp_path / "model")).score(odd_docs)
    )
    assert {key: row.bits for key, row in scores.items()} == pytest.approx(
        {k: row.bits for k, row in expected.items()}
    )


@pytest.mark.parametrize(
    "order, escape", [(1, "C"), (2, "A"), (2, "D"), (5, "D"), (7, "C")]
)
def test_adaptive_code_lengths_match_reference(odd_docs, order, escape):
    scores = collect_by_key(adaptive_code_lengths(odd_docs, order, escape))
    for doc_id, text in EDGE_CASE_TEXTS.items():
        expected = ReferencePpm(order, escape).bits(text.encode(), adaptive=True)
        assert scores[doc_id].bits == pytest.approx(expected, rel=1e-9)


def test_rejects_unsupported_escape_method(no_docs):
    with pytest.raises(ValueError, match="one of A, C, D."):
        adaptive_code_lengths(no_docs, escape="I")


def test_inheritance_reduces_held_out_code_length(spark, medium_dir):
    docs = read_corpus_table(spark, medium_dir, "documents")
    model = train_ppm(docs.filter(~in_fold(2)))
    held_out = docs.filter(in_fold(2))
    ppmd_bits, inheritance_bits = (
        sum(row.bits for row in model.score(held_out, escape).collect())
        for escape in "DI"
    )
    assert inheritance_bits < 0.99 * ppmd_bits


def test_untrained_model_uses_eight_bits_per_byte(spark, no_docs):
    model = train_ppm(no_docs)
    assert model.score(make_docs_df(spark, [(1, "abc")])).collect() == [(1, 4, 32.0)]
    assert (
        model.score(no_docs).collect() == adaptive_code_lengths(no_docs).collect() == []
    )


def test_query_returns_unigram_and_ppm_scores(spark, small_dir):
    texts = read_document_texts(small_dir)
    rows = collect_by_key(language_model_scores(spark, small_dir))
    tokens = {doc_id: [*words_of(text), None] for doc_id, text in texts.items()}
    encoded = {
        doc_id: "".join(f"{word} " for word in doc_tokens[:-1]).encode()
        for doc_id, doc_tokens in tokens.items()
    }
    train_ids = [
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 != 1
    ]
    freqs = Counter(token for doc_id in train_ids for token in tokens[doc_id])
    reference = ReferencePpm(5, "I").train(map(encoded.get, train_ids))
    denom = freqs.total() + 0.5 * (len(freqs) + 1)

    assert rows.keys() == texts.keys()
    for doc_id, row in rows.items():
        doc_tokens = tokens[doc_id]
        assert row[1:5] == (
            doc_id not in train_ids,
            len(doc_tokens),
            sum(token in freqs for token in doc_tokens),
            freqs.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((freqs[token] + 0.5) / denom) for token in doc_tokens)
        )
        if row.held_out:
            assert row.score == pytest.approx(
                -reference.bits(encoded[doc_id]) * math.log10(2)
            )
