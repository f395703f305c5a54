"""Test pigeonhole matching against a full edit-distance matrix. All benchmark items are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coppice.llm import decontamination
from coppice.llm.decontamination import Benchmark, find_closest_match
from coppice.llm.queries import benchmark_contamination
from coppice.runtime import create_local_df
from tests.llm.helpers import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_key,
    make_docs_df,
    prose,
    read_table_rows,
    read_document_texts,
)


def reference_closest_end(pattern, text):
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, symbol in enumerate(text, 1):
        prev_column, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    prev_column[row] + (pattern_symbol != symbol),
                    prev_column[row + 1] + 1,
                    column[row] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


def make_benchmark(spark, items, **kwargs):
    return Benchmark(
        create_local_df(spark, items, "item_id long, text string"), **kwargs
    )


@settings(deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=90), st.text("abcd", max_size=120))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert find_closest_match(pattern, text) == reference_closest_end(pattern, text)


@pytest.mark.parametrize(
    "percent, block_bytes", [(0, 1 << 20), (25, 1 << 20), (40, 300)]
)
def test_matches_within_error_rate_equal_brute_force(
    spark, monkeypatch, percent, block_bytes
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rng = random.Random(percent)
    items = [rng.choices("abcdef", k=size) for size in (3, 4, 7, 8, 12, 20, 31, 70)]
    docs = []
    for _ in range(150):
        words = list(rng.choice(items))
        for _ in range(rng.randint(0, len(words) // 2)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randint(0, 1)] = rng.choices(
                "axy", k=rng.randint(0, 1)
            )
        prefix, suffix = (rng.choices("abx", k=rng.choice([0, 2, 9])) for _ in range(2))
        docs.append(prefix + words + suffix)

    candidates = (
        (d, i, *reference_closest_end(item, doc))
        for d, doc in enumerate(docs)
        for i, item in enumerate(items)
    )
    expected = [
        (d, dist, i, len(items[i]), end)
        for d, i, dist, end in candidates
        if 100 * dist <= percent * len(items[i])
    ]
    benchmark = make_benchmark(
        spark, enumerate(map(" ".join, items)), error_rate=percent / 100
    )
    corpus = make_docs_df(spark, enumerate(map(" ".join, docs)))
    assert expected and sorted(benchmark.matches(corpus).collect()) == sorted(expected)
    assert collect_by_key(benchmark.remove_from(corpus)).keys() == set(
        range(len(docs))
    ) - {match[0] for match in expected}


def test_handles_edge_case_rows_and_items(spark, odd_docs):
    last_words = "!! ".join(LONG_TEXT.split()[-30:]).upper()
    items = [
        (1, last_words),
        (1, last_words),
        (2, None),
        (3, ""),
        (4, "?!"),
        (None, prose(11, 20)),
        (5, prose(9, 20)),
    ]
    benchmark = make_benchmark(spark, items)
    flagged = {
        key: row[2:]
        for key, row in collect_by_key(benchmark.report(odd_docs)).items()
        if row.contaminated
    }
    assert flagged == {7: (1, 1, 0), 9: (1, 5, 0), None: (1, None, 0)}
    clean_df = benchmark.remove_from(odd_docs)
    assert clean_df.columns == odd_docs.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == sorted(
        key for key, _ in EDGE_CASE_ROWS if key not in flagged
    )


def test_repeated_word_text_is_verified_once(spark):
    benchmark = make_benchmark(
        spark, [(1, "la " * 8 + "and then some other words follow here too")]
    )
    assert (
        benchmark.matches(make_docs_df(spark, [(1, "la " * 100_000)])).collect() == []
    )


def test_empty_tables(spark, odd_docs, no_docs):
    assert make_benchmark(spark, []).remove_from(odd_docs).count() == len(
        EDGE_CASE_ROWS
    )
    assert make_benchmark(spark, [(1, "some item")]).report(no_docs).collect() == []


def test_query_detects_benchmark_passages(spark, medium_dir):
    items = [
        row["text"].lower().split() for row in read_table_rows(medium_dir, "benchmark")
    ]
    rows = collect_by_key(benchmark_contamination(spark, medium_dir))
    assert any(row.contaminated for row in rows.values())
    for doc_id, text in read_document_texts(medium_dir).items():
        text = " ".join(text.lower().split())
        has_exact_match = any(" ".join(item) in text for item in items)
        has_trigram_match = any(
            " ".join(item[i : i + 3]) in text
            for item in items
            for i in range(0, len(item) - 2, 2)
        )
        assert has_exact_match <= rows[doc_id].contaminated <= has_trigram_match
