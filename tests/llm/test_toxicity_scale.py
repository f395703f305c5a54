"""Test shuffle volume and exact counts in toxicity model training. All texts are synthetic."""

import random
import string
from collections import Counter
from statistics import median_low

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from coppice.llm import frames, toxicity
from coppice.llm.frames import join_side, stored, text_or_empty
from coppice.llm.label_model import UNKNOWN
from coppice.llm.words import as_terms, shingle_sets
from coppice.runtime import create_local_df
from tests.helpers import measure_shuffle_write
from tests.llm.helpers import EDGE_CASE_ROWS, collect_by_key, make_docs_df, prose


@pytest.fixture
def steps(monkeypatch):
    """Capture the DataFrames materialized during training, in order."""
    captured_dfs = []
    monkeypatch.setattr(
        toxicity, "stored", lambda df: captured_dfs.append(df) or stored(df)
    )
    monkeypatch.setattr(
        toxicity, "join_side", lambda df: captured_dfs.append(df) or join_side(df)
    )
    return captured_dfs


def count_terms(docs, label_expr, copies_expr):
    corpus = docs.select(
        text_or_empty("text").alias("text"),
        F.expr(f"{label_expr} AS label"),
        F.expr(f"{copies_expr} AS copies"),
    )
    toxicity._select_predictive_terms(corpus, lambda _, labels: labels)


def test_shuffle_overhead_per_rare_term_is_small(spark, steps):
    rng = random.Random(4)
    words = [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(5, 13)))
        for _ in range(40_000)
    ]
    docs = make_docs_df(
        spark, {n: " ".join(rng.sample(words, 200)) for n in range(300)}
    )
    count_terms(docs.coalesce(2), "int(doc_id % 5 = 0)", "if(doc_id % 4 = 0, 3, 1)")
    metrics = measure_shuffle_write(steps[0])
    assert metrics["dataSize"] / metrics["shuffleRecordsWritten"] < 80
    assert metrics["shuffleBytesWritten"] / metrics["shuffleRecordsWritten"] < 18


def test_fixed_point_sums_are_exact_beyond_long_range(spark):
    groups = [[0], [1, 65_535, 65_536, 2**32 // 3], [2**62 + 12_345] * 5 + [1]]
    df = create_local_df(
        spark,
        [(n, weight) for n, group in enumerate(groups) for weight in group],
        "n int, docs long",
    )
    sums = dict(df.groupBy("n").agg(toxicity._sum_dedup_weights("docs")).collect())
    assert sums == {n: sum(group) / 2**32 for n, group in enumerate(groups)}


def test_term_counts_are_exact_for_edge_case_rows(spark, steps):
    rows = [
        (1, None),
        (2, ""),
        (3, " \t"),
        (4, "Grimble, ü a a"),
        (4, "grimble a"),
        (None, "ü a lone"),
        (5, "a"),
    ]
    count_terms(
        make_docs_df(spark, rows).coalesce(2),
        "int(doc_id <=> 4)",
        "if(doc_id = 5, 4, 1)",
    )
    totals = {term: row[1:] for term, row in collect_by_key(steps[0], "term").items()}
    assert totals == {"grimble": (2, 2, 2), "ü": (2, 1, 1), "a": (3.25, 2, 2)}


def test_median_aggregation_shuffles_only_shared_shingles(spark, steps):
    texts = [prose(n, 40) for n in range(300)] + [prose("copied", 40)] * 100
    toxicity._with_duplicate_counts(
        create_local_df(
            spark, [(text, UNKNOWN) for text in texts], "text string, label int"
        ).coalesce(2)
    )
    assert 1 <= measure_shuffle_write(steps[-1])["shuffleRecordsWritten"] <= 2


@pytest.mark.parametrize("broadcast", [True, False])
def test_duplicate_count_is_lower_median_of_shingle_counts(
    spark, monkeypatch, broadcast
):
    session = spark.newSession()
    rng = random.Random(5)
    if not broadcast:
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    texts = [text or "" for _, text in EDGE_CASE_ROWS]
    for n in range(80):
        words = prose(f"family {n}", 20).split()
        texts += [
            " ".join(words[rng.randrange(3) : rng.randint(3, 20)]) for _ in range(n % 6)
        ]
    rows = [(text, rng.choice([0, 1, UNKNOWN])) for text in texts + texts[::7]]

    sketches = {
        text: shingle_sets(as_terms(pa.array([text])), 5)[0][:9].tolist()
        for text in texts
    }
    doc_freqs = Counter(shingle for text, _ in rows for shingle in sketches[text])
    labelled_freqs = Counter(
        shingle
        for text, label in rows
        if label != UNKNOWN
        for shingle in sketches[text]
    )

    def median_count(text, counts):
        return median_low(
            [max(counts[shingle], 1) for shingle in sketches[text]] or [1]
        )

    actual_df = toxicity._with_duplicate_counts(
        create_local_df(session, rows, "text string, label int")
    )
    expected = [
        (text, label, median_count(text, doc_freqs), median_count(text, labelled_freqs))
        for text, label in rows
    ]
    assert Counter(map(tuple, actual_df.collect())) == Counter(expected)
