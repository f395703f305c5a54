"""Test the top-k threshold algorithm against brute-force pairwise scoring."""

import math

import numpy as np
import pytest

from coppice.llm import queries, queries_sql
from coppice.llm import top_k as search
from coppice.llm.top_k import SortedLists, top_k
from coppice.runtime import create_local_df
from tests.helpers import assert_same_rows
from tests.llm.helpers import run_corpus_sql, with_conflicting_columns


def reference_top_k(query_ids, vectors, k):
    rows = []
    for query_id in query_ids:
        dot_products = {
            key: sum(a * b for a, b in zip(vectors[query_id], vector))
            for key, vector in vectors.items()
        }
        neighbors = sorted(
            (-score, key) for key, score in dot_products.items() if key != query_id
        )[:k]
        rows += [
            (query_id, rank, key, -score)
            for rank, (score, key) in enumerate(neighbors, 1)
        ]
    return sorted(rows)


@pytest.mark.parametrize("dimensions, spread", [(1, 2), (3, 3), (4, 1000), (40, 50)])
def test_sorted_lists_return_top_k_and_break_ties_by_row_index(dimensions, spread):
    rng = np.random.default_rng(dimensions)
    vectors, query_vectors = (
        rng.integers(-spread, spread + 1, (n_rows, dimensions)) for n_rows in (900, 25)
    )
    rows, scores, _ = SortedLists(vectors).search(query_vectors, 6)
    expected = np.argsort(-(query_vectors @ vectors.T), axis=1, kind="stable")[:, :6]
    assert (rows == expected).all() and (
        scores == np.take_along_axis(query_vectors @ vectors.T, expected, 1)
    ).all()


def test_search_stops_early_once_scores_exceed_threshold():
    vectors = np.random.default_rng(0).normal(size=(20_000, 3))
    rows, _, n_scored = SortedLists(vectors).search(np.array([[2.0, -1.0, 0.5]]), 5)
    assert (
        rows[0] == np.argsort(-vectors @ [2.0, -1.0, 0.5])[:5]
    ).all() and n_scored < 2000


def test_handles_duplicate_vectors_across_shards_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(search, "SHARD_VALUES", 1000)
    rng = np.random.default_rng(3)
    vectors = {
        key: [5, -5, 5, 0] if key % 3 == 0 else rng.integers(-5, 6, 4).tolist()
        for key in range(200)
    }
    df = create_local_df(spark, vectors.items(), "vec_id long, embedding array<int>")
    assert sorted(top_k(df.filter("vec_id < 60"), df).collect()) == reference_top_k(
        range(60), vectors, 5
    )


def test_large_integer_scores_are_exact(spark):
    vectors = {key: [2**30 + key, 2**30 - 3 * key] for key in range(4)}
    df = create_local_df(spark, vectors.items(), "vec_id long, embedding array<long>")
    assert sorted(top_k(df, df).collect()) == reference_top_k(vectors, vectors, 5)


@pytest.mark.parametrize("kind, large", [("long", 2**61 + 1), ("double", 2.0**1000)])
def test_supports_large_norm_vectors_as_queries_and_candidates(spark, kind, large):
    one = type(large)(1)
    vectors = {
        0: [large, 0 * one],
        1: [3 * one, one],
        2: [-2 * one, 2 * one],
        3: [0 * one, -large],
        4: [],
    }
    df = create_local_df(
        spark, vectors.items(), f"vec_id long, embedding array<{kind}>"
    )
    assert sorted(top_k(df, df).collect()) == reference_top_k(vectors, vectors, 5)


def test_overflow_raises_only_for_returned_scores(spark):
    df = create_local_df(
        spark,
        [(0, [2**40]), (1, [-(2**40)]), (2, [1])],
        "vec_id long, embedding array<long>",
    )
    assert sorted(top_k(df, df, k=1).collect()) == [
        (0, 1, 2, 2**40),
        (1, 1, 2, -(2**40)),
        (2, 1, 0, 2**40),
    ]
    with pytest.raises(Exception, match="does not fit a long"):
        top_k(df, df, k=2).collect()


def test_query_keeps_large_finite_embeddings(spark, tmp_path):
    rows = [
        (0, [1 / 256]),
        (1, [2.0**52]),
        (2, [2.0**24]),
        (3, [math.inf]),
        (4, [math.nan]),
        (5, [None]),
    ]
    create_local_df(spark, rows, "vec_id long, embedding array<float>").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert sorted(queries.nearest_vectors(spark, str(tmp_path)).collect()) == [
        (0, 1, 1, 2**60),
        (0, 2, 2, 2**32),
    ]


def test_handles_edge_case_rows_and_empty_inputs(spark):
    valid = {1: [1.0, 2.0], 2: [], 3: [0.0, 0.0], 4: [-1.0], 5: [3.0, 1.0, 2.0]}
    dropped = [
        (5, [0.5]),
        (1, [1.0, 2.0]),
        (6, None),
        (7, [None]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (None, [9.0]),
    ]
    df = with_conflicting_columns(
        create_local_df(
            spark, [*valid.items(), *dropped], "vec_id long, embedding array<float>"
        )
    )
    assert sorted(top_k(df, df).collect()) == reference_top_k(valid, valid, 5)
    assert top_k(df.limit(0), df).collect() == top_k(df, df.limit(0)).collect() == []


def test_query_matches_reference_sql(spark, medium_dir):
    expected = run_corpus_sql(queries_sql.NEAREST_VECTORS, medium_dir, "embeddings")
    assert_same_rows(queries.nearest_vectors(spark, medium_dir), expected)
