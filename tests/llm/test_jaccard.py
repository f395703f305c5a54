"""Test the Jaccard join and connected components against brute-force implementations."""

import random
from itertools import combinations

import pytest

from coppice.llm import frames, jaccard, queries, queries_sql
from coppice.llm.components import connected_components
from coppice.llm.jaccard import JaccardJoin, drop_near_duplicates
from coppice.runtime import create_local_df
from tests.helpers import assert_same_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    run_corpus_sql,
    make_docs_df,
    prose,
    words_of,
)


def shingles(text, width):
    words = words_of(text)
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    )


def reference_similar_pairs(sets, percent):
    pairs = combinations(sorted(sets), 2)
    return {
        (a, b)
        for a, b in pairs
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    }


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


def make_near_duplicate_corpus(seed):
    """Generate clusters of near duplicates with similarities around the threshold. Some share a long passage."""
    rng, texts = random.Random(seed), []
    for cluster_id in range(14):
        variants = [
            (
                prose(f"{seed} {cluster_id}", rng.choice([3, 12, 40, 90])) + " end"
            ).split()
        ]
        variants[0] += prose("passage", 120).split() * (cluster_id % 3 == 0)
        for _ in range(14):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 2)):
                pos = rng.randrange(len(words) + 1)
                words[pos : pos + rng.randint(0, 1)] = [
                    f"w{rng.randrange(9)}"
                ] * rng.randint(0, 1)
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("seed, width, percent", [(1, 5, 80), (2, 2, 55), (3, 3, 93)])
def test_pairs_and_components_match_brute_force(spark, seed, width, percent):
    texts = make_near_duplicate_corpus(seed)
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    edges = reference_similar_pairs(sets, percent)
    first_id_by_set = {
        shingle_set: doc_id for doc_id, shingle_set in reversed(sets.items())
    }
    join = JaccardJoin(make_docs_df(spark, texts), width, percent / 100)

    expected = {
        (a, b, len(sets[a] & sets[b]))
        for a, b in edges
        if {a, b} <= set(first_id_by_set.values())
    }
    assert sorted(row[:3] for row in join.pairs().collect()) == sorted(expected)
    roots = reference_connected_components(sets, edges)
    assert sorted(join.components().collect()) == [
        (doc_id, len(shingle_set), roots[doc_id])
        for doc_id, shingle_set in sets.items()
    ]


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(104)]
    docs = make_docs_df(
        spark,
        {1: " ".join(words), 2: " ".join(words[:84]).upper(), 3: " ".join(words[21:])},
    )
    assert sorted(JaccardJoin(docs).components().collect()) == [
        (1, 100, 1),
        (2, 80, 1),
        (3, 79, 3),
    ]


def test_candidate_count_is_linear_for_large_cluster_and_shared_passage(
    spark, monkeypatch
):
    base = prose("base", 150).split()
    passage = prose("passage", 70)
    texts = {
        n: " ".join([*base[: n % 150], f"edit{n}", *base[n % 150 + 1 :]])
        for n in range(600)
    }
    texts |= {n: f"{passage} {prose(n, 30)}" for n in range(600, 1200)}
    candidate_dfs = []
    original_links = JaccardJoin._links
    monkeypatch.setattr(
        JaccardJoin,
        "_links",
        lambda self, pairs: candidate_dfs.append(pairs) or original_links(self, pairs),
    )

    rows = JaccardJoin(make_docs_df(spark, texts)).components().collect()
    assert all(
        row.component_id == (0 if row.doc_id < 600 else row.doc_id) for row in rows
    )
    assert sum(pairs.distinct().count() for pairs in candidate_dfs) < 10 * 600


def test_deduplicates_edge_case_rows_and_preserves_schema(odd_docs, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(jaccard, "_PROBE_SLICE_BYTES", 100)
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes
    assert {key: row.text or "" for key, row in collect_by_key(deduped_df).items()} == {
        k: t for k, t in EDGE_CASE_TEXTS.items() if k != 6
    }


def test_empty_input_returns_no_rows(no_docs):
    assert JaccardJoin(no_docs).components().collect() == []


def test_connected_components_on_path_and_star_graphs(spark):
    path_nodes = random.Random(4).sample(range(60), 60)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((500, leaf) for leaf in range(100, 900)),
        (1000, 1000),
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_local_df(spark, edges, "a long, b long")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_query_matches_reference_sql(spark, medium_dir):
    expected = run_corpus_sql(
        queries_sql.NEAR_DUPLICATE_COMPONENTS, medium_dir, "documents"
    )
    assert_same_rows(queries.near_duplicate_components(spark, medium_dir), expected)
