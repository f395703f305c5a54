"""Test the label model on simulated votes and the classifier on held-out data. All toxic examples are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from coppice.llm.label_model import UNKNOWN, fit_label_model
from coppice.llm.queries import toxicity_scores
from coppice.llm.toxicity import train_toxicity
from coppice.llm.voters import Lexicon, VoterEnsemble, Terms
from coppice.runtime import create_local_df
from tests.helpers import pairwise_auc
from tests.llm.helpers import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_key,
    make_docs_df,
    prose,
    read_table_rows,
)


def simulate_votes(rates, size=40_000, prior=0.25):
    rng = np.random.default_rng(1)
    y_true = rng.random(size) < prior
    return (
        y_true,
        rng.random((size, len(rates))) < np.array(rates).T[y_true.astype(int)],
    )


def fit_from_votes(votes, classes):
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    return fit_label_model(
        patterns, counts, np.full(len(counts), UNKNOWN), np.array(classes)
    )


def scores(spark, model, texts):
    return [
        row[1]
        for row in sorted(
            make_docs_df(spark, enumerate(texts))
            .select("doc_id", model.score())
            .collect()
        )
    ]


def test_recovers_voter_accuracies_without_labels():
    classes = [1, 1, 1, 1, 0]
    y_true, votes = simulate_votes(
        [(0.01, 0.6), (0.05, 0.5), (0.2, 0.7), (0.1, 0.3), (0.5, 0.1)]
    )
    model = fit_from_votes(votes, classes)
    expected = [
        (y_true[votes[:, voter]] == label).mean() for voter, label in enumerate(classes)
    ]
    assert model.prior == pytest.approx(0.25, abs=0.03)
    assert model.accuracies == pytest.approx(expected, abs=0.05)


def test_duplicate_voters_are_not_double_counted():
    y_true, votes = simulate_votes(
        [(0.02, 0.6), (0.02, 0.6), (0.03, 0.5), (0.02, 0.5), (0.1, 0.3)]
    )
    duplicated_votes = np.hstack([votes, votes[:, [4, 4]]])
    baseline = fit_from_votes(votes, [1] * 5)
    model = fit_from_votes(duplicated_votes, [1] * 7)
    assert model.correlations[4, 5] > 0.99 and abs(model.correlations[0, 1]) < 0.05
    assert {*model.parents[5:]} <= {4, 5, 6}
    assert (
        np.abs(model.posterior(duplicated_votes) - baseline.posterior(votes)).mean()
        < 0.02
    )


@pytest.fixture(scope="module")
def unlabelled_model(spark):
    rng = random.Random(2)
    toxic_terms = "idiot stupid scum bastard zorblat".split()
    texts = [
        f"{prose(n, 40)} {' '.join(rng.sample(toxic_terms, 3 if n % 6 == 0 else 0))}"
        for n in range(600)
    ]
    return train_toxicity(make_docs_df(spark, enumerate(texts)))


def test_classifier_learns_term_not_covered_by_voters(spark, unlabelled_model):
    known, learned, clean = scores(
        spark, unlabelled_model, ["Stupid, IDIOT scum!", "a zorblat", prose("new", 40)]
    )
    assert known > 0.9 and clean < 0.05 and learned > 10 * clean
    assert (
        collect_by_key(unlabelled_model.voter_report(spark), "voter")[
            "insults"
        ].accuracy
        > 0.9
    )


def test_scores_edge_case_rows_independently_without_truncation(
    spark, unlabelled_model, odd_docs
):
    null, empty, toxic_suffix = scores(
        spark, unlabelled_model, [None, "", f"{LONG_TEXT} stupid idiot scum"]
    )
    assert 0 < null == empty < 0.5 < toxic_suffix
    filtered_df = unlabelled_model.remove_from(odd_docs)
    assert filtered_df.columns == odd_docs.columns and filtered_df.count() == len(
        EDGE_CASE_ROWS
    )


def test_learns_terms_from_labels_without_overfitting_to_duplicates(spark):
    texts = {n: f"{prose(n, 30)} {'grimble' if n % 8 == 0 else ''}" for n in range(400)}
    texts |= {n: "an innocent bystander meets grimble today" for n in range(400, 430)}
    labels = [(n, int("grimble" in text)) for n, text in texts.items() if n % 3] + [
        (1, None),
        (None, 1),
        (2, 7),
    ]
    labels_df = create_local_df(spark, labels * 2, "doc_id long, toxic int")
    model = train_toxicity(make_docs_df(spark, texts), labels_df, max_labels=400)
    toxic, cooccurring = scores(
        spark, model, ["such a grimble", "an innocent bystander"]
    )
    assert cooccurring < 0.1 and toxic > 0.9


@pytest.mark.parametrize("edited", [False, True])
def test_heavily_duplicated_long_toxic_text_does_not_mask_other_toxic_terms(
    spark, edited
):
    texts = {
        n: prose(n, 40) + f" grimble{n // 10 % 12}" * 2 * (n % 10 == 0)
        for n in range(600)
    }
    long_text = " ".join(f"filler{n}" for n in range(1500)) + " grimble0 grimble0"
    texts |= {n: f"{long_text} {prose(n, 30 * edited)}" for n in range(600, 900)}
    labels_df = create_local_df(
        spark,
        [(n, int("grimble" in text)) for n, text in texts.items()],
        "doc_id long, toxic int",
    )
    model = train_toxicity(make_docs_df(spark, texts), labels_df)
    held_out = [prose(f"new {n}", 40) + f" grimble{n}" * 2 for n in range(12)]
    clean, cooccurring, *toxic = scores(
        spark, model, [prose("new", 40), "filler1 filler2", *held_out]
    )
    assert sum(score >= 0.5 for score in toxic) == 12
    assert clean < 0.1 and cooccurring < 0.1


def test_rare_lexicon_terms_count_as_hits(spark, unlabelled_model):
    unseen, clean = scores(
        spark,
        unlabelled_model,
        [f"{prose('new', 40)} moron vermin wanker", prose("new", 40)],
    )
    assert unseen > 0.5 > clean


def test_classifier_uses_pattern_voter_as_feature(spark):
    texts = {
        n: f"{prose(n, 30)} {'drop dead' if n % 8 == 0 else 'dead drop'}"
        for n in range(240)
    }
    labels_df = create_local_df(
        spark, [(n, int(n % 8 == 0)) for n in texts], "doc_id long, toxic int"
    )
    threat, harmless = scores(
        spark,
        train_toxicity(make_docs_df(spark, texts), labels_df),
        ["drop dead", "dead drop"],
    )
    assert threat > 0.9 and harmless < 0.1


def test_terms_without_individual_weights_still_flag_text(spark):
    texts = {
        n: prose(n, 40) + f" grimble{n // 8 % 6}" * (n % 8 == 0) for n in range(480)
    }
    labels_df = create_local_df(
        spark, [(n, int(n % 8 == 0)) for n in texts], "doc_id long, toxic int"
    )
    model = train_toxicity(make_docs_df(spark, texts), labels_df, max_terms=2)
    clean, *toxic = scores(
        spark,
        model,
        [prose("new", 40), *(f"{prose('new', 40)} grimble{n}" for n in range(6))],
    )
    assert sum(score > 0.9 for score in toxic) == 6 and clean < 0.1


def test_lexicon_counts_every_term_occurrence():
    terms = Terms(
        pa.array(["Grimble!", " grimble, grimble", "grimble and snarf", "", None])
    )
    ensemble = VoterEnsemble(
        [
            Lexicon("any", ["grimble"]),
            Lexicon("two", ["grimble", "snarf"], min_hits=2),
            Lexicon("none", []),
        ]
    )
    assert ensemble.fired(terms).T.tolist() == [
        [1, 1, 1, 0, 0],
        [0, 1, 1, 0, 0],
        [0] * 5,
    ]
    assert terms.lengths().tolist() == [1, 2, 3, 0, 0]
    assert not VoterEnsemble([Lexicon("none", [])]).fired(terms).any()


def test_learns_to_distinguish_single_from_repeated_occurrences(spark):
    hits = {n: 4 if n % 8 == 0 else int(n % 24 == 1) for n in range(800)}
    docs = make_docs_df(
        spark, {n: prose(n, 80) + " grimble" * count for n, count in hits.items()}
    )
    labels_df = create_local_df(
        spark,
        [(n, int(count > 1)) for n, count in hits.items() if n % 5],
        "doc_id long, toxic int",
    )
    single, repeated = scores(
        spark,
        train_toxicity(docs, labels_df),
        [prose("new", 80) + " grimble" * n for n in (1, 4)],
    )
    assert single < 0.25 and repeated > 0.9


def test_model_trained_on_edge_case_or_empty_input_keeps_all_rows(
    spark, odd_docs, no_docs
):
    for docs in (odd_docs, no_docs):
        model = train_toxicity(
            docs, create_local_df(spark, [(5, 0), (9, None)], "doc_id long, toxic int")
        )
        assert model.remove_from(odd_docs).count() == len(EDGE_CASE_ROWS)


def test_query_classifies_held_out_documents_accurately(spark, large_dir):
    rows = collect_by_key(toxicity_scores(spark, large_dir))
    held_out = [
        (row["toxic"], rows[row["doc_id"]])
        for row in read_table_rows(large_dir, "labels")
    ]
    labels, held_out = zip(*((label, row) for label, row in held_out if row.held_out))
    assert len(rows) == len(read_table_rows(large_dir, "documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in rows.values()
    )
    assert pairwise_auc(labels, [row.score for row in held_out]) > 0.95
    assert (
        np.mean([label == row.predicted for label, row in zip(labels, held_out)]) > 0.98
    )
