"""Toxicity scoring by weak supervision: a linear classifier trained from noisy labelling functions (voters).

1. If some documents are labelled, terms that predict the toxic label become additional lexicon voters. This extends the
   built-in English rules to other languages and to corpus-specific slang.
2. Every voter is applied to every document. From the vote pattern counts, a label model estimates the voters'
   accuracies and correlations, and gives each document a posterior probability of being toxic.
3. A logistic regression is fitted to those posteriors. Its features are the presence, count and density of predictive
   terms, plus which of the remaining voters fire. Predictive terms are all terms of the toxic lexicons, and others that
   no voter covers.

In all three steps, each cluster of duplicate and near-duplicate documents is weighted as one document.

Scores depend only on the text, which is never truncated. A null text is treated as empty, and scores the base rate of
texts with no predictive term. Rows are scored independently, so duplicate rows get equal scores and null ids are
allowed. A classifier trained on no documents gives every text the same score, below 0.5.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.llm.batches import map_slices, slice_texts
from coppice.llm.frames import column, join_side, stored, text_or_empty
from coppice.llm.label_model import UNKNOWN, LabelModel, fit_label_model, sigmoid
from coppice.llm.voters import (
    DEFAULT_VOTERS,
    Lexicon,
    VoterEnsemble,
    Terms,
    Voter,
    distinct_pairs,
)
from coppice.llm.words import (
    as_terms,
    lengths_to_bounds,
    owners,
    concat_ranges,
    shingle_sets,
)
from coppice.runtime import fetch_small, create_local_df

# The label model is fitted on one row per vote pattern, so this bounds the rows collected to the driver.
MAX_VOTERS = 20
_ROUND_ROBIN_LEXICONS = 6
_INDUCED_LEXICONS = _ROUND_ROBIN_LEXICONS + 1
_COUNTING_SLICE_BYTES = 8 << 20
_FAMILY_SHINGLE_WORDS, _SKETCH_SHINGLES = 5, 9
# A term is kept only if fewer than this many terms would reach the same evidence by chance.
_EXPECTED_SPURIOUS_TERMS = 50.0
_MIN_CREDITED_SHARE = 1 / 3
_EXAMPLES_PER_TASK = 100_000
_L2_PENALTY = 0.05
# Fixed-point units per duplicate cluster. Integer sums are exact in any order, which makes training reproducible.
_UNITS, _UNITS_PER_LOT = 1 << 32, 1 << 16
# Thresholds for features pooled over all predictive terms: at least n hits in a text, and at least one hit per n words.
_HIT_STEPS = (1, 2, 4, 8)
_DENSITY_STEPS = (1024, 256, 64, 16)
POOLED_FEATURES = (
    *(f"{hits} or more hits" for hits in _HIT_STEPS),
    *(f"a hit in {n} words" for n in _DENSITY_STEPS),
)

PosteriorFn = Callable[[Terms, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier and the voters used to train it.

    `weights` are ordered by `terms`, then `POOLED_FEATURES`, then the voters other than toxic lexicons.
    """

    terms: Sequence[str]
    weights: np.ndarray
    intercept: float
    voters: Sequence[Voter]
    label_model: LabelModel

    def score(self, text_col: str = "text") -> Column:
        """Return the probability that the text in `text_col` is toxic."""
        vocabulary = pa.array(self.terms, pa.string())
        weights = self.weights
        intercept = self.intercept
        rules = _select_rule_voters(self.voters)

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            margins = [np.zeros(0)]
            for chunk in slice_texts(texts):
                text_idx, feature_idx = _extract_features(
                    Terms(chunk), vocabulary, rules
                )
                margins.append(
                    intercept + np.bincount(text_idx, weights[feature_idx], len(chunk))
                )
            return pa.array(sigmoid(np.concatenate(margins)))

        return toxicity(text_or_empty(text_col))

    def remove_from(
        self, docs: DataFrame, threshold: float = 0.5, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows that score below `threshold`, preserving all columns."""
        return docs.filter(self.score(text_col) < threshold)

    def voter_report(self, spark: SparkSession) -> DataFrame:
        """Return per `voter` its `vote`, estimated `accuracy`, the voter it `depends_on` and their `correlation`."""
        model, rows = self.label_model, []
        for idx, (voter, parent) in enumerate(zip(self.voters, model.parents)):
            dependency = (
                (self.voters[parent].name, model.correlations[idx, parent])
                if parent >= 0
                else (None, None)
            )
            rows.append((voter.name, voter.vote, model.accuracies[idx], *dependency))
        schema_ddl = "voter string, vote int, accuracy double, depends_on string, correlation double"
        return create_local_df(spark, rows, schema_ddl)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[Voter] = DEFAULT_VOTERS,
    max_terms: int = 20_000,
    max_labels: int = 300_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a toxicity classifier on all of `docs`, without sampling.

    Every predictive term is kept and contributes to the pooled features. The top `max_terms` by evidence also get an
    individual weight.

    `labels` has `id_col` and `label_col`. Values other than 0 and 1 are ignored, and an id that has both counts as 1.
    If there are more than `max_labels` labels, they are downsampled to that size by id hash, so they can always be
    broadcast. The documents are shuffled only if the table of duplicated texts is too large to broadcast.
    """
    if len(voters) + _INDUCED_LEXICONS * (labels is not None) > MAX_VOTERS:
        raise ValueError(
            f"At most {MAX_VOTERS} voters can be modelled, {_INDUCED_LEXICONS} induced ones included."
        )
    corpus = docs.select(
        column(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    if labels is None:
        corpus = corpus.select("text", F.lit(UNKNOWN).alias("label"))
    else:
        known_labels = _sample_known_labels(
            labels.select(column(id_col), column(label_col).try_cast("int")), max_labels
        )
        corpus = (
            corpus.join(join_side(known_labels), "doc_id", "left")
            .select("text", "label")
            .fillna({"label": UNKNOWN})
        )
    corpus = _with_duplicate_counts(corpus)
    if labels is not None:
        labelled = corpus.filter(F.col("label") != UNKNOWN).withColumn(
            "copies", F.col("labelled_copies")
        )
        voters = [*voters, *_induce_lexicons(labelled, voters)]

    ensemble = VoterEnsemble(voters)
    label_model = _fit_vote_model(corpus, ensemble)

    def compute_posterior(terms, labels):
        return np.where(
            labels == UNKNOWN, label_model.posterior(ensemble.fired(terms)), labels
        )

    lexicon_terms = sorted(
        {
            term.casefold()
            for voter in filter(_is_toxic_lexicon, voters)
            for term in voter.terms
        }
    )
    terms = list(
        dict.fromkeys(
            [*_select_predictive_terms(corpus, compute_posterior), *lexicon_terms]
        )
    )
    weights, intercept = _fit_classifier(
        corpus, compute_posterior, terms, _select_rule_voters(voters), max_terms
    )
    return ToxicityModel(terms, weights, intercept, ensemble.voters, label_model)


def _is_toxic_lexicon(voter: Voter) -> bool:
    return isinstance(voter, Lexicon) and voter.vote == 1


def _select_rule_voters(voters: Sequence[Voter]) -> VoterEnsemble:
    """Return the voters that the classifier's term features do not already cover."""
    return VoterEnsemble([voter for voter in voters if not _is_toxic_lexicon(voter)])


def _with_duplicate_counts(corpus: DataFrame) -> DataFrame:
    """Add each text's near-duplicate cluster size, over all rows (`copies`) and labelled rows (`labelled_copies`).

    A text's smallest shingle hashes form a bottom-k sketch. Its cluster size is the median, over those shingles, of the
    number of sketches containing the shingle. An edit therefore does not remove a duplicate from its cluster, and a
    shared boilerplate line does not merge unrelated texts.

    Most shingles occur in only one row and sort last by descending count, so the median is looked up among the shared
    shingles, at position `median_place`. A text with too few shared shingles has a cluster size of 1.
    """

    def compute_sketches(batch):
        shingles, bounds = shingle_sets(as_terms(batch["text"]), _FAMILY_SHINGLE_WORDS)
        sizes = np.minimum(np.diff(bounds), _SKETCH_SHINGLES)
        text_idx = owners(lengths_to_bounds(sizes))
        min_hashes = shingles[concat_ranges(bounds[:-1], sizes)].view(np.int64)
        return (
            batch["digest"].take(text_idx),
            batch["label"].take(text_idx),
            sizes[text_idx] // 2 + 1,
            min_hashes,
        )

    corpus = corpus.withColumn("digest", F.xxhash64("text"))
    count_cols = ("copies", "labelled_copies")
    sketches = stored(
        map_slices(
            corpus,
            compute_sketches,
            "digest long, label int, median_place int, shingle long",
        )
    )
    shingle_counts = sketches.groupBy("shingle").agg(
        F.expr("count(*) AS copies"),
        F.expr(f"greatest(count_if(label != {UNKNOWN}), 1) AS labelled_copies"),
    )
    shared_shingles = sketches.join(
        join_side(shingle_counts.filter("copies > 1")), "shingle"
    )
    texts = shared_shingles.groupBy("digest", "median_place").agg(
        F.collect_set(F.struct("shingle", *count_cols)).alias("shared")
    )
    medians = (
        F.expr(
            f"try_element_at(sort_array(shared.{name}, false), median_place) AS {name}"
        )
        for name in count_cols
    )
    cluster_sizes = texts.select("digest", *medians).filter("copies > 1")
    return (
        corpus.join(join_side(cluster_sizes), "digest", "left")
        .fillna(1, count_cols)
        .drop("digest")
    )


def _dedup_weight_units(
    batch: pa.RecordBatch, share: np.ndarray | float = 1.0
) -> np.ndarray:
    """Return each row's weight, `share` divided by its duplicate cluster size, in fixed-point units."""
    return np.round(share * (_UNITS / batch["copies"].to_numpy())).astype(np.int64)


def _sum_dedup_weights(units: str) -> Column:
    """Sum a column of fixed-point weights, scaled so that each duplicate cluster counts as 1.

    A single long would overflow at two billion clusters, and a decimal is twice as wide in a shuffle as two longs, so
    the high and low bits are summed separately.
    """
    high_sum = F.expr(f"sum({units} DIV {_UNITS_PER_LOT})")
    low_sum = F.expr(f"sum({units} % {_UNITS_PER_LOT})")
    return ((high_sum.cast("double") * _UNITS_PER_LOT + low_sum) / _UNITS).alias(units)


def _sample_known_labels(labels: DataFrame, max_labels: int) -> DataFrame:
    valid_labels = labels.toDF("doc_id", "label").filter("label IN (0, 1)")
    sample = valid_labels.filter(
        F.pmod(F.xxhash64("doc_id"), F.lit(max(valid_labels.count(), 1))) < max_labels
    )
    return sample.groupBy("doc_id").agg(F.max("label").alias("label"))


def _induce_lexicons(labelled: DataFrame, voters: Sequence[Voter]) -> list[Lexicon]:
    """Build lexicons from the terms that predict toxic labels and that no voter has yet, assigned round-robin.

    Splitting the terms lets the lexicons agree with one another, which is what the label model learns from. A final
    lexicon has all the predictive terms and requires two hits, to distinguish repeated abuse from an isolated word.
    """
    lexicon_terms = {
        term for voter in voters if isinstance(voter, Lexicon) for term in voter.terms
    }
    evidence = _select_predictive_terms(labelled, lambda _, labels: labels)
    unconfounded = _drop_confounded_terms(labelled.filter("label = 1"), evidence)
    new_terms = [
        term for term in evidence if term in unconfounded and term not in lexicon_terms
    ]
    term_groups = (
        new_terms[offset::_ROUND_ROBIN_LEXICONS]
        for offset in range(_ROUND_ROBIN_LEXICONS)
    )
    lexicons = [
        Lexicon(f"induced_{idx}", group) for idx, group in enumerate(term_groups, 1)
    ]
    return [
        lexicon
        for lexicon in (
            *lexicons,
            Lexicon("repeated_abuse", sorted(unconfounded), min_hits=2),
        )
        if lexicon.terms
    ]


def _drop_confounded_terms(
    toxic_docs: DataFrame, evidence: dict[str, float]
) -> set[str]:
    """Drop terms whose toxic documents mostly contain another term with more than twice the evidence."""
    vocabulary = pa.array(list(evidence), pa.string())
    scores = np.array(list(evidence.values()))

    def assign_credit(batch):
        text_idx, term_idx = Terms(batch["text"]).found(vocabulary)
        max_scores = np.zeros(len(batch))
        np.maximum.at(max_scores, text_idx, scores[term_idx])
        units = _dedup_weight_units(batch)[text_idx]
        return (
            vocabulary.take(term_idx),
            units,
            units * (2 * scores[term_idx] >= max_scores[text_idx]),
        )

    by_term = map_slices(
        toxic_docs, assign_credit, "term string, docs long, credited long"
    ).groupBy("term")
    unconfounded = by_term.agg(
        _sum_dedup_weights("docs"), _sum_dedup_weights("credited")
    ).filter(F.expr("credited / docs") >= _MIN_CREDITED_SHARE)
    return set(fetch_small(unconfounded, len(evidence))["term"].to_pylist())


def _fit_vote_model(corpus: DataFrame, ensemble: VoterEnsemble) -> LabelModel:
    bits = 1 << np.arange(len(ensemble.voters))

    def apply_voters(batch):
        return (
            ensemble.fired(Terms(batch["text"])) @ bits,
            batch["label"],
            _dedup_weight_units(batch),
        )

    votes = map_slices(corpus, apply_voters, "pattern long, label int, docs long")
    pattern_counts = fetch_small(
        votes.groupBy("pattern", "label").agg(_sum_dedup_weights("docs")),
        3 << MAX_VOTERS,
    )
    pattern, label, count = (
        x.to_numpy()
        for x in pattern_counts.sort_by(
            [("pattern", "ascending"), ("label", "ascending")]
        )
    )
    classes = np.array([voter.vote for voter in ensemble.voters], int)
    return fit_label_model(pattern[:, None] & bits > 0, count, label, classes)


def _select_predictive_terms(
    corpus: DataFrame, posterior_fn: PosteriorFn
) -> dict[str, float]:
    """Return the terms that occur mostly in toxic documents, in more than chance explains, by descending evidence.

    Duplicates of a toxic document must not count as independent evidence or inflate the base rate. A term's evidence is
    therefore a log-likelihood ratio in which each duplicate cluster counts once, for both the term and the base rate.
    """

    def count_terms(batch):
        terms = Terms(batch["text"])
        posterior = posterior_fn(terms, batch["label"].to_numpy())
        vocabulary, text_idx, term_idx = terms.all()
        units = (
            _dedup_weight_units(batch, share)[text_idx]
            for share in (1.0, posterior, posterior >= 0.5)
        )
        sums = [
            np.bincount(term_idx, weights, len(vocabulary)).astype(np.int64)
            for weights in units
        ]
        # Most terms are rare and have equal sums, so sorting by length and then by sums improves compression.
        order = np.lexsort([*reversed(sums), pc.binary_length(vocabulary).to_numpy()])
        return vocabulary.take(order), *(values[order] for values in sums)

    partial_counts = map_slices(
        corpus,
        count_terms,
        "term string, docs long, toxic long, families long",
        _COUNTING_SLICE_BYTES,
    )
    totals = partial_counts.groupBy("term").agg(
        *map(_sum_dedup_weights, ("docs", "toxic", "families"))
    )
    totals = stored(totals.filter("round(docs) > 1 AND term != ''"))
    sum_exprs = (
        F.sum(F.col(name).cast("decimal(28, 9)")).cast("double")
        for name in ("docs", "toxic")
    )
    num_terms, total_weight, toxic_weight = totals.agg(F.count("*"), *sum_exprs).first()
    if not toxic_weight or toxic_weight >= total_weight:
        return {}
    toxic_rate = F.least(F.col("toxic") / F.col("docs"), F.lit(1 - 1e-12))
    base_rate = toxic_weight / total_weight
    divergence = toxic_rate * F.log(toxic_rate / base_rate) + (1 - toxic_rate) * F.log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    candidates = totals.filter(toxic_rate > max(base_rate, 0.5)).withColumn(
        "evidence", F.col("families") / toxic_rate * divergence
    )
    significant = candidates.filter(
        (F.round("families") > 1)
        & (F.col("evidence") > math.log(num_terms / _EXPECTED_SPURIOUS_TERMS))
    )
    collected = fetch_small(significant.select("term", "evidence", "toxic"), num_terms)
    ranked = collected.sort_by(
        [("evidence", "descending"), ("toxic", "descending"), ("term", "ascending")]
    )
    return dict(zip(ranked["term"].to_pylist(), ranked["evidence"].to_pylist()))


def _extract_features(
    terms: Terms, vocabulary: pa.Array, rules: VoterEnsemble
) -> tuple[np.ndarray, np.ndarray]:
    """Return the active (text index, feature index) pairs, indexing `vocabulary`, `POOLED_FEATURES`, then `rules`.

    Pooled features let a term that is too rare for an individual weight benefit from weights learned across all terms.
    """
    text_idx, term_idx = terms.hits(vocabulary)
    hit_counts = np.bincount(text_idx, minlength=len(terms.texts))[:, None]
    word_counts = np.maximum(terms.lengths(), 1)[:, None]
    indicators = [hit_counts >= _HIT_STEPS, hit_counts * _DENSITY_STEPS >= word_counts]
    pooled_text_idx, pooled_idx = np.nonzero(
        np.hstack([*indicators, rules.fired(terms)])
    )
    return distinct_pairs(
        np.concatenate([text_idx, pooled_text_idx]),
        np.concatenate([term_idx, len(vocabulary) + pooled_idx]),
    )


def _fit_classifier(
    corpus: DataFrame,
    posterior_fn: PosteriorFn,
    terms: list[str],
    rules: VoterEnsemble,
    max_terms: int,
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on one toxic and one clean example per distinct feature set, weighted by posterior."""
    rule_names = (f"rule {idx} fires" for idx in range(len(rules.voters)))
    vocabulary = pa.array(terms, pa.string())
    feature_names = pa.array([*terms, *POOLED_FEATURES, *rule_names])

    def featurize(batch):
        batch_terms = Terms(batch["text"])
        text_idx, feature_idx = _extract_features(batch_terms, vocabulary, rules)
        has_weight = (feature_idx < max_terms) | (feature_idx >= len(vocabulary))
        text_idx = text_idx[has_weight]
        feature_idx = feature_idx[has_weight]
        active_features = pa.ListArray.from_arrays(
            lengths_to_bounds(np.bincount(text_idx, minlength=len(batch))),
            feature_names.take(feature_idx),
        )
        posterior = posterior_fn(batch_terms, batch["label"].to_numpy())
        return (
            active_features,
            _dedup_weight_units(batch, 1 - posterior),
            _dedup_weight_units(batch, posterior),
        )

    by_features = map_slices(
        corpus, featurize, "terms array<string>, clean long, toxic long"
    ).groupBy("terms")
    examples = by_features.agg(
        F.array(_sum_dedup_weights("clean"), _sum_dedup_weights("toxic")).alias(
            "weights"
        )
    )
    examples = stored(
        examples.select(
            "terms", F.posexplode("weights").alias("label", "weight")
        ).filter("weight > 0")
    )
    num_examples, total_weight, toxic_weight = examples.agg(
        F.count("*"), F.sum("weight"), F.expr("sum(weight * label)")
    ).first()
    if (
        not toxic_weight
        or toxic_weight >= total_weight
        or examples.filter("size(terms) > 0").isEmpty()
    ):
        return np.zeros(len(feature_names)), math.log(
            ((toxic_weight or 0) + 0.5)
            / ((total_weight or 0) - (toxic_weight or 0) + 1.5)
        )

    vectorizer = CountVectorizerModel.from_vocabulary(
        feature_names.to_pylist(), inputCol="terms", outputCol="features"
    )
    sorted_examples = examples.coalesce(
        num_examples // _EXAMPLES_PER_TASK + 1
    ).sortWithinPartitions("terms", "label")
    features = vectorizer.transform(sorted_examples)
    model = LogisticRegression(
        weightCol="weight", regParam=_L2_PENALTY / total_weight, standardization=False
    ).fit(features)
    return model.coefficients.toArray(), model.intercept
