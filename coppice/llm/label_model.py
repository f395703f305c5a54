"""A generative model that combines noisy votes into probabilistic labels (Ratner et al., NeurIPS 2016).

Each document has a latent class. Given the class, each voter (labeling function) fires or abstains with its own
probability, which may also depend on one other voter so that redundant voters are not double-counted. The rates are
estimated from voter agreement by expectation-maximization (EM). Dependencies are added greedily while the likelihood
gain exceeds the penalty for the extra parameters. Ground-truth labels are used when available but are not required.

The input is the document count for each vote pattern, a sufficient statistic for the corpus with at most 2 ** voters
rows per label.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

UNKNOWN = -1
# Prior firing rates and their pseudocount in documents: voters rarely fire, and fire incorrectly even less often.
_RIGHT_RATE = 0.2
_WRONG_RATE = 0.01
_PRIOR_DOCUMENTS = 2.0
_MAX_ITERATIONS, _TOLERANCE = 200, 1e-5
_DEPENDENCY_CORRELATION = 0.8
# The total weight of unlabeled documents is capped at this fraction of the labeled count, or this floor if greater.
_UNLABELLED_SHARE, _UNLABELLED_AT_LEAST = 0.1, 50


@dataclass(frozen=True)
class LabelModel:
    """The parameters of a fitted label model.

    `rates[c, v, f]` is the probability that voter `v` fires given class `c` and whether its parent fired (f=1) or not.
    `parents` is -1 for voters without a parent. `accuracies` holds each voter's accuracy when it fires, and
    `correlations` holds the pairwise within-class correlations.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def log_joint(self, fired: np.ndarray) -> np.ndarray:
        """Return the joint log probability of each class and each row of a boolean (documents, voters) matrix."""
        rates = self.rates[
            :, np.arange(fired.shape[1]), _parent_fired(fired, self.parents).astype(int)
        ]
        return np.log(np.where(fired, rates, 1 - rates)).sum(2) + np.log(
            [[1 - self.prior], [self.prior]]
        )

    def posterior(self, fired: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each row."""
        log_p0, log_p1 = self.log_joint(fired)
        return sigmoid(log_p1 - log_p0)


def fit_label_model(
    fired: np.ndarray, counts: np.ndarray, labels: np.ndarray, classes: np.ndarray
) -> LabelModel:
    """Fit a model to vote patterns with `counts` and `labels` (0, 1 or `UNKNOWN`). Voter `v` votes for `classes[v]`.

    Highly correlated voters are modeled as dependent from the start, since the latent class would otherwise be
    distorted to explain their agreement. Each later step tries a dependency between the unconnected pair with the
    strongest within-class correlation.
    """
    votes = _Votes(fired, counts, labels, classes)
    parents = np.full(len(classes), -1)
    correlations = _correlations(fired, votes.weights[None])
    while (pair := _closest_unconnected_pair(correlations, parents)) and correlations[
        pair
    ] >= _DEPENDENCY_CORRELATION:
        parents = _attach_to_parent(parents, *pair)

    model = votes.fit(parents)
    while pair := _closest_unconnected_pair(np.abs(model.correlations), model.parents):
        candidate_model = votes.fit(_attach_to_parent(model.parents, *pair))
        if votes.log_likelihood(candidate_model) - votes.log_likelihood(
            model
        ) <= np.log(counts.sum() + 1):
            break
        model = candidate_model
    return model


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


class _Votes:
    """Weighted vote patterns for EM training.

    If labels exist, unlabeled rows are downweighted (Nigam et al., 2000) to keep the classes aligned with the labels.
    """

    def __init__(
        self,
        fired: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        classes: np.ndarray,
    ):
        self.fired = fired
        self.labels = labels
        self.classes = classes
        self.known = labels != UNKNOWN
        self.weights = counts.astype(np.float64)
        n_labeled = counts[self.known].sum()
        n_unlabeled = counts[~self.known].sum()
        if n_labeled and n_unlabeled:
            self.weights[~self.known] *= min(
                max(_UNLABELLED_SHARE * n_labeled, _UNLABELLED_AT_LEAST) / n_unlabeled,
                1,
            )
            self.weights *= counts.sum() / self.weights.sum()

    def fit(self, parents: np.ndarray) -> LabelModel:
        """Run EM, initializing from the labels if they cover both classes and from a soft majority vote otherwise."""
        posterior = np.where(
            self.known, self.labels, sigmoid(self.fired @ (2.0 * self.classes - 1) - 1)
        )
        if len(np.unique(self.labels[self.known])) == 2:
            posterior = self._expected(
                self._maximised(self.weights * self.known, posterior, parents)
            )
        for _ in range(_MAX_ITERATIONS):
            model = self._maximised(self.weights, posterior, parents)
            posterior, prev_posterior = self._expected(model), posterior
            if np.abs(posterior - prev_posterior).max(initial=0) < _TOLERANCE:
                break
        return model

    def log_likelihood(self, model: LabelModel) -> float:
        log_p0, log_p1 = model.log_joint(self.fired)
        return self.weights @ np.where(
            self.known,
            np.where(self.labels, log_p1, log_p0),
            np.logaddexp(log_p0, log_p1),
        )

    def _expected(self, model: LabelModel) -> np.ndarray:
        return np.where(self.known, self.labels, model.posterior(self.fired))

    def _maximised(
        self, weights: np.ndarray, posterior: np.ndarray, parents: np.ndarray
    ) -> LabelModel:
        """Run the M-step: estimate the model parameters from each pattern's `posterior` probability of class 1."""
        by_class = np.stack([weights * (1 - posterior), weights * posterior])
        class_totals = by_class.sum(1, keepdims=True)
        parent_fired = _parent_fired(self.fired, parents)
        prior_rates = np.where(
            self.classes == np.arange(2)[:, None], _RIGHT_RATE, _WRONG_RATE
        )
        class_rates = (by_class @ self.fired + _PRIOR_DOCUMENTS * prior_rates) / (
            class_totals + _PRIOR_DOCUMENTS
        )
        rates = [
            (by_class @ (self.fired & mask) + _PRIOR_DOCUMENTS * class_rates)
            / (by_class @ mask + _PRIOR_DOCUMENTS)
            for mask in (~parent_fired, parent_fired)
        ]
        prior = float((class_totals[1, 0] + 0.5) / (class_totals.sum() + 2))
        joint_probs = class_rates * [[1 - prior], [prior]]
        accuracies = joint_probs[
            self.classes, np.arange(len(self.classes))
        ] / joint_probs.sum(0)
        rates = np.clip(np.stack(rates, 2), 1e-15, 1 - 1e-15)
        return LabelModel(
            prior, parents, rates, accuracies, _correlations(self.fired, by_class)
        )


def _correlations(fired: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the voters' pooled within-group correlation matrix. Each row of `weights` defines one group."""
    group_sums = weights @ fired
    scatter = (fired.T * weights.sum(0)) @ fired - (
        group_sums.T / np.maximum(weights.sum(1), 1e-12)
    ) @ group_sums
    scale = np.sqrt(np.maximum(np.diag(scatter), 1e-12))
    return scatter / np.outer(scale, scale)


def _closest_unconnected_pair(
    similarity: np.ndarray, parents: np.ndarray
) -> tuple[int, int] | None:
    """Return the most similar pair of voters in different dependency trees, or None if all are connected."""
    roots = np.arange(len(parents))
    while (parents[roots] >= 0).any():
        roots = np.where(parents[roots] >= 0, parents[roots], roots)
    unconnected = roots[:, None] > roots
    return (
        divmod(int(np.where(unconnected, similarity, -np.inf).argmax()), len(parents))
        if unconnected.any()
        else None
    )


def _attach_to_parent(parents: np.ndarray, voter: int, parent: int) -> np.ndarray:
    """Return a copy of the forest with `voter` attached to `parent`, reversing the path to its previous root."""
    new_parents = parents.copy()
    while voter >= 0:
        new_parents[voter] = parent
        voter, parent = parents[voter], voter
    return new_parents


def _parent_fired(fired: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return fired[:, parents] & (parents >= 0)
