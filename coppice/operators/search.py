"""Hyperparameter search for forests.

Each trial is an independent fit that produces exactly the forest `train_forest` would for the same hyperparameters.
Trials in a search share the binned, pre-aggregated training and holdout data, and several run concurrently.
"""

from __future__ import annotations

import math
import random
import threading
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from coppice.config import SEARCH_SPACE, SEED, Hyperparameters, Trial
from coppice.forest import Forest
from coppice.operators.binning import Bins, aggregate_to_cells
from coppice.operators.scoring import evaluate
from coppice.operators.split import SplitOrder
from coppice.operators.training import (
    CONCURRENT_FITS,
    TrainingVectors,
    training_vectors,
)
from coppice.runtime import collect_small, run_concurrently, materialize
from coppice.sources.experiments import TrialLog

# Successive halving: (number of candidates, fraction of the training rows) for each stage.
HALVING_STAGES = ((36, Fraction(1, 9)), (12, Fraction(1, 3)), (4, Fraction(1)))

RANDOM_START = 10
_TRIALS_PER_BATCH = 4
_TOP_TRIAL_FRACTION = 0.25


class SearchResult(NamedTuple):
    """All trials in order, and the forest from the best trial."""

    trials: list[Trial]
    best_forest: Forest


def tune(
    train: DataFrame,
    holdout: DataFrame,
    space: Sequence[Hyperparameters] = SEARCH_SPACE,
    max_evals: int = 10,
    log: TrialLog | None = None,
    seed: int = SEED,
) -> SearchResult:
    """Run a random search over `max_evals` distinct candidates, scoring each by exact ROC AUC on `holdout`.

    If `log` is given, each trial is saved on completion, so an interrupted search resumes with the remaining trials.
    """
    with training_vectors(train) as vectors:
        return (
            _TrialTracker(vectors, holdout, log, seed)
            .run(draw_settings(space, max_evals, seed))
            .result()
        )


def tune_adaptively(
    train: DataFrame,
    holdout: DataFrame,
    space: Sequence[Hyperparameters] = SEARCH_SPACE,
    max_evals: int = 30,
    log: TrialLog | None = None,
    seed: int = SEED,
) -> SearchResult:
    """Like `tune`, but after `RANDOM_START` random trials, choose each batch of candidates based on earlier scores."""
    budget = min(max_evals, len(space))
    batch = draw_settings(space, min(RANDOM_START, budget), seed)
    with training_vectors(train) as vectors:
        tracker = _TrialTracker(vectors, holdout, log, seed)
        while batch:
            finished = tracker.run(batch).finished
            batch = rank_untried_settings(space, finished)[
                : min(_TRIALS_PER_BATCH, budget - len(finished))
            ]
        return tracker.result()


def tune_by_halving(
    train: DataFrame, holdout: DataFrame
) -> list[tuple[int, SearchResult]]:
    """Run successive halving over the full search space. Return each stage's training row count and result."""
    train = materialize(train)
    holdout = materialize(holdout)
    split_order = SplitOrder(train)
    candidates = list(SEARCH_SPACE)
    stages = []
    for num_candidates, fraction in HALVING_STAGES:
        sample_df, sample_size = split_order.first_share(fraction)
        with training_vectors(sample_df) as vectors:
            stage_result = (
                _TrialTracker(vectors, holdout)
                .run(sorted(candidates[:num_candidates]))
                .result()
            )
        stages.append((sample_size, stage_result))
        candidates = [trial.setting for trial in rank_trials(stage_result.trials)]
    return stages


def get_best_model(result: SearchResult) -> tuple[Trial, Forest]:
    """Return the best trial and the forest it was scored with, without refitting."""
    return rank_trials(result.trials)[0], result.best_forest


def rank_trials(trials: Iterable[Trial]) -> list[Trial]:
    """Sort trials by descending ROC AUC with missing scores last, breaking ties in favour of the earlier trial."""
    return sorted(
        trials,
        key=lambda trial: (
            math.inf if trial.roc_auc is None else -trial.roc_auc,
            trial.trial_no,
        ),
    )


def draw_settings(
    space: Sequence[Hyperparameters], count: int, seed: int = SEED
) -> list[Hyperparameters]:
    """Sample up to `count` candidates without replacement. The result is deterministic for a given seed."""
    if count < 1:
        raise ValueError("A search needs a budget of at least one trial.")
    return random.Random(seed).sample(space, len(space))[:count]


def rank_untried_settings(
    space: Sequence[Hyperparameters], trials: Sequence[Trial]
) -> list[Hyperparameters]:
    """Rank untried candidates by how much more often their values occur in the top trials than in the rest."""
    history = [trial.setting for trial in rank_trials(trials)]
    cutoff = math.ceil(len(history) * _TOP_TRIAL_FRACTION)

    def compute_frequency_ratio(params: Hyperparameters) -> float:
        def smoothed_count(group: Sequence[Hyperparameters], param_idx: int) -> int:
            return 1 + sum(other[param_idx] == params[param_idx] for other in group)

        return math.prod(
            smoothed_count(history[:cutoff], i) / smoothed_count(history[cutoff:], i)
            for i in range(len(params))
        )

    return sorted(
        (params for params in space if params not in history),
        key=compute_frequency_ratio,
        reverse=True,
    )


def compute_holdout_auc(
    forests: Mapping[int, Forest], holdout: DataFrame, weight: str | None = None
) -> dict[int, float | None]:
    """Return each forest's ROC AUC, which is None unless `holdout` contains both classes."""
    auc_df = evaluate(forests, holdout, "key", weight).select("key", "roc_auc")
    return dict.fromkeys(forests) | dict(collect_small(auc_df))


def compute_binned_holdout_auc(
    forests: Mapping[int, Forest], rows: DataFrame
) -> dict[int, float | None]:
    """Like `compute_holdout_auc`, for forests fitted on binned inputs. Rows with identical bins are scored once."""
    auc_by_key = {}
    for key, forest in forests.items():
        split_masks = (
            forest.splits & (forest.feature == i)
            for i in range(len(forest.input_names))
        )
        bins = Bins(
            forest.input_names,
            [np.unique(forest.threshold[mask]) for mask in split_masks],
        )
        auc_by_key |= compute_holdout_auc(
            {key: forest}, materialize(aggregate_to_cells(rows, bins)), "rows"
        )
    return auc_by_key


class _TrialTracker:
    """Runs and tracks the trials of one search, retaining only the best trial's forest."""

    def __init__(
        self,
        vectors: TrainingVectors,
        holdout: DataFrame,
        log: TrialLog | None = None,
        seed: int = SEED,
    ):
        self._vectors = vectors
        self._log = log
        self._seed = seed
        self._holdout = materialize(aggregate_to_cells(holdout, vectors.bins))
        self._known = {trial.trial_no: trial for trial in (log.trials() if log else ())}
        self._leader: dict[Trial, Forest] = {}
        self._recording = threading.Lock()
        self.finished: list[Trial] = []

    def run(self, candidates: Sequence[Hyperparameters]) -> _TrialTracker:
        """Run one trial per candidate, reusing any trials already logged by an interrupted run."""
        params_by_trial = dict(enumerate(candidates, start=len(self.finished) + 1))
        pending = [
            partial(self._run_one, *trial)
            for trial in params_by_trial.items()
            if trial[0] not in self._known
        ]
        run_concurrently(self._holdout.sparkSession, pending, CONCURRENT_FITS)
        self.finished += [self._known[trial_no] for trial_no in params_by_trial]
        return self

    def result(self) -> SearchResult:
        best_trial = rank_trials(self.finished)[0]
        # Refit a logged best trial only if a later search in the same schema has overwritten its saved forest.
        best_forest = self._leader.get(best_trial) or self._log.saved_forest(best_trial)
        return SearchResult(
            self.finished,
            best_forest or self._vectors.fit(best_trial.setting, self._seed),
        )

    def _run_one(self, trial_no: int, params: Hyperparameters) -> None:
        forest = self._vectors.fit(params, self._seed)
        trial = Trial(
            trial_no,
            params,
            compute_holdout_auc({trial_no: forest}, self._holdout, "rows")[trial_no],
        )
        with self._recording:
            is_best = rank_trials([trial, *self._known.values()])[0] == trial
            if self._log:
                self._log.record(trial, forest if is_best else None)
            self._known[trial_no] = trial
            if is_best:
                self._leader = {trial: forest}
