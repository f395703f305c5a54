"""Environment configuration, acceptance thresholds and the hyperparameter search space."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

SEED = 42
TEST_SIZE = 0.2


class MetricThresholds(NamedTuple):
    """The minimum acceptable value of each metric."""

    accuracy: float
    precision: float
    recall: float
    f1_score: float
    roc_auc: float


METRICS = MetricThresholds._fields
CLASS_METRICS = METRICS[:4]

# Maximum tuning trials and acceptance thresholds for the three standard environments.
PRESETS = {
    "dev": (10, MetricThresholds(0.70, 0.65, 0.60, 0.65, 0.75)),
    "staging": (20, MetricThresholds(0.75, 0.70, 0.65, 0.70, 0.80)),
    "prod": (30, MetricThresholds(0.80, 0.75, 0.70, 0.75, 0.85)),
}


@dataclass(frozen=True)
class Environment:
    """Configuration for a deployment environment: its schema, model, serving endpoint and acceptance thresholds.

    Training and validation use the same holdout split, defined by `test_size` and `seed`.
    """

    env_name: str
    schema_name: str
    model_name: str
    endpoint_name: str
    max_evals: int
    criteria: MetricThresholds
    pinned_version: str | None = None
    experiment_name: str | None = None
    test_size: float = TEST_SIZE
    seed: int = SEED

    @property
    def experiment(self) -> str:
        """The experiment name used to log trials and training runs."""
        return self.experiment_name or f"retraining-{self.env_name}"

    @classmethod
    def preset(cls, env_name: str, project: str = "survival") -> Environment:
        """Return the standard 'dev', 'staging' or 'prod' environment, with names derived from `project`."""
        max_evals, thresholds = PRESETS[env_name]
        schema_name = f"{project}_{env_name}"
        return cls(
            env_name,
            schema_name,
            f"{schema_name}.forest",
            f"{project}-{env_name}",
            max_evals,
            thresholds,
        )


class Hyperparameters(NamedTuple):
    """Random forest hyperparameters. `min_samples_split` is the minimum number of samples needed to split a node."""

    n_estimators: int
    max_depth: int
    min_samples_split: int


HYPERPARAMETER_COLUMNS = "n_estimators int, max_depth int, min_samples_split int"
DEFAULT_HYPERPARAMETERS = Hyperparameters(
    n_estimators=100, max_depth=7, min_samples_split=5
)

# The grid of (n_estimators, max_depth, min_samples_split) values that tuning samples from.
SEARCH_SPACE = tuple(
    Hyperparameters(*values)
    for values in product((50, 100, 150), (3, 5, 7, 10), (2, 5, 10))
)


class Trial(NamedTuple):
    """The hyperparameters and score of one tuning trial."""

    trial_no: int
    setting: Hyperparameters
    roc_auc: float | None
