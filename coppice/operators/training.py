"""Train models on the full training set, regardless of its size."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.config import DEFAULT_HYPERPARAMETERS, SEED, Hyperparameters
from coppice.errors import EmptyTrainingSetError
from coppice.forest import Forest
from coppice.operators.binning import Bins, count_cells, find_bins
from coppice.operators.features import INPUT_NAMES, input_array, is_complete
from coppice.operators.growing import draw_bootstrap_samples, grow_forest, in_blocks
from coppice.operators.scoring import with_prediction
from coppice.runtime import cached, materialize, spread

# Maximum number of models trained concurrently.
CONCURRENT_FITS = 4


class TrainingVectors:
    """Training rows with their bins and cell counts, reusable across multiple forest fits."""

    def __init__(
        self, rows: DataFrame, bins: Bins, blocks: DataFrame, caches: ExitStack
    ):
        self.rows = rows
        self.bins = bins
        self.blocks = blocks
        self._caches = caches
        self._drawing = threading.Lock()
        self._drawn: dict[tuple[int, int], DataFrame] = {}

    def fit(self, setting: Hyperparameters, seed: int = SEED) -> Forest:
        """Fit a random forest with a bootstrap sample per tree, Gini impurity, and sqrt(n) of the n inputs per split.

        A node splits only if each child gets at least ceil(`min_samples_split` / 2) rows.
        """
        return grow_forest(
            self._samples(setting.n_estimators, seed), self.bins, setting, seed
        )

    def _samples(self, tree_count: int, seed: int) -> DataFrame:
        """Return bootstrap samples, cached because fits with the same tree count and seed draw identical ones."""
        with self._drawing:
            if (tree_count, seed) not in self._drawn:
                samples_df = draw_bootstrap_samples(
                    self.blocks, len(self.bins.input_names), tree_count, seed
                )
                self._drawn[tree_count, seed] = self._caches.enter_context(
                    cached(samples_df)
                )
            return self._drawn[tree_count, seed]


@contextmanager
def training_vectors(
    train: DataFrame, input_names: Sequence[str] = INPUT_NAMES, saved: bool = False
) -> Iterator[TrainingVectors]:
    """Bin and count the training rows once, and cache their bootstrap samples for the duration of the `with` block.

    The data is read several times, so it is materialized first. Pass `saved=True` if it is already a scan of stored data.
    """
    df = spread(train.select("label", *input_names))
    df = df if saved else materialize(df)
    is_valid = is_complete(df, input_names) & F.col("label").isin(0, 1)
    row_count, valid_count = df.agg(F.count("*"), F.count_if(is_valid)).first()
    if not row_count:
        raise EmptyTrainingSetError("There are no rows to train on.")
    if valid_count < row_count:
        raise ValueError(
            "Every training row needs finite inputs and a label of 0 or 1."
        )
    bins = find_bins(df, row_count, input_names)
    with ExitStack() as caches:
        yield TrainingVectors(
            df, bins, in_blocks(materialize(count_cells(df, bins))), caches
        )


def train_forest(
    train: DataFrame,
    setting: Hyperparameters = DEFAULT_HYPERPARAMETERS,
    input_names: Sequence[str] = INPUT_NAMES,
    seed: int = SEED,
    saved: bool = False,
) -> Forest:
    """Train one forest. The result is deterministic for the same rows and seed, regardless of partitioning or order."""
    with training_vectors(train, input_names, saved) as vectors:
        return vectors.fit(setting, seed)


def train_logistic(
    train: DataFrame,
    l2_penalty: float = 0.005,
    input_names: Sequence[str] = INPUT_NAMES,
) -> LogisticRegressionModel:
    """Train logistic regression on standardised inputs, minimising mean log loss + `l2_penalty` * sum of squared weights."""
    estimator = LogisticRegression(
        regParam=2 * l2_penalty, standardization=True, tol=1e-10, maxIter=500
    )
    return estimator.fit(
        train.select(
            "label", array_to_vector(input_array(input_names)).alias("features")
        )
    )


def predict_logistic(
    model: LogisticRegressionModel,
    rows: DataFrame,
    input_names: Sequence[str] = INPUT_NAMES,
) -> DataFrame:
    """Add `prediction` and `probability` columns. All rows must have complete inputs."""
    scored_df = model.transform(
        rows.withColumn("features", array_to_vector(input_array(input_names)))
    )
    return with_prediction(
        scored_df.select(
            *rows.columns, vector_to_array("probability")[1].alias("probability")
        )
    )
