"""Persistent trial log for hyperparameter searches, also used to resume an interrupted search."""

from __future__ import annotations

from pyspark.sql import functions as F

from coppice.config import HYPERPARAMETER_COLUMNS, Hyperparameters, Trial
from coppice.forest import Forest
from coppice.operators.features import INPUT_NAMES
from coppice.runtime import collect_small, create_local_df
from coppice.sources.registry import load_forests, stable_id, forest_to_df
from coppice.sources.warehouse import Warehouse

TRIALS = "trials"
LEADING_FOREST = "leading_forest"


class TrialLog:
    """Tracks one experiment run in a schema's `trials` table. The schema also stores the latest search's best forest."""

    def __init__(self, warehouse: Warehouse, experiment_name: str, run_id: str):
        self._warehouse = warehouse
        self._names = (experiment_name, run_id)
        self.search_id = stable_id(experiment_name, run_id)

    def record(self, trial: Trial, best_forest: Forest | None = None) -> None:
        """Log a completed trial. Pass its forest as `best_forest` if it is the best so far."""
        spark = self._warehouse.spark
        if best_forest:
            self._warehouse.save_table(
                LEADING_FOREST, forest_to_df(spark, best_forest, self._forest_id(trial))
            )
        schema = f"experiment_name string, run_id string, search_id bigint, trial_no int, {HYPERPARAMETER_COLUMNS}"
        row = (
            *self._names,
            self.search_id,
            trial.trial_no,
            *trial.setting,
            trial.roc_auc,
        )
        self._warehouse.append(
            TRIALS, create_local_df(spark, [row], f"{schema}, roc_auc double")
        )

    def trials(self) -> list[Trial]:
        """Return the completed trials for this run."""
        if not self._warehouse.has_table(TRIALS):
            return []
        trials_df = self._warehouse.load_table(TRIALS).filter(
            F.col("search_id") == self.search_id
        )
        rows = collect_small(
            trials_df.select("trial_no", "roc_auc", *Hyperparameters._fields)
        )
        return sorted(
            Trial(row.trial_no, Hyperparameters(*row[2:]), row.roc_auc) for row in rows
        )

    def saved_forest(self, trial: Trial) -> Forest | None:
        """Load the trial's forest, or return None if it is not the currently stored best forest."""
        if not self._warehouse.has_table(LEADING_FOREST):
            return None
        forest_df = self._warehouse.load_table(LEADING_FOREST)
        forest_id = self._forest_id(trial)
        return load_forests(forest_df, {forest_id: INPUT_NAMES}).get(forest_id)

    def _forest_id(self, trial: Trial) -> int:
        return stable_id(self.search_id, trial.trial_no)
