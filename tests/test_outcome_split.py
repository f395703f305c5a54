"""Tests for the train/test split of passengers and labelled requests used in outcome retraining."""

from coppice.config import Environment
from coppice.jobs.outcome_retraining import _build_combined_split
from coppice.plans.features import passenger_features
from coppice.sources.tables import read_table


def test_only_train_set_reads_passengers_table(spark, small_dir):
    serving_dfs = [
        read_table(spark, small_dir, table)
        for table in ("scoring_requests", "request_outcomes")
    ]
    split = _build_combined_split(
        Environment.preset("prod"), passenger_features(spark, small_dir), *serving_dfs
    )
    assert any("passengers.parquet" in path for path in split.train.inputFiles())
    assert not any("passengers.parquet" in path for path in split.test.inputFiles())
    assert (split.train.count(), split.test.count()) == (
        split.train_rows,
        split.test_rows,
    )
