"""Experiments that fit multiple forests: cross-validation, learning curves, and recursive feature elimination."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.config import DEFAULT_HYPERPARAMETERS, Hyperparameters
from coppice.forest import Forest
from coppice.operators.features import INPUT_NAMES
from coppice.operators.importance import compute_impurity_importances
from coppice.operators.scoring import predict_routed_probability, with_prediction
from coppice.operators.search import compute_binned_holdout_auc, compute_holdout_auc
from coppice.operators.split import Split, assign_folds, build_nested_samples
from coppice.operators.training import CONCURRENT_FITS, train_forest
from coppice.runtime import (
    collect_small,
    run_concurrently,
    create_local_df,
    materialize,
    spread,
)
from coppice.sources.registry import forest_to_df

TRAIN_PERCENTS = (5, 10, 25, 50, 100)
INPUTS_DROPPED_PER_FIT = 4


def compute_out_of_fold_scores(
    labelled_df: DataFrame,
    num_folds: int = 5,
    setting: Hyperparameters = DEFAULT_HYPERPARAMETERS,
) -> DataFrame:
    """Assign rows to stratified folds and score each fold with a forest trained on the remaining folds."""
    df = materialize(assign_folds(labelled_df, num_folds))
    fold_numbers = sorted(
        row.fold_no for row in collect_small(df.select("fold_no").distinct())
    )
    if len(fold_numbers) < 2:
        return (
            df.limit(0)
            .withColumn("probability", F.lit(None).cast("double"))
            .transform(with_prediction)
        )
    fit_tasks = [
        partial(
            train_forest, df.filter(F.col("fold_no") != fold_no), setting, saved=True
        )
        for fold_no in fold_numbers
    ]
    forests = dict(
        zip(fold_numbers, run_concurrently(df.sparkSession, fit_tasks, CONCURRENT_FITS))
    )
    return with_prediction(
        spread(df).withColumn(
            "probability", predict_routed_probability(forests, df, F.col("fold_no"))
        )
    )


def compute_learning_curve(
    split: Split,
    percents: Sequence[int] = TRAIN_PERCENTS,
    setting: Hyperparameters = DEFAULT_HYPERPARAMETERS,
) -> DataFrame:
    """Compute train and test ROC AUC for nested, stratified training samples of increasing size."""
    spark = split.rows.sparkSession
    test_df = materialize(split.test)
    samples = build_nested_samples(
        split.train,
        [Fraction(percent, 100) for percent in percents if split.train_rows],
    )

    def fit_and_evaluate(
        percent: int,
    ) -> tuple[int, int, int, float | None, float | None]:
        sample_df, sample_size = samples[Fraction(percent, 100)]
        forests = {percent: train_forest(sample_df, setting, saved=True)}
        fit_auc, test_auc = (
            compute_binned_holdout_auc(forests, spread(df))[percent]
            for df in (sample_df, test_df)
        )
        return percent, sample_size, split.test_rows, fit_auc, test_auc

    fit_tasks = [
        partial(fit_and_evaluate, percent)
        for percent in sorted(set(percents), reverse=True)
        if split.train_rows
    ]
    return create_local_df(
        spark,
        sorted(
            run_concurrently(spark, fit_tasks, CONCURRENT_FITS),
            key=lambda point: percents.index(point[0]),
        ),
        "train_percent int, fit_rows bigint, test_rows bigint, fit_auc double, test_auc double",
    )


def eliminate_inputs(
    split: Split,
    step: int = INPUTS_DROPPED_PER_FIT,
    setting: Hyperparameters = DEFAULT_HYPERPARAMETERS,
) -> DataFrame:
    """Run recursive feature elimination by impurity importance, dropping `step` inputs per round until none remain."""
    spark = split.rows.sparkSession
    train_df = materialize(split.train.select("label", *INPUT_NAMES))
    input_names, rankings, forests = list(INPUT_NAMES), {}, {}
    while input_names and split.train_rows:
        round_no = len(forests) + 1
        forests[round_no] = train_forest(train_df, setting, input_names)
        rankings[round_no] = _rank_inputs(spark, forests[round_no])
        selected_names = {name for name, _ in rankings[round_no][:-step]}
        input_names = [name for name in input_names if name in selected_names]
    test_auc = compute_holdout_auc(forests, spread(split.test))
    rows = [
        (round_no, rank, name, importance, test_auc[round_no])
        for round_no, ranking in rankings.items()
        for rank, (name, importance) in enumerate(ranking, start=1)
    ]
    schema = "round_no int, importance_rank int, input_name string, importance double, test_auc double"
    return create_local_df(spark, rows, schema)


def _rank_inputs(spark: SparkSession, forest: Forest) -> list[tuple[str, float]]:
    signature_df = create_local_df(
        spark, [(0, forest.input_names)], "version_id bigint, input_names array<string>"
    )
    importances_df = compute_impurity_importances(
        forest_to_df(spark, forest, version_id=0), signature_df
    )
    rows = collect_small(importances_df.select("input_name", "importance"))
    return sorted(rows, key=lambda row: (-row.importance, row.input_name))
