"""Test that the per-trial cost of a hyperparameter search does not grow with the row count."""

from dataclasses import replace
from fractions import Fraction

from pyspark.sql import functions as F

from coppice.config import Hyperparameters
from coppice.operators import search, studies
from coppice.operators.scoring import predict
from coppice.operators.split import stratified_split
from coppice.plans import training
from coppice.plans.splits import passenger_holdout
from tests.helpers import pairwise_auc


def with_row_counter(df):
    """Return a DataFrame with the same rows and an accumulator that counts each row evaluation."""
    counter = df.sparkSession.sparkContext.accumulator(0)
    count_udf = F.udf(lambda _: counter.add(1) or True, "boolean").asNondeterministic()
    return df.filter(count_udf("passenger_id")), counter


def test_trial_auc_on_binned_holdout_matches_row_level_auc(
    spark, small_dir, monkeypatch
):
    split = passenger_holdout(spark, small_dir)
    row_counts = []
    evaluate = search.evaluate
    expanded_df = split.test.selectExpr(
        "*", "explode(sequence(0, pmod(passenger_id, 40))) AS step"
    )
    holdout_df = expanded_df.withColumn("age", F.col("age") + F.col("step") * 1e-9)

    def evaluate_spy(forests, df, *args):
        row_counts.append(df.count())
        return evaluate(forests, df, *args)

    monkeypatch.setattr(search, "evaluate", evaluate_spy)
    best_trial, forest = search.get_best_model(
        search.tune_adaptively(split.train, holdout_df, [Hyperparameters(20, 5, 2)], 1)
    )
    assert row_counts[0] <= 2 * split.test_rows < holdout_df.count() / 5
    assert best_trial.roc_auc == evaluate({0: forest}, holdout_df).first().roc_auc


def test_halving_computes_training_rows_once_across_stages(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(search, "SEARCH_SPACE", [Hyperparameters(2, 1, 2)])
    monkeypatch.setattr(
        search, "HALVING_STAGES", [(1, Fraction(1, 3)), (1, Fraction(1))]
    )
    split = passenger_holdout(spark, small_dir)
    train_df, counter = with_row_counter(split.train)
    fit_rows, _ = search.tune_by_halving(train_df, split.test)[-1]
    assert counter.value == fit_rows == split.train_rows


def test_feature_elimination_computes_train_and_test_once_across_fits(spark, small_dir):
    split = passenger_holdout(spark, small_dir)
    df, counter = with_row_counter(split.rows)
    assert (
        studies.eliminate_inputs(
            replace(split, rows=df), 10, Hyperparameters(2, 1, 2)
        ).count()
        == 30
    )
    assert counter.value == 2 * (split.train_rows + split.test_rows)


def test_nested_search_computes_train_and_test_once_and_scores_best_model_on_binned_rows(
    spark, small_dir, monkeypatch
):
    expanded_df = passenger_holdout(spark, small_dir).test.selectExpr(
        "*", "explode(sequence(0, 29)) AS step"
    )
    split = stratified_split(
        expanded_df.withColumn("passenger_id", F.expr("passenger_id * 30 + step"))
    )
    (df, counter), calls, evaluate = (
        with_row_counter(split.rows.repartition(8).localCheckpoint()),
        [],
        search.evaluate,
    )
    monkeypatch.setattr(
        training, "passenger_holdout", lambda *_: replace(split, rows=df)
    )
    monkeypatch.setattr(training, "spread", lambda scan_df: scan_df)
    monkeypatch.setattr(search, "draw_settings", lambda *_: [Hyperparameters(5, 3, 2)])
    monkeypatch.setattr(
        search, "evaluate", lambda *args: calls.append(args) or evaluate(*args)
    )
    [best_trial] = training.nested_holdout_search(spark, small_dir).collect()
    assert counter.value == 2 * (split.train_rows + split.test_rows)
    forests, binned_df, *_ = calls[-1]
    assert binned_df.count() < split.test_rows / 5
    labels, scores = zip(
        *predict(forests[1], split.test).select("label", "probability").collect()
    )
    assert best_trial.test_auc == pairwise_auc(labels, scores)
