"""Tests for learning curves on materialized, pre-aggregated samples against row-level fitting and scoring."""

from dataclasses import replace
from fractions import Fraction

from coppice.config import Hyperparameters
from coppice.operators import split as splitting
from coppice.operators.search import compute_holdout_auc
from coppice.operators.studies import compute_learning_curve
from coppice.operators.training import train_forest
from coppice.plans.splits import passenger_holdout
from tests.helpers import assert_same_rows
from tests.test_search_scale import with_row_counter


def test_train_and_test_sets_are_computed_once_for_all_fractions(spark, small_dir):
    split = passenger_holdout(spark, small_dir)
    params = Hyperparameters(5, 3, 2)
    df, row_counter = with_row_counter(split.rows)
    full_point, half_point = compute_learning_curve(
        replace(split, rows=df), (100, 50), params
    ).collect()
    assert (
        row_counter.value == 2 * (split.train_rows + split.test_rows)
        and full_point.fit_rows == split.train_rows
    )
    sample, size = splitting.SplitOrder(split.train).first_share(Fraction(1, 2))
    forests = {0: train_forest(sample, params)}
    assert half_point == (
        50,
        size,
        split.test_rows,
        compute_holdout_auc(forests, sample)[0],
        compute_holdout_auc(forests, split.test)[0],
    )


def test_nested_samples_are_exact_with_duplicate_rows(spark):
    df = spark.range(900).selectExpr(
        "if(id < 100, id, 7) AS passenger_id", "0 AS label", "id % 2 AS age"
    )
    order = splitting.SplitOrder(df)
    fractions = [Fraction(1, 3), Fraction(2, 5)]
    for fraction, (sample, size) in splitting.build_nested_samples(
        df, fractions
    ).items():
        assert size == 900 * fraction
        assert_same_rows(sample, order.first_share(fraction)[0])
