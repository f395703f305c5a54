"""Cross-validation must not copy the table again for every fold."""

from pyspark.sql.readwriter import DataFrameWriter

from coppice.config import Hyperparameters
from coppice.operators.features import filter_usable_rows
from coppice.operators.studies import compute_out_of_fold_scores
from coppice.plans.features import passenger_features


def test_input_is_materialized_once_for_all_folds(spark, small_dir, monkeypatch):
    paths, write_parquet = [], DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: paths.append(path) or write_parquet(writer, path),
    )
    labelled = filter_usable_rows(passenger_features(spark, small_dir))
    scores = compute_out_of_fold_scores(labelled, 3, Hyperparameters(2, 1, 2))
    assert scores.filter("probability IS NOT NULL").count() == labelled.count()
    written_counts = [
        df.count() for df in map(spark.read.parquet, paths) if "fare" in df.columns
    ]
    assert written_counts == [labelled.count()]
