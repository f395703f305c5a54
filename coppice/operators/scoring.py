"""Batch and streaming inference. Forests are broadcast, and rows are scored in Arrow batches without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.forest import MAX_NODES, Forest
from coppice.functions.confusion import predicted_class
from coppice.operators.features import check_signature, input_array, is_complete
from coppice.operators.metrics import compute_metrics
from coppice.operators.reshape import value_at

PREDICTION_COLUMNS = ("passenger_id", "label", "prediction", "probability")
PREDICTION_SCHEMA = "passenger_id bigint, label int, prediction int, probability double"


def broadcast_forests(
    spark: SparkSession, forests: Sequence[Forest]
) -> Callable[[], list[Forest]]:
    """Broadcast the forests to the executors once and return a function that tasks call to retrieve them."""
    node_count = sum(len(forest.share) for forest in forests)
    if node_count > MAX_NODES:
        raise ValueError(
            f"Forests of {node_count} nodes are too large to broadcast together; apply fewer at a time."
        )
    broadcast_var = spark.sparkContext.broadcast([tuple(forest) for forest in forests])
    return lambda: [Forest(*arrays) for arrays in broadcast_var.value]


def make_forest_udf(
    spark: SparkSession,
    forests: Sequence[Forest],
    result_type: str,
    compute: Callable[..., np.ndarray],
) -> Callable[..., Column]:
    """Create a UDF that calls `compute(forests, *arrays)` on each Arrow batch.

    Array columns are passed as matrices with one row per input row, and a matrix result becomes an array column.
    """
    get_forests = broadcast_forests(spark, forests)

    def apply_forests(*columns: pa.Array) -> pa.Array:
        return _to_arrow(compute(get_forests(), *map(to_numpy, columns)))

    return F.arrow_udf(apply_forests, result_type)


def predict(forest: Forest, rows: DataFrame) -> DataFrame:
    """Add `prediction` and `probability` columns. Expects rows with no missing inputs."""
    check_signature(rows, forest.input_names)
    score_udf = make_forest_udf(
        rows.sparkSession,
        [forest],
        "double",
        lambda forests, inputs: forests[0].probability(inputs),
    )
    return with_prediction(
        rows.withColumn("probability", score_udf(input_array(forest.input_names)))
    )


def build_predictions_table(
    forest: Forest, features: DataFrame, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Score all passengers with complete inputs, labelled or not. Return `PREDICTION_COLUMNS` followed by `keep`."""
    return predict(
        forest, features.where(is_complete(features, forest.input_names))
    ).select(*PREDICTION_COLUMNS, *keep)


def predict_each(forests: Mapping[int, Forest], rows: DataFrame, key: str) -> DataFrame:
    """Score `rows` with all forests in one pass. Return one row per input row and forest, identified by `key`."""
    scores = predict_probabilities(list(forests.values()), rows)
    exploded_df = rows.select(
        "*", F.posexplode_outer(scores).alias("forest_no", "probability")
    ).where(F.lit(bool(forests)))
    return with_prediction(
        exploded_df.withColumn(
            key, value_at(list(forests), "forest_no").cast("bigint")
        ).drop("forest_no")
    )


def predict_probabilities(forests: Sequence[Forest], rows: DataFrame) -> Column:
    """Return an array column with each forest's predicted probability."""
    names = _union_input_names(forests)
    check_signature(rows, names)
    if not forests:
        return F.array().cast("array<double>")

    def score_batch(forests: Sequence[Forest], inputs: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                forest.probability(select_forest_inputs(forest, inputs, names))
                for forest in forests
            ]
        )

    return make_forest_udf(rows.sparkSession, forests, "array<double>", score_batch)(
        input_array(names)
    )


def predict_routed_probability(
    forests: Mapping[int, Forest], rows: DataFrame, route_key: Column
) -> Column:
    """Return the probability from the forest matching each row's `route_key`. Unmatched rows are not scored."""
    check_signature(rows, _union_input_names(list(forests.values())))
    return make_routed_scorer(rows.sparkSession, forests)(route_key)


def make_routed_scorer(
    spark: SparkSession, forests: Mapping[int, Forest]
) -> Callable[[Column], Column]:
    """Return `predict_routed_probability` as a function of the route key, so queries can share a single broadcast."""
    keys = list(forests)
    names = _union_input_names(list(forests.values()))
    if not forests:
        return lambda _: F.lit(None).cast("double")

    def score_batch(
        forests: Sequence[Forest], forest_positions: np.ndarray, inputs: np.ndarray
    ) -> np.ndarray:
        scores = np.full(len(inputs), np.nan)
        for position, forest in enumerate(forests, start=1):
            if (mask := forest_positions == position).any():
                scores[mask] = forest.probability(
                    select_forest_inputs(forest, inputs[mask], names)
                )
        return scores

    score_udf = make_forest_udf(spark, list(forests.values()), "double", score_batch)
    return lambda route_key: score_udf(
        F.array_position(F.lit(keys).cast("array<bigint>"), route_key),
        input_array(names),
    )


def evaluate(
    forests: Mapping[int, Forest],
    labelled: DataFrame,
    key: str = "version_id",
    weight: str | None = None,
) -> DataFrame:
    """Compute each forest's five metrics on the same labelled rows, optionally weighted by the `weight` column."""
    return compute_metrics(predict_each(forests, labelled, key), [key], weight=weight)


def with_prediction(scored: DataFrame) -> DataFrame:
    return scored.withColumn("prediction", predicted_class(F.col("probability")))


def select_forest_inputs(
    forest: Forest, inputs: np.ndarray, names: Sequence[str]
) -> np.ndarray:
    """Select the columns in the forest's signature from a matrix whose columns are `names`."""
    if tuple(names) == forest.input_names:
        return inputs
    return inputs.take([names.index(name) for name in forest.input_names], axis=1)


def to_numpy(column: pa.Array) -> np.ndarray:
    """Convert an Arrow column to a vector, or to a matrix if it holds equal-length arrays. Nulls become NaN."""
    if pa.types.is_list(column.type):
        return to_numpy(column.flatten()).reshape(len(column), -1)
    return column.to_numpy(zero_copy_only=False)


def _union_input_names(forests: Sequence[Forest]) -> list[str]:
    return list(
        dict.fromkeys(name for forest in forests for name in forest.input_names)
    )


def _to_arrow(result: np.ndarray) -> pa.Array:
    if result.ndim == 2:
        return pa.ListArray.from_arrays(
            np.arange(len(result) + 1) * result.shape[1], result.ravel()
        )
    return pa.array(result, from_pandas=True)
