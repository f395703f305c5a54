"""Sensitivity analysis of a forest's scores with respect to input values and tree count."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.forest import Forest
from coppice.functions.confusion import predicted_class
from coppice.functions.sql_text import aliased_exprs
from coppice.operators.features import (
    AGE_BANDS,
    INPUT_NAMES,
    build_features,
    input_array,
)
from coppice.operators.metrics import compute_metrics
from coppice.operators.reshape import value_at
from coppice.operators.scoring import (
    make_forest_udf,
    select_forest_inputs,
    with_prediction,
)
from coppice.runtime import collect_small, create_local_df
from coppice.sources.tables import PASSENGER_TYPES, SCHEMAS

TREE_STEP = 10

# The partial dependence grid, and the model inputs derived from each raw column.
GRID_VALUES = {
    "pclass": (1, 2, 3),
    "age": range(0, 81, 10),
    "fare": (5, 10, 20, 40, 80),
}
_DERIVED_INPUTS = {
    "pclass": ("pclass",),
    "age": ("age", *AGE_BANDS),
    "fare": ("fare", "fare_log"),
}


def compute_partial_dependence(
    forest: Forest,
    complete_df: DataFrame,
    grid: Mapping[str, Sequence[int]] = GRID_VALUES,
) -> DataFrame:
    """Compute the mean score and predicted positive rate with class, age or fare fixed at each grid value for all rows."""
    overrides = _derive_inputs(complete_df.sparkSession, grid)
    scored_dfs = (
        _score_with_overrides(forest, complete_df, raw_col, overrides[raw_col])
        for raw_col in grid
    )
    agg_exprs = aliased_exprs(
        passenger_count="sum(rows)",
        mean_probability="sum(rows * probability) / sum(rows)",
        positive_share="sum(rows * prediction) / sum(rows)",
    )
    return (
        reduce(DataFrame.unionByName, scored_dfs)
        .groupBy("input_name", "set_value")
        .agg(*agg_exprs)
    )


def size_curve(forests: Mapping[int, Forest], labelled: DataFrame) -> DataFrame:
    """Compute metrics for each version's first 10, 20, ... trees, and count predictions that differ from the full forest's."""
    spark = labelled.sparkSession
    sizes_by_forest = [
        [*range(TREE_STEP, forest.tree_count, TREE_STEP), forest.tree_count]
        for forest in forests.values()
    ]
    stages = []
    for version_id, sizes in zip(forests, sizes_by_forest):
        final_stage = len(stages) + len(sizes) - 1
        stages += [
            (stage, version_id, size, final_stage)
            for stage, size in enumerate(sizes, start=len(stages))
        ]
    stage_lookup_df = create_local_df(
        spark, stages, "stage int, version_id bigint, tree_count int, whole_stage int"
    )

    def predict_staged(forests: Sequence[Forest], batch: np.ndarray) -> np.ndarray:
        scores = []
        for forest, sizes in zip(forests, sizes_by_forest):
            cumulative_votes = accumulate(
                forest.votes(select_forest_inputs(forest, batch, INPUT_NAMES))
            )
            scores += [
                total / size
                for size, total in enumerate(cumulative_votes, start=1)
                if size in sizes
            ]
        return np.column_stack(scores)

    scores = make_forest_udf(
        spark, list(forests.values()), "array<double>", predict_staged
    )(input_array(INPUT_NAMES))
    staged_df = (
        labelled.filter(F.lit(bool(forests)))
        .select("label", scores.alias("scores"))
        .select("*", F.posexplode_outer("scores").alias("stage", "probability"))
        .join(F.broadcast(stage_lookup_df), "stage")
    )
    changed_count = F.count_if(
        F.col("prediction") != predicted_class(F.get("scores", "whole_stage"))
    )
    return compute_metrics(
        with_prediction(staged_df),
        ["version_id", "tree_count"],
        [changed_count.alias("changed_count")],
    )


def _score_with_overrides(
    forest: Forest,
    complete_df: DataFrame,
    raw_col: str,
    overrides: Mapping[int, list[float]],
) -> DataFrame:
    """Score rows at each grid value of one raw column. Rows that differ only in that column are deduplicated first."""
    override_indices = [
        forest.input_names.index(derived) for derived in _DERIVED_INPUTS[raw_col]
    ]
    masked_df = complete_df.withColumns(
        dict.fromkeys(_DERIVED_INPUTS[raw_col], F.lit(0))
    )
    distinct_inputs_df = masked_df.groupBy(*forest.input_names).agg(
        *aliased_exprs(rows="count(*)")
    )

    def predict_with_overrides(
        forests: Sequence[Forest], batch: np.ndarray
    ) -> np.ndarray:
        modified_batch, scores = batch.copy(order="F"), []
        for override in overrides.values():
            modified_batch[:, override_indices] = override
            scores.append(forests[0].probability(modified_batch))
        return np.column_stack(scores)

    scores = make_forest_udf(
        complete_df.sparkSession, [forest], "array<double>", predict_with_overrides
    )(input_array(forest.input_names))
    scored_df = with_prediction(
        distinct_inputs_df.select(
            "rows", F.posexplode_outer(scores).alias("position", "probability")
        )
    )
    return scored_df.withColumns(
        {"input_name": F.lit(raw_col), "set_value": value_at(list(overrides))}
    )


def _derive_inputs(
    spark: SparkSession, grid: Mapping[str, Sequence[int]]
) -> dict[str, dict[int, list[float]]]:
    """Map each raw column and grid value to the inputs that `build_features` derives from it."""
    distinct_values = {value for values in grid.values() for value in values}
    records = [
        dict.fromkeys(["passenger_id", *grid], value) for value in distinct_values
    ]
    raw_df = create_local_df(
        spark,
        ([*map(record.get, PASSENGER_TYPES)] for record in records),
        SCHEMAS["passengers"],
    )
    features_by_value = {
        row.passenger_id: row for row in collect_small(build_features(raw_df))
    }
    return {
        raw_col: {
            value: [
                features_by_value[value][derived]
                for derived in _DERIVED_INPUTS[raw_col]
            ]
            for value in values
        }
        for raw_col, values in grid.items()
    }
