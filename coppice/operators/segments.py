"""Survival outcomes and model metrics by passenger segment, with subtotals. Rolled-up dimensions show 'all'."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coppice.config import METRICS
from coppice.functions.numbers import finite_or_null, nan_to_null
from coppice.operators.features import AGE_BANDS, PORTS, build_features
from coppice.operators.metrics import (
    compute_metrics_from_slices,
    aggregate_score_counts,
    slice_score_counts,
)

ALL = "all"


def build_survival_cube(raw_df: DataFrame) -> DataFrame:
    """Build a cube of survival statistics and mean fare for labelled passengers by class, sex, age band and port."""
    features_df = build_features(
        raw_df.withColumn("raw_age", nan_to_null("age")),
        keep=["raw_age", "sex", "embarked"],
    )
    age_bands = (
        F.when(F.col(band) == 1, band.removeprefix("is_")) for band in AGE_BANDS
    )
    dimensions = {
        **_segment_columns(),
        "age_band": F.coalesce(
            *age_bands, F.when(F.col("raw_age").isNull(), "unknown").otherwise("adult")
        ),
        "port": F.when(F.col("embarked").isin(*PORTS), F.col("embarked")).otherwise(
            "other"
        ),
    }
    fare = finite_or_null(F.col("fare"))
    measures = {
        "passenger_count": F.count("*"),
        "survivor_count": F.sum("label"),
        "paid": F.sum(fare),
        "payers": F.count(fare),
    }
    # The cube expands each input row 16 times, so pre-aggregate passengers to the finest grain first.
    aggregated_df = (
        features_df.filter(F.col("label").isin(0, 1))
        .withColumns(dimensions)
        .groupBy(*dimensions)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    cube_df = aggregated_df.cube(*dimensions).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    return cube_df.fillna(ALL, list(dimensions)).select(
        *dimensions,
        "passenger_count",
        "survivor_count",
        (F.col("survivor_count") / F.col("passenger_count")).alias("survival_rate"),
        F.try_divide("paid", "payers").alias("mean_fare"),
    )


def compute_segment_metrics(
    scored_df: DataFrame, raw_df: DataFrame, by: str = "version_id"
) -> DataFrame:
    """Compute the five metrics by class, by sex, by both and overall. Passengers not in `raw_df` are 'unknown'."""
    dimensions = _segment_columns()
    segments_df = raw_df.withColumns(dimensions).select("passenger_id", *dimensions)
    counts_df = aggregate_score_counts(
        scored_df.join(segments_df, "passenger_id", "left").fillna(
            "unknown", list(dimensions)
        ),
        [by, *dimensions],
    )
    # All segments share the same score ranges, so rows are exploded into subtotals only after the last shuffle.
    slices_df = slice_score_counts(counts_df, [by])
    for dimension in dimensions:
        slices_df = slices_df.withColumn(
            dimension, F.explode(F.array(dimension, F.lit(ALL)))
        )
    return compute_metrics_from_slices(slices_df, [by, *dimensions]).select(
        by, *dimensions, "row_count", *METRICS
    )


def _segment_columns() -> dict[str, Column]:
    return {
        "travel_class": F.when(
            F.col("pclass").isin(1, 2, 3), F.col("pclass").cast("string")
        ).otherwise("other"),
        "sex_group": F.when(F.col("sex") == "male", "male").otherwise("not_male"),
    }
