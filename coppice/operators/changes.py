"""Change data capture (CDC): select each passenger's latest upsert or delete and apply it to the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coppice.operators.features import FEATURE_COLUMNS, build_features

# Ordering columns for a passenger's changes. The change with the highest values takes precedence.
CHANGE_ORDER = ("changed_at", "change_id")


def get_latest_changes(changes_df: DataFrame) -> DataFrame:
    """Return the features of each passenger's latest upsert or delete, by `changed_at` and then `change_id`.

    The result also includes those two columns and `deleted`, and is unaffected by arrival order or duplicates. Each
    task keeps only its latest change per passenger before the shuffle, so hot keys do not cause skew.
    """
    latest_first = Window.partitionBy("passenger_id").orderBy(
        *map(F.desc, CHANGE_ORDER)
    )
    ranked_df = changes_df.filter(
        F.col("change_kind").isin("upsert", "delete")
    ).withColumns(
        {
            "recency": F.row_number().over(latest_first),
            "deleted": F.col("change_kind") == "delete",
        }
    )
    return build_features(
        ranked_df.filter(F.col("recency") == 1), keep=[*CHANGE_ORDER, "deleted"]
    )


def apply_changes(features_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Merge the output of `get_latest_changes` into the feature table, preserving passengers with no changes."""
    unchanged_df = features_df.join(
        latest_df.select("passenger_id"), "passenger_id", "left_anti"
    )
    return unchanged_df.select(*FEATURE_COLUMNS).unionByName(
        latest_df.filter(~F.col("deleted")).select(*FEATURE_COLUMNS)
    )
