"""Ingest manifests and build the feature table. This is the first task of the retraining pipeline."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from coppice.operators.features import (
    DEFAULT_FILL_VALUES,
    build_features,
    find_incomplete_rows,
)
from coppice.operators.profiling import (
    compute_label_correlation,
    compute_medians,
    profile,
)
from coppice.runtime import cached, collect_small, run_concurrently, create_local_df
from coppice.sources.manifests import (
    select_valid_records,
    parse_lines,
    refused_files,
    rejected_lines,
)
from coppice.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RAW = "raw_passengers"
REJECTS = "rejected_lines"
REFUSED_FILES = "refused_files"
FEATURES = "features"
STATISTICS = "feature_statistics"
CORRELATIONS = "label_correlations"
INCOMPLETE = "incomplete_passengers"
FITTED_FILLS = "fitted_fills"


def run_feature_job(
    spark: SparkSession, schema_name: str, lines: DataFrame
) -> DataFrame:
    """Overwrite the schema's raw and feature tables from manifest lines, and return the feature table.

    `lines` comes from `read_manifest_files` or a table of manifest lines. Each feature's summary statistics and
    label correlation are saved to separate tables.
    """
    warehouse = Warehouse(spark, schema_name)
    features = warehouse.save_table(FEATURES, build_features(ingest(warehouse, lines)))
    run_concurrently(
        spark,
        [
            lambda: warehouse.save_table(STATISTICS, profile(features)),
            lambda: warehouse.save_table(
                CORRELATIONS, compute_label_correlation(features)
            ),
            lambda: log.info(
                "Saved %d rows to %s.", features.count(), warehouse.name(FEATURES)
            ),
        ],
    )
    return features


def ingest(
    warehouse: Warehouse, lines: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the raw table with the valid records and return it. The `keep` columns of `lines` come first.

    Invalid lines are quarantined in `rejected_lines`, and files without a valid header are listed in `refused_files`.
    """
    with cached(parse_lines(lines)) as parsed:
        # Write sequentially: concurrent writes would each reparse or block on lines that are not cached yet.
        warehouse.save_table(RAW, select_valid_records(parsed, keep))
        warehouse.save_table(REJECTS, rejected_lines(parsed))
    raw = warehouse.load_table(RAW)
    refused_count = warehouse.save_table(
        REFUSED_FILES, refused_files(warehouse.load_table(REJECTS))
    ).count()
    level = logging.WARNING if refused_count else logging.INFO
    log.log(
        level,
        "Loaded %d records into %s; %d files were refused.",
        raw.count(),
        warehouse.name(RAW),
        refused_count,
    )
    return raw


def report_incomplete(warehouse: Warehouse, features: DataFrame) -> None:
    """Save the passengers that cannot be scored, with their missing inputs, and log a warning if there are any."""
    if row_count := warehouse.save_table(
        INCOMPLETE, find_incomplete_rows(features)
    ).count():
        log.warning(
            "%d passengers lack an input and are left out; see %s.",
            row_count,
            warehouse.name(INCOMPLETE),
        )


def fit_fill_values(warehouse: Warehouse, raw: DataFrame) -> dict[str, float | None]:
    """Compute and save the median age and fare, so that scoring imputes the same values as training."""
    medians = dict.fromkeys(DEFAULT_FILL_VALUES) | dict(
        collect_small(compute_medians(raw, list(DEFAULT_FILL_VALUES)))
    )
    warehouse.save_table(
        FITTED_FILLS,
        create_local_df(
            warehouse.spark, medians.items(), "column_name string, fill double"
        ),
    )
    return load_fill_values(warehouse)


def load_fill_values(warehouse: Warehouse) -> dict[str, float | None]:
    """Load the fill values saved by `fit_fill_values`, in the format that `build_features` expects."""
    return dict(sorted(collect_small(warehouse.load_table(FITTED_FILLS))))
