"""Bin each input and count the rows in each *cell*: a unique combination of a label and one bin per input.

Trees split only on bin edges, so rows in the same cell are indistinguishable to them. Per-tree computations can
therefore run on cells, whose count is bounded by the number of bin combinations regardless of the row count.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.functions.sql_text import literal, quoted
from coppice.operators.features import check_signature, input_array
from coppice.operators.ordered import count_values
from coppice.operators.scoring import to_numpy
from coppice.runtime import fetch_small

MAX_BINS = 32
# Approximate sample size per input for computing bin edges.
_SAMPLED_VALUES = 10_000
_INLINED_EDGES = 15


class Bins(NamedTuple):
    """Ascending bin `edges` for each input. A value's bin index is the number of edges below it."""

    input_names: tuple[str, ...]
    edges: list[np.ndarray]

    def upper_edges(self) -> np.ndarray:
        """Return the inclusive upper bound of each bin, indexed by input and bin."""
        return np.array(
            [
                np.pad(edges, (0, MAX_BINS - len(edges)), constant_values=np.inf)
                for edges in self.edges
            ]
        )


def find_bins(df: DataFrame, row_count: int, input_names: Sequence[str]) -> Bins:
    """Compute one bin per value for low-cardinality inputs and approximate quantile bins for the rest."""
    value_counts = _collect_small_range_values(df, input_names)
    if cols_to_sample := [name for name in input_names if name not in value_counts]:
        value_counts |= _sample_value_counts(df, row_count, cols_to_sample)
    return Bins(
        tuple(input_names),
        [_quantile_edges(*value_counts[name]) for name in input_names],
    )


def count_cells(df: DataFrame, bins: Bins) -> DataFrame:
    """Return one row per cell with its packed `bins` (one byte per input), `label` and `rows` count."""
    check_signature(df, bins.input_names)
    packed_sql = (
        f"concat({', '.join(map(_bin_byte_sql, bins.input_names, bins.edges))})"
    )
    binned_df = df.selectExpr(f"{packed_sql} AS bins", "int(label) AS label")
    return count_values(binned_df, ["bins"], "label")


def aggregate_to_cells(df: DataFrame, bins: Bins) -> DataFrame:
    """Return one representative row per cell, which any forest fitted on `bins` scores exactly like the cell's rows."""

    def decode_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = map(
                np.take,
                bins.upper_edges(),
                unpack_bins(batch["bins"], len(bins.edges)).T,
            )
            yield pa.record_batch(
                [batch["label"], batch["rows"], *inputs],
                ["label", "rows", *bins.input_names],
            )

    inputs_ddl = ", ".join(f"{quoted(name)} double" for name in bins.input_names)
    return count_cells(df, bins).mapInArrow(
        decode_bins, f"label int, rows bigint, {inputs_ddl}"
    )


def unpack_bins(packed: pa.Array, input_count: int) -> np.ndarray:
    """Unpack the `bins` column into a matrix of bin indices with one row per cell."""
    fixed_width = packed.cast(pa.binary(input_count))
    indices = np.frombuffer(
        fixed_width.buffers()[1],
        np.uint8,
        len(fixed_width) * input_count,
        fixed_width.offset * input_count,
    )
    return indices.reshape(-1, input_count)


def _bin_byte_sql(name: str, edges: np.ndarray) -> str:
    """Build a SQL binary search that returns an input's bin index as one byte. Null and NaN map to the last bin."""

    def build_search_sql(value_sql: str, low: int, high: int) -> str:
        if low == high:
            return f"X'{low:02x}'"
        mid = (low + high) // 2
        left_sql = build_search_sql(value_sql, low, mid)
        right_sql = build_search_sql(value_sql, mid + 1, high)
        return (
            f"if({value_sql} <= {literal(float(edges[mid]))}, {left_sql}, {right_sql})"
        )

    input_sql = f"double({quoted(name)})"
    if len(edges) <= _INLINED_EDGES:
        return build_search_sql(input_sql, 0, len(edges))
    # A lambda keeps long searches out of whole-stage codegen, where the generated method would be too large to compile.
    return f"transform(array({input_sql}), value -> {build_search_sql('value', 0, len(edges))})[0]"


def _collect_small_range_values(
    df: DataFrame, input_names: Sequence[str]
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Use a bitmask to collect the distinct values of integer inputs whose range is smaller than `MAX_BINS`."""
    int_cols = [
        name
        for name, dtype in df.dtypes
        if name in input_names and dtype in ("tinyint", "smallint", "int")
    ]
    if not int_cols:
        return {}
    stats_sql = "array(min({0}), max({0}), bit_or(shiftleft(1L, {0} & 63)))"
    values_by_col = {}
    for name, (low, high, bitmask) in zip(
        int_cols, df.selectExpr(*map(stats_sql.format, map(quoted, int_cols))).first()
    ):
        if high - low < MAX_BINS:
            values = np.array(
                [value for value in range(low, high + 1) if bitmask >> (value & 63) & 1]
            )
            values_by_col[name] = values, np.ones(len(values))
    return values_by_col


def _sample_value_counts(
    df: DataFrame, row_count: int, names: Sequence[str]
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Return sorted sample values and counts per input. Sampling is hash-based and independent of partitioning."""
    values_df = df.select(F.posexplode(input_array(names)).alias("input", "value"))
    hash_fraction = F.pmod(F.xxhash64("value"), F.lit(2**40)) / 2**40
    draws = F.floor(
        F.col("rows") * min(_SAMPLED_VALUES / row_count, 1.0) + hash_fraction
    )
    sampled_df = (
        count_values(values_df, ["input"], "value")
        .select("input", "value", draws.alias("draws"))
        .filter("draws > 0")
    )
    sample = fetch_small(sampled_df, 2 * _SAMPLED_VALUES * len(names)).sort_by("value")
    input_indices, values, weights = (column.to_numpy() for column in sample.columns)
    return {
        name: (values[input_indices == i], weights[input_indices == i])
        for i, name in enumerate(names)
    }


def _quantile_edges(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent values, or only those nearest the weighted quantiles if there are too many."""
    edges = values[:-1] / 2 + values[1:] / 2
    if len(edges) < MAX_BINS:
        return edges
    cum_weights = weights.cumsum()
    steps = np.arange(1, MAX_BINS)
    nearest = np.searchsorted(
        (cum_weights[:-1] + cum_weights[1:]) / 2,
        steps * cum_weights[-1] / MAX_BINS,
        side="right",
    )
    # When several quantiles map to the same frequent value, use the following edges to avoid losing bins.
    edge_indices = np.maximum.accumulate(nearest - steps) + steps
    return edges[edge_indices[edge_indices < len(edges)]]
