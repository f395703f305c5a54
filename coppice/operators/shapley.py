"""Compute exact per-row Shapley values for a forest's input features.

In the coalition game, a split on an absent feature averages its children by training weight. Let each feature be
present with probability t. The probability of reaching a leaf is then a product with one factor per feature on its
path, t * follows + (1 - t) * cover, and a feature's Shapley value is the integral over t of the partial derivative with
respect to that feature's inclusion probability (Owen, 1972). The integrand is a low-degree polynomial, so
Gauss-Legendre quadrature with a few points is exact.

Rows that take the same branches at the splits above a leaf get the same contributions from it. Contributions are
therefore computed once per branch pattern and then looked up for each row.

The forest's thresholds discretize each feature into bins. Rows with identical bins form a *cell*: they take the same
branch at every split, so they share one explanation. The more rows a task processes, the more of them share a cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from coppice.forest import Forest
from coppice.operators.features import input_array
from coppice.operators.scoring import broadcast_forests, to_numpy

_ROWS_PER_BATCH = 10_000
# Bound task memory: each cell uses a few hundred bytes during a traversal, and each buffered row about a dozen.
_CELLS_PER_WALK, _ROWS_PER_WALK = 50_000, 500_000


def compute_shapley_values(
    forest: Forest, complete_df: DataFrame, key: str = "passenger_id"
) -> DataFrame:
    """Decompose each row's `probability` into `base_value` plus one `from_<input>` per input, without a shuffle."""
    get_forests = broadcast_forests(complete_df.sparkSession, [forest])
    output_names = [
        "probability",
        "base_value",
        *(f"from_{name}" for name in forest.input_names),
    ]

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        binned_forest, cuts = _to_binned_forest(get_forests()[0])
        for cells, pending_batches in _group_by_cell(
            _coalesce_batches(batches), key, cuts
        ):
            explanations = pa.record_batch(_explain(binned_forest, cells), output_names)
            for keys, cell_ids in pending_batches:
                yield explanations.take(cell_ids).add_column(0, key, keys)

    inputs_df = complete_df.select(key, input_array(forest.input_names).alias("inputs"))
    return inputs_df.mapInArrow(
        explain,
        ", ".join(
            [
                f"{key} {inputs_df.dtypes[0][1]}",
                *(f"{name} double" for name in output_names),
            ]
        ),
    )


class _DecisionPath(NamedTuple):
    """The path to a node: the features split on and, for each, the fraction of training weight passing its splits.

    `pattern` holds each row's branch pattern ID. `follows[i, p]` indicates whether pattern p matches the path at every
    split on feature i, and `owed[i, p]` accumulates contributions from leaves along the path, not yet added to rows.
    """

    inputs: list[int]
    cover: np.ndarray
    pattern: np.ndarray
    follows: np.ndarray
    owed: np.ndarray

    def turn(
        self, feature: int, goes_right: np.ndarray
    ) -> tuple[_DecisionPath, np.ndarray]:
        """Extend the branch patterns by one split. Return the new path and whether each new pattern goes right."""
        inputs, cover, pattern, follows, contribs = self
        if feature not in inputs:
            inputs = [*inputs, feature]
            cover = np.append(cover, 1.0)
            follows = np.concatenate([follows, np.ones((1, follows.shape[1]))])
            contribs = np.concatenate([contribs, np.zeros((1, contribs.shape[1]))])
        pattern = 2 * pattern + goes_right
        patterns = np.arange(2 * follows.shape[1])
        if len(patterns) > len(pattern):
            patterns, pattern = np.unique(pattern, return_inverse=True)
        return (
            _DecisionPath(
                inputs,
                cover,
                pattern,
                follows[:, patterns // 2],
                contribs[:, patterns // 2],
            ),
            patterns % 2,
        )


def _explain(forest: Forest, rows: np.ndarray) -> list[np.ndarray]:
    columns = np.ascontiguousarray(rows.T)
    is_split = forest.splits
    roots = forest.starts[:-1]
    points, weights = np.polynomial.legendre.leggauss(
        min(forest.depth.max(), len(columns)) // 2 + 1
    )
    inclusion_prob = (points[:, None, None] + 1) / 2
    weights = weights[:, None, None] / 2
    shapley_values = np.zeros(columns.shape)

    root_path = _DecisionPath(
        [],
        np.ones(0),
        np.zeros(len(rows), dtype=np.intp),
        np.ones((0, 1)),
        np.zeros((0, 1)),
    )
    stack = [(root, root_path) for root in roots if is_split[root]]
    while stack:
        node, parent_path = stack.pop()
        feature = forest.feature[node]
        path, goes_right = parent_path.turn(
            feature, columns[feature] > forest.threshold[node]
        )
        path_idx = path.inputs.index(feature)
        contribs = path.owed
        branches = []
        for side, child in enumerate(forest.children[node]):
            cover = path.cover.copy()
            follows = path.follows.copy()
            cover[path_idx] *= forest.weight[child] / forest.weight[node]
            follows[path_idx] *= goes_right == side
            if is_split[child]:
                branches.append((child, path._replace(cover=cover, follows=follows)))
                continue
            slopes = follows - cover[:, None]
            factors = cover[:, None] + inclusion_prob * slopes
            other_factors_integral = (
                weights * factors.prod(axis=1, keepdims=True) / factors
            ).sum(axis=0)
            contribs = contribs + forest.share[child] * slopes * other_factors_integral
        for branch_idx, (child, child_path) in enumerate(branches):
            stack.append(
                (
                    child,
                    child_path._replace(
                        owed=np.zeros_like(contribs) if branch_idx else contribs
                    ),
                )
            )
        if not branches:
            for feature_idx, pattern_contribs in zip(path.inputs, contribs):
                shapley_values[feature_idx] += pattern_contribs.take(path.pattern)

    leaf_cover = (
        ~is_split
        * forest.weight
        / np.repeat(forest.weight[roots], np.diff(forest.starts))
    )
    base_value = np.full(len(rows), leaf_cover @ forest.share / forest.tree_count)
    return [forest.probability(rows), base_value, *(shapley_values / forest.tree_count)]


def _to_binned_forest(forest: Forest) -> tuple[Forest, list[np.ndarray]]:
    """Return an equivalent forest that operates on bin indices, along with each feature's bin edges."""
    ranks = np.zeros(len(forest.threshold), dtype=np.int32)
    cuts = []
    for feature in range(len(forest.input_names)):
        split_mask = forest.splits & (forest.feature == feature)
        thresholds, ranks[split_mask] = np.unique(
            forest.threshold[split_mask], return_inverse=True
        )
        cuts.append(thresholds)
    return forest._replace(threshold=ranks), cuts


def _assign_bins(rows: np.ndarray, cuts: list[np.ndarray]) -> pd.DataFrame:
    """Map each value to its bin index, the number of its feature's thresholds it exceeds. Missing values map to 0."""
    bins = np.column_stack(
        [
            np.searchsorted(thresholds, values)
            for thresholds, values in zip(cuts, rows.T)
        ]
    )
    return pd.DataFrame(np.where(np.isnan(rows), 0, bins), dtype=np.int32)


def _group_by_cell(
    batches: Iterator[pa.RecordBatch], key: str, cuts: list[np.ndarray]
) -> Iterator[tuple[np.ndarray, list[tuple[pa.Array, np.ndarray]]]]:
    """Yield the distinct cells for each forest traversal, with the row keys and cell IDs of the buffered batches."""
    cells, pending_batches = None, []
    for batch in batches:
        # Cell IDs are assigned in order of first appearance, so IDs from earlier batches stay stable.
        bins = pd.concat(
            [cells, _assign_bins(to_numpy(batch["inputs"]), cuts)], ignore_index=True
        )
        cell_ids = bins.groupby(list(bins), sort=False).ngroup()
        cells = bins[~cell_ids.duplicated()]
        # Copy the keys, since a view would keep the batch's inputs in memory too.
        pending_batches.append(
            (
                pa.concat_arrays([batch[key]]),
                cell_ids.tail(len(batch)).to_numpy(np.int32),
            )
        )
        if (
            len(cells) >= _CELLS_PER_WALK
            or sum(len(keys) for keys, _ in pending_batches) >= _ROWS_PER_WALK
        ):
            yield cells.to_numpy(), pending_batches
            cells, pending_batches = None, []
    if pending_batches:
        yield cells.to_numpy(), pending_batches


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches, since each batch has to be matched against all cells seen so far."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _ROWS_PER_BATCH:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)
