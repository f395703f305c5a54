"""Train a random forest level by level, with one Spark pass per level for all trees.

Training data is pre-aggregated into cells: distinct combinations of binned features and label, with a row count.
Each task builds class histograms for its block of cells by tree, node, feature and bin. The histograms are shuffled by
tree and merged to select each node's split. Only the splits are collected to the driver.

Bootstrap sampling gives each row a Poisson(1) weight per tree. The sum of n such weights is Poisson(n), so one draw per
cell is equivalent to sampling individual rows. Sampling costs more than counting, so it is done once for all levels.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.config import Hyperparameters
from coppice.forest import MAX_NODES, Forest, take
from coppice.functions.sql_text import aliased_exprs
from coppice.operators.binning import MAX_BINS, Bins, unpack_bins
from coppice.runtime import checkpoint_partitions

# Target task sizes: cells per histogram task (one block), and partial node histograms per split selection task.
_BLOCK_CELLS, _NODES_PER_TASK = 32_768, 40_000
# Number of trees whose bootstrap samples are stored in one row, sharing a single copy of the block's cells.
_TREES_PER_ROW = 50
_UINT8_MAX = 255
# IDs of the independent random streams derived from a seed.
_BOOTSTRAP, _CANDIDATES = 1, 2


class _Tree(NamedTuple):
    """Tree nodes in breadth-first order, with per-class `counts`.

    A cell is routed to node `left`, or to `left + 1` if its bin for `feature` is greater than `cut`. A leaf is its own
    left child and has a sentinel cut that no bin exceeds.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    depth: np.ndarray
    counts: np.ndarray

    @property
    def tips(self) -> np.ndarray:
        """Indices of the frontier nodes, i.e. those at the deepest level."""
        return np.flatnonzero(self.depth == self.depth[-1])


def in_blocks(cells: DataFrame) -> DataFrame:
    """Group materialized cells into blocks, with one row per task.

    Sampling depends on a cell's block and position, so both are derived from the data alone to keep it deterministic.
    """
    num_blocks = math.ceil(cells.count() / _BLOCK_CELLS)
    bucketed = cells.selectExpr(
        "*", f"int(pmod(xxhash64(bins, label), {num_blocks})) AS block"
    )
    sorted_cells = aliased_exprs(
        cells="sort_array(collect_list(struct(bins, label, rows)))"
    )
    blocks = (
        bucketed.repartitionById(num_blocks, "block")
        .groupBy("block")
        .agg(*sorted_cells)
    )
    return checkpoint_partitions(
        blocks.selectExpr("block", "cells.bins", "cells.label", "cells.rows")
    )


def draw_bootstrap_samples(
    blocks: DataFrame, input_count: int, tree_count: int, seed: int
) -> DataFrame:
    """Return each block's `bins`, `labels` and per-cell bootstrap weights (`drawn`) for trees starting at `first_tree`."""

    def sample_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_struct_array()):
            bins = unpack_bins(block["bins"].values, input_count).tobytes()
            labels = block["label"].values.to_numpy().astype(np.uint8).tobytes()
            block_no, row_counts = (
                block["block"].as_py(),
                block["rows"].values.to_numpy(),
            )
            for first_tree in range(0, tree_count, _TREES_PER_ROW):
                tree_numbers = range(
                    first_tree, min(first_tree + _TREES_PER_ROW, tree_count)
                )
                weights = [
                    _pack_weights(
                        _draw_rows(
                            _make_rng(seed, _BOOTSTRAP, tree_no, block_no), row_counts
                        )
                    )
                    for tree_no in tree_numbers
                ]
                yield pa.record_batch(
                    {
                        "bins": [bins],
                        "labels": [labels],
                        "first_tree": [first_tree],
                        "drawn": [weights],
                    }
                )

    return blocks.mapInArrow(
        sample_blocks,
        "bins binary, labels binary, first_tree bigint, drawn array<binary>",
    )


def grow_forest(
    samples: DataFrame, bins: Bins, params: Hyperparameters, seed: int
) -> Forest:
    """Grow trees on bootstrap samples by Gini impurity up to `max_depth`, then prune same-class sibling leaves."""
    if params.n_estimators < 1 or params.max_depth < 0 or params.min_samples_split < 1:
        raise ValueError(f"No forest has {params}.")
    trees = dict.fromkeys(
        range(params.n_estimators), _make_leaves(0, 0, np.zeros((1, 2), np.int64))
    )
    for depth in range(max(params.max_depth, 1)):
        if active_trees := {
            tree_no: tree for tree_no, tree in trees.items() if tree.depth[-1] == depth
        }:
            for row in _find_level_splits(
                samples, active_trees, len(bins.input_names), params, seed
            ).to_struct_array():
                tree_no = row["tree"].as_py()
                splits = (
                    row[name].values.to_numpy() for name in ("feature", "cut", "sides")
                )
                trees[tree_no] = _apply_splits(trees[tree_no], *splits)
        if sum(len(tree.left) for tree in trees.values()) > MAX_NODES:
            raise ValueError(
                f"A forest of {params} grows to more than {MAX_NODES} nodes."
            )
    return _to_forest([_prune_tree(tree) for tree in trees.values()], bins)


def _find_level_splits(
    samples: DataFrame,
    trees: Mapping[int, _Tree],
    input_count: int,
    params: Hyperparameters,
    seed: int,
) -> pa.Table:
    """Return one row per tree with the best split for each of its frontier nodes."""
    min_samples_leaf = (
        math.ceil(params.min_samples_split / 2) if params.max_depth else math.inf
    )
    frontier_size = sum(len(tree.tips) for tree in trees.values())
    num_tasks = math.ceil(
        frontier_size * samples.rdd.getNumPartitions() / _NODES_PER_TASK
    )
    broadcast_trees = samples.sparkSession.sparkContext.broadcast(
        {tree_no: tuple(tree) for tree_no, tree in trees.items()}
    )

    def get_tree_and_candidates(tree_no: int) -> tuple[_Tree, np.ndarray]:
        tree = _Tree(*broadcast_trees.value[tree_no])
        return tree, _draw_inputs(
            _make_rng(seed, _CANDIDATES, tree_no, tree.depth[-1]),
            len(tree.tips),
            input_count,
        )

    def build_partial_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for sample in (
            sample for batch in batches for sample in batch.to_struct_array()
        ):
            cell_bins, labels = (
                np.frombuffer(sample[name].as_buffer(), np.uint8)
                for name in ("bins", "labels")
            )
            partials = []
            for tree_no, packed_weights in enumerate(
                sample["drawn"], start=sample["first_tree"].as_py()
            ):
                if tree_no in broadcast_trees.value:
                    weights = _unpack_weights(packed_weights.as_buffer(), len(labels))
                    counts = _build_histogram(
                        *get_tree_and_candidates(tree_no), cell_bins, labels, weights
                    )
                    indices = np.flatnonzero(counts > 0)
                    partials.append(
                        _to_tree_batch(tree_no, slots=indices, counts=counts[indices])
                    )
            if partials:
                yield pa.concat_batches(partials)

    def choose_splits(partials: pa.Table) -> pa.Table:
        tree_no = partials["tree"][0].as_py()
        _, candidates = get_tree_and_candidates(tree_no)
        indices, counts = (
            partials[name].combine_chunks().flatten().to_numpy()
            for name in ("slots", "counts")
        )
        histogram = np.bincount(indices, counts, candidates.size * 2 * MAX_BINS)
        return pa.table(
            _to_tree_batch(
                tree_no, **_find_best_splits(histogram, candidates, min_samples_leaf)
            )
        )

    try:
        histograms = samples.mapInArrow(
            build_partial_histograms,
            "tree bigint, slots array<bigint>, counts array<bigint>",
        )
        by_tree = histograms.repartition(min(num_tasks, len(trees)), "tree").groupBy(
            "tree"
        )
        schema = (
            "tree bigint, feature array<bigint>, cut array<bigint>, sides array<bigint>"
        )
        return by_tree.applyInArrow(choose_splits, schema).toArrow()
    finally:
        broadcast_trees.destroy()


def _make_rng(
    seed: int, stream_id: int, tree_no: int, substream_id: int
) -> np.random.Generator:
    """Create an RNG that is deterministic across tasks and retries, so lost samples can be recomputed."""
    return np.random.default_rng([stream_id, tree_no, substream_id, seed % 2**64])


def _draw_rows(rng: np.random.Generator, rows: np.ndarray) -> np.ndarray:
    """Sample a Poisson bootstrap weight for each cell from its row count."""
    return rng.poisson(rows).astype(float)


def _pack_weights(weights: np.ndarray) -> bytes:
    """Encode weights as one clipped byte per cell, followed by the full values of weights of 255 or more."""
    return (
        weights.clip(max=_UINT8_MAX).astype(np.uint8).tobytes()
        + weights[weights >= _UINT8_MAX].tobytes()
    )


def _unpack_weights(packed: pa.Buffer, size: int) -> np.ndarray:
    clipped = np.frombuffer(packed, np.uint8, size)
    weights = clipped.astype(float)
    weights[clipped == _UINT8_MAX] = np.frombuffer(packed, float, offset=size)
    return weights


def _draw_inputs(rng: np.random.Generator, nodes: int, input_count: int) -> np.ndarray:
    """Sample ceil(sqrt(input_count)) candidate split features for each node."""
    return rng.random((nodes, input_count)).argsort(axis=1)[
        :, : math.ceil(math.sqrt(input_count))
    ]


def _build_histogram(
    tree: _Tree,
    candidates: np.ndarray,
    cell_bins: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Sum weights by frontier node, candidate feature, class and bin.

    `cell_bins` is the cell-by-feature matrix of bin indices, flattened in row-major order.
    """
    cells = np.flatnonzero(weights > 0)
    frontier_start = tree.tips[0]
    node = np.zeros(len(cells), np.intp)
    cell_offsets = cells * (len(cell_bins) // len(labels))
    for _ in range(tree.depth[-1]):
        node = take(tree.left, node) + (
            take(cell_bins, cell_offsets + take(tree.feature, node))
            > take(tree.cut, node)
        )
    # Cells that reached a shallower leaf are counted in a dummy node at index 0, which is then dropped.
    frontier_idx, weights, num_nodes = (
        (node - (frontier_start - 1)).clip(0),
        take(weights, cells),
        len(candidates) + 1,
    )
    bin_offsets = (2 * frontier_idx + take(labels, cells)) * MAX_BINS
    histogram_size = num_nodes * 2 * MAX_BINS
    counts = [
        np.bincount(
            bin_offsets + take(cell_bins, cell_offsets + take(features, frontier_idx)),
            weights,
            histogram_size,
        ).reshape(num_nodes, -1)[1:]
        for features in np.vstack([candidates[:1], candidates]).T
    ]
    return np.hstack(counts).ravel()


def _find_best_splits(
    histogram: np.ndarray, candidates: np.ndarray, min_samples_leaf: float
) -> dict[str, np.ndarray]:
    """Return each frontier node's highest-gain split and child class counts. The cut is `MAX_BINS` if there is no gain."""
    left = histogram.reshape(*candidates.shape, 2, MAX_BINS).cumsum(axis=3, dtype=float)
    right = left[..., -1:] - left
    left_rows = left.sum(axis=2)
    right_rows = right.sum(axis=2)
    # Gini impurity decrease, up to a constant factor per node. Equal class proportions give exactly 0.
    gain = (left[:, :, 0] * right[:, :, 1] - left[:, :, 1] * right[:, :, 0]) ** 2 / (
        left_rows * right_rows
    ).clip(1)
    gain = np.where(
        np.minimum(left_rows, right_rows) >= min_samples_leaf, gain, 0
    ).reshape(len(candidates), -1)
    nodes, (best_candidate, cut) = np.arange(len(candidates)), np.divmod(
        gain.argmax(axis=1), MAX_BINS
    )
    return {
        "feature": candidates[nodes, best_candidate],
        "cut": np.where(gain.max(axis=1) > 0, cut, MAX_BINS),
        "sides": np.hstack(
            [left[nodes, best_candidate, :, cut], right[nodes, best_candidate, :, cut]]
        ).ravel(),
    }


def _to_tree_batch(tree_no: int, **arrays: np.ndarray) -> pa.RecordBatch:
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(array)], array.astype(np.int64))
        for name, array in arrays.items()
    }
    return pa.record_batch({"tree": [tree_no], **list_columns})


def _make_leaves(first: int, depth: int, counts: np.ndarray) -> _Tree:
    size = len(counts)
    leaf_cuts = np.full(size, MAX_BINS, np.uint8)
    return _Tree(
        np.zeros(size, np.intp),
        leaf_cuts,
        first + np.arange(size),
        np.full(size, depth, np.int32),
        counts,
    )


def _apply_splits(
    tree: _Tree, feature: np.ndarray, cut: np.ndarray, sides: np.ndarray
) -> _Tree:
    """Return the tree with two child leaves added to every frontier node that has a split."""
    sides = sides.reshape(-1, 2, 2)
    is_split = cut < MAX_BINS
    size = len(tree.left)
    new_tree = _Tree(
        *map(
            np.concatenate,
            zip(
                tree,
                _make_leaves(size, tree.depth[-1] + 1, sides[is_split].reshape(-1, 2)),
            ),
        )
    )
    parents = tree.tips[is_split]
    new_tree.feature[parents], new_tree.cut[parents] = feature[is_split], cut[is_split]
    new_tree.left[parents] = size + 2 * np.arange(len(parents))
    new_tree.counts[tree.tips] = sides.sum(axis=1)
    return new_tree


def _prune_tree(tree: _Tree) -> _Tree:
    """Prune bottom-up, collapsing every node whose children are leaves that predict the same class."""
    is_split = tree.cut < MAX_BINS
    keep_mask = np.ones(len(tree.left), bool)
    predictions = tree.counts.argmax(axis=1)
    for depth in reversed(range(tree.depth[-1])):
        parents = np.flatnonzero(is_split & (tree.depth == depth))
        left = tree.left[parents]
        prunable = (
            ~is_split[left]
            & ~is_split[left + 1]
            & (predictions[left] == predictions[left + 1])
        )
        is_split[parents[prunable]] = keep_mask[left[prunable]] = keep_mask[
            left[prunable] + 1
        ] = False
    new_indices = keep_mask.cumsum() - 1
    cut, left = np.where(is_split, tree.cut, MAX_BINS), np.where(
        is_split, new_indices[tree.left], new_indices
    )
    return _Tree(
        *(
            field[keep_mask]
            for field in (tree.feature * is_split, cut, left, tree.depth, tree.counts)
        )
    )


def _to_forest(trees: Sequence[_Tree], bins: Bins) -> Forest:
    """Concatenate the trees into a `Forest`. A tree with an empty bootstrap sample predicts probability 0.5."""
    sizes = [len(tree.left) for tree in trees]
    nodes = _Tree(*map(np.concatenate, zip(*trees)))
    offsets = np.cumsum([0, *sizes])
    is_split = nodes.cut < MAX_BINS
    left = nodes.left + np.repeat(offsets[:-1], sizes)
    weight = nodes.counts.sum(axis=1)
    return Forest(
        input_names=bins.input_names,
        starts=offsets,
        feature=nodes.feature,
        threshold=np.where(
            is_split, bins.upper_edges()[nodes.feature, nodes.cut * is_split], 0.0
        ),
        children=np.column_stack([left, left + is_split]),
        depth=nodes.depth,
        weight=weight.clip(1),
        share=np.where(weight > 0, nodes.counts[:, 1] / weight.clip(1), 0.5),
    )
