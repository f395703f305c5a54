"""Per-partition aggregation for a correlation matrix. One matrix product replaces hundreds of SQL aggregates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SCHEMA = (
    "a bigint, b bigint, rows bigint, mean_a double, mean_b double, moment_aa double, moment_bb double, "
    "moment_ab double, min_a double, min_b double, max_a double, max_b double"
)


def compute_comoments(
    batches: Iterator[pa.RecordBatch], num_cols: int
) -> Iterator[pa.RecordBatch]:
    """Reduce a partition of `num_cols` double columns to one row per ordered pair of columns.

    Entry [a, b] of each matrix describes column a over the rows where both a and b are finite. Central moments are
    merged with the Chan-Golub-LeVeque update, which avoids precision loss when means are large.
    """
    counts = np.zeros((num_cols, num_cols), dtype=np.int64)
    mean, m2, comoments = np.zeros((3, num_cols, num_cols))
    mins = np.full((num_cols, num_cols), np.inf)
    maxs = np.full((num_cols, num_cols), -np.inf)
    for finite_mask, block in _group_by_finite_mask(batches):
        pairs = np.ix_(finite_mask, finite_mask)
        block_mean = block.mean(axis=0)
        gram = (block - block_mean).T @ (block - block_mean)
        delta = block_mean[:, None] - mean[pairs]
        block_weight = len(block) / (counts[pairs] + len(block))
        m2[pairs] += (
            np.diag(gram)[:, None] + delta * delta * counts[pairs] * block_weight
        )
        comoments[pairs] += gram + delta * delta.T * counts[pairs] * block_weight
        mean[pairs] += delta * block_weight
        counts[pairs] += len(block)
        mins[pairs] = np.minimum(mins[pairs], block.min(axis=0)[:, None])
        maxs[pairs] = np.maximum(maxs[pairs], block.max(axis=0)[:, None])
    matrices = [
        *np.indices(counts.shape),
        counts,
        mean,
        mean.T,
        m2,
        m2.T,
        comoments,
        mins,
        mins.T,
        maxs,
        maxs.T,
    ]
    yield pa.record_batch(
        [matrix.ravel() for matrix in matrices],
        [field.split()[0] for field in SCHEMA.split(",")],
    )


def _group_by_finite_mask(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group each batch's rows by which columns are finite, and yield each group's column mask and finite values."""
    for batch in batches:
        values = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        is_finite = np.isfinite(values)
        masks = np.packbits(is_finite, axis=1)
        keys = masks.view(f"V{masks.shape[1]}").ravel()
        _, first_indices, group_ids = np.unique(
            keys, return_index=True, return_inverse=True
        )
        for group_id, first_idx in enumerate(first_indices):
            yield is_finite[first_idx], values[group_ids == group_id][
                :, is_finite[first_idx]
            ]
