"""A fitted random forest stored as flat arrays for compact broadcasting and fast batch scoring."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maximum nodes to collect or broadcast at once (about 250 MB). The largest forest in the search space has 307,050.
MAX_NODES = 5_000_000


class Forest(NamedTuple):
    """The concatenated nodes of all trees; `starts` holds each tree's root offset, followed by the total node count.

    A row goes to `children[node, 0]` if its value at index `feature[node]` is at most `threshold[node]`, otherwise to
    `children[node, 1]`. A leaf's children point to itself. `weight` is the number of training rows that reached the
    node, and `share` is the fraction of those in class 1.
    """

    input_names: tuple[str, ...]
    starts: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    depth: np.ndarray
    weight: np.ndarray
    share: np.ndarray

    @classmethod
    def from_nodes(cls, nodes: pa.Table, input_names: Sequence[str]) -> Forest:
        """Build a forest from the tree table's nodes, one per row, ordered by tree and `position` within the tree."""
        starts = np.append(
            np.flatnonzero(nodes["position"].to_numpy() == 0), len(nodes)
        )
        sizes = np.diff(starts)

        def column(name: str) -> np.ndarray:
            return nodes[name].fill_null(0).to_numpy()

        is_split = nodes["feature"].is_valid().to_numpy()
        feature_idx = pc.index_in(nodes["feature"], pa.array(input_names))
        if feature_idx.null_count != nodes["feature"].null_count:
            raise ValueError(
                "A tree splits on an input that is not in the model's signature."
            )
        child_idx = (
            np.column_stack([column("left_pos"), column("right_pos")])
            + np.repeat(starts[:-1], sizes)[:, None]
        )
        children = np.where(
            is_split[:, None], child_idx, np.arange(len(nodes))[:, None]
        )

        depth = np.zeros(len(nodes), dtype=np.int32)
        frontier = starts[:-1]
        while (frontier := frontier[is_split[frontier]]).size:
            depth[children[frontier]] = depth[frontier, None] + 1
            frontier = children[frontier].ravel()
        return cls(
            input_names=tuple(input_names),
            starts=starts,
            feature=feature_idx.fill_null(0).to_numpy().astype(np.intp),
            threshold=column("threshold"),
            children=children,
            depth=depth,
            weight=column("weight"),
            share=column("class1_share"),
        )

    def to_nodes(self) -> pa.ListArray:
        """Serialize the forest to the tree table's `nodes` column, in tree order."""
        is_leaf = ~self.splits
        child_pos = (
            self.children - np.repeat(self.starts[:-1], np.diff(self.starts))[:, None]
        ).astype(np.int32)
        fields = {
            "feature": pa.array(self.input_names).take(
                pa.array(self.feature, mask=is_leaf)
            ),
            "threshold": pa.array(self.threshold, mask=is_leaf),
            "left_pos": pa.array(child_pos[:, 0], mask=is_leaf),
            "right_pos": pa.array(child_pos[:, 1], mask=is_leaf),
            "weight": pa.array(self.weight),
            "class1_share": pa.array(self.share),
        }
        return pa.ListArray.from_arrays(
            self.starts, pa.StructArray.from_arrays(list(fields.values()), list(fields))
        )

    @property
    def tree_count(self) -> int:
        return len(self.starts) - 1

    @property
    def splits(self) -> np.ndarray:
        """Boolean mask of the internal (non-leaf) nodes."""
        return self.children[:, 0] != np.arange(len(self.children))

    def votes(self, inputs: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each tree's class 1 probabilities for the rows of `inputs`."""
        values = inputs.T.ravel()
        children = self.children.ravel()
        row_idx = np.arange(len(inputs))
        column_offsets = self.feature * len(inputs)
        for root, tree_depth in zip(
            self.starts, np.maximum.reduceat(self.depth, self.starts[:-1])
        ):
            node = np.full(len(inputs), root)
            for _ in range(tree_depth):
                goes_right = take(values, take(column_offsets, node) + row_idx) > take(
                    self.threshold, node
                )
                node = take(children, node + node + goes_right)
            yield take(self.share, node)

    def probability(self, inputs: np.ndarray) -> np.ndarray:
        """Return each row's class 1 probability as the unweighted mean over all trees."""
        return sum(self.votes(inputs)) / self.tree_count


def take(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values by index. Indices are always in range, so use clipping, NumPy's cheapest bounds-handling mode."""
    return values.take(indices, mode="clip")
