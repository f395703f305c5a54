"""Connected components by hooking and pointer jumping, in a logarithmic number of iterations.

High-degree nodes only go through `min` aggregations and joins of materialized tables, so skew is handled by map-side
aggregation or adaptive query execution. Each iteration is materialized to truncate the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.llm.frames import default_parallelism, stored

_EDGES_PER_TASK = 1 << 20


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest ID in its component. Roots are omitted."""
    edges = stored(_normalize_edges(raw_edges.toDF("low", "high")))
    levels = []
    while num_edges := edges.count():
        num_partitions = max(num_edges // _EDGES_PER_TASK, default_parallelism(edges))
        parents = edges.groupBy(F.col("high").alias("node")).agg(
            F.min("low").alias("root")
        )
        levels.append(_compress_paths(parents, num_partitions))
        contracted_edges = relabel_with_roots(
            relabel_with_roots(edges, "low", levels[-1]), "high", levels[-1]
        )
        edges = stored(_normalize_edges(contracted_edges).coalesce(num_partitions))

    roots = levels.pop() if levels else edges.toDF("node", "root")
    for level in reversed(levels):
        roots = stored(relabel_with_roots(level, "root", roots).unionByName(roots))
    return roots


def relabel_with_roots(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    """Replace each node in `node_col` with its root."""
    joined_df = df.join(roots.toDF(node_col, "new_root"), node_col, "left")
    return joined_df.withColumn(node_col, F.coalesce("new_root", node_col)).select(
        df.columns
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("low != high").selectExpr(
        "least(low, high) AS low", "greatest(low, high) AS high"
    )


def _compress_paths(forest: DataFrame, num_partitions: int) -> DataFrame:
    """Point every node of a forest at the root of its tree, halving the depth on each iteration."""
    while True:
        forest = stored(forest.coalesce(num_partitions))
        if (
            forest.join(forest.selectExpr("node AS root"), "root", "left_semi")
            .coalesce(num_partitions)
            .isEmpty()
        ):
            return forest
        forest = relabel_with_roots(forest, "root", forest)
