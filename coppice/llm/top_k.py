"""Exact top-k search by inner product with Fagin's threshold algorithm (Fagin, Lotem and Naor, PODS 2001).

Each shard of vectors is sorted once along every dimension. A query scans each sorted list in the direction given by its
sign in that dimension, and scores every vector it encounters. No unseen vector can score above the query's inner
product with the values at the current depth, so the search stops as soon as its k-th result exceeds that bound.

Every block of queries is paired with every shard, both of bounded size, and each pair returns k rows per query. Early
termination helps when a few dimensions dominate. With dense, evenly distributed vectors, nearly all are scored first.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from coppice.llm.batches import arrow_schema
from coppice.llm.frames import column, default_parallelism, deduplicate_by_id

SHARD_VALUES = 1 << 21
# Queries in a batch scan the lists together, sharing the sorted accesses and one matrix product per step.
_QUERY_BATCH_SIZE = 32
_INITIAL_DEPTH = 8
# By the Cauchy-Schwarz inequality, no sum overflows while the product of two vectors' norms is below these limits.
_SAFE_PRODUCT = {"long": 2.0**62, "double": 1e300}


class SortedLists:
    """Index holding, for each column of a matrix, the row indices in ascending order of that column."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.lists = np.argsort(vectors.T, axis=1).astype(np.int32)

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Return each query's top `k` rows (lowest index on ties), their scores, and the number of rows scored."""
        num_vectors = len(self.vectors)
        k = min(k, len(self.vectors))
        best_rows = np.full((len(queries), k), num_vectors)
        min_score = np.iinfo(np.int64).min + 1 if queries.dtype == np.int64 else -np.inf
        best_scores = np.full((len(queries), k), min_score, queries.dtype)
        seen = np.zeros(num_vectors, bool)
        active = np.arange(len(queries))
        depth = 0
        while len(active) and not seen.all():
            start = depth
            depth = min(max(2 * depth, _INITIAL_DEPTH), num_vectors)
            is_new = self._sorted_access(queries[active], start, depth) & ~seen
            seen |= is_new
            if is_new.any():
                rows = np.flatnonzero(is_new)
                top_idx, scores = _top_k_per_row(
                    _inner_products(queries[active], self.vectors[rows]), k
                )
                rows, scores = np.hstack([best_rows[active], rows[top_idx]]), np.hstack(
                    [best_scores[active], scores]
                )
                order = np.lexsort((rows, -scores))[:, :k]
                best_rows[active], best_scores[active] = (
                    np.take_along_axis(x, order, 1) for x in (rows, scores)
                )
            active = active[
                best_scores[active, -1] <= self._bound(queries[active], depth)
            ]
        return best_rows, best_scores, int(seen.sum())

    def _sorted_access(self, queries: np.ndarray, start: int, depth: int) -> np.ndarray:
        """Return a mask of the rows these queries scan between `start` and `depth`. At full depth, all rows are set."""
        mask = np.full(len(self.vectors), depth == len(self.vectors))
        mask[self.lists[:, ::-1][(queries > 0).any(0), start:depth]] = True
        mask[self.lists[(queries < 0).any(0), start:depth]] = True
        return mask

    def _bound(self, queries: np.ndarray, depth: int) -> np.ndarray:
        """Return an upper bound on unseen rows' scores, padded so floating-point error cannot stop a search early."""
        dimensions = np.arange(self.vectors.shape[1])
        high, low = (
            self.vectors[self.lists[:, idx], dimensions].astype(np.float64)
            for idx in (-depth, depth - 1)
        )
        terms = queries * np.where(queries > 0, high, low)
        return terms.sum(1) + 1e-12 * np.abs(terms).sum(1)


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    skip_own_id: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return `query_id`, 1-based `rank`, `vec_id` and `score` for up to `k` highest inner products per query.

    Scores are exact integers if both DataFrames hold integer vectors, otherwise doubles. Ties go to the smaller id.
    Shorter vectors, including empty ones, are zero-padded. A row is dropped if its id, its vector or a component is
    null, or a component is not finite. An error is raised if a returned score overflows its type. Duplicate ids are
    deduplicated by keeping the maximum vector. If either DataFrame is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    is_integral = all(
        isinstance(df.schema[vector_col].dataType.elementType, IntegralType)
        for df in (queries, vectors)
    )
    kind = "long" if is_integral else "double"
    queries, vectors = (
        _select_valid_vectors(df, id_col, vector_col, kind) for df in (queries, vectors)
    )
    num_blocks = _parts(queries, k)
    num_shards = max(
        _parts(vectors, k), math.ceil(default_parallelism(vectors) / num_blocks)
    )
    schema_ddl = f"query_id long, vec_id long, score {kind}, excess int"
    schema = arrow_schema(schema_ddl)
    safe_product = _SAFE_PRODUCT[kind]

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(block) or not len(shard):
            return schema.empty_table()
        shard = shard.sort_by("id")
        width = max(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (block, shard)
        )
        norm_groups = (
            _split_by_norm(table, width, safe_product) for table in (block, shard)
        )
        tables = []
        for (query_ids, query_matrix, max_query_norm), (
            vec_ids,
            vec_matrix,
            max_vec_norm,
        ) in product(*norm_groups):
            search_fn = (
                _top_k_by_threshold
                if max_query_norm * max_vec_norm < safe_product
                else _top_k_without_overflow
            )
            rows, scores, overflow_sign = search_fn(
                query_matrix, vec_matrix, k + skip_own_id
            )
            values = [
                np.repeat(query_ids, rows.shape[1]),
                vec_ids[rows.ravel()],
                scores.ravel(),
                overflow_sign.ravel(),
            ]
            tables.append(pa.table(values, schema=schema))
        return pa.concat_tables(tables)

    query_blocks = queries.select(
        "*",
        _hash_partition_id(num_blocks).alias("block"),
        _explode_partition_ids(num_shards).alias("shard"),
    )
    vector_shards = vectors.select(
        "*",
        _explode_partition_ids(num_blocks).alias("block"),
        _hash_partition_id(num_shards).alias("shard"),
    )
    candidates = (
        query_blocks.groupBy("block", "shard")
        .cogroup(vector_shards.groupBy("block", "shard"))
        .applyInArrow(search_shard, schema_ddl)
    )
    if skip_own_id:
        candidates = candidates.filter("query_id != vec_id")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(
            F.desc("excess"), F.desc("score"), "vec_id"
        )
    )
    overflow_msg = F.format_string(
        f"The product of vectors %d and %d does not fit a {kind}.", "query_id", "vec_id"
    )
    score = F.when(F.col("excess") == 0, F.col("score")).otherwise(
        F.raise_error(overflow_msg)
    )
    ranked = candidates.withColumn("rank", rank).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", score.alias("score"))


def _select_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, kind: str
) -> DataFrame:
    rows = df.select(
        column(id_col).cast("long").alias("id"),
        column(vector_col).cast(f"array<{kind}>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value.cast("double")) < math.inf)
    return deduplicate_by_id(rows, "id", "vector").filter(is_finite)


def _parts(rows: DataFrame, k: int) -> int:
    """Return the number of partitions needed for each to fit in a task, including its results and scores."""
    num_values = (
        rows.agg(F.sum(F.size("vector") + k + _QUERY_BATCH_SIZE)).first()[0] or 1
    )
    return math.ceil(num_values / SHARD_VALUES)


def _hash_partition_id(parts: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")


def _explode_partition_ids(parts: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))


def _to_matrix(rows: pa.Table, width: int) -> np.ndarray:
    values = pc.list_flatten(rows["vector"]).to_numpy()
    matrix = np.zeros((len(rows), width), values.dtype)
    matrix[
        np.arange(width) < pc.list_value_length(rows["vector"]).to_numpy()[:, None]
    ] = values
    return matrix


def _split_by_norm(
    rows: pa.Table, width: int, safe: float
) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """Split vectors into overflow-safe and large-norm groups. Return (ids, matrix, max norm) per non-empty group."""
    ids = rows["id"].to_numpy()
    matrix = _to_matrix(rows, width)
    with np.errstate(over="ignore"):
        norms = np.linalg.norm(matrix, axis=1)
    is_safe = norms < math.sqrt(safe)
    return [
        (ids[mask], matrix[mask], float(norms[mask].max()))
        for mask in (is_safe, ~is_safe)
        if mask.any()
    ]


def _top_k_by_threshold(
    queries: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return each query's top `k` rows, their scores, and all-zero overflow flags."""
    index = SortedLists(vectors)
    batches = np.array_split(queries, math.ceil(len(queries) / _QUERY_BATCH_SIZE))
    rows, scores, _ = zip(*(index.search(batch, k) for batch in batches))
    rows, scores = np.vstack(rows), np.vstack(scores)
    return rows, scores, np.zeros(rows.shape, np.int32)


def _top_k_without_overflow(
    queries: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Like `_top_k_by_threshold`, in arbitrary precision. Flag scores above or below the type's range with 1 or -1."""
    exact_type, limits = (
        (int, np.iinfo(np.int64))
        if queries.dtype == np.int64
        else (Fraction, np.finfo(np.float64))
    )
    to_exact = np.frompyfunc(exact_type, 1, 1)
    low = exact_type(limits.min)
    high = exact_type(limits.max)
    candidates = to_exact(vectors)
    rows = []
    scores = []
    for query in queries:
        products = candidates @ to_exact(query)
        rows.append(np.argsort(-products, kind="stable")[:k].copy())
        scores.append(products[rows[-1]])
    scores = np.vstack(scores)
    overflow_sign = (scores > high).astype(np.int32) - (scores < low)
    return (
        np.vstack(rows),
        np.clip(scores, low, high).astype(queries.dtype),
        overflow_sign,
    )


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products. Integers are multiplied as doubles when that is exact, as it is much faster."""
    score_bound = float(np.abs(queries.astype(np.float64)).sum(1).max()) * float(
        np.abs(vectors).max(initial=0)
    )
    if queries.dtype == np.int64 and score_bound < 2**52:
        return (queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(
            np.int64
        )
    return queries @ vectors.T


def _top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of each row's `k` highest scores, unsorted. Ties go to the lowest index."""
    k = min(k, scores.shape[1])
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    above = scores > kth_score
    tied = scores == kth_score
    selected = above | (tied & (np.cumsum(tied, 1) <= k - above.sum(1, keepdims=True)))
    return np.nonzero(selected)[1].reshape(-1, k), scores[selected].reshape(-1, k)
