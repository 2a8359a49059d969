"""Exact top-k inner product search using one KD-tree per shard.

Each query first searches a single shard. Its k-th best score there is sent to all other shards as
a threshold, pruning nodes whose bounding boxes cannot reach it. Queries traverse a tree in
batches, with pruning applied to each query individually.
"""

import heapq
import math
from collections.abc import Callable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from floodgauge.llm import vectors
from floodgauge.llm.best_matches import (
    ROUNDING_MARGIN,
    TopKMatches,
    VectorSet,
    select_top_k_candidates,
)
from floodgauge.llm.visits import SHARD_COLUMN, union_index_and_queries, search_shards
from floodgauge.workspace import store_pass

# Squared norm limit for each score type, below which inner products cannot overflow.
SAFE_SQUARED_LENGTH = {"bigint": 9.2e18, "double": 1e300}


class Split(NamedTuple):
    """An internal node with two children and their bounding boxes (maxima, then minima)."""

    corners: np.ndarray
    halves: tuple["Split | slice", "Split | slice"]


class KdTree:
    """A KD-tree that splits at the median of the widest axis and stores tight bounding boxes."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_rows: int):
        self.ids, self.points = ids.copy(), points.copy()
        self.extent = np.abs(points).max(axis=0).astype(np.float64)
        self.root, _ = self._grow(0, len(ids), leaf_rows)

    def _grow(
        self, start: int, end: int, leaf_rows: int
    ) -> tuple[Split | slice, np.ndarray]:
        rows = slice(start, end)
        maxes = self.points[rows].max(axis=0)
        mins = self.points[rows].min(axis=0)
        bbox = np.concatenate([maxes, mins])
        if end - start <= leaf_rows:
            return rows, bbox
        middle = (start + end) // 2
        order = np.argpartition(
            self.points[rows, (maxes - mins).argmax()], middle - start
        )
        self.ids[rows], self.points[rows] = (
            self.ids[rows][order],
            self.points[rows][order],
        )
        left = self._grow(start, middle, leaf_rows)
        right = self._grow(middle, end, leaf_rows)
        children, child_bboxes = zip(left, right)
        return Split(np.array(child_bboxes, np.float64), children), bbox

    def best_leaves(
        self,
        queries: np.ndarray,
        may_improve: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield ``(leaf, active query indices, bounds)`` in descending order of upper bound.

        Each bound caps the score of any point in a node. ``may_improve(query_indices, bounds)`` is
        called when a node is dequeued, so matches from earlier leaves can prune later nodes.
        """
        signed_parts = np.hstack([queries.clip(min=0), queries.clip(max=0)]).astype(
            np.float64
        )
        margins = ROUNDING_MARGIN * (np.abs(queries) @ self.extent)
        tiebreaker = count()
        all_indices = np.arange(len(queries))
        queue = [
            (
                -math.inf,
                next(tiebreaker),
                self.root,
                all_indices,
                np.full(len(queries), math.inf),
            )
        ]
        while queue:
            _, _, node, query_indices, bounds = heapq.heappop(queue)
            if not (active_mask := may_improve(query_indices, bounds)).any():
                continue
            query_indices = query_indices[active_mask]
            if isinstance(node, slice):
                yield node, query_indices, bounds[active_mask]
            else:
                child_bounds = (
                    node.corners @ signed_parts[query_indices].T
                    + margins[query_indices]
                )
                for bounds, child in zip(child_bounds, node.halves):
                    heapq.heappush(
                        queue,
                        (
                            -bounds.max(),
                            -next(tiebreaker),
                            child,
                            query_indices,
                            bounds,
                        ),
                    )

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        kth: np.ndarray | float,
    ) -> list[tuple]:
        """Return up to ``k`` top ``(query id, id, score)`` per query, scoring at least its ``kth``."""
        top_k = TopKMatches(
            VectorSet(query_ids, queries.astype(np.float64, copy=False)),
            VectorSet(self.ids, self.points.astype(np.float64, copy=False)),
            k,
            lambda query_indices, rows: np.vecdot(
                queries[query_indices], self.points[rows]
            ),
            kth,
        )
        for rows, query_indices, _ in self.best_leaves(queries, top_k.may_improve):
            top_k.offer(query_indices, rows)
        return list(top_k)


def quantise(vector: str | Column, scale: int) -> Column:
    """Compute ``floor(scale * x)`` per component, cast to double; non-finite values become null."""
    return F.transform(
        vector,
        lambda x: F.when(vectors.is_finite(x), F.floor(x.cast("double") * scale)),
    )


def top_inner_products(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 5,
    leaf_rows: int = 256,
    shard_values: int = 2**22,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find each query's exact top ``k`` matches by inner product, breaking ties by smaller id.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, which is a long if both inputs hold
    integers and a double otherwise. Rows are hash-partitioned by id into shards of about
    ``shard_values`` components, so a frequent vector does not cause skew.

    A query never matches a row with the same id. Rows with a null id are dropped, as are vectors
    that are null or empty, contain a null or non-finite component, have a norm that could overflow
    the score type, or differ from the corpus's most common dimension. Zero vectors are kept.
    Rows are deduplicated, other columns are ignored, and the result is empty if either input is.
    """
    if k < 1 or leaf_rows < 1:
        raise ValueError("k and leaf_rows must be positive")
    spark = corpus.sparkSession
    valid_dfs = [
        vectors.select_valid_vectors(df, id_column, vector_column)
        for df in (corpus, queries)
    ]
    is_integral = all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        for df in valid_dfs
    )
    score_type, dtype = ("bigint", np.int64) if is_integral else ("double", np.float64)
    corpus, queries = (
        df.where(_squared_length() < SAFE_SQUARED_LENGTH[score_type])
        for df in valid_dfs
    )
    dimension, total_rows = vectors.most_common_dimension(corpus)
    if not total_rows:
        return spark.createDataFrame(
            [], vectors.RANKED_MATCHES_SCHEMA.format(score=score_type)
        )

    num_shards = max(
        math.ceil(total_rows * dimension / shard_values),
        spark.sparkContext.defaultParallelism,
    )
    hash_shard = F.pmod(F.xxhash64("id"), F.lit(num_shards))
    index_df = corpus.where(F.size("vector") == dimension).withColumn(
        SHARD_COLUMN, hash_shard
    )
    queries = store_pass(
        queries.where(F.size("vector") == dimension).dropDuplicates(["id"])
    )

    def find_matches(routed_queries_df: DataFrame) -> DataFrame:
        return search_shards(
            union_index_and_queries(index_df, routed_queries_df),
            num_shards,
            lambda index_batch, query_batches: _search_tree(
                index_batch, query_batches, k, leaf_rows, dtype
            ),
            vectors.MATCHES_SCHEMA.format(score=score_type),
        )

    null_threshold = F.lit(None).cast(score_type)
    initial_matches_df = store_pass(
        find_matches(
            queries.withColumns({SHARD_COLUMN: hash_shard, "kth": null_threshold})
        )
    )
    thresholds_df = initial_matches_df.groupBy(F.col("query_id").alias("id")).agg(
        F.when(F.count("*") == k, F.min("score")).alias("kth")
    )
    fanout_queries_df = (
        queries.join(thresholds_df, "id", "left")
        .withColumn(
            SHARD_COLUMN, F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
        )
        .where(F.col(SHARD_COLUMN) != hash_shard)
    )
    return vectors.rank_top_k(
        initial_matches_df.unionByName(find_matches(fanout_queries_df)), k
    )


def _squared_length() -> Column:
    return F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _search_tree(
    index_batch: pa.RecordBatch,
    query_batches: Iterator[pa.RecordBatch],
    k: int,
    leaf_rows: int,
    dtype,
) -> Iterator[tuple]:
    ids = index_batch["id"].to_numpy()
    points = vectors.to_matrix(index_batch["vector"], dtype)
    candidates = select_top_k_candidates(ids, points, k)
    tree = KdTree(ids[candidates], points[candidates], leaf_rows)
    for batch in query_batches:
        kth = (
            batch["kth"].cast(pa.float64(), safe=False).fill_null(-math.inf).to_numpy()
        )
        queries = vectors.to_matrix(batch["vector"], dtype)
        yield from tree.search(batch["id"].to_numpy(), queries, k, kth)
