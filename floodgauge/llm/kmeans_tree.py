"""Approximate nearest neighbour search by cosine similarity using a hierarchical k-means tree.

The tree is fitted on a bounded sample and every row is assigned to a leaf. Queries probe leaves
in best-bin-first order (Muja and Lowe, "Scalable Nearest Neighbor Algorithms for High
Dimensional Data"). The number of probes is calibrated against exact search on a query sample.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from floodgauge.llm import vectors
from floodgauge.llm.batches import map_batches
from floodgauge.llm.best_matches import TopKMatches, VectorSet, select_top_k_candidates
from floodgauge.llm.frames import bounded_sample
from floodgauge.llm.ranges import array_literal
from floodgauge.llm.visits import SHARD_COLUMN, union_index_and_queries, search_shards
from floodgauge.session import shuffle_partitions
from floodgauge.workspace import store_pass

LLOYD_PASSES = 10
WIDENING = 1.1


class Branch(NamedTuple):
    """An internal node with one centroid per child. Each child is a branch or a leaf id."""

    centres: np.ndarray
    children: list["Branch | int"]

    def distances(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the squared distances from unit vectors to the centroids."""
        return (
            1
            - 2 * unit_vectors @ self.centres.T
            + np.vecdot(self.centres, self.centres)
        )


class KMeansTree:
    """Hierarchical k-means over unit vectors, split until leaves have at most ``leaf_size``."""

    def __init__(
        self, unit_vectors: np.ndarray, branching: int, leaf_size: float, seed: int
    ):
        self.leaves = 0
        unique_vectors = np.unique(unit_vectors, axis=0)
        self.root = self._grow(
            unique_vectors, branching, leaf_size, np.random.default_rng(seed)
        )

    def _grow(
        self, points: np.ndarray, branching: int, leaf_size: float, rng
    ) -> Branch | int:
        num_clusters = min(branching, math.ceil(len(points) / leaf_size))
        clusters = _fit_kmeans(points, num_clusters, rng) if num_clusters > 1 else []
        if len(clusters) < 2:
            self.leaves += 1
            return self.leaves - 1
        children = [
            self._grow(cluster, branching, leaf_size, rng) for cluster in clusters
        ]
        return Branch(
            np.array([cluster.mean(axis=0) for cluster in clusters]), children
        )

    def leaves_of(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by following the nearest centroid at every level."""
        leaves = np.zeros(len(unit_vectors), np.int32)
        stack = [(self.root, np.arange(len(unit_vectors)))]
        while stack:
            node, rows = stack.pop()
            if isinstance(node, Branch):
                nearest = node.distances(unit_vectors[rows]).argmin(axis=1)
                stack += [
                    (node.children[c], rows[nearest == c]) for c in np.unique(nearest)
                ]
            else:
                leaves[rows] = node
        return leaves

    def best_bins(self, unit_vector: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, backtracking to the nearest unexplored node."""
        tiebreaker = count()
        queue = [(0.0, next(tiebreaker), self.root)]
        while queue:
            *_, node = heapq.heappop(queue)
            while isinstance(node, Branch):
                candidates = list(
                    zip(node.distances(unit_vector).tolist(), tiebreaker, node.children)
                )
                nearest = min(candidates)
                for candidate in candidates:
                    if candidate is not nearest:
                        heapq.heappush(queue, candidate)
                node = nearest[-1]
            yield node


def _fit_kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    centroids = points[rng.choice(len(points), num_clusters, replace=False)]
    for _ in range(LLOYD_PASSES):
        labels = Branch(centroids, []).distances(points).argmin(axis=1)
        clusters = [points[labels == label] for label in np.unique(labels)]
        centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    return clusters


class _Points:
    """Double-precision vectors, each scaled by a power of two, which preserves cosine similarity."""

    def __init__(self, column: pa.ListArray):
        values = vectors.to_matrix(column, np.float64)
        self.values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.lengths = np.sqrt(np.vecdot(self.values, self.values))

    @property
    def directions(self) -> np.ndarray:
        return self.values / self.lengths[:, None]

    def cosines(
        self, queries: "_Points", query_indices: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Compute cosines pair by pair, as a matrix product could score equal vectors differently."""
        dot_products = np.vecdot(self.values[rows], queries.values[query_indices])
        return dot_products / (self.lengths[rows] * queries.lengths[query_indices])


class Calibration(NamedTuple):
    """The number of leaves to probe and the recall measured at that setting."""

    leaf_visits: int
    recall: float


@dataclass(frozen=True)
class KMeansIndex:
    """An index of all valid rows and their ``leaf``, materialised in the shared folder.

    Leaves are laid out contiguously and split into shards of about ``shard_rows`` rows, so small
    leaves share a task and an oversized leaf is spread over as many tasks as it needs.
    """

    tree: Broadcast
    rows: DataFrame
    width: int
    leaf_sizes: np.ndarray
    shard_rows: int

    @classmethod
    def build(
        cls,
        corpus: DataFrame,
        branching: int = 16,
        leaf_rows: int = 64,
        sample_rows: int = 32_768,
        shard_values: int = 2**22,
        seed: int = 0,
    ) -> "KMeansIndex | None":
        """Index the output of ``select_cosine_vectors``, or return None if it is empty.

        The tree is fitted on at most ``sample_rows`` vectors, which also bounds its size. It
        targets ``leaf_rows`` rows per leaf. A shard holds up to about ``shard_values`` components.
        """
        dimension, total_rows = vectors.most_common_dimension(corpus)
        if not total_rows:
            return None
        corpus = corpus.where(F.size("vector") == dimension)
        sample = bounded_sample(corpus, F.col("id"), sample_rows, seed).toArrow()
        sample = sample if len(sample) else corpus.limit(sample_rows).toArrow()
        leaf_size = max(leaf_rows * len(sample) / total_rows, 8)
        unit_vectors = _Points(sample["vector"].combine_chunks()).directions
        sc = corpus.sparkSession.sparkContext
        tree = sc.broadcast(KMeansTree(unit_vectors, branching, leaf_size, seed))

        @F.arrow_udf("int")
        def assign_leaf_udf(column: pa.Array) -> pa.Array:
            return pa.array(tree.value.leaves_of(_Points(column).directions))

        index_df = store_pass(corpus.withColumn("leaf", assign_leaf_udf("vector")))
        leaf_sizes = np.zeros(tree.value.leaves, np.int64)
        for leaf, size in index_df.groupBy("leaf").count().collect():
            leaf_sizes[leaf] = size
        shard_rows = min(shard_values / dimension, total_rows / sc.defaultParallelism)
        return cls(tree, index_df, dimension, leaf_sizes, math.ceil(shard_rows))

    def calibrate(
        self, queries: DataFrame, k: int, recall: float, sample_rows: int
    ) -> Calibration:
        """Increase the probe count until a sample of up to ``sample_rows`` queries meets ``recall``.

        Ground truth comes from one exact pass over the index. The measured recall must exceed the
        target by two standard errors, so that it generalises to the remaining queries.
        """
        sample = bounded_sample(
            self._fitting(queries), F.col("id"), sample_rows
        ).toArrow()
        ground_truth_leaves = (
            self._leaves_of_true_neighbours(sample, k) if len(sample) else {}
        )
        if not ground_truth_leaves:
            return Calibration(1, 1.0)
        unit_vectors = _Points(sample["vector"].combine_chunks()).directions
        probe_ranks = [
            np.argsort(list(self.tree.value.best_bins(unit_vector)))[
                ground_truth_leaves[query_id]
            ]
            for query_id, unit_vector in zip(sample["id"].to_pylist(), unit_vectors)
            if query_id in ground_truth_leaves
        ]
        num_probes = 1
        while True:
            recalls = np.array([np.mean(ranks < num_probes) for ranks in probe_ranks])
            if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= recall:
                return Calibration(
                    min(num_probes, self.tree.value.leaves), float(recalls.mean())
                )
            num_probes = math.ceil(num_probes * WIDENING)

    def search(self, queries: DataFrame, k: int, num_probes: int) -> DataFrame:
        """Return the ``k`` nearest rows in the first ``num_probes`` leaves of each query.

        A query probes additional leaves if those hold fewer than ``k`` other rows.
        """
        leaf_offsets = np.cumsum(self.leaf_sizes) - self.leaf_sizes
        offset, size = (
            F.get(array_literal(values.tolist(), LongType()), F.col("leaf"))
            for values in (leaf_offsets, self.leaf_sizes)
        )
        position = offset + F.pmod(F.xxhash64("id"), size)
        index_df = self.rows.withColumn(
            SHARD_COLUMN, F.floor(position / self.shard_rows)
        )
        routed_queries_df = self._route(
            self._fitting(queries), leaf_offsets, k, num_probes
        )
        matches_df = search_shards(
            union_index_and_queries(index_df, routed_queries_df),
            math.ceil(self.leaf_sizes.sum() / self.shard_rows),
            lambda index_batch, query_batches: _scan_leaves(
                index_batch, query_batches, k
            ),
            vectors.MATCHES_SCHEMA.format(score="double"),
        )
        return vectors.rank_top_k(matches_df, k)

    def _fitting(self, queries: DataFrame) -> DataFrame:
        """Filter queries to the index's dimension and deduplicate them by id.

        The partition count is fixed because routing is expensive relative to the data size.
        """
        repartitioned_df = queries.repartition(
            shuffle_partitions(queries.sparkSession), "id"
        )
        return repartitioned_df.where(F.size("vector") == self.width).dropDuplicates(
            ["id"]
        )

    def _route(
        self, queries: DataFrame, leaf_offsets: np.ndarray, k: int, num_probes: int
    ) -> DataFrame:
        """Return one row per query and target shard, listing the leaves to probe in that shard."""
        tree = self.tree
        leaf_sizes = self.leaf_sizes.tolist()
        shards_by_leaf = [
            range(
                offset // self.shard_rows, math.ceil((offset + size) / self.shard_rows)
            )
            for offset, size in zip(leaf_offsets.tolist(), leaf_sizes)
        ]

        def select_leaves(unit_vector: np.ndarray) -> list[int]:
            ranked_leaves = tree.value.best_bins(unit_vector)
            leaves = list(islice(ranked_leaves, num_probes))
            while sum(leaf_sizes[leaf] for leaf in leaves) <= k and len(leaves) < len(
                leaf_sizes
            ):
                leaves.append(next(ranked_leaves))
            return leaves

        def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for batch in batches:
                points = _Points(batch["vector"])
                for query_id, values, unit_vector in zip(
                    batch["id"].to_pylist(), points.values, points.directions
                ):
                    leaves_by_shard: dict[int, list[int]] = {}
                    for leaf in select_leaves(unit_vector):
                        for shard in shards_by_leaf[leaf]:
                            leaves_by_shard.setdefault(shard, []).append(leaf)
                    for shard, leaves in leaves_by_shard.items():
                        yield shard, query_id, values, np.array(leaves, np.int32)

        schema = (
            f"{SHARD_COLUMN} bigint, id bigint, query array<double>, leaves array<int>"
        )
        return map_batches(queries, route_queries, schema)

    def _leaves_of_true_neighbours(
        self, sample: pa.Table, k: int
    ) -> dict[int, list[int]]:
        broadcast_queries = self.rows.sparkSession.sparkContext.broadcast(
            (sample["id"].to_numpy(), _Points(sample["vector"].combine_chunks()))
        )

        def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            query_ids, queries = broadcast_queries.value
            for batch in batches:
                index = _LeafIndex(batch, k)
                top_k = index.best_matches(query_ids, queries)
                top_k.offer(np.arange(len(query_ids)), slice(0, len(index.leaves)))
                leaf_by_id = dict(zip(index.side.ids.tolist(), index.leaves.tolist()))
                yield from ((*match, leaf_by_id[match[1]]) for match in top_k)

        matches_df = map_batches(
            self.rows,
            search_exact,
            vectors.MATCHES_SCHEMA.format(score="double, leaf int"),
        )
        leaves_df = (
            vectors.rank_top_k(matches_df, k)
            .groupBy("query_id")
            .agg(F.collect_list("leaf"))
        )
        return dict(leaves_df.collect())


class _LeafIndex:
    """The top-``k`` candidates from a batch of indexed rows, sorted by leaf."""

    def __init__(self, rows: pa.RecordBatch, k: int):
        values = vectors.to_matrix(rows["vector"], np.float64)
        rows = rows.take(
            select_top_k_candidates(rows["id"].to_numpy(), values, k)
        ).sort_by("leaf")
        self.k = k
        self.points = _Points(rows["vector"])
        self.leaves = rows["leaf"].to_numpy()
        self.side = VectorSet(rows["id"].to_numpy(), self.points.directions)

    def best_matches(self, query_ids: np.ndarray, queries: _Points) -> TopKMatches:
        exact_score_fn = partial(self.points.cosines, queries)
        return TopKMatches(
            VectorSet(query_ids, queries.directions), self.side, self.k, exact_score_fn
        )


def _scan_leaves(
    index_batch: pa.RecordBatch, query_batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[tuple]:
    """Scan each leaf once per batch, scoring all the queries routed to it."""
    index = _LeafIndex(index_batch, k)
    for batch in query_batches:
        top_k = index.best_matches(batch["id"].to_numpy(), _Points(batch["query"]))
        probed_leaves = batch["leaves"].flatten().to_numpy()
        leaf_order = np.argsort(probed_leaves, kind="stable")
        parent_indices = batch["leaves"].value_parent_indices().to_numpy()[leaf_order]
        leaves, group_offsets = np.unique(probed_leaves[leaf_order], return_index=True)
        for leaf, query_indices in zip(
            leaves, np.split(parent_indices, group_offsets[1:])
        ):
            top_k.offer(
                query_indices, slice(*np.searchsorted(index.leaves, [leaf, leaf + 1]))
            )
        yield from top_k


def select_cosine_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select ``id`` and ``vector`` for rows with a valid, non-zero vector."""
    valid_df = vectors.select_valid_vectors(rows, id_column, vector_column)
    return valid_df.where(F.exists("vector", lambda component: component != 0))


def approximate_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.95,
    calibration_queries: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    **index_settings: int,
) -> DataFrame:
    """Find each query's approximate top ``k`` by cosine similarity, breaking ties by smaller id.

    Returns ``query_id``, ``rank``, ``vec_id``, the exact ``score``, and the ``leaf_visits`` and
    ``calibrated_recall`` of the search. ``index_settings`` are passed to ``KMeansIndex.build``.

    A query never matches a row with the same id. Rows with a null id are dropped, as are vectors
    that are null, empty or zero, contain a null or non-finite component, or differ from the
    corpus's most common dimension. Rows are deduplicated, other columns are ignored, and the
    result is empty if either input is.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and recall above 0 and at most 1")
    index = KMeansIndex.build(
        select_cosine_vectors(corpus, id_column, vector_column), **index_settings
    )
    if index is None:
        neighbours_df = corpus.sparkSession.createDataFrame(
            [], vectors.RANKED_MATCHES_SCHEMA.format(score="double")
        )
        calibration = Calibration(0, 1.0)
    else:
        valid_queries_df = store_pass(
            select_cosine_vectors(queries, id_column, vector_column)
        )
        calibration = index.calibrate(valid_queries_df, k, recall, calibration_queries)
        neighbours_df = index.search(valid_queries_df, k, calibration.leaf_visits)
    return neighbours_df.select(
        "*",
        F.lit(calibration.leaf_visits).alias("leaf_visits"),
        F.lit(calibration.recall).alias("calibrated_recall"),
    )
