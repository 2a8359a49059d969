"""Exact Hamming-distance search over 64-bit fingerprints using vantage-point trees.

A small tree fitted on a sample partitions the fingerprints into shards, and each shard builds a
deeper local tree. A fingerprint near a boundary is also sent as a query to the shards across it.
By the triangle inequality, no other shard or branch can contain a match (Yianilos, "Data Structures
and Algorithms for Nearest Neighbor Search in General Metric Spaces").

Tree levels cycle through lanes (bit ranges), each measuring distance within one lane. Lanes are
disjoint, so their lower bounds add up: crossing one boundary reduces a query's remaining distance
budget for the next.
"""

import math
import pickle
from collections.abc import Iterator
from functools import cache
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodgauge.llm.batches import map_batches
from floodgauge.llm.frames import bounded_sample
from floodgauge.llm.visits import SHARD_COLUMN, IS_QUERY_COLUMN, search_shards

LEAF_ROWS = 128
LANE_BITS = 16
SAMPLE_ROWS_PER_SHARD = 256
QUERIES_PER_COMPARISON = 2048
BATCHES_PER_SEARCH = 32


def hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the number of differing bits between signed 64-bit values."""
    return np.bitwise_count((left ^ right).view(np.uint64))


def lane_distances(points: np.ndarray, vantage: np.int64, lane: int) -> np.ndarray:
    """Return Hamming distances over the ``LANE_BITS`` bits starting at bit offset ``lane``."""
    return np.bitwise_count(((points ^ vantage) >> lane) & (2**LANE_BITS - 1))


class Ball(NamedTuple):
    """An internal tree node.

    Points within ``radius`` of ``vantage`` go to ``inside``. An integer child is a leaf id.
    """

    vantage: np.int64
    lane: int
    radius: int
    inside: "Ball | int"
    outside: "Ball | int"


@cache
def _crossing_lower_bounds(lane: int, radius: int) -> np.ndarray:
    """Return lower bounds for the inside and outside branches, by distance to the vantage point."""
    margins = np.arange(LANE_BITS + 1) - radius
    return (2 ** np.array([margins, 1 - margins]).clip(0, LANE_BITS) - 1) << lane


def build_tree(
    points: np.ndarray, leaf_rows: float
) -> tuple[Ball | int, list[np.ndarray]]:
    """Build a tree over distinct ``points`` and return it with the point indices of each leaf."""
    leaves: list[np.ndarray] = []
    rng = np.random.default_rng(0)

    def build_subtree(indices: np.ndarray, lane: int) -> Ball | int:
        if len(indices) <= max(leaf_rows, 1):
            leaves.append(indices)
            return len(leaves) - 1
        vantage = points[rng.choice(indices)]
        next_lane = (lane + LANE_BITS) % 64
        distances = lane_distances(points[indices], vantage, lane)
        if not distances.any():
            return build_subtree(indices, next_lane)
        cumulative_counts = np.cumsum(np.bincount(distances))[:-1]
        radius = int(np.abs(cumulative_counts - len(indices) / 2).argmin())
        halves = indices[distances <= radius], indices[distances > radius]
        return Ball(
            vantage, lane, radius, *(build_subtree(half, next_lane) for half in halves)
        )

    return build_subtree(np.arange(len(points)), 0), leaves


def find_candidate_leaves(
    tree: Ball | int,
    queries: np.ndarray,
    max_distance: int,
    lower_bounds: np.ndarray | None = None,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (leaf id, query indices, lower bounds) for leaves that may be within ``max_distance``.

    Lower bounds are unary-encoded: the number of low bits set in each lane is the minimum distance
    in that lane from the query to a branch. ``|`` therefore takes the larger of two bounds, a
    popcount sums the lanes, and zero means that the query falls within the branch.

    Passing the queries' initial ``lower_bounds`` makes this a self-join: when a node separates two
    points, only the inside point searches for the outside one.
    """
    is_self_join = lower_bounds is not None
    stack = [
        (
            tree,
            np.arange(len(queries)),
            lower_bounds if is_self_join else np.zeros_like(queries),
        )
    ]
    while stack:
        node, query_indices, lower_bounds = stack.pop()
        if not isinstance(node, Ball):
            yield node, query_indices, lower_bounds
            continue
        distances = lane_distances(queries[query_indices], node.vantage, node.lane)
        bound_tables = _crossing_lower_bounds(node.lane, node.radius)
        for branch, bound_table in zip((node.inside, node.outside), bound_tables):
            branch_bounds = lower_bounds | bound_table[distances]
            is_candidate = (
                np.bitwise_count(branch_bounds.view(np.uint64)) <= max_distance
            )
            if is_self_join and branch is node.inside:
                is_candidate &= (lower_bounds != 0) | (branch_bounds == 0)
            if len(candidates := np.flatnonzero(is_candidate)):
                stack.append(
                    (branch, query_indices[candidates], branch_bounds[candidates])
                )


class Shard:
    """A tree index over distinct fingerprints, with union-find to track connected components."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.tree, self.leaves = build_tree(points, LEAF_ROWS)
        self.parents = np.arange(len(points))

    def pairs(
        self,
        queries: np.ndarray,
        max_distance: int,
        lower_bounds: np.ndarray | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield query and point indices of all pairs within ``max_distance``, in bounded batches.

        With ``lower_bounds`` (see ``find_candidate_leaves``), a pair of the shard's own points may
        be returned in one direction only.
        """
        for leaf, query_indices, _ in find_candidate_leaves(
            self.tree, queries, max_distance, lower_bounds
        ):
            point_indices = self.leaves[leaf]
            for start in range(0, len(query_indices), QUERIES_PER_COMPARISON):
                batch = query_indices[start : start + QUERIES_PER_COMPARISON]
                matches = np.flatnonzero(
                    hamming(self.points[point_indices, None], queries[batch])
                    <= max_distance
                )
                if len(matches):
                    yield batch[matches % len(batch)], point_indices[
                        matches // len(batch)
                    ]

    def roots(self, point_indices: np.ndarray) -> np.ndarray:
        """Return the root index of each point's component."""
        roots = self.parents[point_indices]
        while not np.array_equal(ancestors := self.parents[roots], roots):
            self.parents[point_indices] = roots = ancestors
        return roots

    def merge(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the components of each pair of point indices."""
        while len(left):
            left, right = self.roots(left), self.roots(right)
            roots_differ = left != right
            left, right = (
                np.maximum(left, right)[roots_differ],
                np.minimum(left, right)[roots_differ],
            )
            np.minimum.at(self.parents, left, right)


def build_spanning_edges(
    fingerprints: DataFrame, max_distance: int, shard_rows: int
) -> DataFrame:
    """Return ``(source, target)`` edges with the same connected components as all matching pairs.

    ``fingerprints`` has one row per distinct bigint ``fingerprint``. Every pair within
    ``max_distance`` bits is found, but each shard merges its pairs incrementally and emits at most
    one edge per fingerprint. There is one shard per core, or more if needed to limit each to
    roughly ``shard_rows`` fingerprints.
    """
    sc = fingerprints.sparkSession.sparkContext
    target_shards = max(
        math.ceil(fingerprints.count() / shard_rows), sc.defaultParallelism
    )
    tree, num_shards = _fit_shards(fingerprints, target_shards)
    tree_broadcast = sc.broadcast(tree)

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Route fingerprints to shards. A cross-shard pair is searched only in the later shard."""
        for batch in batches:
            points = batch["fingerprint"].to_numpy()
            for shard_id, indices, lower_bounds in find_candidate_leaves(
                tree_broadcast.value, points, max_distance, np.zeros_like(points)
            ):
                columns = [
                    np.full(len(indices), shard_id, np.int32),
                    lower_bounds != 0,
                    points[indices],
                    lower_bounds,
                ]
                yield pa.record_batch(
                    columns, [SHARD_COLUMN, IS_QUERY_COLUMN, "fingerprint", "gap"]
                )

    routed = fingerprints.select("fingerprint").mapInArrow(
        route_to_shards,
        f"{SHARD_COLUMN} int, {IS_QUERY_COLUMN} boolean, fingerprint bigint, gap bigint",
    )
    return search_shards(
        routed,
        num_shards,
        lambda index_batch, query_batches: _find_shard_edges(
            index_batch, query_batches, max_distance
        ),
        "source bigint, target bigint",
    )


def _fit_shards(fingerprints: DataFrame, target_shards: int) -> tuple[Ball | int, int]:
    """Fit the top-level tree and return it with its leaf count.

    Fitting runs in a single task so that the driver collects only the tree, not the sample.
    """
    sample = bounded_sample(
        fingerprints, F.col("fingerprint"), target_shards * SAMPLE_ROWS_PER_SHARD
    )

    def fit_tree(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        if arrays := [batch["fingerprint"].to_numpy() for batch in batches]:
            points = np.sort(np.concatenate(arrays))
            tree, leaves = build_tree(points, len(points) / target_shards)
            yield pickle.dumps(tree), len(leaves)

    fitted = map_batches(
        sample.coalesce(1), fit_tree, "tree binary, leaves int"
    ).collect()
    return (pickle.loads(fitted[0].tree), fitted[0].leaves) if fitted else (0, 1)


def _find_shard_edges(
    index_batch: pa.RecordBatch,
    query_batches: Iterator[pa.RecordBatch],
    max_distance: int,
) -> Iterator[tuple]:
    shard = Shard(np.sort(index_batch["fingerprint"].to_numpy()))
    for left, right in shard.pairs(
        shard.points, max_distance, np.zeros_like(shard.points)
    ):
        shard.merge(left, right)
    while batches := list(islice(query_batches, BATCHES_PER_SEARCH)):
        query_batch = pa.concat_batches(batches)
        queries = query_batch["fingerprint"].to_numpy()
        lower_bounds = query_batch["gap"].to_numpy()
        match_by_query = np.full(len(queries), -1)
        for query_indices, point_indices in shard.pairs(
            queries, max_distance, lower_bounds
        ):
            is_first_match = match_by_query[query_indices] < 0
            match_by_query[query_indices[is_first_match]] = point_indices[
                is_first_match
            ]
            shard.merge(match_by_query[query_indices], point_indices)
        has_match = match_by_query >= 0
        targets = shard.points[shard.roots(match_by_query[has_match])]
        yield from zip(queries[has_match].tolist(), targets.tolist())
    root_points = shard.points[shard.roots(np.arange(len(shard.points)))]
    is_non_root = root_points != shard.points
    yield from zip(
        shard.points[is_non_root].tolist(), root_points[is_non_root].tolist()
    )
