"""Track the top-k matches for a batch of queries as a search scans index leaves.

One matrix product scores all queries that visit a leaf, but it has floating-point error and may
even give identical vectors different scores. It is therefore only used to select candidate pairs,
within an error margin, and the candidates are then rescored exactly.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

# Far above the relative error of an inner product in double precision.
ROUNDING_MARGIN = 1e-9
ROWS_PER_PRODUCT = 256
QUERIES_PER_PRODUCT = 512
VALUES_PER_RESCORING = 2**20


class VectorSet(NamedTuple):
    """Unique ids and their float64 vectors, whose inner products approximate the scores."""

    ids: np.ndarray
    points: np.ndarray


def select_top_k_candidates(ids: np.ndarray, points: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of rows that could be in any query's top ``k``, deduplicated by id.

    Identical vectors tie and the smaller id breaks ties, so only the first ``k`` copies of a vector
    can qualify, plus one more in case the query itself is among them.
    """
    _, unique_idx = np.unique(ids, return_index=True)
    keys = points[unique_idx].view(f"V{points[0].nbytes}").ravel()
    order = np.argsort(keys, kind="stable")
    duplicate_rank = np.arange(len(order)) - np.searchsorted(keys[order], keys[order])
    return unique_idx[order[duplicate_rank <= k]]


class TopKMatches:
    """Running top ``k`` rows per query, with ``kth`` as the minimum score a new row must reach.

    ``exact`` scores pairs given as query indices and row indices. Self-matches are excluded by id.
    """

    def __init__(
        self,
        queries: VectorSet,
        rows: VectorSet,
        k: int,
        exact: Callable[[np.ndarray, np.ndarray], np.ndarray],
        kth: np.ndarray | float = -np.inf,
    ):
        self.queries = queries
        self.rows = rows
        self.k = k
        self.exact = exact
        self.kth = np.full(len(queries.ids), kth, np.float64)
        self.margins = ROUNDING_MARGIN * (
            np.abs(queries.points) @ np.abs(rows.points).max(axis=0)
        )
        score_type = exact(np.arange(0), np.arange(0)).dtype
        self._vacant = -np.inf if score_type.kind == "f" else -np.iinfo(score_type).max
        self._scores = np.full((len(queries.ids), k), self._vacant, score_type)
        self._ids = np.zeros(self._scores.shape, np.int64)

    def may_improve(
        self, query_idx: np.ndarray, upper_bounds: np.ndarray
    ) -> np.ndarray:
        """Return a mask of queries whose top ``k`` could improve, given their score upper bounds.

        Ties count, because a tied row may have a smaller id.
        """
        return upper_bounds + self.margins[query_idx] >= self.kth[query_idx]

    def offer(self, query_idx: np.ndarray, rows: slice) -> None:
        """Score the given queries against ``rows`` in bounded blocks and update their top ``k``."""
        for offset in range(0, len(query_idx), QUERIES_PER_PRODUCT):
            for row_start in range(rows.start, rows.stop, ROWS_PER_PRODUCT):
                block = slice(row_start, min(row_start + ROWS_PER_PRODUCT, rows.stop))
                candidates = self._nominate(
                    query_idx[offset : offset + QUERIES_PER_PRODUCT], block
                )
                if len(candidates[0]):
                    self._admit(*candidates)

    def __iter__(self) -> Iterator[tuple]:
        """Iterate over ``(query id, row id, score)``, by descending score within each query."""
        filled = np.nonzero(self._scores > self._vacant)
        columns = self.queries.ids[filled[0]], self._ids[filled], self._scores[filled]
        return zip(*(column.tolist() for column in columns))

    def _nominate(
        self, query_idx: np.ndarray, block: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        estimates = self.queries.points[query_idx] @ self.rows.points[block].T
        can_improve = self.may_improve(query_idx, estimates.max(axis=1))
        query_idx = query_idx[can_improve]
        estimates = estimates[can_improve]
        threshold = self.kth[query_idx]
        if estimates.shape[1] > self.k:
            threshold = np.maximum(
                threshold, np.partition(estimates, -self.k - 1)[:, -self.k - 1]
            )
        mask = estimates >= (threshold - self.margins[query_idx])[:, None]
        queries, rows = np.nonzero(
            mask & (self.queries.ids[query_idx, None] != self.rows.ids[block])
        )
        return query_idx[queries], block.start + rows

    def _admit(self, queries: np.ndarray, rows: np.ndarray) -> None:
        n_parts = 1 + len(rows) * self.rows.points.shape[1] // VALUES_PER_RESCORING
        rescored = map(
            self.exact, np.array_split(queries, n_parts), np.array_split(rows, n_parts)
        )
        affected = np.unique(queries)
        query_idx = np.concatenate([affected.repeat(self.k), queries])
        ids = np.concatenate([self._ids[affected].ravel(), self.rows.ids[rows]])
        scores = np.concatenate([self._scores[affected].ravel(), *rescored])
        order = np.lexsort((ids, -scores, query_idx))
        top_k = order[
            np.searchsorted(query_idx[order], affected)[:, None] + np.arange(self.k)
        ]
        self._ids[affected], self._scores[affected] = ids[top_k], scores[top_k]
        self.kth[affected] = np.maximum(self.kth[affected], scores[top_k[:, -1]])
