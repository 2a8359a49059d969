"""Ordered per-key computations that never process a skewed key in a single task.

Windows are partitioned by key and slice (see ``slicing``). A slice needs little state from its
neighbours: a running total, the last value seen, or a few rows. That state is computed from a
materialized copy of the split keys' rows and propagated between slices, so results match a plain
window over the whole key. Chained steps share one shuffle and sort, and the input is read at most
three times: for the sample, the materialized copy and the result. When no key is skewed, nothing
is materialized and the plan is exactly that plain window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from floodgauge.operators.slicing import Slices
from floodgauge.schemas import EVENT_ORDER
from floodgauge.session import shuffle_partitions
from floodgauge.workspace import materialize, store_pass

SLICE = "_slice"
_BORROWED = "_borrowed"
ROWS_PER_TASK = 400_000


class Fold(NamedTuple):
    """An associative aggregation over the non-null values of consecutive rows."""

    over_frame: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    needs_order: bool = False


SUM = Fold(F.sum, lambda acc, value: F.coalesce(acc + value, acc, value))
MAX = Fold(F.max, F.greatest)
LAST = Fold(
    lambda value: F.last(value, ignorenulls=True),
    lambda acc, value: F.coalesce(value, acc),
    needs_order=True,
)


@dataclass(frozen=True)
class Timeline:
    """Rows grouped by ``keys`` and ordered by ``order``, nulls first.

    The order columns must uniquely identify a row within its key; ties are treated as duplicates.
    ``cut`` mirrors every transformation of ``sliced``, but holds only the rows of split keys.
    """

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    slices: Slices
    cut: DataFrame | None = None
    lookback: int = 0
    is_distinct: bool = False

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = EVENT_ORDER,
        slices: Slices | None = None,
    ) -> "Timeline":
        """Build a timeline from ``rows``, sampling slice boundaries unless ``slices`` is given.

        If given, ``slices`` must have been fitted on the same ``keys`` and a prefix of ``order``.
        """
        slices = slices or Slices.fit(rows, keys, order)
        sliced_df = slices.with_number(rows, SLICE)
        return cls(
            sliced_df,
            tuple(keys),
            tuple(order),
            slices,
            _materialize_split_keys(sliced_df, slices),
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far."""
        return self._without_lookback().sliced.drop(SLICE)

    @property
    def address(self) -> list[str]:
        """The partition columns that identify one slice of one key."""
        return [SLICE, *self.keys]

    @property
    def window(self) -> WindowSpec:
        """The ordered window over one slice of one key."""
        return Window.partitionBy(self.address).orderBy(*self.order)

    @property
    def identity(self) -> list[str]:
        """The columns that form the deduplication key."""
        return [*self.address, *self.order]

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Timeline":
        """Apply a transformation that processes each key independently."""
        split_df = None if self.cut is None else func(self.cut)
        return replace(self, sliced=func(self.sliced), cut=split_df)

    def cut_keys_only(self) -> "Timeline":
        """Return a timeline of only the split keys, read from their materialized copy."""
        return replace(self, sliced=self.cut)

    def where(self, condition: Column) -> "Timeline":
        """Keep the rows that satisfy ``condition``."""
        return self.transform(lambda rows: rows.where(condition))

    def with_columns(self, **columns: Column) -> "Timeline":
        """Add or replace columns that depend on one row only."""
        return self.transform(lambda rows: rows.withColumns(columns))

    def drop(self, *columns: str) -> "Timeline":
        """Remove columns."""
        return self.transform(lambda rows: rows.drop(*columns))

    def merge(self, other_df: DataFrame) -> "Timeline":
        """Union with ``other_df`` by column name, filling missing columns with null."""
        other_df = self.slices.with_number(other_df, SLICE)
        if self.lookback:
            other_df = other_df.withColumn(_BORROWED, F.lit(False))
        merged_df = self.sliced.unionByName(other_df, allowMissingColumns=True)
        split_df = self.cut
        if split_df is not None:
            split_df = split_df.unionByName(
                _materialize_split_keys(other_df, self.slices), allowMissingColumns=True
            )
        return replace(self, sliced=merged_df, cut=split_df, is_distinct=False)

    def in_bounded_tasks(self) -> "Timeline":
        """Repartition to suit the estimated row count. Subsequent steps reuse this shuffle."""
        min_partitions = self.slices.row_estimate // ROWS_PER_TASK + 1
        if min_partitions == 1:
            return self
        num_partitions = max(
            min_partitions, shuffle_partitions(self.sliced.sparkSession)
        )
        return self.transform(
            lambda rows: rows.repartition(num_partitions, *self.address)
        )

    def distinct(self) -> "Timeline":
        """Deduplicate rows on the key and order columns.

        Duplicates are adjacent after sorting, so this needs no extra shuffle, unless one row's
        duplicates would fill a slice. In that case they are deduplicated map-side first.
        """
        if self.is_distinct:
            return self
        if self.slices.has_crowded_position:
            deduplicated = self.transform(
                lambda rows: rows.dropDuplicates(self.identity)
            )
        else:
            is_first = F.rank().over(self.window) == F.row_number().over(self.window)
            deduplicated = self.with_columns(_is_first=is_first).where(
                F.col("_is_first")
            )
        return replace(deduplicated.drop("_is_first"), is_distinct=True)

    def attach(self, lookup_df: DataFrame) -> "Timeline":
        """Left-join a table with one row per key, replicating that row to each slice of its key.

        A hash join preserves row order, whereas a sort-merge join would buffer the rows in a second
        sort. After ``distinct``, the single sort therefore never has to buffer the joined columns.
        """
        ranges_df = self.slices.with_last_number(
            self.slices.with_first_number(lookup_df, SLICE), "_last"
        )
        replicated_df = ranges_df.withColumn(
            SLICE, F.explode(F.sequence(SLICE, "_last"))
        ).drop("_last")
        hinted_df = replicated_df.hint("shuffle_hash")
        return self.transform(lambda rows: rows.join(hinted_df, self.address, "left"))

    def trailing(
        self, length: int, columns: Callable[[WindowSpec], Mapping[str, Column]]
    ) -> "Timeline":
        """Deduplicate, then add ``columns`` over a trailing window frame of ``length`` rows."""
        padded = self.with_lookback(length - 1).distinct()
        frame = self.window.rowsBetween(1 - length, Window.currentRow)
        result = padded.with_columns(**columns(frame))
        remaining = padded.lookback - (length - 1)
        return (
            replace(result, lookback=remaining)
            if remaining > 0
            else result._without_lookback()
        )

    def sliding(self, length: int, **aggregates: Column) -> "Timeline":
        """Deduplicate, then add each aggregate over a trailing window of ``length`` rows."""
        return self.trailing(
            length,
            lambda frame: {
                name: value.over(frame) for name, value in aggregates.items()
            },
        )

    def with_lookback(self, count: int) -> "Timeline":
        """Pad each slice with the preceding ``count`` distinct rows, for use by ``trailing``.

        ``trailing`` does this automatically. Padding up front with the total lookback of all later
        window frames lets them share one shuffle.
        """
        if not self.slices.is_split or count <= self.lookback:
            return self
        base = self._without_lookback()
        split_df = (
            base.cut.dropDuplicates(self.identity)
            if self.slices.has_crowded_position
            else base.cut
        )
        reverse_rank = F.dense_rank().over(self._slice_window(backward=True))
        tails_df = split_df.withColumn("_from_end", reverse_rank).where(
            F.col("_from_end") <= count
        )
        tails_df = tails_df.drop("_from_end").dropDuplicates(self.identity)
        last_target_slice = F.lead(SLICE, count).over(
            self._key_window().orderBy(*self.order)
        )
        lookback_df = materialize(
            self._spread(tails_df, last_target_slice, backward=False)
        )
        padded = base.with_columns(**{_BORROWED: F.lit(False)}).transform(
            lambda rows: rows.unionByName(
                lookback_df.withColumn(_BORROWED, F.lit(True))
            )
        )
        return replace(padded, lookback=count)

    def running_sum(self, **values: Column) -> "Timeline":
        """Add the cumulative sum of each value, including the current row."""
        return self._without_lookback()._accumulate(SUM, values, Window.currentRow)

    def max_before(self, **values: Column) -> "Timeline":
        """Add the running maximum of each value, excluding the current row."""
        return self._accumulate(MAX, values, -1)

    def latest(self, **values: Column) -> "Timeline":
        """Forward-fill each value from the last non-null at or before the current row."""
        return self._accumulate(LAST, values, Window.currentRow)

    def latest_before(self, **values: Column) -> "Timeline":
        """Add the last non-null of each value strictly before the current row."""
        return self._accumulate(LAST, values, -1)

    def upcoming(self, **values: Column) -> "Timeline":
        """Backward-fill each value from the first non-null at or after the current row."""
        return self._accumulate(LAST, values, Window.currentRow, backward=True)

    def following(self, **values: Column) -> "Timeline":
        """Add each value from the next row, or null on a key's last row. Values must be non-null."""
        partials = {
            name: F.lead(value).over(self.window) for name, value in values.items()
        }
        return self._continue(LAST, values, partials, backward=True)

    def summarize(
        self, fold: Fold, values: Mapping[str, Column], backward: bool = False
    ) -> DataFrame:
        """Aggregate ``values`` to one row per slice of a split key, omitting all-null slices."""
        position = F.struct(*self.order)
        last_by = F.min_by if backward else F.max_by

        def aggregate(value: Column) -> Column:
            if fold.needs_order:
                return last_by(value, F.when(value.isNotNull(), position))
            return fold.over_frame(value)

        has_value = F.greatest(
            F.lit(False), *(value.isNotNull() for value in values.values())
        )
        return (
            self._without_lookback()
            .cut.where(has_value)
            .groupBy(self.address)
            .agg(*(aggregate(value).alias(name) for name, value in values.items()))
        )

    def hand_over(
        self, fold: Fold, summary_df: DataFrame, backward: bool = False
    ) -> DataFrame:
        """For each slice, aggregate the summaries of all earlier slices (later if ``backward``)."""
        window = self._key_window().orderBy(F.desc(SLICE) if backward else F.asc(SLICE))
        names = [name for name in summary_df.columns if name not in self.address]
        running_df = summary_df.withColumns(
            {n: fold.over_frame(F.col(n)).over(window) for n in names}
        )
        return materialize(
            self._spread(running_df, F.lead(SLICE).over(window), backward)
        )

    def receive(self, state_df: DataFrame, name: str) -> "Timeline":
        """Broadcast-join per-slice state as the struct ``name``, null for unmatched slices.

        The broadcast is bounded: it has at most one row per slice.
        """
        join_keys = self.address
        state_cols = [column for column in state_df.columns if column not in join_keys]
        lookup_df = state_df.select(
            F.struct(*join_keys).alias("_to"), F.struct(*state_cols).alias(name)
        )
        condition = [
            F.col(column).eqNullSafe(F.col("_to")[column]) for column in join_keys
        ]
        joined = self.transform(
            lambda rows: rows.join(F.broadcast(lookup_df), condition, "left")
        )
        return joined.drop("_to")

    def _accumulate(
        self,
        fold: Fold,
        values: Mapping[str, Column],
        frame_end: int,
        backward: bool = False,
    ) -> "Timeline":
        frame = self._slice_window(backward).rowsBetween(
            Window.unboundedPreceding, frame_end
        )
        partials = {
            name: fold.over_frame(value).over(frame) for name, value in values.items()
        }
        return self._continue(fold, values, partials, backward)

    def _continue(
        self,
        fold: Fold,
        values: Mapping[str, Column],
        partials: Mapping[str, Column],
        backward: bool,
    ) -> "Timeline":
        """Combine each slice's partial results with the state carried over from other slices."""
        if not self.slices.is_split:
            return self.with_columns(**partials)
        state_df = self.hand_over(
            fold, self.summarize(fold, values, backward), backward
        )
        combined = {
            name: fold.combine(F.col("_carried")[name], col)
            for name, col in partials.items()
        }
        return (
            self.receive(state_df, "_carried").with_columns(**combined).drop("_carried")
        )

    def _spread(self, rows: DataFrame, until: Column, backward: bool) -> DataFrame:
        """Replicate each row to later slices (earlier if ``backward``).

        Replication runs through slice ``until``, or to the end of the key if ``until`` is null.
        """
        with_end_slice = (
            self.slices.with_first_number if backward else self.slices.with_last_number
        )
        step = -1 if backward else 1
        return (
            with_end_slice(rows, "_until")
            .withColumn("_until", F.coalesce(until, "_until"))
            .where(F.col("_until") != F.col(SLICE))
            .withColumn(SLICE, F.explode(F.sequence(F.col(SLICE) + step, "_until")))
            .drop("_until")
        )

    def _without_lookback(self) -> "Timeline":
        if not self.lookback:
            return self
        return replace(self.where(~F.col(_BORROWED)).drop(_BORROWED), lookback=0)

    def _slice_window(self, backward: bool) -> WindowSpec:
        return (
            self.window.orderBy(*map(F.desc, self.order)) if backward else self.window
        )

    def _key_window(self) -> WindowSpec:
        """Return a window over an entire key. Only safe for tables with a few rows per slice."""
        return Window.partitionBy(*self.keys)


def _materialize_split_keys(rows: DataFrame, slices: Slices) -> DataFrame | None:
    return store_pass(rows.where(slices.in_cut_key)) if slices.is_split else None
