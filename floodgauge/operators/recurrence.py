"""Exact sequential recurrences over a timeline, for state that no window function can express.

Each slice is evaluated from an estimated initial state, then re-evaluated from the final state of
the previous slice until the initial states converge. The first slice's initial state is known, so
the result matches a sequential run. A recurrence with decaying memory, such as a moving average,
converges in two passes over the split keys; later passes recompute only the slices that changed.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from floodgauge.operators.timeline import LAST, SLICE, Timeline
from floodgauge.workspace import store_pass

StepFn = Callable[[int, int], int]


def apply_recurrence(timeline: Timeline, value_col: str, step: StepFn) -> Timeline:
    """Add ``state_before`` and ``state_after = step(state_before, value)`` to every row.

    The keys and the integer ``value_col`` must be non-null. Each key's state is initialized to its
    first value. ``step`` is serialized to the executors, so it should be a closure that needs no
    imports there.
    """
    if not timeline.slices.is_split:
        return _run_slices(timeline, None, value_col, step)
    return _run_slices(
        timeline, _resolve_initial_states(timeline, value_col, step), value_col, step
    )


def _resolve_initial_states(
    timeline: Timeline, value_col: str, step: StepFn
) -> DataFrame:
    """Iteratively compute the exact initial state of every slice that has a predecessor."""
    split = timeline.cut_keys_only()
    final_df = store_pass(_get_final_states(_run_slices(split, None, value_col, step)))
    initial_df = changed_df = _propagate_initial_states(timeline, final_df)
    while not changed_df.isEmpty():
        stale = (
            split.receive(changed_df, "_changed")
            .where(F.isnotnull("_changed"))
            .drop("_changed")
        )
        rerun_df = _get_final_states(_run_slices(stale, changed_df, value_col, step))
        final_df = store_pass(
            final_df.join(changed_df, split.address, "anti").unionByName(rerun_df)
        )
        previous_df = initial_df
        initial_df = _propagate_initial_states(timeline, final_df)
        changed_df = initial_df.subtract(previous_df)
    return initial_df


def _get_final_states(evaluated: Timeline) -> DataFrame:
    """Return each slice's final ``state``, with ``moved`` set if it differs from the initial one."""
    position = F.struct(*evaluated.order)
    initial = F.min_by("state_before", position)
    final = F.max_by("state_after", position)
    return evaluated.sliced.groupBy(evaluated.address).agg(
        final.alias("state"), (final != initial).alias("moved")
    )


def _propagate_initial_states(timeline: Timeline, final_df: DataFrame) -> DataFrame:
    """Estimate the initial states for the next pass from the final states of earlier slices.

    A slice that left its state unchanged is assumed to pass any other state through. Otherwise, a
    correction would need one pass per slice to propagate across a long run of constant state.
    """
    is_first = F.col(SLICE) == F.min(SLICE).over(Window.partitionBy(*timeline.keys))
    carried_state = F.when(F.col("moved") | is_first, F.col("state")).alias("state")
    return timeline.hand_over(LAST, final_df.select(*timeline.address, carried_state))


def _run_slices(
    timeline: Timeline, initial_df: DataFrame | None, value_col: str, step: StepFn
) -> Timeline:
    """Evaluate the recurrence within each slice, streaming the rows in Arrow batches."""
    initial_state = F.col(value_col)
    if initial_df is not None:
        timeline = timeline.receive(initial_df, "_handed")
        initial_state = F.coalesce("_handed.state", initial_state)
    is_first = F.row_number().over(timeline.window) == 1
    seeded = timeline.with_columns(_opening=F.when(is_first, initial_state)).drop(
        "_handed"
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            before, after = [], []
            for value, seed in zip(
                batch[value_col].to_pylist(), batch["_opening"].to_pylist()
            ):
                if seed is not None:
                    state = seed
                before.append(state)
                state = step(state, value)
                after.append(state)
            batch = batch.append_column("state_before", pa.array(before, pa.int64()))
            yield batch.append_column("state_after", pa.array(after, pa.int64()))

    def process_in_order(df: DataFrame) -> DataFrame:
        schema = StructType(list(df.schema))
        schema.add("state_before", LongType()).add("state_after", LongType())
        return df.sortWithinPartitions(timeline.identity).mapInArrow(
            process_batches, schema
        )

    return seeded.transform(process_in_order).drop("_opening")
