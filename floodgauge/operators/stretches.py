"""Collapse consecutive rows with the same state into intervals (gaps and islands)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodgauge.operators.timeline import Timeline


def aggregate_state_intervals(
    timeline: Timeline, state: Column, *aggregates: Column
) -> DataFrame:
    """Return one row per maximal run of a key's rows with the same non-null Boolean ``state``.

    The output has the keys, ``state``, the first row's order columns as ``start_<column>``, the row
    count as ``length``, and ``aggregates``. A run is identified by the number of preceding rows in
    the opposite state, so it can be aggregated with a group-by and may be of any size.
    """
    with_counts = timeline.running_sum(_on=state.cast("int"), _off=(~state).cast("int"))
    interval_id = F.when(state, F.col("_off")).otherwise(F.col("_on"))
    first_position = F.min(F.struct(*timeline.order))
    start_cols = [
        first_position[name].alias(f"start_{name}") for name in timeline.order
    ]
    return (
        with_counts.rows.groupBy(
            *timeline.keys, state.alias("state"), interval_id.alias("_stretch")
        )
        .agg(*start_cols, F.count("*").alias("length"), *aggregates)
        .drop("_stretch")
    )


def intervals(timeline: Timeline, state: Column) -> DataFrame:
    """Return state intervals with ``end_ts``: the next interval's start, or null for the last."""
    end_ts = F.when(F.count("_next_ts") == F.count("*"), F.max("_next_ts"))
    return aggregate_state_intervals(
        timeline.following(_next_ts=F.col("ts")), state, end_ts.alias("end_ts")
    )
