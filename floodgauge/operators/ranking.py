"""Exact order statistics that stay parallel within one large group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from floodgauge.operators.timeline import LAST, SLICE, Timeline
from floodgauge.workspace import materialize


def histogram(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Count the ``occurrences`` of each value per key, materializing the result for reuse."""
    return materialize(df.groupBy(*keys, column).agg(F.count("*").alias("occurrences")))


def exact_percentiles(
    counts: DataFrame, keys: Sequence[str], column: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute nearest-rank ``percentiles`` per key from a ``histogram``, one column per entry.

    Percentile ``p`` of ``n`` values is the one at ascending position ``ceil(p * n / 100)``.
    Null values are ignored, and keys with only null values are omitted.
    """
    counts = counts.where(F.col(column).isNotNull())
    totals = counts.groupBy(*keys).agg(F.sum("occurrences").alias("total"))
    ranked = Timeline.of(counts, keys, [column]).running_sum(rank=F.col("occurrences"))
    percentile_aggs = [
        F.min(
            F.when(F.col("rank") * 100 >= F.col("total") * percent, F.col(column))
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    return ranked.attach(totals).rows.groupBy(*keys).agg(*percentile_aggs)


def number_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of ``column`` with their 1-based ascending rank as ``number``."""
    values = materialize(df.select(column).distinct())
    return Timeline.of(values, [], [column]).running_sum(number=F.lit(1)).rows


def running_top_n(timeline: Timeline, value: Column, n: int) -> Timeline:
    """Add ``top``, the ``n`` largest distinct values so far for each key, in descending order."""
    per_slice = timeline.transform(
        lambda df: _with_top_n(df, timeline.window, value, n)
    )
    if not timeline.slices.is_split:
        return per_slice
    rank = F.dense_rank().over(
        Window.partitionBy(timeline.address).orderBy(F.desc("value"))
    )
    candidates = (
        timeline.cut.select(*timeline.address, value.alias("value"))
        .withColumn("place", rank)
        .where(F.col("place") <= n)
        .distinct()
    )
    key_window = Window.partitionBy(*timeline.keys).orderBy(SLICE, "value")
    slice_ends = _with_top_n(candidates, key_window, F.col("value"), n).where(
        F.col("place") == 1
    )
    carryover = timeline.hand_over(LAST, slice_ends.select(*timeline.address, "top"))
    merged = F.slice(
        F.sort_array(F.array_union("top", "_earlier.top"), asc=False), 1, n
    )
    result = per_slice.receive(carryover, "_earlier").with_columns(
        top=F.coalesce(merged, "top")
    )
    return result.drop("_earlier")


def _with_top_n(df: DataFrame, window: WindowSpec, value: Column, n: int) -> DataFrame:
    """Add ``top``, computing each rank as the running maximum of values not at a higher rank."""
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    candidate = F.col("_contender")
    previous_max = F.col("_holder")
    next_candidate = F.when(candidate != previous_max, F.least(candidate, previous_max))
    rank_cols = [f"_place{index}" for index in range(n)]
    df = df.withColumn("_contender", value)
    for rank_col in rank_cols:
        df = df.withColumn("_holder", F.max(candidate).over(preceding))
        df = df.withColumns(
            {
                rank_col: F.greatest(candidate, previous_max),
                "_contender": next_candidate,
            }
        )
    return df.withColumn("top", F.array_compact(F.array(rank_cols))).drop(
        candidate, previous_max, *rank_cols
    )
