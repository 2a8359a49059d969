"""As-of joins: match each row to the nearest preceding or following change record.

Both tables are merged into one timeline, and each change is forward- or backward-filled onto the
rows it applies to. This takes one shuffle and one sort, however many rows and changes share a key.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodgauge.operators.slicing import Slices
from floodgauge.operators.timeline import Timeline
from floodgauge.schemas import EVENT_ORDER

_LAST_SEQ = 2**63 - 1


def fit_slices(df: DataFrame, changes: DataFrame, keys: Sequence[str]) -> Slices:
    """Compute slice boundaries that balance the combined rows of both sides of an as-of join."""
    columns = [*keys, *EVENT_ORDER]
    return Slices.fit(df.select(columns).union(changes.select(columns)), keys)


def asof_join(
    df: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    *,
    forward: bool = False,
    lookback: int = 0,
    slices: Slices | None = None,
) -> Timeline:
    """Add the value columns of the matching change to ``df``, or nulls if there is no match.

    Both tables must have ``keys``, ``ts`` and ``seq``. The match is the last change by
    ``(ts, seq)`` at or before the row's ``ts``; with ``forward``, the first at or after it. Null
    keys never match. Pass ``lookback`` so that a subsequent trailing window reuses the shuffle.
    ``df`` is deduplicated on ``keys``, ``ts`` and ``seq``.
    """
    slices = slices or fit_slices(df, changes, keys)
    if slices.has_crowded_position:
        df = df.dropDuplicates([*keys, *EVENT_ORDER])
        slices = replace(slices, has_crowded_position=False)
    value_cols = [name for name in changes.columns if name not in (*keys, *EVENT_ORDER)]
    agg_fn, seq = (F.min_by, _LAST_SEQ) if forward else (F.max_by, None)
    deduplicated_changes = (
        changes.dropna(subset=list(keys))
        .groupBy(*keys, "ts")
        .agg(agg_fn(F.struct(*value_cols), "seq").alias("_change"))
        .withColumn("seq", F.lit(seq).cast("bigint"))
    )
    merged = (
        Timeline.of(df, keys, slices=slices)
        .with_lookback(lookback)
        .merge(deduplicated_changes)
    )
    fill_fn = merged.upcoming if forward else merged.latest
    return (
        fill_fn(_in_force=F.col("_change"))
        .where(F.col("_change").isNull())
        .with_columns(**{name: F.col("_in_force")[name] for name in value_cols})
        .drop("_change", "_in_force")
        .distinct()
    )
