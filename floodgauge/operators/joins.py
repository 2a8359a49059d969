"""Joins between a large table and a lookup table on a potentially skewed key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from floodgauge.session import shuffle_partitions


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` so that adaptive query execution can split a hot key.

    Spark broadcasts ``lookup_df`` if it is small at runtime. Otherwise it splits skewed partitions,
    but only when both sides come directly from a shuffle, which is not the case for a lookup table
    just aggregated on the join key. ``coalesce`` hides that partitioning without moving data.
    """
    coalesced_lookup = lookup_df.coalesce(shuffle_partitions(lookup_df.sparkSession))
    return df.join(coalesced_lookup, list(on) if isinstance(on, tuple) else on, how)
