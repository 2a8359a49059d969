"""Evaluate samples against a policy and compute votes over sample windows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodgauge.functions.clock import floor_time
from floodgauge.functions.votes import (
    COUNT_COLUMNS,
    VOTE_COLUMNS,
    Votes,
    ballot,
    unpack_counts,
    sample_tests,
)
from floodgauge.operators.selection import latest_n_per_key, drop_nulls
from floodgauge.operators.timeline import Timeline
from floodgauge.policy import DEFAULT_POLICY, Policy
from floodgauge.schemas import EVENT_ORDER, SERIES

TALLY_COLUMNS = ("samples", *COUNT_COLUMNS, *VOTE_COLUMNS)


def flag_samples(samples: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add ``is_high``, ``is_low``, ``is_idle`` and ``is_ratio`` to each distinct sample."""
    flags = {f"is_{name}": cond for name, cond in sample_tests(policy).items()}
    return samples.distinct().withColumns(flags)


def sample_struct(samples: DataFrame, keys: Sequence[str]) -> Column:
    """Build a struct of a sample's non-key columns that sorts in event order."""
    return F.struct(*EVENT_ORDER, *samples.drop(*keys, *EVENT_ORDER).columns)


def with_votes(timeline: Timeline, policy: Policy = DEFAULT_POLICY) -> Timeline:
    """Add counts and votes over the trailing window that ends at each distinct sample."""
    aggregates = {"_tally": F.sum(ballot(policy))}
    if policy.has_custom_votes:
        aggregates["_window"] = F.collect_list(
            sample_struct(timeline.rows, timeline.keys)
        )
    counts = unpack_counts(F.col("_tally"))
    votes = Votes.from_counts(policy, counts, F.col("_window"))
    windowed = timeline.sliding(policy.window, **aggregates)
    return windowed.with_columns(**counts, **votes.as_columns()).drop(*aggregates)


def tally_policies(
    timeline: Timeline, policies: Sequence[Policy]
) -> tuple[Timeline, list[Votes]]:
    """Evaluate several threshold policies with the same window size in a single pass.

    Returns the timeline with the window counts, and each policy's votes as expressions on it.
    """
    (window_size,) = {policy.window for policy in policies}
    aggregates = {
        f"_tally{index}": F.sum(ballot(policy)) for index, policy in enumerate(policies)
    }
    votes = [
        Votes.from_counts(p, unpack_counts(F.col(name)))
        for p, name in zip(policies, aggregates)
    ]
    return timeline.sliding(window_size, **aggregates), votes


def compute_group_votes(
    samples: DataFrame, by: Sequence[str | Column], policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute counts and votes per group of distinct samples; ``last_ts`` is its latest time."""
    if policy.has_custom_votes:
        raise ValueError(
            "custom votes need a window of bounded length; use trailing_votes"
        )
    counts = {
        f"{name}_count": F.count_if(cond) for name, cond in sample_tests(policy).items()
    }
    columns = {"last_ts": F.max("ts"), "samples": F.count("*"), **counts}
    columns |= Votes.from_counts(policy, counts).as_columns()
    return samples.groupBy(*by).agg(
        *(column.alias(name) for name, column in columns.items())
    )


def trailing_votes(
    samples: DataFrame, keys: Sequence[str] = SERIES, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the trailing-window counts and votes that the controller uses at each sample."""
    timeline = with_votes(Timeline.of(drop_nulls(samples, *keys), keys), policy)
    return timeline.rows.select(*keys, *EVENT_ORDER, *TALLY_COLUMNS)


def compute_current_votes(
    samples: DataFrame, keys: Sequence[str] = SERIES, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the votes over the latest window of each series."""
    latest_samples = latest_n_per_key(drop_nulls(samples, *keys), keys, policy.window)
    return compute_group_votes(latest_samples, keys, policy)


def compute_bucket_votes(
    samples: DataFrame,
    seconds: float = 25,
    keys: Sequence[str] = SERIES,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute votes per series over tumbling time windows instead of a fixed number of samples."""
    bucket = floor_time("ts", seconds).alias("bucket_start")
    deduplicated = drop_nulls(samples, *keys).distinct()
    return compute_group_votes(deduplicated, [*keys, bucket], policy).drop("last_ts")
