"""Simulate a polling controller that evaluates the latest window once per clock tick.

A poller skips windows when samples arrive faster than it polls, and re-reads the same window when
they arrive slower. All order-dependent work is done per sample; ticks are generated last, in
blocks, so that a long gap between samples is distributed across many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodgauge.analysis.controller import outcome
from floodgauge.analysis.voting import TALLY_COLUMNS, with_votes
from floodgauge.functions.clock import interval_micros
from floodgauge.functions.votes import MITIGATE, NONE, Votes
from floodgauge.operators.latch import Switch, latch
from floodgauge.operators.selection import service_samples
from floodgauge.operators.timeline import Timeline
from floodgauge.policy import DEFAULT_POLICY, Policy
from floodgauge.schemas import HOST
from floodgauge.session import shuffle_partitions

POLL_SECONDS = 5
_TICKS_PER_BLOCK = 10_000


def poll_snapshots(
    network: DataFrame, every: float = POLL_SECONDS, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the votes at each epoch-aligned tick between a host's first and last samples."""
    ticks = _explode_ticks(
        _get_polled_windows(network, every, policy).rows, F.col("ticks"), every
    )
    return ticks.select(
        "hostname", "tick", F.col("ts").alias("sample_ts"), *TALLY_COLUMNS
    )


def polled_actions(
    network: DataFrame, every: float = POLL_SECONDS, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the actions of a controller that decides once per tick.

    Polling a window again repeats a mitigation, and reverts the previous tick's action if the
    window votes to scale both up and down. Other windows trigger an action on their first tick only.
    """
    votes = Votes.from_columns()
    is_flapping = votes.starts_replica & votes.stops_replica
    takes_effect = ~(is_flapping & (F.col("ticks") % 2 == 0))
    switch = Switch(
        votes.starts_replica & takes_effect,
        votes.stops_replica & takes_effect,
        policy.may_flap,
    )
    windows = latch(
        _get_polled_windows(network, every, policy), {"scaled_before": switch}
    ).rows

    first_action = votes.action(F.col("scaled_before"))
    num_action_ticks = F.when(
        is_flapping | (first_action == MITIGATE), F.col("ticks")
    ).otherwise(1)
    is_toggled = is_flapping & (F.col("look") % 2 == 1)
    return (
        _explode_ticks(windows.where(first_action != NONE), num_action_ticks, every)
        .withColumn("scaled_before", F.col("scaled_before") != is_toggled)
        .withColumns(outcome(votes))
        .select(
            "hostname", "tick", F.col("ts").alias("sample_ts"), "action", "scaled_after"
        )
    )


def _get_polled_windows(network: DataFrame, every: float, policy: Policy) -> Timeline:
    """Return the windows polled at least once, with ``first_tick`` and the poll count ``ticks``."""
    period = F.lit(interval_micros(every))
    micros = F.unix_micros("ts")
    first_tick = micros + F.pmod(-micros, period)
    valid_until = F.coalesce("next_micros", micros + 1)
    num_ticks = F.call_function("div", valid_until - first_tick + period - 1, period)
    return (
        with_votes(Timeline.of(service_samples(network), HOST), policy)
        .following(next_micros=micros)
        .with_columns(first_tick=first_tick, ticks=num_ticks)
        .where(F.col("ticks") > 0)
    )


def _explode_ticks(windows: DataFrame, num_ticks: Column, every: float) -> DataFrame:
    """Explode each window into one row for each of its first ``num_ticks`` ticks.

    The partition count is fixed because adaptive query execution would size partitions by block
    count rather than tick count.
    """
    last_index, block = num_ticks - 1, F.col("block")
    tick = F.timestamp_micros(
        F.col("first_tick") + F.col("look") * interval_micros(every)
    )
    return (
        windows.withColumn(
            "block",
            F.explode(F.sequence(F.lit(0), last_index, F.lit(_TICKS_PER_BLOCK))),
        )
        .repartition(
            shuffle_partitions(windows.sparkSession), "hostname", "first_tick", block
        )
        .withColumn("block_end", F.least(block + _TICKS_PER_BLOCK - 1, last_index))
        .withColumn("look", F.explode(F.sequence(block, "block_end")))
        .withColumn("tick", tick)
    )
