"""Replay the controller over recorded samples to derive mitigation and scaling decisions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodgauge.analysis.voting import with_votes
from floodgauge.functions.votes import NONE, Votes
from floodgauge.operators.latch import Switch, latch
from floodgauge.operators.selection import dns_readings, service_samples, drop_nulls
from floodgauge.operators.timeline import Timeline
from floodgauge.policy import DEFAULT_POLICY, Policy
from floodgauge.schemas import EVENT_ORDER, HOST, SERIES

# Thresholds in CPU microseconds per second: scale up above 40% of a core and down below 20%.
CPU_POLICY = Policy(
    metric="cpu_usage", low_in=200_000, high_in=400_000, baseline=None, ratio_inout=None
)


def build_replica_switch(votes: Votes, policy: Policy) -> Switch:
    """Build the ``Switch`` that starts and stops the replica based on a policy's votes."""
    return Switch(votes.starts_replica, votes.stops_replica, policy.may_flap)


def outcome(votes: Votes) -> dict[str, Column]:
    """Derive the ``action`` and ``scaled_after`` columns from ``votes`` and ``scaled_before``."""
    was_scaled = F.col("scaled_before")
    return {
        "action": votes.action(was_scaled),
        "scaled_after": votes.scaled_after(was_scaled),
    }


def decide(timeline: Timeline, policy: Policy = DEFAULT_POLICY) -> Timeline:
    """Add the votes, ``scaled_before``, ``action`` and ``scaled_after`` to each distinct sample."""
    votes = Votes.from_columns()
    with_state = latch(
        with_votes(timeline, policy),
        {"scaled_before": build_replica_switch(votes, policy)},
    )
    return with_state.with_columns(**outcome(votes))


def scaling_decisions(
    samples: DataFrame, keys: Sequence[str] = SERIES, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the action for each sample of each series, with the replica state before and after."""
    decisions = decide(Timeline.of(drop_nulls(samples, *keys), keys), policy)
    return decisions.rows.select(
        *keys, *EVENT_ORDER, "action", "scaled_before", "scaled_after"
    )


def get_host_actions(network: DataFrame, policy: Policy = DEFAULT_POLICY) -> Timeline:
    """Return each host's service interface samples that trigger a controller action."""
    decisions = decide(Timeline.of(service_samples(network), HOST), policy)
    return decisions.where(F.col("action") != NONE)


def compute_cpu_scaling_decisions(
    stats: DataFrame, policy: Policy = CPU_POLICY
) -> DataFrame:
    """Compute scaling actions for DNS containers based on their CPU usage."""
    decisions = scaling_decisions(
        dns_readings(stats), ("hostname", "container_name"), policy
    )
    return decisions.where(F.col("action") != NONE).drop(
        "scaled_before", "scaled_after"
    )
