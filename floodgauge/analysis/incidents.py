"""Aggregate controller decisions into attack incidents, replica lifetimes and fleet demand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodgauge.analysis.controller import get_host_actions
from floodgauge.analysis.voting import with_votes
from floodgauge.functions.clock import seconds_between
from floodgauge.functions.votes import MITIGATE, SCALE_DOWN, SCALE_UP
from floodgauge.operators.selection import service_samples
from floodgauge.operators.stretches import aggregate_state_intervals
from floodgauge.operators.timeline import Timeline
from floodgauge.policy import DEFAULT_POLICY, Policy
from floodgauge.schemas import EVENT_ORDER, HOST, INBOUND
from floodgauge.workspace import materialize


def find_attack_episodes(
    network: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Group each host's consecutive alarm samples into incidents, with traffic statistics."""
    episodes = aggregate_state_intervals(
        with_votes(Timeline.of(service_samples(network), HOST), policy),
        F.col("vote_ddos"),
        F.max("ts").alias("end_ts"),
        F.count("*").alias("samples"),
        F.max(INBOUND).alias("peak_in"),
        F.avg(INBOUND).alias("mean_in"),
    )
    return episodes.where("state").drop("state", "length")


def get_replica_intervals(
    network: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each replica interval's duration, gap since the previous one and mitigation count."""
    action = F.col("action")
    stop_event = F.when(action == SCALE_DOWN, F.struct(*EVENT_ORDER))
    replica_intervals = (
        get_host_actions(network, policy)
        .where(F.col("scaled_before") | F.col("scaled_after"))
        .latest_before(previous_stop=stop_event)
        .rows.groupBy("hostname", "previous_stop")
        .agg(
            F.min("ts").alias("start_ts"),
            F.min(F.when(action == SCALE_UP, F.col("seq"))).alias("start_seq"),
            F.max(stop_event["ts"]).alias("end_ts"),
            F.count_if(action == MITIGATE).alias("mitigations"),
        )
    )
    return replica_intervals.select(
        "hostname",
        "start_ts",
        "start_seq",
        "end_ts",
        seconds_between("start_ts", "end_ts").alias("seconds"),
        seconds_between("previous_stop.ts", "start_ts").alias("seconds_since_previous"),
        "mitigations",
    )


def compute_fleet_replica_demand(
    network: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the fleet's required replica count after each timestamp with a scaling action."""
    action = F.col("action")
    scaling_counts = materialize(
        get_host_actions(network, policy)
        .rows.where(action != MITIGATE)
        .groupBy("ts")
        .agg(
            F.count_if(action == SCALE_UP).alias("scale_ups"),
            F.count_if(action == SCALE_DOWN).alias("scale_downs"),
        )
    )
    replica_delta = F.col("scale_ups") - F.col("scale_downs")
    return (
        Timeline.of(scaling_counts, [], ["ts"]).running_sum(replicas=replica_delta).rows
    )
