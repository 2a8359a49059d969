"""Reports on the controller's inputs, votes and actions."""

from pyspark.sql import DataFrame, SparkSession

from floodgauge.analysis import (
    commands,
    controller,
    incidents,
    policies,
    polling,
    voting,
)
from floodgauge.functions.window_votes import smoothed_policy
from floodgauge.jobs import decisions
from floodgauge.schemas import EVENT_ORDER, INBOUND, OUTBOUND, SERIES
from floodgauge.sources.tables import read_table, read_tables
from floodgauge.workspace import new_folder


def flag_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each network sample as high, low, idle or attack-like."""
    network_df = read_table(spark, data_dir, "network_samples")
    return voting.flag_samples(
        network_df.select(*SERIES, *EVENT_ORDER, INBOUND, OUTBOUND)
    )


def current_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute votes over the latest five samples of each series."""
    return voting.compute_current_votes(read_table(spark, data_dir, "network_samples"))


def bucket_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute votes per series and 25-second bucket."""
    return voting.compute_bucket_votes(read_table(spark, data_dir, "network_samples"))


def trailing_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the controller's trailing-window counts and votes at each sample."""
    return voting.trailing_votes(read_table(spark, data_dir, "network_samples"))


def poll_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vote snapshots at a five-second polling interval."""
    return polling.poll_snapshots(read_table(spark, data_dir, "network_samples"))


def scaling_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to mitigate, scale up, scale down or wait at each sample of each series."""
    network_df = read_table(spark, data_dir, "network_samples")
    return decisions.write_decisions(network_df, new_folder(spark, "decisions"))


def autoscale_controller_polled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the actions of a controller that polls every five seconds."""
    network_df = read_table(spark, data_dir, "network_samples")
    return decisions.write_polled_actions(
        network_df, new_folder(spark, "polled-actions")
    )


def custom_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute decisions from a median, a maximum and a total ratio instead of count-based votes."""
    network_df = read_table(spark, data_dir, "network_samples")
    return controller.scaling_decisions(network_df, policy=smoothed_policy()).drop(
        "scaled_before"
    )


def cpu_scaling_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scaling actions for DNS containers based on CPU usage."""
    return controller.compute_cpu_scaling_decisions(
        read_table(spark, data_dir, "container_stats")
    )


def policy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the effective thresholds for each host in the inventory."""
    return policies.resolve_host_policies(
        *read_tables(spark, data_dir, "cluster_nodes", "policies")
    )


def host_policy_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute decisions using the policy assigned to each host in the inventory."""
    tables = read_tables(
        spark, data_dir, "network_samples", "cluster_nodes", "policies"
    )
    return policies.compute_host_policy_decisions(*tables)


def policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how often each stored policy would act on each host."""
    return policies.policy_comparison(
        *read_tables(spark, data_dir, "network_samples", "policies")
    )


def action_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scheduler commands that the recorded traffic would trigger."""
    network_df, tasks_df = read_tables(spark, data_dir, "network_samples", "tasks")
    actions_df = controller.get_host_actions(network_df).rows
    targets = commands.Targets.from_catalog(tasks_df)
    return commands.build_action_commands(actions_df, targets).drop("descriptor")


def command_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the scheduler executed each decision, and with what latency."""
    tables = read_tables(
        spark, data_dir, "network_samples", "cluster_nodes", "task_events"
    )
    return commands.audit_commands(*tables)


def attack_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive attack alarms into incidents."""
    return incidents.find_attack_episodes(
        read_table(spark, data_dir, "network_samples")
    )


def replica_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which the controller would have run a replica."""
    return incidents.get_replica_intervals(
        read_table(spark, data_dir, "network_samples")
    )


def fleet_replica_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of replicas required across the fleet over time."""
    return incidents.compute_fleet_replica_demand(
        read_table(spark, data_dir, "network_samples")
    )
