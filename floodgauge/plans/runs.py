"""Reports on experiment runs, derived from the scheduler's event log."""

from pyspark.sql import DataFrame, SparkSession

from floodgauge.analysis import runs, traffic
from floodgauge.jobs import labelling
from floodgauge.sources.tables import read_table, read_tables
from floodgauge.workspace import new_folder


def task_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each task's start event with the kill event that ended it."""
    return runs.get_task_intervals(read_table(spark, data_dir, "task_events"))


def running_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count concurrent users after each start or kill event."""
    return runs.count_running_users(
        *read_tables(spark, data_dir, "task_events", "tasks")
    )


def attack_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's attack state over the course of a run."""
    return runs.compute_attack_flags(
        *read_tables(spark, data_dir, "task_events", "tasks")
    )


def node_memory_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare peak reserved memory with cluster capacity per run and node type."""
    tables = read_tables(spark, data_dir, "task_events", "tasks", "cluster_nodes")
    return runs.compute_node_memory_peaks(*tables)


def write_label_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's label file and read it back."""
    tables = read_tables(spark, data_dir, "task_events", "tasks")
    return labelling.write_label_logs(*tables, new_folder(spark, "label-files"))


def labelled_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label DNS host samples with the user count and attack state derived from scheduler events."""
    table_names = ("task_events", "tasks", "cluster_nodes", "network_samples")
    tables = read_tables(spark, data_dir, *table_names)
    return labelling.label_experiment(*tables, new_folder(spark, "experiment"))


def task_event_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare traffic on a cluster's DNS hosts before and after each start or kill event."""
    tables = read_tables(
        spark, data_dir, "task_events", "cluster_nodes", "network_samples"
    )
    return traffic.compute_task_event_impact(*tables)
