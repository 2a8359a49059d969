"""Reports on the DNS service, derived from client requests and health probes."""

from pyspark.sql import DataFrame, SparkSession

from floodgauge.analysis import availability, requests, sketches
from floodgauge.sinks.tables import overwrite_table
from floodgauge.sources.tables import read_table, read_tables
from floodgauge.workspace import new_folder


def query_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the request count, distinct name count and request share per record type."""
    return requests.query_mix(read_table(spark, data_dir, "dns_requests"))


def top_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most requested DNS names per server."""
    return requests.get_top_names(read_table(spark, data_dir, "dns_requests"))


def server_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the request count, load share and response times per server and minute."""
    return requests.compute_server_load(read_table(spark, data_dir, "dns_requests"))


def replica_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the replica's request share and whether it responded, per cluster and minute.

    A responding replica is expected to receive half of the requests.
    """
    tables = read_tables(
        spark, data_dir, "dns_requests", "health_probes", "cluster_nodes"
    )
    return requests.compute_replica_balance(*tables)


def client_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of request inter-arrival times per client."""
    return requests.compute_client_pacing(read_table(spark, data_dir, "dns_requests"))


def user_ramp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active clients per server and minute, with the change from the previous minute."""
    return requests.compute_user_ramp(read_table(spark, data_dir, "dns_requests"))


def latency_under_attack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare response times and unanswered requests by user load, with and without an attack."""
    return requests.compare_latency_under_attack(
        *read_tables(spark, data_dir, "dns_requests", "label_log")
    )


def server_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the uptime and downtime intervals for each server."""
    return availability.server_availability(
        read_table(spark, data_dir, "health_probes")
    )


def cluster_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which none of a cluster's servers was up."""
    tables = read_tables(spark, data_dir, "health_probes", "cluster_nodes")
    return availability.find_cluster_outages(*tables)


def requests_by_probe_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and unanswered requests by the server's latest probe state at request time."""
    tables = read_tables(spark, data_dir, "dns_requests", "health_probes")
    return availability.count_requests_by_probe_state(*tables)


def response_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail response times per server, per day and overall."""
    return sketches.estimate_response_time_percentiles(
        read_table(spark, data_dir, "dns_requests")
    )


def distinct_clients_and_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct clients and names per hour, per day and overall from stored summaries."""
    summaries = sketches.build_hourly_summaries(
        read_table(spark, data_dir, "dns_requests")
    )
    stored_summaries = overwrite_table(summaries, new_folder(spark, "hourly-sketches"))
    return sketches.roll_up_summaries(stored_summaries)


def heavy_hitter_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the DNS names that each account for more than 0.2% of requests."""
    return sketches.find_heavy_hitter_names(read_table(spark, data_dir, "dns_requests"))
