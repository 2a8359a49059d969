"""Reports that train a model and run inference with it."""

from pyspark.sql import DataFrame, SparkSession

from floodgauge.models import anomalies, attacks, load, scaling_policy
from floodgauge.sources.tables import read_table, read_tables
from floodgauge.workspace import new_folder


def attack_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the attack probability for each sample in the held-out runs."""
    tables = read_tables(spark, data_dir, "network_samples", "label_log")
    return attacks.attack_classifier(*tables, new_folder(spark, "attack-classifier"))


def cross_validate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-fold attack probabilities with and without container metrics."""
    tables = read_tables(
        spark, data_dir, "network_samples", "container_stats", "label_log"
    )
    return attacks.cross_validate_features(
        *tables, new_folder(spark, "cross-validation")
    )


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each sample in the held-out runs by its deviation from attack-free traffic."""
    tables = read_tables(spark, data_dir, "network_samples", "label_log")
    return anomalies.anomaly_scores(*tables, new_folder(spark, "anomaly-model"))


def user_count_estimator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate user counts for the held-out runs from their metrics."""
    tables = read_tables(
        spark, data_dir, "network_samples", "container_stats", "label_log"
    )
    return load.user_count_estimator(*tables, new_folder(spark, "user-estimator"))


def load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast inbound traffic 30 seconds ahead for the held-out hosts."""
    network = read_table(spark, data_dir, "network_samples")
    return load.load_forecast(network, new_folder(spark, "load-forecast"))


def traffic_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each host's 30-second buckets to one of four regimes by unsupervised clustering."""
    network = read_table(spark, data_dir, "network_samples")
    return load.traffic_regimes(network, new_folder(spark, "traffic-regimes"))


def learned_scaling_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a scaling policy on past runs and return its action per cluster and 30-second bucket.

    Response times come from both user requests and the monitoring clients' canary requests.
    """
    table_names = (
        "network_samples",
        "container_stats",
        "task_events",
        "tasks",
        "cluster_nodes",
    )
    user_requests, canary_requests = read_tables(
        spark, data_dir, "dns_requests", "canary_requests"
    )
    return scaling_policy.learned_scaling_policy(
        *read_tables(spark, data_dir, *table_names),
        user_requests.unionByName(canary_requests, allowMissingColumns=True),
        new_folder(spark, "scaling-policy"),
    )
