"""Reports that evaluate metrics against the ground-truth label log."""

from pyspark.sql import DataFrame, SparkSession

from floodgauge.analysis import detection, labels, policies, traffic
from floodgauge.jobs import labelling
from floodgauge.sources.tables import read_tables
from floodgauge.workspace import new_folder


def label_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each network sample to the label in effect at its timestamp."""
    return labels.join_labels_asof(
        *read_tables(spark, data_dir, "network_samples", "label_log")
    )


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled network and container metric averages per host and 30-second bucket."""
    tables = read_tables(
        spark, data_dir, "network_samples", "container_stats", "label_log"
    )
    return labelling.write_training_set(*tables, new_folder(spark, "training-set"))


def run_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the traffic in each phase of a labelled run."""
    return labels.summarise_run_phases(
        *read_tables(spark, data_dir, "network_samples", "label_log")
    )


def score_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the rule-based detector against the labels per run and host."""
    return detection.score_detector(
        *read_tables(spark, data_dir, "network_samples", "label_log")
    )


def detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the detection delay for each labelled attack, or null if it was not detected."""
    return detection.compute_detection_delay(
        *read_tables(spark, data_dir, "network_samples", "label_log")
    )


def policy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stored policies by their F1 score for detecting labelled attacks."""
    tables = read_tables(spark, data_dir, "network_samples", "label_log", "policies")
    return policies.score_policies(*tables)


def tune_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a grid search over detector thresholds, scoring each combination against the labels."""
    return detection.tune_thresholds(
        *read_tables(spark, data_dir, "network_samples", "label_log")
    )


def capacity_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the traffic per user and the user count that triggers a scale-up."""
    return traffic.fit_capacity_model(
        *read_tables(spark, data_dir, "network_samples", "label_log")
    )


def suggest_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive controller thresholds for each host from quantiles of its attack-free traffic."""
    return traffic.suggest_thresholds(
        *read_tables(spark, data_dir, "network_samples", "label_log")
    )
