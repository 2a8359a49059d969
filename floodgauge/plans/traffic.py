"""Network traffic reports that do not require labels."""

from pyspark.sql import DataFrame, SparkSession

from floodgauge.analysis import change_points, traffic
from floodgauge.sources.tables import read_table, read_tables


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up hourly service traffic at the host, cluster and fleet levels."""
    return traffic.roll_up_traffic(
        *read_tables(spark, data_dir, "network_samples", "cluster_nodes")
    )


def sample_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between samples that are unusually long for their series."""
    return traffic.find_sample_gaps(read_table(spark, data_dir, "network_samples"))


def adaptive_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag traffic surges against an adaptive baseline updated with each sample."""
    return traffic.flag_traffic_surges(read_table(spark, data_dir, "network_samples"))


def traffic_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each host's traffic at change points into segments of steady load."""
    return change_points.segment_traffic(read_table(spark, data_dir, "network_samples"))
