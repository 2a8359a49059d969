"""Job that builds the training table from experiment result folders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodgauge.analysis.labels import (
    TRAINING_BUCKET_SECONDS,
    TRAINING_MEANS,
    aggregate_container_buckets,
    aggregate_traffic_buckets,
)
from floodgauge.operators.asof import asof_join
from floodgauge.operators.selection import service_samples
from floodgauge.schemas import CLUSTER_NODES, require_columns
from floodgauge.sinks.tables import overwrite_table
from floodgauge.sources.results import read_results
from floodgauge.workspace import store_pass

_LOCATION_KEY = ["folder", "node"]
_NUMBERED_LOCATION_KEY = ["folder_no", "node"]
_LABEL_COLUMNS = ("run_stamp", "num_users", "ddos")


def write_results_training_table(
    results: str,
    nodes: DataFrame,
    output: str,
    bucket_seconds: float = TRAINING_BUCKET_SECONDS,
) -> DataFrame:
    """Write and return ``<output>/training_set``: metric means and labels per host and bucket.

    Label files contain no hostname, so labels are joined to the hosts exported in the same folder
    using each host's node in the inventory. Malformed records and lines go to ``quarantine``, and
    hosts and label files without a match go to ``unmatched``.
    """
    inventory = require_columns(nodes, CLUSTER_NODES, "cluster nodes").select(
        "hostname", "cluster_name", "node"
    )
    metrics, labels = (
        parsed.stored() for parsed in read_results(nodes.sparkSession, results)
    )
    rejected = metrics.rejected.unionByName(labels.rejected, allowMissingColumns=True)
    overwrite_table(rejected, f"{output}/quarantine")
    overwrite_table(
        _find_unmatched(metrics.accepted, labels.accepted, inventory),
        f"{output}/unmatched",
    )

    container_buckets = aggregate_container_buckets(metrics.accepted, bucket_seconds)
    buckets = store_pass(
        aggregate_traffic_buckets(
            service_samples(metrics.accepted), bucket_seconds, carried=["folder_no"]
        )
        .join(container_buckets, ["hostname", "bucket_start"], "left")
        .join(inventory, "hostname", "left")
        .withColumns({"ts": F.col("bucket_start"), "seq": F.xxhash64("hostname")})
    )
    last_line = F.max(F.struct("run_stamp", "line_no", "num_users", "ddos")).alias(
        "line"
    )
    label_changes = labels.accepted.groupBy(*_NUMBERED_LOCATION_KEY, "ts").agg(
        last_line
    )
    rows = asof_join(
        buckets, label_changes.withColumn("seq", F.expr("0L")), _NUMBERED_LOCATION_KEY
    ).rows.select(
        *("cluster_name", "hostname", "bucket_start", "samples", *TRAINING_MEANS),
        *(f"line.{name}" for name in _LABEL_COLUMNS),
    )
    return overwrite_table(rows, f"{output}/training_set")


def _find_unmatched(
    metrics: DataFrame, labels: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Return hosts without labels and labels without a host, each with a ``reason``."""
    hosts = store_pass(
        metrics.select("folder", "hostname")
        .distinct()
        .join(inventory, "hostname", "left")
    )
    label_keys = labels.select(*_LOCATION_KEY, "file").distinct()
    reason = F.when(F.isnull("node"), "host_not_in_inventory").otherwise(
        "host_without_labels"
    )
    unlabelled = (
        hosts.join(label_keys, _LOCATION_KEY, "anti")
        .withColumn("reason", reason)
        .drop("cluster_name")
    )
    unused = label_keys.join(hosts, _LOCATION_KEY, "anti").withColumn(
        "reason", F.lit("labels_without_host")
    )
    return unlabelled.unionByName(unused, allowMissingColumns=True)
