"""Jobs that produce training data: label files, labelled samples and the training table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodgauge import schemas
from floodgauge.analysis.labels import (
    TRAINING_BUCKET_SECONDS,
    get_labelled_rows,
    training_set,
)
from floodgauge.analysis.runs import derive_labels, event_faults, build_label_lines
from floodgauge.functions.text import sanitise_folder_name
from floodgauge.operators.selection import service_samples
from floodgauge.schemas import EVENT_ORDER, INBOUND, OUTBOUND, require_columns
from floodgauge.sinks.tables import append_missing, overwrite_table
from floodgauge.sinks.text_files import read_lines, write_lines
from floodgauge.sources.results import LABEL_SUFFIX


def write_label_logs(
    task_events: DataFrame, tasks: DataFrame, output: str
) -> DataFrame:
    """Write each run's labels to ``<output>/<run>-logfile.csv``; return all lines in ``output``.

    Only files for the runs in ``task_events`` are overwritten. A run id that is not a valid file
    name is truncated and hashed; the ``_runs/names`` table maps each file back to its run.
    """
    require_columns(task_events, schemas.TASK_EVENTS, "task events")
    require_columns(tasks, schemas.TASKS, "tasks")
    spark = task_events.sparkSession
    file_name = F.concat(sanitise_folder_name(F.col("run_id")), F.lit(LABEL_SUFFIX))
    runs = task_events.select("run_id").distinct().withColumn("file", file_name)
    append_missing(runs, f"{output}/_runs/names", ["run_id"])
    write_lines(
        build_label_lines(task_events, tasks).withColumn("file", file_name), output
    )
    run_files = spark.read.schema(runs.schema).parquet(f"{output}/_runs/names")
    return (
        read_lines(spark, output)
        .join(run_files, "file")
        .select("run_id", "line_no", "line")
    )


def label_experiment(
    task_events: DataFrame,
    tasks: DataFrame,
    nodes: DataFrame,
    network: DataFrame,
    output: str,
) -> DataFrame:
    """Label the DNS hosts' service samples from the scheduler log and return them.

    Writes three tables to ``output``: ``samples``, ``labels`` (the derived label log) and
    ``event_faults`` (ignored events and start events for unknown tasks).
    """
    require_columns(task_events, schemas.TASK_EVENTS, "task events")
    require_columns(tasks, schemas.TASKS, "tasks")
    require_columns(nodes, schemas.CLUSTER_NODES, "cluster nodes")
    require_columns(network, schemas.NETWORK_SAMPLES, "network samples")
    overwrite_table(event_faults(task_events, tasks), f"{output}/event_faults")
    labels = overwrite_table(
        derive_labels(task_events, tasks, nodes), f"{output}/labels"
    )
    samples = get_labelled_rows(service_samples(network), labels).select(
        "run_id", "hostname", *EVENT_ORDER, INBOUND, OUTBOUND, "num_users", "ddos"
    )
    return overwrite_table(samples, f"{output}/samples")


def write_training_set(
    network: DataFrame,
    stats: DataFrame,
    labels: DataFrame,
    output: str,
    bucket_seconds: float = TRAINING_BUCKET_SECONDS,
) -> DataFrame:
    """Write the metric means and labels per host and time bucket to ``<output>/training_set``."""
    require_columns(network, schemas.NETWORK_SAMPLES, "network samples")
    require_columns(stats, schemas.CONTAINER_STATS, "container stats")
    require_columns(labels, schemas.LABEL_LOG, "label log")
    training_rows = training_set(network, stats, labels, bucket_seconds)
    return overwrite_table(training_rows, f"{output}/training_set")
