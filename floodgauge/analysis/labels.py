"""Join metrics to a run's ground truth labels: its user count and attack state over time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodgauge.functions.clock import floor_time
from floodgauge.operators.asof import asof_join, fit_slices
from floodgauge.operators.selection import dns_readings, service_samples
from floodgauge.operators.slicing import Slices
from floodgauge.operators.timeline import Timeline
from floodgauge.schemas import EVENT_ORDER, HOST, INBOUND, OUTBOUND, SERIES

TRAINING_BUCKET_SECONDS = 30
TRAINING_MEANS = ("mean_in", "mean_out", "mean_cpu", "mean_memory")


def build_labelled_timeline(
    df: DataFrame, labels: DataFrame, lookback: int = 0, slices: Slices | None = None
) -> Timeline:
    """As-of join ``df`` to ``labels`` by host; label columns are null before a host's first label.

    Adds ``run_id``, ``label_ts``, ``label_seq``, ``num_users`` and ``ddos``. Labels never expire,
    and ties within the same second resolve to the last label written.
    """
    label_events = labels.select(
        "hostname",
        *EVENT_ORDER,
        "run_id",
        F.col("ts").alias("label_ts"),
        F.col("seq").alias("label_seq"),
        "num_users",
        "ddos",
    )
    return asof_join(df, label_events, HOST, lookback=lookback, slices=slices)


def get_labelled_rows(
    df: DataFrame, labels: DataFrame, slices: Slices | None = None
) -> DataFrame:
    """Join the distinct rows of ``df`` to their labels and drop unlabelled rows."""
    labelled = build_labelled_timeline(df, labels, slices=slices)
    return labelled.rows.where(F.col("ddos").isNotNull())


def join_labels_asof(network: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each distinct network sample with the latest label as of its timestamp."""
    labelled = build_labelled_timeline(network, labels)
    return labelled.rows.select(
        *SERIES,
        *EVENT_ORDER,
        INBOUND,
        OUTBOUND,
        "run_id",
        "label_ts",
        "num_users",
        "ddos",
    )


def aggregate_traffic_buckets(
    samples: DataFrame,
    bucket_seconds: float = TRAINING_BUCKET_SECONDS,
    *aggregates: Column,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Compute the distinct sample count, mean rates and ``aggregates`` per host and time bucket.

    Duplicate samples may differ in the ``carried`` columns; each bucket keeps their maximum.
    """
    dedup_keys = ["hostname", *EVENT_ORDER, INBOUND, OUTBOUND]
    max_exprs = [F.max(name).alias(name) for name in carried]
    deduped = (
        samples.groupBy(dedup_keys).agg(*max_exprs)
        if carried
        else samples[dedup_keys].distinct()
    )
    return deduped.groupBy(
        "hostname", floor_time("ts", bucket_seconds).alias("bucket_start")
    ).agg(
        F.count("*").alias("samples"),
        F.avg(INBOUND).alias("mean_in"),
        F.avg(OUTBOUND).alias("mean_out"),
        *aggregates,
        *max_exprs,
    )


def aggregate_container_buckets(
    stats: DataFrame, bucket_seconds: float = TRAINING_BUCKET_SECONDS
) -> DataFrame:
    """Compute the mean CPU and memory usage of DNS containers per host and time bucket."""
    return (
        dns_readings(stats)
        .select("hostname", *EVENT_ORDER, "cpu_usage", "memory_usage")
        .distinct()
        .groupBy("hostname", floor_time("ts", bucket_seconds).alias("bucket_start"))
        .agg(
            F.avg("cpu_usage").alias("mean_cpu"),
            F.avg("memory_usage").alias("mean_memory"),
        )
    )


def training_set(
    network: DataFrame,
    stats: DataFrame,
    labels: DataFrame,
    bucket_seconds: float = TRAINING_BUCKET_SECONDS,
) -> DataFrame:
    """Return metric means per host and bucket with service traffic, labelled as of bucket start."""
    samples = service_samples(network)
    buckets = (
        aggregate_traffic_buckets(samples, bucket_seconds)
        .join(
            aggregate_container_buckets(stats, bucket_seconds),
            ["hostname", "bucket_start"],
            "left",
        )
        .withColumns({"ts": F.col("bucket_start"), "seq": F.lit(0).cast("bigint")})
    )
    labelled = build_labelled_timeline(
        buckets, labels, slices=fit_slices(samples, labels, HOST)
    )
    return labelled.rows.select(
        "hostname",
        "bucket_start",
        "samples",
        *TRAINING_MEANS,
        "run_id",
        "num_users",
        "ddos",
    )


def summarise_run_phases(network: DataFrame, labels: DataFrame) -> DataFrame:
    """Aggregate service traffic between each label and the next label for the same host."""
    samples = service_samples(network)
    slices = fit_slices(samples, labels, HOST)
    traffic = (
        get_labelled_rows(samples, labels, slices)
        .groupBy("hostname", F.col("label_seq").alias("seq"))
        .agg(
            F.count("*").alias("samples"),
            F.avg(INBOUND).alias("mean_in"),
            F.avg(OUTBOUND).alias("mean_out"),
            F.max(INBOUND).alias("max_in"),
        )
    )
    phases = Timeline.of(labels, HOST, slices=slices).following(end_ts=F.col("ts")).rows
    return phases.join(traffic, ["hostname", "seq"], "left").select(
        "run_id",
        "hostname",
        "seq",
        F.col("ts").alias("start_ts"),
        "end_ts",
        "num_users",
        "ddos",
        F.coalesce("samples", F.lit(0)).alias("samples"),
        "mean_in",
        "mean_out",
        "max_in",
    )
