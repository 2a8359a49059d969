"""Reports that replay recorded data through the streaming jobs, including job restarts."""

from pyspark.sql import DataFrame, SparkSession

from floodgauge.analysis.commands import Targets
from floodgauge.analysis.controller import CPU_POLICY, scaling_decisions
from floodgauge.models.attacks import train_sample_scorer
from floodgauge.operators.selection import DNS_CONTAINER_PATTERN, service_samples
from floodgauge.schemas import HOST
from floodgauge.sources.series import STATS
from floodgauge.sources.tables import read_tables
from floodgauge.streaming import controller, metrics, runs, scoring, service
from floodgauge.streaming.replay import replay
from floodgauge.streaming.steps import ARRIVAL
from floodgauge.workspace import materialize, new_folder


def autoscale_controller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scheduler commands emitted by the streaming controller."""
    network, tasks = read_tables(spark, data_dir, "network_samples", "tasks")
    job = controller.Autoscaler(
        spark, new_folder(spark, "autoscaler"), Targets.from_catalog(tasks)
    )
    return replay(job, [network]).drop("descriptor")


def stream_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the controller's decisions for samples replayed in arrival order."""
    job = controller.DecisionStream(spark, new_folder(spark, "live-decisions"))
    return replay(job, read_tables(spark, data_dir, "network_samples"), by=ARRIVAL)


def stream_action_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay samples in arrival order and return the window that triggered each action."""
    job = controller.EvidenceStream(spark, new_folder(spark, "evidence"))
    return replay(job, read_tables(spark, data_dir, "network_samples"), by=ARRIVAL)


def stream_metric_controller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming controller's actions and sample counts for DNS container CPU usage."""
    job = controller.MetricController(
        spark,
        new_folder(spark, "cpu-controller"),
        series=STATS,
        keys=("hostname", "container_name"),
        patterns={"container_name": DNS_CONTAINER_PATTERN},
        policy=CPU_POLICY,
    )
    actions = replay(job, read_tables(spark, data_dir, "container_stats"))
    return actions.drop("idle_count", "ratio_count")


def stream_action_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commands emitted for a stream of precomputed scaling decisions."""
    network, tasks = read_tables(spark, data_dir, "network_samples", "tasks")
    job = controller.CommandSink(
        spark, new_folder(spark, "commands"), Targets.from_catalog(tasks)
    )
    decisions = materialize(scaling_decisions(service_samples(network), HOST))
    return replay(job, [decisions]).drop("descriptor")


def stream_detector_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly confusion counts for the streaming detector against the stored labels."""
    network, labels = read_tables(spark, data_dir, "network_samples", "label_log")
    job = scoring.DetectorScoreStream(spark, new_folder(spark, "live-scores"), labels)
    return replay(job, [network])


def stream_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service interface samples written by the metric stream."""
    job = metrics.MetricStream(spark, new_folder(spark, "live-metrics"))
    return replay(job, read_tables(spark, data_dir, "network_samples"), by=ARRIVAL)


def stream_latest_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest five samples per series, handling late and duplicate records."""
    job = metrics.LatestSamplesStream(spark, new_folder(spark, "latest-samples"))
    return replay(job, read_tables(spark, data_dir, "network_samples"), by=ARRIVAL)


def stream_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate service traffic by host and minute, accepting samples up to ten minutes late."""
    job = metrics.TrafficRollupStream(spark, new_folder(spark, "live-rollup"))
    return replay(job, read_tables(spark, data_dir, "network_samples"), by=ARRIVAL)


def stream_metric_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each DNS container reading to its host's samples from the preceding 20 seconds."""
    job = metrics.MetricPairStream(spark, new_folder(spark, "metric-pairs"))
    return replay(
        job, read_tables(spark, data_dir, "container_stats", "network_samples")
    )


def stream_run_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's user and attack counts as of its latest scheduler event."""
    task_events, tasks = read_tables(spark, data_dir, "task_events", "tasks")
    return replay(
        runs.RunStateStream(spark, new_folder(spark, "run-state"), tasks), [task_events]
    )


def stream_server_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each server's load and response times over one-minute sliding windows."""
    job = service.ServerLoadStream(spark, new_folder(spark, "live-load"))
    return replay(job, read_tables(spark, data_dir, "dns_requests"), by=ARRIVAL)


def stream_server_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server's up/down status transitions."""
    job = service.ServerStatusStream(spark, new_folder(spark, "server-status"))
    return replay(job, read_tables(spark, data_dir, "health_probes"))


def stream_client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize requests by client, including sessions that are still open."""
    job = service.ClientSessionStream(spark, new_folder(spark, "sessions"))
    return replay(job, read_tables(spark, data_dir, "dns_requests"))


def stream_attack_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on labelled samples, then score each plausible service sample in the stream."""
    network, labels = read_tables(spark, data_dir, "network_samples", "label_log")
    model_path = train_sample_scorer(
        network, labels, new_folder(spark, "attack-scorer")
    )
    job = scoring.AttackScoreStream(
        spark, new_folder(spark, "attack-scores"), model_path
    )
    return replay(job, [network], by=ARRIVAL)
