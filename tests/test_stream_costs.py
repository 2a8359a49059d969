"""Batch size limits do not change stream results, and small batches never scan the full history."""

import random
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from floodgauge import workspace
from floodgauge.analysis.commands import Targets
from floodgauge.models.attacks import train_sample_scorer
from floodgauge.plans.catalog import get_report_sql
from floodgauge.sources.tables import read_table, read_tables
from floodgauge.streaming import controller, metrics, runs, scoring, service
from floodgauge.streaming.replay import replay
from tests.builders import at, network, collect_sorted, sample, table
from tests.comparison import assert_matches_sql
from tests.deliveries import deliver, make_request

pytestmark = pytest.mark.usefixtures("few_state_partitions")

HOUR, DAY = 3600, 86_400

# Order-sensitive jobs by report name: (job class, streaming source, optional static table).
ORDERED_JOBS = {
    "autoscale_controller": (controller.Autoscaler, "network_samples", "tasks"),
    "stream_decisions": (controller.DecisionStream, "network_samples"),
    "stream_detector_score": (
        scoring.DetectorScoreStream,
        "network_samples",
        "label_log",
    ),
    "stream_run_state": (runs.RunStateStream, "task_events", "tasks"),
    "stream_server_load": (service.ServerLoadStream, "dns_requests"),
    "stream_server_status": (service.ServerStatusStream, "health_probes"),
}


def deliver_interleaved(spark, fleet, table_name, feed_dir):
    """Write a table as one delivery of three files, each spanning the full time range."""
    read_table(spark, fleet, table_name).repartition(3).write.parquet(str(feed_dir))
    return str(feed_dir), sum(
        file.stat().st_size for file in feed_dir.glob("*.parquet")
    )


def corrupt_table_files(table_dir):
    """Corrupt a table's Parquet files so any read fails, and return their original contents."""
    original_contents = {
        file: file.read_bytes() for file in Path(table_dir).glob("part=*/*.parquet")
    }
    assert original_contents
    for file in original_contents:
        file.write_bytes(b"rubbish")
    return original_contents


@pytest.mark.parametrize("name", ORDERED_JOBS)
def test_batch_size_limit_preserves_results_for_unsorted_input(
    spark, rough_fleet, tmp_path, name
):
    job_class, source_table, *static_tables = ORDERED_JOBS[name]
    job_args = read_tables(spark, rough_fleet, *static_tables)
    if job_class is controller.Autoscaler:
        job_args = [Targets.from_catalog(*job_args)]
    job = job_class(spark, str(tmp_path / "out"), *job_args)
    steps = []
    job.take = lambda batch_df, step: steps.append(step) or job_class.take(
        job, batch_df, step
    )
    feed_dir, total_bytes = deliver_interleaved(
        spark, rough_fleet, source_table, tmp_path / "feed"
    )
    job.catch_up(feed_dir, max_batch_bytes=total_bytes // 3)
    assert len(steps) > 1 and steps == list(range(len(steps)))
    assert job.late_rows().isEmpty() != job.takes_arrival_order
    assert_matches_sql(
        job.result().drop("descriptor"), get_report_sql(name), rough_fleet
    )


def test_watermarked_job_ignores_batch_size_limit(spark, rough_fleet, tmp_path):
    job = service.ClientSessionStream(spark, str(tmp_path / "out"))
    feed_dir, total_bytes = deliver_interleaved(
        spark, rough_fleet, "dns_requests", tmp_path / "feed"
    )
    with pytest.warns(UserWarning, match="whole"):
        job.catch_up(feed_dir, max_batch_bytes=total_bytes // 3)
    assert_matches_sql(
        job.result(), get_report_sql("stream_client_sessions"), rough_fleet
    )


def test_split_batch_resumes_from_failed_step(spark, tmp_path):
    job = controller.DecisionStream(spark, str(tmp_path / "out"))
    calls = []

    def fail_on_third_call(batch_df, step):
        calls.append((step, [seq for (seq,) in collect_sorted(batch_df, "seq")]))
        if len(calls) == 3:
            raise ConnectionError("made-up failure")

    job.take, feed_dir = fail_on_third_call, str(tmp_path / "feed")
    seqs = random.Random(0).sample(range(200), 200)
    network(spark, [sample(seq, seq) for seq in seqs]).coalesce(2).write.parquet(
        feed_dir
    )
    with pytest.raises(StreamingQueryException):
        job.catch_up(feed_dir, max_batch_bytes=1500)
    job.catch_up(feed_dir)
    network(spark, [sample(200, 0)]).write.mode("append").parquet(feed_dir)
    job.catch_up(feed_dir)
    assert calls.pop(2) == calls[2] and [step for step, _ in calls] == list(
        range(len(calls))
    )
    assert [seq for _, step_seqs in calls for seq in step_seqs] == list(range(201))


@pytest.mark.usefixtures("tiny_slices")
def test_split_batch_with_hot_key_cleans_up_scratch_tables(
    spark, tmp_path, monkeypatch
):
    dir_ids, snapshots = count(), []
    monkeypatch.setattr(
        workspace, "new_folder", lambda *_: f"{tmp_path}/scratch{next(dir_ids)}"
    )

    def list_scratch_dirs():
        return {path.name for path in tmp_path.glob("scratch*")}

    job = controller.DecisionStream(spark, str(tmp_path / "out"))
    feed_dir = str(tmp_path / "feed")
    job.take = lambda df, step: type(job).take(job, df, step) or snapshots.append(
        list_scratch_dirs()
    )
    network(spark, [sample(seq, seq) for seq in range(200)]).coalesce(1).write.parquet(
        feed_dir
    )
    job.catch_up(feed_dir, max_batch_bytes=3000)
    assert len(snapshots) > 1 and set.intersection(*snapshots) == {"scratch0"}
    assert not list_scratch_dirs() and job.result().count() == 200


@pytest.mark.parametrize("partitions, expected", [(None, 3), (1, 1)])
def test_small_backfill_does_not_reduce_state_partitions(
    spark, tmp_path, partitions, expected
):
    spark.conf.set("spark.sql.shuffle.partitions", 3)
    job = metrics.TrafficRollupStream(spark, str(tmp_path))
    replay(job, [network(spark, [sample(1, 1)])], deliveries=1, partitions=partitions)
    state_metadata = spark.read.format("state-metadata").load(job.checkpoint)
    assert {store.numPartitions for store in state_metadata.collect()} == {expected}


def make_job_with_two_deliveries(name, spark, fleet, output_dir):
    """Return the named job, an initial input row and an unrelated later row."""
    samples = sample(1, 40000), sample(2 * DAY, 40000, host="ns2")
    traffic, labels, tasks = read_tables(
        spark, fleet, "network_samples", "label_log", "tasks"
    )
    if name == "attacks":
        model = train_sample_scorer(traffic, labels, output_dir)
        return scoring.AttackScoreStream(spark, output_dir, model), *samples
    if name == "detector":
        labels = table(
            spark, labels.schema.toDDL(), [(1, at(0), "r", s[2], 5, 0) for s in samples]
        )
        return scoring.DetectorScoreStream(spark, output_dir, labels), *samples
    start_events = [(n, at(n), f"run{n}", "lab", "start", "load") for n in (1, 2)]
    return {
        "latest": (metrics.LatestSamplesStream(spark, output_dir), *samples),
        "rollup": (metrics.TrafficRollupStream(spark, output_dir), *samples),
        "load": (
            service.ServerLoadStream(spark, output_dir),
            make_request(90, 1),
            make_request(3 * HOUR, 2),
        ),
        "runs": (runs.RunStateStream(spark, output_dir, tasks), *start_events),
    }[name]


@pytest.mark.parametrize(
    "name", ["attacks", "detector", "latest", "load", "rollup", "runs"]
)
def test_batch_does_not_read_or_rewrite_other_partitions(
    spark, small_fleet, tmp_path, name
):
    job, old_row, new_row = make_job_with_two_deliveries(
        name, spark, small_fleet, str(tmp_path)
    )
    deliver(job, [old_row])
    before = collect_sorted(job.result())
    table_dirs = {partition.parent for partition in tmp_path.glob("*/part=*")}
    backups = {
        file: content
        for path in table_dirs
        for file, content in corrupt_table_files(path).items()
    }
    # A conflicting directory layout makes partition discovery fail if the whole table is listed.
    conflicting_files = [
        path / "part=-1" / "other=1" / "rows.parquet" for path in table_dirs
    ]
    for conflicting_file in conflicting_files:
        conflicting_file.parent.mkdir(parents=True)
        conflicting_file.write_bytes(b"rubbish")
    deliver(job, [new_row])
    for file, content in backups.items():
        assert file.read_bytes() == b"rubbish"
        file.write_bytes(content)
    for conflicting_file in conflicting_files:
        conflicting_file.unlink()
    after = collect_sorted(job.result())
    assert len(after) == 2 * len(before) and set(before) < set(after)


def test_label_lookup_pushes_down_host_and_time_filters(spark, capsys):
    labels = spark.range(20_000).select(
        F.col("id").alias("seq"),
        F.timestamp_add("second", F.expr("id div 100 * 10"), F.lit(at(0))).alias("ts"),
        F.concat(F.lit("ns"), F.col("id") % 100).alias("hostname"),
    )
    batch_df = network(spark, [sample(505, 1), sample(520, 1)])
    matching_labels = scoring.LabelIntervals(labels).covering(batch_df)
    assert collect_sorted(matching_labels, "hostname", "ts") == [
        ("ns1", at(s)) for s in (500, 510, 520)
    ]
    matching_labels.explain("formatted")
    (pushed_filters,) = (
        line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line
    )
    for predicate in ("EqualTo(bucket", "LessThanOrEqual(ts", "GreaterThan(until"):
        assert predicate in pushed_filters
