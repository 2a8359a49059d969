"""Tests for streaming jobs with late data, duplicate deliveries, restarts and mid-batch failures."""

import json
import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from floodgauge import schemas
from floodgauge.analysis.commands import Targets
from floodgauge.analysis.controller import scaling_decisions
from floodgauge.functions.window_votes import smoothed_policy
from floodgauge.plans.control import host_policy_decisions
from floodgauge.policy import Policy
from floodgauge.sinks import partitioned
from floodgauge.sinks.partitioned import PartitionedTable
from floodgauge.sinks.versioned import StepLog
from floodgauge.streaming.controller import (
    Autoscaler,
    CommandSink,
    DecisionStream,
    EvidenceStream,
    MetricController,
)
from floodgauge.streaming.job import CarriedState
from floodgauge.streaming.metrics import (
    MetricPairStream,
    MetricStream,
    TrafficRollupStream,
)
from floodgauge.streaming.replay import replay
from floodgauge.streaming.runs import RunStateStream
from floodgauge.streaming.service import (
    ClientSessionStream,
    ServerLoadStream,
    ServerStatusStream,
)
from tests.builders import START, at, network, collect_sorted, sample, table
from tests.deliveries import deliver, fail_after, make_request
from tests.sequential import decide_on_arrival

REPLICA = {
    "id": "replica",
    "dockerimage": "nameserver",
    "mem": 320,
    "arguments": ["-f"],
}

pytestmark = pytest.mark.usefixtures("few_state_partitions")


def test_late_samples_enter_window_without_changing_past_decisions(spark, tmp_path):
    rng = random.Random(1)
    policy = Policy(high_in=15000, tolerate=1)
    samples = [
        sample(
            seq - rng.choice([0, 0, 0, 2, 3, 40]),
            rng.choice([None, 5000, 16000, 40000]),
            rng.choice([20000, 200000, 200000]),
            host=rng.choice("aab"),
            seq=seq,
        )
        for seq in range(150)
    ]
    job = DecisionStream(spark, str(tmp_path), policy)
    for batch in (samples[:2], samples[:70], samples[60:] + samples[:3]):
        deliver(job, batch)
    expected = decide_on_arrival(samples, policy)
    assert collect_sorted(job.result(), "seq", "action", "scaled_after") == expected
    skipped_seqs = set(range(150)) - {seq for seq, *_ in expected}
    assert skipped_seqs and skipped_seqs <= {
        row.seq for row in job.late_rows().collect()
    }
    state_df = spark.read.parquet(str(tmp_path / "state" / "even"))
    assert collect_sorted(state_df.groupBy("hostname").count()) == [("a", 5), ("b", 5)]


def test_custom_votes_match_between_streaming_and_batch(spark, tmp_path):
    rng = random.Random(2)
    sawtooth = [sample(n, rng.randrange(10 + n % 20 * 4000), 60000) for n in range(90)]
    samples = network(spark, sawtooth)
    stream_result = replay(
        DecisionStream(spark, str(tmp_path), smoothed_policy()), [samples], deliveries=2
    )
    batch_result = scaling_decisions(samples, policy=smoothed_policy())
    assert collect_sorted(stream_result, "seq", "action") == collect_sorted(
        batch_result, "seq", "action"
    )


@pytest.mark.parametrize("owner, method", [(StepLog, "write"), (CarriedState, "save")])
def test_commands_are_emitted_once_after_mid_batch_failure(
    spark, tmp_path, monkeypatch, owner, method
):
    job = Autoscaler(spark, str(tmp_path), Targets(REPLICA))
    deliver(job, [sample(1, 40000), sample(2, 40000)])
    fail_after(monkeypatch, owner, method)
    with pytest.raises(StreamingQueryException):
        deliver(job, [sample(3, 40000), sample(4, 12000), sample(5, 12000)])
    monkeypatch.undo()
    deliver(job, [sample(6, 12000), sample(7, 12000)])
    assert collect_sorted(
        job.result(), "seq", "action", "method", "task", "mem", "descriptor"
    ) == [
        (3, "scale_up", "POST", "replica", "320", json.dumps(REPLICA)),
        (6, "scale_down", "DELETE", "replica", None, None),
    ]


def test_rollup_recovers_from_failure_and_evicts_expired_state(
    spark, tmp_path, monkeypatch
):
    job = TrafficRollupStream(spark, str(tmp_path))
    fail_after(monkeypatch, PartitionedTable, "upsert")
    with pytest.raises(StreamingQueryException):
        deliver(job, [sample(1, 10), sample(500, None)])
    monkeypatch.undo()
    deliver(job, [sample(1, 10), sample(2, 30), sample(7200, 5)])
    deliver(job, [sample(3, 99)])
    assert collect_sorted(
        job.result(), "minute_start", "samples", "max_in", "mean_in"
    ) == [
        (at(0), 2, 30, 20),
        (at(480), 1, None, None),
        (at(7200), 1, 5, 5),
    ]
    assert spark.read.format("statestore").load(job.checkpoint).count() == 1


def test_late_requests_update_load_windows_exactly_once(spark, tmp_path, monkeypatch):
    job = ServerLoadStream(spark, str(tmp_path))
    deliver(job, [make_request(30, 1), make_request(90_000, 2, response=None)])
    fail_after(monkeypatch, PartitionedTable, "append_missing")
    with pytest.raises(StreamingQueryException):
        deliver(job, [make_request(30, 1), make_request(29, 3, response=4.0)])
    monkeypatch.undo()
    deliver(job, [make_request(29, 3, response=4.0)])
    assert collect_sorted(
        job.result(), "window_start", "requests", "answered", "mean_ms", "max_ms"
    ) == [
        (at(-30), 1, 1, 4, 4),
        (at(0), 2, 2, 2.5, 4),
        (at(30), 1, 1, 1, 1),
        (at(89_970), 1, 0, None, None),
        (at(90_000), 1, 0, None, None),
    ]


def test_late_duplicate_probe_does_not_change_status(spark, tmp_path):
    job = ServerStatusStream(spark, str(tmp_path))
    deliver(
        job,
        [(1, at(0), "ns1", False), (2, at(6), "ns1", True), (3, at(12), "ns1", True)],
    )
    deliver(
        job,
        [(1, at(0), "ns1", False), (4, at(18), "ns1", True), (5, at(24), "ns1", None)],
    )
    changes = collect_sorted(job.result(), "seq", "is_up", "previous_seconds")
    assert changes == [(2, True, None), (5, False, 18)]
    assert collect_sorted(job.late_rows(), "seq") == [(1,)]


def test_sessions_split_only_when_gap_is_exceeded_and_expire_from_state(
    spark, tmp_path
):
    job = ClientSessionStream(spark, str(tmp_path))
    assert job.result().isEmpty()
    deliver(job, [make_request(0, 1), make_request(10, 2, response=float("nan"))])
    deliver(
        job,
        [
            make_request(10, 2, response=float("nan")),
            make_request(20, 3),
            make_request(30.000001, 4),
        ],
    )
    deliver(job, [make_request(9000, 5, client=2)])
    assert collect_sorted(job.result()) == [
        (1, at(0), at(20), 3, 1),
        (1, at(30.000001), at(30.000001), 1, 0),
        (2, at(9000), at(9000), 1, 0),
    ]
    assert spark.read.format("statestore").load(job.checkpoint).count() == 1


def test_metric_join_matches_samples_from_lagging_stream(spark, tmp_path):
    job = MetricPairStream(spark, str(tmp_path))
    deliver(
        job,
        [(1, at(40), "ns1", "dns-slot1", 7, 7), (2, at(99), "ns1", "dns-slot1", 7, 7)],
        [],
    )
    assert collect_sorted(job.result(), "stats_seq", "network_seq") == [
        (1, None),
        (2, None),
    ]
    deliver(
        job,
        [],
        [sample(20, 1), sample(21, 1), sample(40, 1), sample(40, 1), sample(41, 1)],
    )
    assert collect_sorted(job.result(), "stats_seq", "network_seq") == [
        (1, 21),
        (1, 40),
        (2, None),
    ]


def test_metric_join_state_retains_only_rows_that_can_still_match(spark, tmp_path):
    job = MetricPairStream(spark, str(tmp_path))
    readings = [
        (second, at(second), "ns1", "dns-slot1", 7, 7)
        for second in (10, 100, 1405, 2000)
    ]
    samples = [sample(second, 1) for second in (5, 1370, 1390, 2000)]
    deliver(job, readings, samples)
    assert collect_sorted(job.state.before(1, "seq bigint")) == [
        (1390,),
        (1405,),
        (2000,),
        (2000,),
    ]
    deliver(job, readings[1:], [sample(95, 1), sample(1400, 1), sample(2000, 1)])
    assert collect_sorted(job.late_rows(), "seq") == [(95,), (100,)]
    assert collect_sorted(job.result(), "stats_seq", "network_seq") == [
        (10, 5),
        (100, None),
        (1405, 1390),
        (1405, 1400),
        (2000, 2000),
    ]


def test_metric_join_recovers_from_mid_batch_failure(spark, tmp_path, monkeypatch):
    job = MetricPairStream(spark, str(tmp_path))
    readings = [
        (second, at(second), "ns1", "dns-slot1", 7, 7) for second in (10, 100, 2000)
    ]
    deliver(job, readings[:2], [sample(5, 1)])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        fail_after(patch, CarriedState, "save")
        deliver(job, readings[2:], [sample(6, 1), sample(1999, 1)])
    assert collect_sorted(job.result(), "stats_seq", "network_seq") == [
        (10, 5),
        (100, None),
    ]
    deliver(job, [], [])
    pairs = collect_sorted(job.result(), "stats_seq", "network_seq")
    assert pairs == [(10, 5), (10, 6), (100, None), (2000, 1999)]


def test_running_query_applies_filter_and_projection_to_new_files(spark, tmp_path):
    job = MetricStream(
        spark, str(tmp_path / "out"), {"hostname": "b"}, [schemas.OUTBOUND]
    )
    (tmp_path / "feed").mkdir()
    query = job.start(str(tmp_path / "feed"), interval=0.1)
    try:
        for second in (1, 2):
            rows = [sample(second, 1, 9, host="a"), sample(second, 1, 8, host="b")]
            network(spark, rows).write.mode("append").parquet(str(tmp_path / "feed"))
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(job.result()) == [("b", at(1), 1, 8), ("b", at(2), 2, 8)]


def test_out_of_order_request_is_counted(spark, tmp_path):
    job = ServerLoadStream(spark, str(tmp_path))
    deliver(job, [make_request(3601, 9)])
    deliver(job, [make_request(3599, 2), make_request(3601, 9)])
    assert collect_sorted(job.result(), "window_start", "requests") == [
        (at(3540), 1),
        (at(3570), 2),
        (at(3600), 1),
    ]


def test_watermarks_do_not_drop_rows_near_unix_epoch(spark, tmp_path):
    seconds = [-START.timestamp() + offset for offset in (-86_400, 0, 3600)]
    samples = [sample(second, 1) for second in seconds]
    readings = [
        (n, at(second), "ns1", "dns-slot1", 7, 7) for n, second in enumerate(seconds)
    ]
    requests = [make_request(second, n) for n, second in enumerate(seconds)]
    for job_class, feeds, column in (
        (TrafficRollupStream, [samples], "minute_start"),
        (MetricPairStream, [readings, samples], "network_ts"),
        (ClientSessionStream, [requests], "first_ts"),
    ):
        job = job_class(spark, str(tmp_path / column))
        deliver(job, *feeds)
        assert collect_sorted(job.result(), column) == [
            (at(second),) for second in seconds
        ]


def test_command_sink_emits_one_command_per_actionable_decision(
    spark, small_fleet, tmp_path
):
    decisions = host_policy_decisions(spark, small_fleet)
    feed_dir = str(tmp_path / "feed")
    job = CommandSink(spark, str(tmp_path), Targets(REPLICA))
    for batch_df in (decisions.where("seq % 2 = 0"), decisions.union(decisions)):
        batch_df.write.mode("append").parquet(feed_dir)
        job.catch_up(feed_dir)
    columns = ("hostname", "ts", "seq", "action")
    expected = collect_sorted(decisions.where("action <> 'none'"), *columns)
    assert expected and collect_sorted(job.result(), *columns) == expected


def test_command_sink_quarantines_invalid_actions_and_fails_on_missing_column(
    spark, tmp_path
):
    job = CommandSink(spark, str(tmp_path), Targets(REPLICA, attack_prefix="storm"))
    actions = ["scale_up", "mitigate", "scale_down", "none", "reboot", None]
    deliver(job, [("ns1", at(0), seq, action) for seq, action in enumerate(actions)])
    assert collect_sorted(job.result(), "seq", "method", "task", "dockerimage") == [
        (0, "POST", "replica", "nameserver"),
        (1, "DELETE", "storm", None),
        (2, "DELETE", "replica", None),
    ]
    assert collect_sorted(spark.read.parquet(str(tmp_path / "quarantine")), "seq") == [
        (4,),
        (5,),
    ]
    network(spark, [sample(9, 1)]).write.mode("append").parquet(str(tmp_path / "feed0"))
    with pytest.raises(
        StreamingQueryException, match="action must be string but is missing"
    ):
        job.catch_up(str(tmp_path / "feed0"))


def test_evidence_includes_late_sample_only_after_arrival(spark, tmp_path, capsys):
    job = EvidenceStream(
        spark, str(tmp_path), Policy(window=3, tolerate=1), show_rows=10
    )
    deliver(job, [sample(10, 90_000, seq=1), sample(30, 90_000, seq=2)])
    deliver(job, [sample(20, None, seq=3), sample(40, 90_000, seq=4)])
    assert collect_sorted(
        job.result(), "seq", "recency", "sample_seq", "action", "high_count"
    ) == [
        *[(2, recency, seq, "mitigate", 2) for recency, seq in ((1, 2), (2, 1))],
        *[
            (4, recency, seq, "mitigate", 2)
            for recency, seq in ((1, 4), (2, 2), (3, 3))
        ],
    ]
    assert capsys.readouterr().out.count("mitigate") == 5


def test_controller_supports_custom_interface_and_metric_across_restart(
    spark, tmp_path
):
    policy = Policy(10, 50, None, None, tolerate=1, window=2, metric=schemas.OUTBOUND)
    tags = {"interface_name": "eth0"}
    job = MetricController(
        spark, str(tmp_path), keys=["hostname"], tags=tags, policy=policy
    )
    rows = [
        (n, at(n), "ns1", "eth0", 0, outbound)
        for n, outbound in enumerate([60, 70, 5, None, 5, 9])
    ]
    deliver(job, [rows[0], sample(0.5, 0, 99, seq=99)])
    deliver(job, rows)
    assert collect_sorted(
        job.result(), "seq", "action", "metric_value", "high_count", "low_count"
    ) == [
        (1, "scale_up", 70, 2, 0),
        (5, "scale_down", 9, 0, 2),
    ]


@pytest.mark.parametrize(
    "settings, complaint",
    [
        ({"series": "disks"}, "unknown series"),
        ({"tags": {"rack": "a"}}, "unknown tag 'rack'"),
        ({"policy": Policy(metric="hostname")}, "unknown metric 'hostname'"),
    ],
)
def test_controller_rejects_unknown_series_tag_or_metric(spark, settings, complaint):
    with pytest.raises(schemas.InputError, match=complaint):
        MetricController(spark, "unused", **settings)


def test_kill_event_terminates_instances_from_earlier_batches(
    spark, tmp_path, monkeypatch
):
    catalog = [
        {"task": "load-u50", "users": 50},
        {"task": "flood", "attack_node": "ns1"},
    ]
    job = RunStateStream(spark, str(tmp_path), table(spark, schemas.TASKS, catalog))
    log = [
        "start load-u50",
        "start load-u50",
        "start flood",
        "kill load",
        "start load-u50",
    ]
    events = [
        (n, at(n), "run", "lab", *event.split())
        for n, event in enumerate([*log, "kill l"])
    ]
    deliver(job, events[:3])
    fail_after(monkeypatch, PartitionedTable, "upsert")
    with pytest.raises(StreamingQueryException):
        deliver(job, events[3:5])
    monkeypatch.undo()
    deliver(job, events[5:])
    assert collect_sorted(job.result()) == [("run", at(5), 1, 0, 1, 100, 1)]


def test_update_that_fails_after_staging_is_applied_exactly_once(
    spark, tmp_path, monkeypatch
):
    schema = "key int, value bigint"
    totals = PartitionedTable(
        spark, str(tmp_path / "totals"), schema, ["key"], F.col("key") % 2
    )

    def update_totals(step, *rows):
        totals.accumulate(
            table(spark, schema, rows), step, [F.sum("value").alias("value")]
        )

    update_totals(0, (1, 10), (2, 20), (3, 30))
    fail_after(monkeypatch, partitioned.filesystem, "write_text")
    with pytest.raises(ConnectionError):
        update_totals(1, (1, 1))
    monkeypatch.undo()
    for _ in range(2):
        update_totals(1, (1, 1))
    assert collect_sorted(totals.read()) == [(1, 11), (2, 20), (3, 30)]
