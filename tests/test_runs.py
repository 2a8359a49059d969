"""Tests for labels derived from the scheduler log, using scripted runs and hand-computed results."""

import pytest

from floodgauge import schemas
from floodgauge.analysis.runs import get_task_intervals
from floodgauge.jobs.labelling import label_experiment, write_label_logs
from floodgauge.session import session_settings
from floodgauge.sinks.text_files import read_lines, write_lines
from floodgauge.sources.lab_files import read_folder, read_label_log
from tests.builders import START, at, network, collect_sorted, sample, table

# (seconds since run start, operation, task, expected user count and attack flags in the label line)
SCRIPT = [
    (0, "start", "dns", None),
    (0, "start", "load-u50", "50,0,0"),
    (60, "start", "load-u500", "550,0,0"),
    (90, "start", "flood-ns1", "550,1,0"),
    (95, "start", "flood-ns2", "550,1,1"),
    (99, "KILL", "flood", None),
    (120, "kill", "flood", "550,0,0"),
    (120, "start", "load-u20", "570,0,0"),
    (150, "kill", "load-u50", "20,0,0"),
    (160, "kill", "load-u50", None),
    (170, "start", "misspelt", None),
    (175, "kill", None, None),
    (180, "kill", "", "0,0,0"),
]


def events(spark, run_id, script, first_seq=0):
    steps = enumerate(script, first_seq)
    rows = [
        (seq, at(second), run_id, "c", op, task) for seq, (second, op, task, _) in steps
    ]
    return table(spark, schemas.TASK_EVENTS, rows)


@pytest.fixture(scope="module")
def tasks(spark):
    load_tasks = [{"task": f"load-u{users}", "users": users} for users in (20, 50, 500)]
    flood_tasks = [
        {"task": f"flood-{node}", "attack_node": node} for node in ("ns1", "ns2")
    ]
    return table(spark, schemas.TASKS, [*load_tasks, *flood_tasks, {"task": "dns"}])


def test_kill_events_end_task_instances_by_prefix(spark):
    assert collect_sorted(
        get_task_intervals(events(spark, "r", SCRIPT)), "task", "seconds"
    ) == [
        ("dns", 180),
        ("flood-ns1", 30),
        ("flood-ns2", 25),
        ("load-u20", 60),
        ("load-u50", 150),
        ("load-u500", 90),
        ("misspelt", 10),
    ]


def test_label_files_are_written_incrementally_per_run(spark, tasks, tmp_path):
    epoch = int(START.timestamp())
    assert write_label_logs(
        events(spark, "quiet", SCRIPT[:1]), tasks, str(tmp_path)
    ).isEmpty()
    write_label_logs(events(spark, "two", SCRIPT), tasks, str(tmp_path))
    for _ in range(2):
        write_label_logs(events(spark, "one", SCRIPT[:4], 100), tasks, str(tmp_path))
    one_server_log, two_server_log = sorted(tmp_path.glob("*-logfile.csv"))
    expected_lines = [
        f"{epoch + second},{line}" for second, _, _, line in SCRIPT if line
    ]
    assert two_server_log.read_text().split() == expected_lines
    assert (
        one_server_log.read_text()
        == f"{epoch},50,0\n{epoch + 60},550,0\n{epoch + 90},550,1\n"
    )
    labels_df, quarantine_df = read_label_log(
        read_folder(spark, str(tmp_path), "label_log")
    )
    assert (labels_df.count(), quarantine_df.count()) == (2 * 8 + 3, 0)


def test_label_file_is_written_for_very_long_run_id(spark, tasks, tmp_path):
    written_df = write_label_logs(
        events(spark, "é/" * 150, SCRIPT[:2]), tasks, str(tmp_path)
    )
    assert collect_sorted(written_df) == [
        ("é/" * 150, 1, f"{int(START.timestamp())},50,0")
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, tiny_slices, tmp_path):
    lines_df = spark.range(1, 3001).selectExpr(
        "'r' AS file", "id AS line_no", "string(id) AS line"
    )
    write_lines(lines_df, str(tmp_path))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        actual = collect_sorted(read_lines(spark, str(tmp_path)), "line_no", "line")
    assert actual == [(number, str(number)) for number in range(1, 3001)]


def test_label_experiment_writes_labels_and_invalid_events(spark, tasks, tmp_path):
    hosts = [
        ("ns1", "c", "ns1", "lab"),
        ("ns2", "c", "ns2", "lab"),
        ("mon", "c", "mon", "other"),
    ]
    samples = [
        sample(-1, 1),
        sample(90, 2),
        sample(91, 3, host="ns2"),
        sample(120, None),
    ]
    inputs = (
        events(spark, "r", SCRIPT),
        tasks,
        table(spark, schemas.CLUSTER_NODES, hosts),
        network(spark, [*samples, sample(92, 5, host="mon")]),
    )
    for _ in range(2):
        labelled_df = label_experiment(*inputs, str(tmp_path))
    expected = [(90, 550, 1), (91, 550, 0), (120, 570, 0)]
    assert collect_sorted(labelled_df, "seq", "num_users", "ddos") == expected
    assert spark.read.parquet(str(tmp_path / "labels")).count() == 2 * 11
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "event_faults")), "seq", "reason"
    ) == [
        (5, "ignored_op"),
        (10, "unknown_task"),
        (11, "no_task"),
    ]
