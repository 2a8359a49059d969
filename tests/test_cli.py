"""Tests for CLI argument parsing and subcommand execution."""

import json
import shutil
from dataclasses import replace

import pytest

from floodgauge.cli import build_parser, main
from floodgauge.cli.options import policy_from_args
from floodgauge.policy import DEFAULT_POLICY, THRESHOLDS
from floodgauge.schemas import TABLES

# Maps each batch subcommand to a glob for the files it must write to the output directory.
BATCH_COMMANDS = {
    "report query_mix --data {data} --output {out}": "query_mix/*.parquet",
    "poll --input {network_samples} --output {out} --every 60": "actions/*.parquet",
    "store --network {network_samples} --stats {container_stats} --db {out}": "stats/*/*.parquet",
    "export-run --db {data} --output {out} --stamp 1 --containers collector": "1-dns/*/*.csv",
    "collect --payloads {series_payloads} --output {out}": "results/*/*.csv",
    "decode --payloads {series_payloads} --output {out}": "rows/*.parquet",
    "archive --archive {out} --network {network_samples} --payloads {series_payloads}": "points/*",
    "write-labels --events {task_events} --tasks {tasks} --output {out}": "*-logfile.csv",
    "label --events {task_events} --tasks {tasks} --nodes {cluster_nodes}"
    " --network {network_samples} --output {out}": "samples/*.parquet",
    "training-set --network {network_samples} --stats {container_stats} --labels {label_log}"
    " --bucket 60 --output {out}": "training_set/*.parquet",
    "load-files --kind zone --files {lab_files} --output {out}": "rows/*.parquet",
    "reload-zones --files {lab_files} --output {out}": "records/step=0/*.parquet",
    "preview-zones --files {lab_files} --records {zone_records} --requests {dns_requests}"
    " --output {out}": "impact/*.parquet",
    "register-tasks --files {lab_files} --tasks {tasks} --output {out}": "tasks/step=0/*.parquet",
}
# Maps each streaming subcommand to its output table, followed by its input tables.
STREAMING_COMMANDS = {
    "control --series stats --keys hostname container_name --match container_name=dns-s --window 3"
    " --metric cpu_usage --low_in 200000 --high_in 400000": (
        "actions",
        "container_stats",
    ),
    "watch-decisions --high_in 5": ("decisions", "network_samples"),
    "watch-evidence --show 3": ("evidence", "network_samples"),
    "watch-detector --labels {label_log}": ("scores", "network_samples"),
    "watch-metrics --series stats --tags --fields cpu_usage": (
        "samples",
        "container_stats",
    ),
    "watch-latest --max-batch-bytes 60000": ("latest", "network_samples"),
    "watch-traffic": ("minutes", "network_samples"),
    "watch-pairs": ("pairs", "container_stats", "network_samples"),
    "watch-runs --tasks {tasks}": ("runs", "task_events"),
    "watch-load": ("windows", "dns_requests"),
    "watch-sessions": ("closed", "dns_requests"),
    "watch-servers": ("changes", "health_probes"),
}


@pytest.fixture
def run(spark, small_fleet, tmp_path, monkeypatch):
    """Return a CLI runner that uses the test session and expands table placeholders to paths."""
    monkeypatch.setattr("floodgauge.cli.create_session", lambda name: spark)
    paths = {name: f"{small_fleet}/{name}.parquet" for name in TABLES}
    paths.update(data=small_fleet, out=tmp_path / "out")

    def run_command(line, *literal_args):
        args = [arg.format(**paths) for arg in line.split()]
        return main([*args, *literal_args])

    return run_command


@pytest.fixture
def feed_of(small_fleet, tmp_path):
    """Return a factory that copies a fleet table into a new streaming source directory."""

    def make_source_dir(table_name):
        (tmp_path / table_name).mkdir()
        shutil.copy(f"{small_fleet}/{table_name}.parquet", tmp_path / table_name)
        return str(tmp_path / table_name)

    return make_source_dir


@pytest.mark.parametrize("name", [*THRESHOLDS, "window"])
def test_each_flag_sets_only_its_own_threshold(name):
    args = build_parser().parse_args(
        ["decide", "--input", "i", "--output", "o", f"--{name}", "3"]
    )
    assert policy_from_args(args) == replace(DEFAULT_POLICY, **{name: 3})


@pytest.mark.parametrize(
    "line",
    [
        "decide --input i --output o --high_in lots",
        "decide --input i --output o --ratio_inout nan",
        "poll --input i --output o --every 0",
        "autoscale --input i --output o --descriptor no-such-file.json",
        "export-query -db d -query q",
    ],
)
def test_invalid_arguments_exit_with_usage_message(line, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(line.split())
    assert exc_info.value.code == 2 and "usage: floodgauge" in capsys.readouterr().err


@pytest.mark.parametrize("line", BATCH_COMMANDS, ids=lambda line: line.split()[0])
def test_batch_subcommands_write_output_files(run, tmp_path, line):
    assert run(line) == 0
    assert list((tmp_path / "out").glob(BATCH_COMMANDS[line]))


def test_rerun_with_different_thresholds_overwrites_decisions(run, spark, tmp_path):
    def run_and_count_actions(options):
        assert run("decide --input {network_samples} --output {out} " + options) == 0
        decisions = spark.read.parquet(str(tmp_path / "out" / "decisions"))
        return dict(decisions.groupBy("action").count().collect())

    default_counts = run_and_count_actions("")
    assert len(default_counts) == 4 and run_and_count_actions(
        "--high_in 9000000000"
    ) == {"none": sum(default_counts.values())}


def test_input_schema_mismatch_is_reported_without_traceback(run, capsys):
    assert run("decide --input {label_log} --output {out}") == 1
    assert "interface_name must be string but is missing" in capsys.readouterr().err


def test_export_query_and_sql_subcommands(run, tmp_path, capsys):
    assert (
        run(
            "export-query -db {data} -name net -dir {out} -query",
            "select * from network",
        )
        == 0
    )
    assert list((tmp_path / "out").glob(f"{'[0-9]' * 12}-net/*.csv"))
    assert (
        run("sql --db {data} --query", "select count(*) > 0 as has_rows from stats")
        == 0
    )
    assert "true" in capsys.readouterr().out


@pytest.mark.parametrize("command", ["autoscale", "deliver-commands"])
def test_commands_post_the_given_descriptor(run, spark, feed_of, tmp_path, command):
    descriptor = {
        "id": "spare",
        "dockerimage": "nameserver",
        "mem": "250",
        "sla": "singleton",
    }
    (tmp_path / "replica.json").write_text(json.dumps(descriptor))
    source_dir = feed_of("network_samples")
    if command == "deliver-commands":
        assert run("decide --input {network_samples} --output {out}") == 0
        source_dir = str(tmp_path / "out" / "decisions")
    options = "--input", source_dir, "--descriptor", str(tmp_path / "replica.json")
    assert run(command + " --once --output {out}", *options) == 0
    post_command = (
        spark.read.parquet(str(tmp_path / "out" / "commands"))
        .where("method = 'POST'")
        .first()
    )
    assert json.loads(post_command.descriptor) == descriptor


@pytest.mark.usefixtures("few_state_partitions")
@pytest.mark.parametrize("line", STREAMING_COMMANDS, ids=lambda line: line.split()[0])
def test_streaming_subcommands_populate_output_tables(
    run, spark, feed_of, tmp_path, line
):
    output_table, *input_tables = STREAMING_COMMANDS[line]
    assert (
        run(line + " --once --output {out} --input", *map(feed_of, input_tables)) == 0
    )
    assert not spark.read.parquet(str(tmp_path / "out" / output_table)).isEmpty()


def test_trained_model_scores_streaming_input(run, spark, feed_of, tmp_path):
    assert (
        run(
            "train-scorer --network {network_samples} --labels {label_log} --output {out}"
        )
        == 0
    )
    line = "watch-attacks --model {out}/model --once --output {out} --input"
    assert run(line, feed_of("network_samples")) == 0
    scores = spark.read.parquet(str(tmp_path / "out" / "scores"))
    assert {
        row.predicted for row in scores.select("predicted").distinct().collect()
    } == {0, 1}
