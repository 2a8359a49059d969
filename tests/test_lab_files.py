"""Tests for label logs, query lists and task descriptors. The malformed files are synthetic."""

import json

from floodgauge import schemas
from floodgauge.jobs.catalogs import register_descriptors, task_catalog
from floodgauge.sources.descriptors import read_descriptors
from floodgauge.sources.lab_files import read_folder, read_label_log, read_query_list
from tests.builders import at, collect_sorted, table, make_text_files


def descriptor(**overrides):
    return json.dumps(
        {"id": "t", "dockerimage": "image", "mem": "8", **overrides}, indent=2
    )


def test_reads_label_logs_from_folder(spark, tmp_path):
    (tmp_path / "a b+c-log-1.csv").write_bytes(
        b"when,users,flag\r\n1740960000, 30 ,0\r\n\r\n9,9,2"
    )
    (tmp_path / "plain").write_text("1740960001,5,0,1\n1740960001,5,0,1\n")
    (tmp_path / "empty").write_text("")
    labels_df, invalid_df = read_label_log(
        read_folder(spark, str(tmp_path), "label_log")
    )
    assert collect_sorted(
        labels_df, "run_stamp", "line_no", "node", "ts", "num_users", "ddos"
    ) == [
        ("a b+c", 2, "ns1", at(0), 30, 0),
        ("plain", 1, "ns1", at(1), 5, 0),
        ("plain", 1, "ns2", at(1), 5, 1),
        ("plain", 2, "ns1", at(1), 5, 0),
        ("plain", 2, "ns2", at(1), 5, 1),
    ]
    assert collect_sorted(invalid_df, "file_name", "line_no") == [
        ("a b+c-log-1.csv", n) for n in (1, 4)
    ]


def test_reads_query_lists_from_folder(spark, tmp_path):
    body = ' "Ü.test \tmx\n \t \n.\tNS\n.\tNS\nno type\na\tb\tc\n \tA'
    (tmp_path / "list").write_text(body, "utf-8")
    entries_df, invalid_df = read_query_list(
        read_folder(spark, str(tmp_path), "query_list")
    )
    assert collect_sorted(entries_df, "line_no", "qname", "qtype") == [
        (1, '"Ü.test', "mx"),
        (3, ".", "NS"),
        (4, ".", "NS"),
    ]
    assert collect_sorted(invalid_df, "line_no") == [(5,), (6,), (7,)]


def test_invalid_descriptors_are_rejected_with_reasons(spark):
    expected_reasons = {
        None: "not_a_json_object",
        f"[{descriptor()}]": "not_a_json_object",
        descriptor() * 2: "not_a_json_object",
        descriptor()[:-1]: "not_a_json_object",
        descriptor(id=5): "bad_id",
        descriptor(id=""): "bad_id",
        descriptor(dockerimage=["image"]): "bad_dockerimage",
        descriptor(mem=8.0): "bad_mem",
        descriptor(mem="1234567890"): "bad_mem",
    }
    valid_df, invalid_df = read_descriptors(
        make_text_files(spark, "descriptor", *expected_reasons)
    )
    assert valid_df.isEmpty()
    assert dict(collect_sorted(invalid_df, "body", "reason")) == expected_reasons


def test_optional_field_with_wrong_type_is_parsed_as_null(spark, tmp_path):
    body = descriptor(notmetered="yes", volumes={"a": [1]}, mem=8, sla="one")
    (tmp_path / "t.json").write_text(body)
    valid_df = read_descriptors(
        read_folder(spark, str(tmp_path), "descriptor")
    ).accepted
    assert collect_sorted(valid_df, "task", "mem", "notmetered", "volumes", "sla") == [
        ("t", "8", None, None, "one")
    ]


def test_upserts_latest_valid_descriptor_and_preserves_users(spark, tmp_path):
    existing_task = {"task": "t", "dockerimage": "old", "sla": "singleton", "users": 20}
    volume = {"host_path": "/h", "container_path": "/c", "mode": "rw"}
    bodies = (
        descriptor(sla="stale"),
        descriptor(volumes=[volume]),
        descriptor(mem="plenty"),
    )
    files = make_text_files(spark, "descriptor", *bodies)
    output_dir = str(tmp_path)
    first_run_rows = collect_sorted(
        register_descriptors(
            files, table(spark, schemas.TASKS, [existing_task]), output_dir
        )
    )
    rerun_df = register_descriptors(
        files, task_catalog(spark, output_dir).latest(), output_dir
    )
    assert collect_sorted(rerun_df) == first_run_rows
    assert collect_sorted(
        rerun_df, "dockerimage", "sla", "volumes", "users", "file_id"
    ) == [("image", None, [volume], 20, 2)]
