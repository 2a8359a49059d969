"""Tests for decoding saved store responses. The malformed payloads are synthetic."""

import csv
import json

import pytest

from floodgauge.jobs.archive import NetworkArchive
from floodgauge.jobs.exports import collect_results
from floodgauge.session import session_settings
from floodgauge.sources.payloads import to_csv_records, decode_series_json
from tests.builders import at, network, make_responses, collect_sorted, sample

VALID_SERIES_JSON = '{"name": "network", "columns": ["time"], "points": [[1]]}'
MALFORMED_PAYLOADS = [
    "store busy",
    "null",
    "5",
    "[5]",
    "[null]",
    "{}",
    VALID_SERIES_JSON[:-2],
    f"[{VALID_SERIES_JSON}] trailing",
    f"[{VALID_SERIES_JSON}]]",
    f"{VALID_SERIES_JSON},{VALID_SERIES_JSON}",
    f'[{VALID_SERIES_JSON}, {{"columns": ["time"]}}]',
    VALID_SERIES_JSON.replace('"', "'"),
    VALID_SERIES_JSON.replace("[[1]]", "[[01]]"),
    VALID_SERIES_JSON.replace("[[1]]", "[[NaN]]"),
    VALID_SERIES_JSON.replace("[[1]]", "[[1], 5]"),
    VALID_SERIES_JSON.replace("[[1]]", "[[1], [[2]]]"),
    VALID_SERIES_JSON.replace("[[1]]", '[[{"a": 1}]]'),
]
COLUMN_NAMES = "time sequence_number hostname interface_name network_in_bytes network_out_bytes".split()


def make_network_payload(*samples):
    points = [[int(ts.timestamp() * 1000), seq, *rest] for seq, ts, *rest in samples]
    return json.dumps([{"name": "network", "columns": COLUMN_NAMES, "points": points}])


def test_malformed_payloads_are_quarantined_in_full(spark):
    accepted_df, quarantine_df = decode_series_json(
        make_responses(spark, *MALFORMED_PAYLOADS, None, " \n", "[]")
    )
    assert accepted_df.isEmpty()
    expected = [
        (n, "malformed_payload", text) for n, text in enumerate(MALFORMED_PAYLOADS, 1)
    ]
    assert collect_sorted(quarantine_df, "payload_id", "reason", "content") == expected


def test_strict_mode_fails_only_on_malformed_payloads(spark):
    valid_df = make_responses(spark, VALID_SERIES_JSON, None, "[]")
    assert decode_series_json(valid_df, strict=True).accepted.count() == 1
    with pytest.raises(Exception, match="payload 2 is malformed"):
        decode_series_json(
            make_responses(spark, VALID_SERIES_JSON, VALID_SERIES_JSON[:-2]),
            strict=True,
        ).accepted.collect()


def test_values_are_mapped_by_position_and_cast_losslessly(spark):
    payload = """[{"name": "stats", "columns": ["cpu_usage", "hostname", "time", "cpu_usage"],
        "points": [[9007199254740993, " h ", 1740960000500, 1], ["-4", "", "x", 1], [1, 2],
            [9223372036854775808, null, 9223372036854775807, 1], [1.0, "[1]", null, 1],
            [" 7", 8.50, null, 1]]}]"""
    accepted_df, quarantine_df = decode_series_json(make_responses(spark, payload))
    assert collect_sorted(
        accepted_df, "point_no", "cpu_usage", "hostname", "ts", "seq"
    ) == [
        (1, 9007199254740993, " h ", at(0.5), None),
        (2, -4, "", None, None),
        (4, None, None, None, None),
        (5, None, "[1]", None, None),
        (6, None, "8.50", None, None),
    ]
    assert collect_sorted(quarantine_df, "series_no", "point_no", "reason") == [
        (1, 3, "ragged_point")
    ]


def test_csv_preserves_original_value_formatting(spark):
    long_text = r"\"" * 20_000
    payload = rf"""{{"columns": ["a", "b,c"], "points": [[1.10, -0], [1E+3, true], [null, ""],
        [" x 1 ", "q\"å"], ["two\nlines", "back\\"], [1], ["{long_text}", 0]]}}"""
    records_df = to_csv_records(make_responses(spark, payload)).accepted
    assert collect_sorted(records_df, "line_no", "line") == [
        (0, 'a,"b,c"'),
        (1, "1.10,-0"),
        (2, "1E+3,true"),
        (3, ","),
        (4, ' x 1 ,"q""å"'),
        (5, '"two\nlines",back\\'),
        (7, '"' * 40_002 + ",0"),
    ]


def test_same_name_series_get_separate_files_and_reruns_are_idempotent(spark, tmp_path):
    first_series = {
        "columns": ["n", "text"],
        "points": [[n, "a,\nb"] for n in range(30, 0, -1)],
    }
    payloads_df = make_responses(
        spark,
        json.dumps([first_series, {"columns": ["only"], "points": []}]),
        VALID_SERIES_JSON,
        "cut",
    )
    for _ in range(2):
        collect_results(payloads_df, str(tmp_path))
    files = sorted(path for path in (tmp_path / "results").rglob("*") if path.is_file())
    assert [str(path.relative_to(tmp_path)) for path in files] == [
        f"results/20250303/202503030000-result.{origin}.csv"
        for origin in ("1.1", "1.2", "2.1")
    ]
    assert [
        list(csv.reader(path.read_text().splitlines(keepends=True))) for path in files
    ] == [
        [["n", "text"], *([str(n), "a,\nb"] for n in range(30, 0, -1))],
        [["only"]],
        [["time"], ["1"]],
    ]
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "quarantine")), "payload_id"
    ) == [(3,)]


def test_archive_loads_are_order_independent_idempotent_and_resumable(spark, tmp_path):
    payloads_df = make_responses(
        spark,
        make_network_payload(sample(1, 11), sample(2, 22), sample(9, 90)),
        make_network_payload(
            sample(1, None), sample(2, 20), sample(3, "n/a"), sample(8, 1, host=None)
        ),
        "cut",
    )
    archive = NetworkArchive(spark, str(tmp_path))
    archive.begin(
        network(spark, [sample(1, 10), sample(2, 20), sample(3, 30), sample(3, 30)])
    )
    archive.load(payloads_df.where("payload_id > 1"))
    archive.load(payloads_df)
    stored_count = spark.read.parquet(str(tmp_path / "points")).count()
    archive.load(payloads_df)
    assert spark.read.parquet(str(tmp_path / "points")).count() == stored_count
    assert collect_sorted(archive.read(), "seq", "network_in_bytes", "outcome") == [
        (1, None, "updated"),
        (2, 20, "kept"),
        (3, 30, "kept"),
        (9, 90, "inserted"),
    ]
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "quarantine")), "reason"
    ) == [
        ("bad_network_in_bytes",),
        ("malformed_payload",),
        ("no_hostname",),
    ]


def test_initial_samples_are_scanned_once_on_read_and_not_on_load(
    spark, tmp_path, executed_plans
):
    payloads_df = make_responses(
        spark, make_network_payload(sample(1, 11)), make_network_payload(sample(3, 30))
    )
    archive = NetworkArchive(spark, str(tmp_path))
    archive.begin(
        network(spark, [sample(1, 9), sample(1, 10), sample(2, 20), sample(2, 21)])
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        for payload_id in (1, 2):
            archive.load(payloads_df.where(f"payload_id = {payload_id}"))
        merged = collect_sorted(archive.read(), "seq", "network_in_bytes", "outcome")
    assert merged == [
        (1, 11, "updated"),
        (2, 20, "kept"),
        (2, 21, "kept"),
        (3, 30, "inserted"),
    ]
    assert "".join(executed_plans).count(f"{tmp_path}/samples") == 1
