"""Hand-computed test cases for analyses that are otherwise only compared with SQL."""

from statistics import mean, stdev

import pytest

from floodgauge import schemas
from floodgauge.analysis import detection, labels, requests, resolver, zones
from floodgauge.jobs.catalogs import write_zone_change_impact
from tests.builders import at, network, collect_sorted, sample, table, make_text_files


def records(spark, *rows):
    """Build zone records from ``(zone, owner, type, data)`` tuples."""
    return table(
        spark, schemas.ZONE_RECORDS, [(z, o, 60, t, None, d) for z, o, t, d in rows]
    )


def make_dns_requests(spark, *queries):
    """Build one request per ``(name, type)`` tuple, plus a duplicate of the first."""
    rows = [
        (n, at(n), n % 2, "ns1", qname, qtype, 1.0)
        for n, (qname, qtype) in enumerate(queries)
    ]
    return table(spark, schemas.DNS_REQUESTS, [*rows, rows[0]])


def label_log(spark, *rows):
    """Build a label log for one run and host from ``(second, num_users, ddos)`` tuples."""
    log_rows = [
        (n, at(second), "run", "ns1", *state) for n, (second, *state) in enumerate(rows)
    ]
    return table(spark, schemas.LABEL_LOG, log_rows)


@pytest.fixture(scope="module")
def request_log(spark):
    rows = [
        (1, at(0), 1, "ns1", "a.", "A", 2.0),
        (2, at(1), 1, "ns1", "A", "a", 4.0),
        (3, at(4), 1, "ns1", "b.", "A", None),
        (4, at(5), 2, "ns2", "b.", "MX", 9.0),
        (5, at(61), 1, "ns2", "b.", "MX", float("nan")),
        (6, at(62), 3, "ns2", "c.", "A", 1.0),
    ]
    return table(spark, schemas.DNS_REQUESTS, [*rows, rows[0]])


def test_resolver_statuses_and_eight_hop_limit(spark):
    chain = [("z.", f"h{n}.z.", "CNAME", f"h{n - 1}.z.") for n in range(1, 10)]
    records_df = records(
        spark,
        *chain,
        ("z.", "h0.z.", "A", "10.0.0.2"),
        ("Z", "H0.z", "a", "10.0.0.1"),
        ("z.", "self.z.", "CNAME", "self.z."),
        ("z.", "away.z.", "CNAME", "elsewhere."),
        ("z.", "hidden.sub.z.", "A", "10.0.0.3"),
        ("sub.z.", "sub.z.", "SOA", "ns.z."),
    )
    addresses = ["10.0.0.1", "10.0.0.2"]
    cases = {
        ("H0.Z", "a"): ("z.", "h0.z.", 0, "answer", addresses),
        ("h8.z.", "A"): ("z.", "h0.z.", 8, "answer", addresses),
        ("h9.z.", "A"): ("z.", None, 8, "loop", []),
        ("h9.z.", "CNAME"): ("z.", "h9.z.", 0, "answer", ["h8.z."]),
        ("self.z.", "A"): ("z.", None, 8, "loop", []),
        ("h1.z.", "MX"): ("z.", "h0.z.", 1, "nodata", []),
        ("hidden.sub.z.", "A"): ("sub.z.", "hidden.sub.z.", 0, "nxdomain", []),
        ("away.z.", "A"): ("z.", "elsewhere.", 1, "out_of_zone", []),
        ("notz.", "A"): (None, "notz.", 0, "out_of_zone", []),
    }
    resolved = resolver.resolve_queries(
        make_dns_requests(spark, *cases, (None, "A")), records_df
    )
    assert [row[4:] for row in collect_sorted(resolved)] == list(cases.values())


def test_zone_reload_preview_reports_impact_on_logged_queries(spark, tmp_path):
    records_df = records(
        spark,
        ("z.", "moved.z.", "A", "10.0.0.1"),
        ("z.", "gone.z.", "A", "10.0.0.2"),
        ("z.", "z.", "NS", "NS.Z."),
        ("other.", "alias.other.", "CNAME", "gone.z."),
    )
    body = "$TTL 5\n@ IN SOA ns admin (1 2 3 4 5)\n@ IN NS ns\nmoved IN A 10.0.0.9\n"
    files = make_text_files(
        spark, "zone", body + "new IN A 10.0.0.3\n", body + "broken\n", origin="z"
    )
    names = ["moved.z", "MOVED.z.", "moved.z.", "alias.other.", "new.z.", "never.z."]
    requests_df = make_dns_requests(
        spark, *((name, "A") for name in names), ("z.", "NS"), ("gone.z.", "MX")
    )
    assert collect_sorted(
        write_zone_change_impact(requests_df, records_df, files, str(tmp_path))
    ) == [
        ("alias.other.", "A", "broken", "answer", "nxdomain", ["10.0.0.2"], [], 1, 1),
        ("gone.z.", "MX", "changed", "nodata", "nxdomain", [], [], 1, 1),
        (
            "moved.z.",
            "A",
            "changed",
            "answer",
            "answer",
            ["10.0.0.1"],
            ["10.0.0.9"],
            3,
            2,
        ),
        ("new.z.", "A", "gained", "nxdomain", "answer", [], ["10.0.0.3"], 1, 1),
    ]
    assert write_zone_change_impact(
        requests_df, records_df, files.where("file_id = 2"), str(tmp_path)
    ).isEmpty()
    rejected = spark.read.parquet(str(tmp_path / "rejected_files"))
    assert collect_sorted(rejected, "file_id", "reason") == [(2, "bad_lines")]


def test_reverse_dns_reports_matching_mismatched_and_missing_ptr_records(spark):
    records_df = records(
        spark,
        *(("z.", f"{name}.z.", "A", f"10.0.0.{n}") for n, name in enumerate("abc", 1)),
        ("10.in-addr.arpa.", "1.0.0.10.in-addr.arpa.", "PTR", "A.z"),
        ("10.in-addr.arpa.", "2.0.0.10.in-addr.arpa.", "PTR", "old.z."),
    )
    assert collect_sorted(
        zones.check_reverse_dns(records_df), "owner_name", "ptr_names", "status"
    ) == [
        ("a.z.", ["a.z."], "match"),
        ("b.z.", ["old.z."], "mismatch"),
        ("c.z.", [], "missing"),
    ]


def test_training_set_averages_buckets_and_uses_label_at_bucket_start(spark):
    samples = [
        sample(0, 10),
        sample(0, 10),
        sample(29, None, 50),
        sample(30, 7),
        sample(-1, 1),
    ]
    stats_rows = [
        (1, at(5), "ns1", "dns-slot1", 4, 8),
        (2, at(6), "ns1", "collector", 99, 99),
    ]
    training_df = labels.training_set(
        network(spark, samples),
        table(spark, schemas.CONTAINER_STATS, stats_rows),
        label_log(spark, (0, 5, 0), (0, 6, 0), (10, 6, 1), (31, 9, 0)),
    )
    assert collect_sorted(training_df.drop("hostname")) == [
        (at(-30), 1, 1, 100_000, None, None, None, None, None),
        (at(0), 2, 10, 50_025, 4, 8, "run", 6, 0),
        (at(30), 1, 7, 100_000, None, None, "run", 6, 1),
    ]


def test_detector_lags_attack_start_and_end_by_two_samples(spark):
    samples = [sample(n, 90_000 if 3 <= n < 8 else 20_000) for n in range(12)]
    labels_df = label_log(spark, (1, 5, 0), (3, 5, 1), (8, 5, 0))
    scores = detection.score_detector(network(spark, samples), labels_df)
    assert collect_sorted(scores) == [("run", "ns1", 3, 2, 2, 4, 0.6, 0.6)]


def test_zone_audit_reports_each_finding_type(spark):
    records_df = records(
        spark,
        ("z.", "z.", "SOA", "ns.z."),
        ("z.", "z.", "NS", "alias.z."),
        ("z.", "alias.z.", "CNAME", "outside."),
        *[("z.", "twice.z.", "A", "10.0.0.1")] * 2,
        ("z.", "both.z.", "CNAME", "twice.z."),
        ("z.", "both.z.", "A", "10.0.0.2"),
        ("bare.", "mail.bare.", "MX", "nobody.z."),
    )
    assert collect_sorted(zones.audit_zones(records_df), "owner_name", "finding") == [
        ("bare.", "no_ns"),
        ("bare.", "no_soa"),
        ("both.z.", "cname_conflict"),
        ("mail.bare.", "dangling"),
        ("twice.z.", "duplicate"),
        ("z.", "alias_target"),
    ]


def test_request_mix_and_server_load(request_log):
    assert collect_sorted(requests.query_mix(request_log)) == [
        ("A", 4, 3, 4 / 6),
        ("MX", 2, 1, 2 / 6),
    ]
    assert collect_sorted(requests.compute_server_load(request_log)) == [
        ("ns1", at(0), 3, 0.75, 2, 3, 4),
        ("ns2", at(0), 1, 0.25, 1, 9, 9),
        ("ns2", at(60), 2, 1, 1, 1, 1),
    ]


def test_client_pacing_and_user_ramp(request_log):
    gaps = [1000, 3000, 57_000]
    assert collect_sorted(requests.compute_client_pacing(request_log)) == [
        (1, 4, pytest.approx(mean(gaps)), pytest.approx(stdev(gaps))),
        (2, 1, None, None),
        (3, 1, None, None),
    ]
    assert collect_sorted(requests.compute_user_ramp(request_log)) == [
        ("ns1", at(0), 1, 1),
        ("ns2", at(0), 1, 1),
        ("ns2", at(60), 2, 1),
    ]
