"""Tests for parsing and reloading zone files. All zones, including malformed ones, are synthetic."""

import re
from collections import Counter

from floodgauge import schemas
from floodgauge.jobs.catalogs import (
    reload_zones,
    open_zone_versions,
    write_zone_change_impact,
)
from floodgauge.plans import files as reports
from floodgauge.plans.zones_sql import RESOLVE_QUERIES
from floodgauge.sources.tables import read_table, read_tables
from floodgauge.sources.zone_files import (
    read_zone_folder,
    read_zone_origins,
    read_zone_records,
)
from tests.builders import collect_sorted, table, make_text_files
from tests.comparison import connect

SOA = "@ IN SOA ns keeper 1 2 3 4 5\n"
HANDWRITTEN_ZONE = """; kept (by hand
\tA\t10.0.0.9
early A 10.0.0.1
$TTL 300 ; five minutes
@ in SOA NS keeper.Other. ( ; serial (first)
    7 7200

    1800 86400 60 )
  MX 20 post
30 30 IN AAAA FE80::1
odd TXT "not served"
  A 10.0.0.2
a a a
$ttl 60
www CNAME @
bad MX post
"""
# RDATA field types per record type: n = domain name, 9 = integer, x = any token.
RDATA_FORMATS = dict(
    a="x", aaaa="x", ns="n", cname="n", ptr="n", mx="9n", soa="nn99999"
)


def reference_parse_zone(origin, body):
    """Parse a zone file token by token and return its records and invalid line count."""
    zone = origin.lower().removesuffix(".") + "."
    text = re.sub(r";.*", "", (body or "").lower())
    text = re.sub(
        r"\([^)]*\)", lambda match: f" {' '.join(match[0][1:-1].split())} ", text
    )

    def to_fqdn(name):
        return zone if name == "@" else name if name.endswith(".") else f"{name}.{zone}"

    records, invalid_count, default_ttl = [], 0, None
    for line in filter(str.strip, text.split("\n")):
        tokens = line.split()
        if tokens[0] == "$ttl":
            default_ttl = int(tokens[1])
            continue
        previous_owner = records[-1][1] if records else None
        owner = previous_owner if line[0].isspace() else to_fqdn(tokens.pop(0))
        ttl = int(tokens.pop(0)) if tokens and tokens[0].isdigit() else default_ttl
        record_type, *rdata = (tokens[1:] if tokens[:1] == ["in"] else tokens) or [""]
        fields = list(zip(RDATA_FORMATS.get(record_type, ""), rdata))
        has_valid_arity = record_type in RDATA_FORMATS and len(rdata) == len(
            RDATA_FORMATS[record_type]
        )
        if not (
            owner
            and has_valid_arity
            and all(token.isdigit() for fmt, token in fields if fmt == "9")
        ):
            invalid_count += 1
            continue
        rdata = [to_fqdn(token) if fmt == "n" else token for fmt, token in fields]
        preference = int(rdata.pop(0)) if record_type == "mx" else None
        records.append(
            (zone, owner, ttl, record_type.upper(), preference, " ".join(rdata))
        )
    return records, invalid_count


def parse_recorded_zone_files(spark, fleet):
    files = read_table(spark, fleet, "lab_files").where(
        "kind = 'zone' AND origin IS NOT NULL"
    )
    sorted_files = files.orderBy("modified_at", "file_id").collect()
    return [
        (file.file_id, *reference_parse_zone(file.origin, file.body))
        for file in sorted_files
    ]


def test_parses_handwritten_zone_with_lf_or_crlf(spark):
    bodies = HANDWRITTEN_ZONE, HANDWRITTEN_ZONE.replace("\n", "\r\n")
    records, rejected_lines = read_zone_records(
        make_text_files(spark, "zone", *bodies, origin="Z.test")
    )
    expected = [
        (1, "early.z.test.", None, "A", None, "10.0.0.1"),
        (
            2,
            "z.test.",
            300,
            "SOA",
            None,
            "ns.z.test. keeper.other. 7 7200 1800 86400 60",
        ),
        (3, "z.test.", 300, "MX", 20, "post.z.test."),
        (4, "30.z.test.", 30, "AAAA", None, "fe80::1"),
        (5, "30.z.test.", 300, "A", None, "10.0.0.2"),
        (6, "a.z.test.", 300, "A", None, "a"),
        (7, "www.z.test.", 60, "CNAME", None, "z.test."),
    ]
    assert collect_sorted(records.drop("zone_name")) == [
        (n, *row) for n in (1, 2) for row in expected
    ]
    assert collect_sorted(rejected_lines.where("file_id = 2"), "line", "reason") == [
        (" a 10.0.0.9", "no_owner"),
        ("bad mx post", "not_a_record"),
        ('odd txt "not served"', "not_a_record"),
    ]


def test_recorded_files_match_reference_parser(spark, fleet):
    expected = [
        (file_id, record_no, *record)
        for file_id, records, _ in parse_recorded_zone_files(spark, fleet)
        for record_no, record in enumerate(records, 1)
    ]
    assert collect_sorted(reports.read_zone_records(spark, fleet)) == sorted(expected)


def test_reload_reports_outcome_for_each_recorded_zone(spark, fleet):
    current_records = read_table(spark, fleet, "zone_records").collect()
    counts_before = Counter(
        row.zone_name.lower().removesuffix(".") + "." for row in current_records
    )
    expected = {
        zone: ("kept", None, count, count) for zone, count in counts_before.items()
    }
    for file_id, records, invalid_count in parse_recorded_zone_files(spark, fleet):
        if not invalid_count and sum(record[3] == "SOA" for record in records) == 1:
            zone = records[0][0]
            outcome = "replaced" if zone in counts_before else "added"
            expected[zone] = outcome, file_id, counts_before[zone], len(records)
    outcomes = collect_sorted(reports.reload_zones(spark, fleet))
    assert {zone: tuple(rest) for zone, *rest in outcomes} == expected


def test_zone_folder_uses_origins_from_server_config(spark, tmp_path):
    (tmp_path / "zones").mkdir()
    (tmp_path / "zones" / "db.shared").write_text("www A 10.0.0.1\n")
    (tmp_path / "zones" / "db.unused").write_text("www A 10.0.0.2\n")
    (tmp_path / "server.conf").write_text(
        """zone "a.test" IN { allow-update { none; }; file "/srv/db.shared"; };
        # zone "old.test" { file "db.unused"; };
        zone "forwarded.test" { type forward; };
        zone "b.test." { file "db.shared"; };"""
    )
    origins = read_zone_origins(spark, str(tmp_path / "server.conf"))
    records = read_zone_records(
        read_zone_folder(spark, str(tmp_path / "zones"), origins)
    ).accepted
    assert collect_sorted(records, "owner_name", "record_no") == [
        ("www.a.test.", 1),
        ("www.b.test.", 1),
    ]


def test_invalid_files_and_interrupted_reloads_do_not_corrupt_zone(spark, tmp_path):
    current_records = [("Z.test", "old.z.test.", 1, "A", None, "1")] * 3
    current_records.append(("y.test.", "y.", 1, "A", None, "2"))
    bodies = SOA, SOA + "new A 10.0.0.1", SOA + "cut", SOA * 2, "www A 10.0.0.1", None
    files = make_text_files(spark, "zone", *bodies, origin="z.test")
    output_dir = str(tmp_path)
    outcomes = reload_zones(
        files, table(spark, schemas.ZONE_RECORDS, current_records), output_dir
    )
    assert collect_sorted(outcomes) == [
        ("y.test.", "kept", None, 1, 1),
        ("z.test.", "replaced", 2, 3, 2),
    ]
    assert collect_sorted(
        spark.read.parquet(f"{output_dir}/rejected_files"), "file_id", "reason"
    ) == [
        (3, "bad_lines"),
        (4, "several_soas"),
        (5, "no_soa"),
        (6, "no_records"),
    ]

    published = collect_sorted(open_zone_versions(spark, output_dir).latest())
    (tmp_path / "records" / "step=1").mkdir()
    (tmp_path / "records" / "step=1" / "part-0.parquet").write_text("half written")
    assert collect_sorted(open_zone_versions(spark, output_dir).latest()) == published
    reload_zones(files, open_zone_versions(spark, output_dir).latest(), output_dir)
    assert collect_sorted(open_zone_versions(spark, output_dir).latest()) == published


def test_change_impact_matches_resolution_diff_across_reload(spark, fleet, tmp_path):
    table_names = ("dns_requests", "zone_records", "lab_files")
    requests, records, files = read_tables(spark, fleet, *table_names)
    reload_zones(files, records, str(tmp_path))
    resolution_sql = f"""
        SELECT qname, qtype, status, list_sort(list_distinct([lower(a) FOR a IN answers])), count(*)
        FROM ({RESOLVE_QUERIES}) GROUP BY ALL ORDER BY ALL"""
    with connect(fleet) as connection:
        before = connection.sql(resolution_sql).fetchall()
        connection.read_parquet(f"{tmp_path}/records/*/*.parquet").create_view(
            "zone_records"
        )
        after = connection.sql(resolution_sql).fetchall()
    expected = [(*old[:4], *new[2:]) for old, new in zip(before, after) if old != new]
    impact = write_zone_change_impact(requests, records, files, str(tmp_path))
    diff_columns = [
        f"{field}_{suffix}"
        for suffix in ("before", "after")
        for field in ("status", "answers")
    ]
    assert (
        expected
        and collect_sorted(impact, "qname", "qtype", *diff_columns, "requests")
        == expected
    )
