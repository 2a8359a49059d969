"""Tests for storing series, querying them and exporting them as CSV."""

import csv
import datetime

import pytest
from pyspark.sql import functions as F

from floodgauge import schemas
from floodgauge.jobs.exports import export_run, export_selection
from floodgauge.jobs.store import store_feeds
from floodgauge.schemas import InputError
from floodgauge.sources.series import register_views, run_select_query, scan_series
from tests.builders import at, network, collect_sorted, sample, table

DAY = 86_400
EDGE_CASE_CONTAINERS = [' dns-s,"å" ', "dns-s\r1", "dns-s\n\\", "a=~/b/"]
CONTAINERS = ["dns-slot1", "my-dns-server", "dnsbench", *EDGE_CASE_CONTAINERS]


def make_container_stats(spark, names=CONTAINERS):
    rows = [
        (n, at(n + 0.000001), "ns1", name, 2**53 + 1, None)
        for n, name in enumerate(names)
    ]
    return table(spark, schemas.CONTAINER_STATS, rows)


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory):
    database_dir = str(tmp_path_factory.mktemp("database"))
    rows = [sample(1, 10), sample(1, 10), sample(2, None, host="ns2"), sample(DAY, 30)]
    store_feeds(
        network(spark, rows).withColumn("errors", F.lit(0)),
        make_container_stats(spark),
        database_dir,
    )
    return database_dir


def test_reloading_one_day_preserves_other_partitions(spark, tmp_path):
    initial_rows = [sample(1, 10), sample(DAY, 20)]
    store_feeds(
        network(spark, initial_rows), make_container_stats(spark, []), str(tmp_path)
    )
    second_day_rows = [sample(DAY, 21), sample(DAY, 21), sample(DAY + 1, 5, host="")]
    feeds = network(spark, second_day_rows), make_container_stats(spark, [])
    for _ in range(2):
        summary_df = store_feeds(*feeds, str(tmp_path), reload_days=[at(DAY).date()])
    assert collect_sorted(summary_df) == [
        ("network", at(DAY).date(), 3, 1, 1, 1, 1, at(DAY), at(DAY))
    ]
    assert collect_sorted(
        scan_series(spark, str(tmp_path), "network"), schemas.INBOUND
    ) == [(10,), (21,)]
    assert scan_series(spark, str(tmp_path), "stats").isEmpty()
    quarantine_df = spark.read.parquet(str(tmp_path / "_quarantine" / "network"))
    assert collect_sorted(quarantine_df, "quarantine_reason") == [("no_hostname",)]


def test_late_rows_are_merged_and_reload_overwrites_series_and_quarantine(
    spark, tmp_path
):
    def load(rows, *reload_days):
        summary_df = store_feeds(
            network(spark, rows),
            make_container_stats(spark, []),
            str(tmp_path),
            reload_days,
        )
        ((received, *outcome_counts),) = collect_sorted(
            summary_df, "received", "repeats", "quarantined", "stored"
        )
        assert received == sum(outcome_counts) == len(rows)
        tables = (
            spark.read.parquet(str(tmp_path / n))
            for n in ("network", "_quarantine/network")
        )
        return [[seq for (seq,) in collect_sorted(df, "seq")] for df in tables]

    assert load([sample(1, 10), sample(2, 20), sample(3, 0, host=None)]) == [
        [1, 2],
        [3],
    ]
    assert load([sample(4, 40), sample(2, 20), sample(3, 0, host=None)]) == [
        [1, 2, 4],
        [3],
    ]
    assert load([sample(5, 0, host="")], at(0).date()) == [[], [5]]
    assert load([sample(6, 60), sample(6, 60)], at(0).date()) == [[6], []]


def test_nothing_is_stored_unless_both_feeds_pass_schema_validation(spark, tmp_path):
    invalid_stats_df = (
        make_container_stats(spark).withColumn("cpu_usage", F.lit("high")).drop("seq")
    )
    with pytest.raises(
        InputError, match="seq must be bigint but is missing; cpu_usage must be"
    ):
        store_feeds(network(spark, [sample(1, 10)]), invalid_stats_df, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_scan_preserves_extra_columns_and_prunes_date_partitions(
    spark, database, capsys
):
    day_df = scan_series(spark, database, "network", datetime.date(2025, 3, 4))
    assert collect_sorted(day_df, "seq", "errors") == [(DAY, 0)]
    day_df.explain()
    assert "PartitionFilters: [isnotnull(sample_date" in capsys.readouterr().out


def test_series_are_registered_as_views_for_ad_hoc_sql(spark, database):
    assert register_views(spark, database) == ["network", "stats"]
    assert spark.sql("SELECT count(DISTINCT hostname) FROM network").first()[0] == 2


@pytest.mark.parametrize(
    "query, seqs",
    [
        (
            "select * from network where hostname='ns1' AND interface_name='eth1'",
            [1, DAY],
        ),
        ("SELECT errors FROM network LIMIT 2;", [2, DAY]),
        (
            "select * from stats where seq < 5 and container_name =~ /dns-sl*/ ",
            [0, 1, 3, 4],
        ),
        (r"select * from stats where container_name =~ /slot\d$/", [0]),
        ("select * from stats where container_name !~ /dns/", [6]),
        ("select * from stats where container_name = 'a=~/b/'", [6]),
    ],
)
def test_select_query_returns_matching_rows(spark, database, query, seqs):
    assert [
        seq
        for (seq,) in collect_sorted(run_select_query(spark, database, query), "seq")
    ] == seqs


@pytest.mark.parametrize(
    "query, name, complaint",
    [
        ("select * from disks", "out", "unknown series"),
        ("select packets from network", "out", "unknown field packets"),
        ("select * from network where rack = 'a'", "out", "bad condition"),
        ("drop series network", "out", "expected 'select"),
        ("select * from network", "../out", "not usable as a folder name"),
    ],
)
def test_invalid_export_writes_nothing(
    spark, database, tmp_path, query, name, complaint
):
    with pytest.raises(InputError, match=complaint):
        export_selection(spark, database, query, name, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_selection_is_exported_newest_first_in_query_column_order(
    spark, database, tmp_path
):
    query = "select network_in_bytes, hostname from network limit 2"
    export_selection(
        spark, database, query, "recent", str(tmp_path), stamp="202503040000"
    )
    (csv_path,) = tmp_path.glob("202503040000-recent/*.csv")
    assert csv_path.read_text().splitlines() == [
        "ts,seq,network_in_bytes,hostname",
        "2025-03-04T00:00:00.000000Z,86400,30,ns1",
        "2025-03-03T00:00:02.000000Z,2,,ns2",
    ]


def test_run_export_overwrites_only_output_with_same_timestamp(
    spark, database, tmp_path
):
    export_run(
        spark, database, str(tmp_path), stamp="202501010000", container_pattern="bench"
    )
    for _ in range(2):
        export_run(spark, database, str(tmp_path))
    assert sorted(
        {str(path.parent.relative_to(tmp_path)) for path in tmp_path.rglob("*.csv")}
    ) == [
        f"{stamp}-{name}/by_hostname={host}"
        for stamp in ("202501010000", "202503040000")
        for name, host in (("dns", "ns1"), ("network", "ns1"), ("network", "ns2"))
    ]
    container_names = []
    for csv_path in sorted(tmp_path.glob("202503040000-dns/*/*.csv")):
        with csv_path.open(newline="", encoding="utf-8") as file:
            container_names += [
                record["container_name"] for record in csv.DictReader(file)
            ]
    assert container_names == [name for name in CONTAINERS if "dns-s" in name]
