"""Tests for input scan counts, shuffle counts and the partitioning of generated rows."""

import pytest
from pyspark.sql import functions as F

from floodgauge import schemas
from floodgauge.analysis import (
    availability,
    controller,
    detection,
    policies,
    polling,
    voting,
)
from floodgauge.functions.window_votes import smoothed_policy
from floodgauge.jobs.exports import collect_results, export_run
from floodgauge.operators import selection
from floodgauge.operators.selection import latest_n
from floodgauge.sources.tables import read_tables
from tests.builders import at, network, collect_sorted, sample, table

ORDERED_TRANSFORMS = {
    "votes": (voting.trailing_votes, "network_samples"),
    "polls": (polling.poll_snapshots, "network_samples"),
    "decisions": (controller.scaling_decisions, "network_samples"),
    "custom votes": (
        lambda samples_df: controller.scaling_decisions(
            samples_df, policy=smoothed_policy()
        ),
        "network_samples",
    ),
    "policies": (policies.policy_comparison, "network_samples", "policies"),
    "scores": (detection.score_detector, "network_samples", "label_log"),
    "availability": (availability.server_availability, "health_probes"),
}


def with_scan_counter(df):
    """Return an instrumented ``df`` and a function reporting how many times it has been scanned."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)
    row_count = df.count()

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), lambda: rows_read.value / row_count


@pytest.mark.parametrize("name", ORDERED_TRANSFORMS)
def test_table_with_skewed_keys_is_scanned_three_times(
    spark, rough_fleet, tiny_slices, name
):
    transform, *table_names = ORDERED_TRANSFORMS[name]
    input_df, *other_dfs = read_tables(spark, rough_fleet, *table_names)
    instrumented_df, get_scan_count = with_scan_counter(input_df)
    transform(instrumented_df, *other_dfs).write.format("noop").mode("append").save()
    assert get_scan_count() == 3


def test_saved_responses_are_parsed_once(spark, rough_fleet, tmp_path):
    payloads_df, get_scan_count = with_scan_counter(
        *read_tables(spark, rough_fleet, "series_payloads")
    )
    assert (
        collect_results(payloads_df, str(tmp_path)).count() > 0
        and get_scan_count() == 1
    )


def test_run_export_shuffles_each_series_once(
    spark, rough_fleet, tmp_path, executed_plans
):
    export_run(spark, rough_fleet, str(tmp_path), stamp="1")
    assert [plan.count("Exchange") for plan in executed_plans] == [1, 1]


def test_run_export_with_many_hosts_is_read_back_in_few_partitions(spark, tmp_path):
    # Synthetic hostnames, some with characters that need escaping in CSV or file paths.
    edge_case_hosts = [
        " a,b ",
        '"',
        "two\nlines",
        "c\rd",
        "e\r\n",
        "../å",
        "#x",
        "%41",
        "\\",
        "\uffff",
    ]
    hosts = [*edge_case_hosts, *(f"host{n}" for n in range(600))]
    rows = [
        (2**62 + n, at(n / 7), h, ("", None, h)[n % 3], None, -n)
        for n, h in enumerate(hosts)
    ]
    network(spark, rows * 2).write.parquet(f"{tmp_path}/db/network")
    table(spark, schemas.CONTAINER_STATS, []).write.parquet(f"{tmp_path}/db/stats")
    exported_df = export_run(spark, f"{tmp_path}/db", f"{tmp_path}/out 100%", stamp="1")
    assert (
        collect_sorted(exported_df, *schemas.column_names(schemas.NETWORK_SAMPLES))
        == rows
    )
    assert len(list(tmp_path.glob("out 100%/1-network/*/*.csv"))) == len(hosts)
    assert exported_df.inputFiles() == []
    assert exported_df.select(F.spark_partition_id()).distinct().count() <= 8


@pytest.mark.parametrize("copies", [1, 50])
def test_latest_n_ignores_duplicates(spark, copies):
    df = network(spark, [sample(n, 1) for n in range(100)] + [sample(99, 1)] * copies)
    assert [row.seq for row in latest_n(df, 3).collect()] == [99, 98, 97]


def test_poll_ticks_in_year_long_gap_are_spread_across_partitions(spark):
    ticks_df = polling.poll_snapshots(
        network(spark, [sample(0, 1), sample(365 * 86_400, 1)])
    )
    partition_sizes = [
        size for _, size in ticks_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 365 * 86_400 // 5 + 1
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_oversized_policy_table_is_rejected(spark):
    policies_df = table(
        spark, schemas.POLICIES, [(str(n),) for n in range(policies.MAX_POLICIES + 1)]
    )
    with pytest.raises(schemas.InputError, match="policies"):
        policies.policy_comparison(network(spark, [sample(1, 1)]), policies_df)


@pytest.mark.parametrize("n", [150, 200, 2**70])
def test_large_limit_is_exact_and_avoids_single_partition(
    spark, tiny_slices, executed_plans, monkeypatch, n
):
    monkeypatch.setattr(selection, "MAX_GATHERED_ROWS", 100)
    df = spark.range(400).selectExpr(
        "timestamp_seconds(nullif(id % 200 div 3, 0)) AS ts", "id % 200 AS seq"
    )
    assert [row.seq for row in latest_n(df, n).collect()] == list(range(199, -1, -1))[
        :n
    ]
    assert (
        "TakeOrdered" not in executed_plans[-1]
        and "GlobalLimit" not in executed_plans[-1]
    )
