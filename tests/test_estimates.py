"""Test reports with no single-query SQL equivalent against exact values and reference loops."""

from collections import defaultdict

import numpy as np
import pytest

from floodgauge.analysis.change_points import segment_traffic
from floodgauge.plans import common_sql as sql
from floodgauge.plans import ground_truth, service, streams, traffic
from floodgauge.schemas import INBOUND, OUTBOUND
from tests.builders import at, network, collect_sorted, sample
from tests.comparison import query


@pytest.fixture(params=["fleet", "rough_fleet"])
def data(request):
    """Return the ``fleet`` dataset without key slicing, or ``rough_fleet`` with key slicing."""
    if request.param == "rough_fleet":
        request.getfixturevalue("tiny_slices")
    return request.getfixturevalue(request.param)


def assert_is_quantile(estimate, values, quantile, tolerance):
    assert estimate in values
    assert np.mean(np.array(values) < estimate) <= quantile + tolerance
    assert np.mean(np.array(values) <= estimate) >= quantile - tolerance


def test_response_time_percentiles(spark, data):
    statement = f"""
        SELECT server_name, day, list(ms)
        FROM (SELECT *, {sql.utc_date()} AS day FROM {sql.REQUESTS})
        WHERE server_name IS NOT NULL AND ms IS NOT NULL
        GROUP BY GROUPING SETS ((server_name), (day), ())"""
    response_times = {
        (server, day): values for server, day, values in query(data, statement)
    }
    rows = collect_sorted(service.response_time_percentiles(spark, data))
    assert len(rows) == len(response_times)
    for grain, server, day, response_count, *estimates in rows:
        assert grain == ("server" if server is not None else "day" if day else "total")
        assert response_count == len(response_times[server, day])
        for estimate, quantile in zip(estimates, (0.5, 0.95, 0.99), strict=True):
            assert_is_quantile(estimate, response_times[server, day], quantile, 0.005)


def test_suggested_thresholds(spark, data):
    statement = f"""
        SELECT hostname, list({INBOUND}), list({INBOUND} / {OUTBOUND})
        FROM {sql.with_labels(sql.SERVICE_SAMPLES)}
        WHERE {INBOUND} > 0 AND {OUTBOUND} > 0 AND ddos = 0 AND num_users > 0
        GROUP BY hostname ORDER BY hostname"""
    rows = collect_sorted(ground_truth.suggest_thresholds(spark, data))
    for row, (host, inbound_rates, ratios) in zip(
        rows, query(data, statement), strict=True
    ):
        assert row[:2] == (host, len(inbound_rates))
        for estimate, quantile in zip(row[2:5], (0.1, 0.3, 0.9)):
            assert_is_quantile(
                float(estimate), list(map(float, inbound_rates)), quantile, 0.01
            )
        assert_is_quantile(row[5], ratios, 0.95, 0.01)


def test_distinct_clients_and_names(spark, data):
    statement = f"""
        SELECT ['hour', 'day', '', 'total'][grouping(day, hour) + 1], coalesce(hour, day), count(*),
            count(DISTINCT client_id), count(DISTINCT {sql.normalize_dns_name("qname")})
        FROM (SELECT *, {sql.bucket(86400)} AS day, {sql.bucket(3600)} AS hour FROM {sql.REQUESTS})
        GROUP BY ROLLUP (day, hour) ORDER BY 1, 2"""
    rows = collect_sorted(service.distinct_clients_and_names(spark, data))
    for row, expected in zip(rows, query(data, statement), strict=True):
        assert row[:3] == expected[:3]
        assert row[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_streaming_rollup_includes_all_on_time_samples(spark, data):
    statement = f"""
        SELECT hostname, {sql.bucket(60)}, count(*) FILTER (is_timely), count(*),
            max({INBOUND}), avg({INBOUND})
        FROM (
            SELECT *, epoch(max(ts) OVER (ORDER BY seq, ts)) - epoch(ts) < 600 AS is_timely
            FROM (SELECT DISTINCT * FROM network_samples))
        WHERE interface_name = 'eth1' AND hostname IS NOT NULL GROUP BY ALL"""
    rollups = {
        row[:2]: row[2:]
        for row in collect_sorted(streams.stream_traffic_rollup(spark, data))
    }
    for host, minute, on_time_count, total_count, max_in, mean_in in query(
        data, statement
    ):
        actual = rollups.pop((host, minute), (0,))
        assert on_time_count <= actual[0] <= total_count
        if on_time_count == total_count:
            assert actual == (
                total_count,
                max_in,
                mean_in and pytest.approx(mean_in, rel=1e-9),
            )
    assert not rollups


def test_adaptive_baseline_matches_sequential_reference(spark, data):
    statement = f"""
        SELECT hostname, seq, {INBOUND} FROM {sql.SERVICE_SAMPLES}
        WHERE {INBOUND} BETWEEN 0 AND 1e9 ORDER BY ts, seq"""
    baselines, expected = {}, []
    for host, seq, inbound in query(data, statement):
        baseline = baselines.get(host, inbound)
        is_surge = inbound > max(30000, 2 * baseline)
        baselines[host] = baseline + int((inbound - baseline) / (64 if is_surge else 8))
        expected.append((seq, baseline, is_surge))
    result_df = traffic.adaptive_baseline(spark, data)
    assert collect_sorted(result_df, "seq", "baseline_in", "is_surge") == sorted(
        expected
    )


def test_segmentation_detects_level_shifts_and_ignores_spikes(spark, either_slicing):
    rng = np.random.default_rng(3)
    levels = [(8000, 20000)] * 40 + [(30000, 75000)] * 30 + [(70000, 80000)] * 30
    levels += [(200, 200)] * 30
    levels[20] = (900000, 0)
    rows = [
        sample(5 * n, *(int(rate * rng.normal(1, 0.07)) for rate in level))
        for n, level in enumerate(levels)
    ]
    segments = segment_traffic(
        network(spark, [*rows, *rows[:9], sample(0, 5, host="brief")])
    )
    assert collect_sorted(segments, "hostname", "start_ts", "samples") == [
        ("brief", at(0), 1),
        ("ns1", at(0), 40),
        ("ns1", at(200), 30),
        ("ns1", at(350), 30),
        ("ns1", at(500), 30),
    ]


def test_segmentation_detects_large_flood_with_null_outbound(spark):
    rows = [sample(n, 20_000 if n < 30 else 5 * 10**9, None) for n in range(60)]
    actual = collect_sorted(
        segment_traffic(network(spark, rows)), "start_ts", "samples", "median_in"
    )
    assert actual == [(at(0), 30, 20_000), (at(30), 30, 5 * 10**9)]


def test_change_points_match_logged_phase_transitions(spark, fleet):
    statement = """
        SELECT hostname, list(epoch(ts)) FROM (
            SELECT * FROM label_log
            QUALIFY (num_users, ddos) <> lag((num_users, ddos))
                OVER (PARTITION BY run_id, hostname ORDER BY ts, seq))
        GROUP BY run_id, hostname"""
    detected_times = defaultdict(list)
    changes = traffic.traffic_change_points(spark, fleet).where(
        "change_score IS NOT NULL"
    )
    for host, start in collect_sorted(changes, "hostname", "start_ts"):
        detected_times[host].append(start.timestamp())
    recall_hits, precision_hits = [], []
    for host, logged_times in query(fleet, statement):
        detected_in_run = [
            time
            for time in detected_times[host]
            if min(logged_times) - 20 < time < max(logged_times) + 20
        ]
        is_match = np.abs(np.subtract.outer(logged_times, detected_in_run)) < 20
        recall_hits.extend(is_match.any(axis=1))
        precision_hits.extend(is_match.any(axis=0))
    assert np.mean(recall_hits) > 0.7
    assert np.mean(precision_hits) > 0.8
