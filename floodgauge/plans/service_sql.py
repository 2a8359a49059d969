"""DuckDB SQL queries for the DNS request and health probe reports."""

from floodgauge.plans import common_sql as sql

_QNAME = sql.normalize_dns_name("qname")

PROBES = """(
    SELECT DISTINCT server_name, ts, seq, responded IS TRUE AS is_up
    FROM health_probes WHERE server_name IS NOT NULL)"""
_PROBED_STATES = f"""(
    SELECT server_name, ts, arg_max(is_up, seq) AS is_up FROM {PROBES} GROUP BY ALL)"""

QUERY_MIX = f"""
SELECT upper(qtype) AS qtype, count(*) AS requests, count(DISTINCT {_QNAME}) AS distinct_names,
    count(*) / sum(count(*)) OVER () AS share
FROM {sql.REQUESTS} GROUP BY 1"""

TOP_NAMES = f"""
SELECT server_name,
    (row_number() OVER (PARTITION BY server_name ORDER BY requests DESC, qname))::INT AS place,
    qname, requests, requests / sum(requests) OVER (PARTITION BY server_name) AS share
FROM (
    SELECT server_name, {_QNAME} AS qname, count(*) AS requests FROM {sql.REQUESTS}
    WHERE server_name IS NOT NULL AND qname IS NOT NULL GROUP BY 1, 2)
QUALIFY place <= 10"""

SERVER_LOAD = f"""
SELECT server_name, minute_start, count(*) AS requests,
    count(*) / sum(count(*)) OVER (PARTITION BY minute_start) AS share,
    count(ms) AS answered, avg(ms) AS mean_ms, max(ms) AS max_ms
FROM (SELECT *, {sql.bucket(60)} AS minute_start FROM {sql.REQUESTS})
WHERE server_name IS NOT NULL GROUP BY 1, 2"""

REPLICA_BALANCE = f"""
WITH responses AS (
    SELECT DISTINCT cluster_name, {sql.bucket(60)} AS minute_start, responded
    FROM health_probes JOIN cluster_nodes ON hostname = server_name
    WHERE node = 'ns2' AND responded),
loads AS (
    SELECT cluster_name, {sql.bucket(60)} AS minute_start, count(*) AS requests,
        count(*) FILTER (node = 'ns2') AS replica_requests
    FROM {sql.REQUESTS} JOIN cluster_nodes ON hostname = server_name GROUP BY ALL)
SELECT loads.*, replica_requests / requests AS replica_share, responded IS TRUE AS replica_responded
FROM loads LEFT JOIN responses USING (cluster_name, minute_start)"""

CLIENT_PACING = f"""
SELECT client_id, count(*) AS requests, avg(gap) AS mean_gap_ms, stddev_samp(gap) AS stddev_gap_ms
FROM (
    SELECT client_id,
        (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY client_id ORDER BY ts))) / 1000 AS gap
    FROM {sql.REQUESTS} WHERE client_id IS NOT NULL)
GROUP BY client_id"""

USER_RAMP = f"""
WITH active AS (
    SELECT server_name, {sql.bucket(60)} AS minute_start,
        count(DISTINCT client_id) AS active_clients
    FROM dns_requests WHERE client_id IS NOT NULL AND server_name IS NOT NULL GROUP BY ALL)
SELECT a.*, a.active_clients - coalesce(b.active_clients, 0) AS client_change
FROM active a LEFT JOIN active b
    ON a.server_name = b.server_name AND epoch(a.minute_start) = epoch(b.minute_start) + 60"""

LATENCY_UNDER_ATTACK = f"""
SELECT (floor(num_users / 100) * 100)::BIGINT AS user_band, ddos, count(*) AS requests,
    count(*) - count(ms) AS unanswered, avg(ms) AS mean_ms,
    list(ms ORDER BY ms NULLS LAST)[(50 * count(ms) + 99) // 100] AS p50_ms,
    list(ms ORDER BY ms NULLS LAST)[(95 * count(ms) + 99) // 100] AS p95_ms
FROM {sql.with_labels(sql.REQUESTS, hostname="server_name")}
WHERE run_id IS NOT NULL GROUP BY 1, 2"""

SERVER_AVAILABILITY = f"""
SELECT server_name, start_ts, start_seq,
    lead(start_ts) OVER (PARTITION BY server_name ORDER BY start_ts, start_seq) AS end_ts,
    is_up, probes
FROM (
    SELECT server_name, is_up, min(ts) AS start_ts, first(seq ORDER BY ts, seq) AS start_seq,
        count(*) AS probes
    FROM (
        SELECT *, row_number() OVER (PARTITION BY server_name ORDER BY ts, seq)
            - row_number() OVER (PARTITION BY server_name, is_up ORDER BY ts, seq) AS stretch
        FROM {PROBES})
    GROUP BY server_name, is_up, stretch)"""

CLUSTER_OUTAGES = f"""
WITH times AS (
    SELECT DISTINCT cluster_name, ts
    FROM health_probes JOIN cluster_nodes ON hostname = server_name),
judged AS (
    SELECT cluster_name, t.ts, bool_or(is_up) IS TRUE AS any_up
    FROM (SELECT * FROM times JOIN cluster_nodes USING (cluster_name)) t
    ASOF LEFT JOIN {_PROBED_STATES} p ON hostname = server_name AND t.ts >= p.ts
    GROUP BY ALL),
turns AS (
    SELECT * FROM judged
    QUALIFY any_up <> lag(any_up, 1, true) OVER (PARTITION BY cluster_name ORDER BY ts))
SELECT cluster_name, ts AS start_ts,
    lead(ts) OVER (PARTITION BY cluster_name ORDER BY ts) AS end_ts,
    {sql.seconds_between("ts", "end_ts")} AS seconds
FROM turns QUALIFY NOT any_up"""

REQUESTS_BY_PROBE_STATE = f"""
SELECT r.server_name,
    CASE WHEN is_up THEN 'up' WHEN NOT is_up THEN 'down' ELSE 'unprobed' END AS probe_state,
    count(*) AS requests, count(*) - count(ms) AS unanswered
FROM {sql.REQUESTS} r ASOF LEFT JOIN {_PROBED_STATES} p
    ON r.server_name = p.server_name AND r.ts >= p.ts
WHERE r.server_name IS NOT NULL GROUP BY ALL"""

HEAVY_HITTER_NAMES = f"""
SELECT {_QNAME} AS qname, count(*) AS estimated_requests
FROM {sql.REQUESTS} WHERE qname IS NOT NULL
GROUP BY 1 QUALIFY count(*) > 0.002 * sum(count(*)) OVER ()"""
