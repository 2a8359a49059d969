"""DuckDB SQL queries for the autoscaling controller reports."""

from floodgauge.plans import common_sql as sql
from floodgauge.plans.common_sql import INBOUND, OUTBOUND, SERIES

FLAG_SAMPLES = f"""
SELECT DISTINCT {SERIES}, ts, seq, {INBOUND}, {OUTBOUND},
    ({INBOUND} > 30000) IS TRUE AS is_high,
    ({INBOUND} < 17000) IS TRUE AS is_low,
    ({INBOUND} < 10000) IS TRUE AS is_idle,
    if({OUTBOUND} = 0, {INBOUND} > 0, {INBOUND} / {OUTBOUND} > 0.6::DOUBLE) IS TRUE AS is_ratio
FROM network_samples"""

CURRENT_VOTES = f"""
SELECT {SERIES}, max(ts) AS last_ts, {sql.tally()}
FROM (
    SELECT * FROM {sql.with_default_thresholds(sql.TAGGED_SAMPLES)}
    QUALIFY row_number() OVER (PARTITION BY {SERIES} ORDER BY ts DESC, seq DESC) <= 5)
GROUP BY {SERIES}, tolerate"""

BUCKET_VOTES = f"""
SELECT {SERIES}, {sql.bucket(25)} AS bucket_start, {sql.tally()}
FROM {sql.with_default_thresholds(sql.TAGGED_SAMPLES)}
GROUP BY {SERIES}, bucket_start, tolerate"""

TRAILING_VOTES = (
    f"SELECT {SERIES}, ts, seq, {sql.VOTE_COUNT_COLUMNS} FROM {sql.SERIES_VOTES}"
)

POLL_SNAPSHOTS = f"""
WITH ticks AS (
    SELECT hostname, to_timestamp(5 * unnest(generate_series(
        ceil(epoch(min(ts)) / 5)::BIGINT, floor(epoch(max(ts)) / 5)::BIGINT))) AS tick
    FROM {sql.SERVICE_SAMPLES} GROUP BY hostname),
windows AS (
    SELECT * FROM {sql.HOST_VOTES}
    QUALIFY row_number() OVER (PARTITION BY hostname, ts ORDER BY seq DESC) = 1)
SELECT t.hostname, tick, ts AS sample_ts, {sql.VOTE_COUNT_COLUMNS}
FROM ticks t ASOF JOIN windows w ON t.hostname = w.hostname AND tick >= ts"""

SCALING_DECISIONS = f"""
SELECT {SERIES}, ts, seq, action, scaled_before, scaled_after
FROM {sql.with_decisions(sql.SERIES_VOTES, SERIES)}"""

AUTOSCALE_CONTROLLER_POLLED = f"""
SELECT hostname, tick, sample_ts, action, scaled_after
FROM {sql.with_decisions(f"({POLL_SNAPSHOTS})", "hostname", "tick")}
WHERE action <> 'none'"""

_SMOOTHED_VOTES = f"""(
    SELECT *, (median({INBOUND}) OVER five > 30000) IS TRUE AS vote_up,
        (max({INBOUND}) OVER five < 17000) IS TRUE AS vote_down,
        count(*) FILTER ({INBOUND} < 10000) OVER five >= 3 AS vote_idle,
        vote_up AND (sum(5 * {INBOUND}::HUGEINT - 3 * {OUTBOUND}::HUGEINT) OVER five > 0) IS TRUE
            AS vote_ddos
    FROM {sql.TAGGED_SAMPLES}
    WINDOW five AS (PARTITION BY {SERIES} ORDER BY ts, seq ROWS 4 PRECEDING))"""

CUSTOM_POLICY = f"""
SELECT {SERIES}, ts, seq, action, scaled_after FROM {sql.with_decisions(_SMOOTHED_VOTES, SERIES)}"""

_CPU_VOTES = f"""(
    SELECT *, count(*) FILTER (cpu_usage > 400000) OVER five >= 3 AS vote_up,
        count(*) FILTER (cpu_usage < 200000) OVER five >= 3 AS vote_down,
        false AS vote_idle, false AS vote_ddos
    FROM {sql.DNS_READINGS}
    WINDOW five AS (PARTITION BY hostname, container_name ORDER BY ts, seq ROWS 4 PRECEDING))"""

CPU_SCALING_DECISIONS = f"""
SELECT hostname, container_name, ts, seq, action
FROM {sql.with_decisions(_CPU_VOTES, "hostname, container_name")}
WHERE action <> 'none'"""

POLICY_TABLE = f"""
SELECT hostname, p.policy_id, {sql.STORED_THRESHOLDS}
FROM cluster_nodes n LEFT JOIN policies p ON n.policy_id = p.policy_id"""

_SAMPLES_WITH_POLICY = f"""(
    SELECT s.*, p.policy_id, {sql.STORED_THRESHOLDS}
    FROM {sql.SERVICE_SAMPLES} s LEFT JOIN cluster_nodes n USING (hostname)
    LEFT JOIN policies p ON n.policy_id = p.policy_id)"""

HOST_POLICY_DECISIONS = f"""
SELECT hostname, ts, seq, policy_id, action, scaled_after
FROM {sql.with_decisions(sql.with_votes(_SAMPLES_WITH_POLICY, "hostname"), "hostname")}"""

POLICY_COMPARISON = f"""
SELECT policy_id, hostname, count(*) AS samples,
    count(*) FILTER (action = 'mitigate') AS mitigations,
    count(*) FILTER (action = 'scale_up') AS scale_ups,
    count(*) FILTER (action = 'scale_down') AS scale_downs,
    count(*) FILTER (scaled_after) AS scaled_samples
FROM {sql.with_decisions(sql.VOTES_BY_POLICY, "policy_id, hostname")}
GROUP BY policy_id, hostname"""

ACTION_COMMANDS = f"""
SELECT hostname, ts, seq, action, if(action = 'scale_up', 'POST', 'DELETE') AS method,
    if(action = 'mitigate', 'flood', 'dns-slot2') AS task, dockerimage, mem, nodename
FROM {sql.HOST_DECISIONS}
LEFT JOIN (SELECT *, 'scale_up' AS action FROM tasks WHERE task = 'dns-slot2') USING (action)
WHERE action <> 'none'"""

COMMAND_AUDIT = f"""
WITH served AS (
    SELECT *, CASE WHEN op = 'start' AND task = 'dns-slot2' THEN 'scale_up'
        WHEN op = 'kill' AND task = 'dns-slot2' THEN 'scale_down'
        WHEN op = 'kill' AND starts_with(task, 'flood') THEN 'mitigate' END AS action
    FROM task_events)
SELECT d.hostname, d.ts, d.seq, d.action, first(e.seq ORDER BY e.ts, e.seq) AS event_seq,
    {sql.seconds_between("d.ts", "min(e.ts)")} AS delay_seconds
FROM {sql.HOST_DECISIONS} d JOIN cluster_nodes n USING (hostname)
LEFT JOIN served e ON e.cluster_name = n.cluster_name AND e.action = d.action
    AND {sql.seconds_between("d.ts", "e.ts")} BETWEEN 0 AND 120
WHERE d.action <> 'none' AND node = 'ns1'
    AND n.cluster_name IN (SELECT cluster_name FROM task_events)
GROUP BY d.hostname, d.ts, d.seq, d.action"""

ATTACK_EPISODES = f"""
SELECT hostname, min(ts) AS start_ts, first(seq ORDER BY ts, seq) AS start_seq, max(ts) AS end_ts,
    count(*) AS samples, max({INBOUND}) AS peak_in, avg({INBOUND}) AS mean_in
FROM (
    SELECT *, row_number() OVER (PARTITION BY hostname ORDER BY ts, seq)
        - row_number() OVER (PARTITION BY hostname, vote_ddos ORDER BY ts, seq) AS episode
    FROM {sql.HOST_VOTES})
WHERE vote_ddos
GROUP BY hostname, episode"""

REPLICA_INTERVALS = f"""
WITH scalings AS (
    SELECT hostname, ts, seq, action,
        count(nullif(action = 'mitigate', false)) OVER (PARTITION BY hostname ORDER BY ts, seq)
            AS so_far
    FROM {sql.HOST_DECISIONS}
    QUALIFY action IN ('scale_up', 'scale_down'))
SELECT hostname, ts AS start_ts, seq AS start_seq, lead(ts) OVER host AS end_ts,
    {sql.seconds_between("ts", "end_ts")} AS seconds,
    {sql.seconds_between("lag(ts) OVER host", "ts")} AS seconds_since_previous,
    coalesce(lead(so_far) OVER host, total) - so_far AS mitigations
FROM scalings JOIN (
    SELECT hostname, count(*) FILTER (action = 'mitigate') AS total
    FROM {sql.HOST_DECISIONS} GROUP BY hostname) USING (hostname)
WINDOW host AS (PARTITION BY hostname ORDER BY ts, seq)
QUALIFY action = 'scale_up'"""

FLEET_REPLICA_DEMAND = f"""
SELECT *, (sum(scale_ups - scale_downs) OVER (ORDER BY ts))::BIGINT AS replicas
FROM (
    SELECT ts, count(*) FILTER (action = 'scale_up') AS scale_ups,
        count(*) FILTER (action = 'scale_down') AS scale_downs
    FROM {sql.HOST_DECISIONS} WHERE action IN ('scale_up', 'scale_down') GROUP BY ts)"""
