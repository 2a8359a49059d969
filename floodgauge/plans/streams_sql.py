"""DuckDB SQL equivalents of the streaming jobs' final output tables."""

from floodgauge.plans import common_sql as sql
from floodgauge.plans import control_sql, runs_sql, series_sql, service_sql
from floodgauge.plans.common_sql import INBOUND, OUTBOUND, SERIES

AUTOSCALE_CONTROLLER = control_sql.ACTION_COMMANDS
STREAM_ACTION_SINK = control_sql.ACTION_COMMANDS
STREAM_LATEST_N = series_sql.LATEST_N_PER_KEY

# The window of an in-order sample is bounded by the fourth preceding in-order sample and itself.
_WINDOWS_ON_ARRIVAL = f"""(
    WITH placed AS (
        SELECT *, row_number() OVER (PARTITION BY {SERIES} ORDER BY ts, seq) AS place,
            row_number() OVER (PARTITION BY {SERIES} ORDER BY seq, ts) AS arrival
        FROM {sql.with_default_thresholds(sql.TAGGED_SAMPLES)}),
    timely AS (
        SELECT * FROM placed
        QUALIFY place = max(place) OVER (PARTITION BY {SERIES} ORDER BY arrival)),
    spans AS (
        SELECT {SERIES}, ts, seq, arrival, unnest(generate_series(earliest, place)) AS place
        FROM (
            SELECT *, lag(place, 4, 1) OVER (PARTITION BY {SERIES} ORDER BY place) AS earliest
            FROM timely))
    SELECT {SERIES}, s.ts, s.seq, p.ts AS sample_ts, p.seq AS sample_seq,
        p.* EXCLUDE ({SERIES}, ts, seq),
        row_number() OVER (PARTITION BY s.ts, s.seq ORDER BY place DESC)::INT AS recency
    FROM spans s JOIN placed p USING ({SERIES}, place)
    WHERE p.arrival <= s.arrival QUALIFY recency <= 5)"""
_VOTES_ON_ARRIVAL = f"""(
    SELECT {SERIES}, ts, seq, {sql.tally()}
    FROM {_WINDOWS_ON_ARRIVAL} GROUP BY {SERIES}, ts, seq, tolerate)"""

STREAM_DECISIONS = f"""
SELECT {SERIES}, ts, seq, action, scaled_after FROM {sql.with_decisions(_VOTES_ON_ARRIVAL, SERIES)}"""

STREAM_ACTION_EVIDENCE = f"""
SELECT {SERIES}, ts, seq, action, scaled_before, high_count, low_count, idle_count, ratio_count,
    recency, sample_ts, sample_seq, {INBOUND}, {OUTBOUND}
FROM {sql.with_decisions(_VOTES_ON_ARRIVAL, SERIES)} JOIN {_WINDOWS_ON_ARRIVAL} USING ({SERIES}, ts, seq)
WHERE action <> 'none'"""

STREAM_METRIC_CONTROLLER = f"""
WITH counted AS (
    SELECT ts, seq, cpu_usage AS metric_value, count(*) OVER five AS samples,
        count(*) FILTER (cpu_usage > 400000) OVER five AS high_count,
        count(*) FILTER (cpu_usage < 200000) OVER five AS low_count
    FROM {sql.DNS_READINGS}
    WINDOW five AS (PARTITION BY hostname, container_name ORDER BY ts, seq ROWS 4 PRECEDING))
SELECT * FROM ({control_sql.CPU_SCALING_DECISIONS}) JOIN counted USING (ts, seq)"""

STREAM_DETECTOR_SCORE = f"""
SELECT {sql.bucket(3600)} AS hour_start, {sql.confusion_counts()}
FROM {sql.with_labels(sql.HOST_VOTES)} WHERE run_id IS NOT NULL GROUP BY 1"""

STREAM_METRICS = f"""
SELECT hostname, ts, seq, {INBOUND}, {OUTBOUND} FROM network_samples
WHERE interface_name = 'eth1' AND hostname IS NOT NULL"""

STREAM_METRIC_PAIRS = f"""
SELECT r.hostname, r.ts AS stats_ts, r.seq AS stats_seq, cpu_usage,
    s.ts AS network_ts, s.seq AS network_seq, {INBOUND}
FROM {sql.DNS_READINGS} r LEFT JOIN {sql.SERVICE_SAMPLES} s
    ON r.hostname = s.hostname AND s.ts <= r.ts AND epoch_us(s.ts) > epoch_us(r.ts) - 20000000"""

STREAM_RUN_STATE = f"""
WITH {runs_sql.RUN_HISTORY},
states AS (
    SELECT run_id, ts, seq, count(*) FILTER (is_running) AS running, {runs_sql.USERS} AS user_count,
        count(attack_node) FILTER (is_running) AS attacks,
        count(attack_node) FILTER (is_started) AS started
    FROM involved GROUP BY ALL)
SELECT run_id, max(ts) AS last_ts, last(running ORDER BY ts, seq) AS running_tasks,
    last(user_count ORDER BY ts, seq) AS num_users,
    last(attacks ORDER BY ts, seq) AS active_attacks,
    max(user_count) AS peak_users, sum(started)::BIGINT AS attacks_started
FROM states GROUP BY run_id"""

STREAM_SERVER_LOAD = f"""
SELECT server_name, to_timestamp(floor(epoch(ts) / 30) * 30 - earlier) AS window_start,
    count(*) AS requests, count(ms) AS answered, avg(ms) AS mean_ms, max(ms) AS max_ms
FROM (SELECT *, unnest([0, 30]) AS earlier FROM {sql.REQUESTS})
WHERE server_name IS NOT NULL GROUP BY ALL"""

STREAM_SERVER_STATUS = f"""
SELECT *, {sql.seconds_between("lag(ts) OVER (PARTITION BY server_name ORDER BY ts, seq)", "ts")}
    AS previous_seconds
FROM (
    SELECT * FROM {service_sql.PROBES}
    QUALIFY is_up <> lag(is_up, 1, false) OVER (PARTITION BY server_name ORDER BY ts, seq))"""

STREAM_CLIENT_SESSIONS = f"""
WITH paced AS (
    SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY client_id ORDER BY ts, seq)) AS gap
    FROM {sql.REQUESTS} WHERE client_id IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (gap > 10000000) OVER (PARTITION BY client_id ORDER BY ts, seq) AS n
    FROM paced)
SELECT client_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS requests,
    count(*) - count(ms) AS unanswered
FROM numbered GROUP BY client_id, n"""
