"""DuckDB SQL queries for the reports derived from the scheduler's event log."""

from floodgauge.plans import common_sql as sql
from floodgauge.plans.common_sql import INBOUND, OUTBOUND

# The ``involved`` CTE joins each event to every task instance it starts, ends or leaves running.
RUN_HISTORY = """
steps AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY ts, seq) AS step
    FROM task_events WHERE op IN ('start', 'kill') AND task IS NOT NULL),
instances AS (
    SELECT s.run_id, s.cluster_name, s.task, s.seq AS start_seq, s.ts AS start_ts,
        s.step AS start_step, min(k.step) AS end_step, arg_min(k.seq, k.step) AS end_seq,
        min(k.ts) AS end_ts
    FROM steps s LEFT JOIN steps k
        ON k.run_id = s.run_id AND k.op = 'kill' AND k.step > s.step AND starts_with(s.task, k.task)
    WHERE s.op = 'start' GROUP BY ALL),
involved AS (
    SELECT e.run_id, e.cluster_name AS event_cluster, e.ts, e.seq, i.cluster_name, t.*,
        e.step = start_step AS is_started, e.step IN (start_step, end_step) AS is_touched,
        start_step IS NOT NULL AND e.step IS DISTINCT FROM end_step AS is_running
    FROM steps e LEFT JOIN instances i
        ON e.run_id = i.run_id AND e.step BETWEEN start_step AND coalesce(end_step, e.step)
    LEFT JOIN tasks t ON t.task = i.task)"""

USERS = "coalesce(sum(users) FILTER (is_running), 0)::BIGINT"

TASK_INTERVALS = f"""
WITH {RUN_HISTORY}
SELECT run_id, task, start_seq, start_ts, end_seq, end_ts,
    {sql.seconds_between("start_ts", "end_ts")} AS seconds
FROM instances"""

RUNNING_USERS = f"""
WITH {RUN_HISTORY}
SELECT run_id, seq, ts,
    num_users - lag(num_users, 1, 0) OVER (PARTITION BY run_id ORDER BY ts, seq) AS user_change,
    num_users
FROM (SELECT run_id, seq, ts, {USERS} AS num_users FROM involved GROUP BY ALL)"""

ATTACK_FLAGS = f"""
WITH {RUN_HISTORY}
SELECT run_id, seq, ts, attack_node AS node, count(*) FILTER (is_running) AS active_attacks,
    (active_attacks > 0)::INT AS ddos
FROM involved WHERE attack_node IS NOT NULL
GROUP BY run_id, seq, ts, attack_node HAVING bool_or(is_touched)"""

NODE_MEMORY_PEAKS = f"""
WITH {RUN_HISTORY},
reserved AS (
    SELECT run_id, i.cluster_name, coalesce(n.node_type, nodetype) AS node_type, seq,
        sum(try_cast(mem AS BIGINT)) FILTER (is_running) AS mb
    FROM involved i LEFT JOIN cluster_nodes n ON n.cluster_name = i.cluster_name AND node = nodename
    WHERE regexp_full_match(mem, '[0-9]{{1,9}}') GROUP BY ALL),
capacity AS (
    SELECT cluster_name, node_type, sum(mem_mb)::BIGINT AS capacity_mb
    FROM cluster_nodes GROUP BY ALL)
SELECT run_id, cluster_name, node_type, max(mb)::BIGINT AS peak_mb, capacity_mb,
    peak_mb > capacity_mb AS overbooked
FROM reserved LEFT JOIN capacity USING (cluster_name, node_type)
WHERE node_type IS NOT NULL GROUP BY run_id, cluster_name, node_type, capacity_mb"""

WRITE_LABEL_LOG = f"""
WITH {RUN_HISTORY},
changes AS (
    SELECT run_id, ts, seq, {USERS} AS num_users,
        (bool_or(is_running AND attack_node = 'ns1') IS TRUE)::INT AS on_primary,
        (bool_or(is_running AND attack_node = 'ns2') IS TRUE)::INT AS on_replica
    FROM involved GROUP BY ALL
    HAVING bool_or(is_touched AND (users > 0 OR attack_node IS NOT NULL)))
SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY ts, seq))::INT AS line_no,
    concat_ws(',', floor(epoch(ts))::BIGINT, num_users, on_primary,
        CASE WHEN max(on_replica) OVER (PARTITION BY run_id) = 1 THEN on_replica END) AS line
FROM changes"""

LABELLED_EXPERIMENT = f"""
WITH {RUN_HISTORY},
states AS (
    SELECT run_id, event_cluster, ts, seq, {USERS} AS num_users,
        list(attack_node) FILTER (is_running) AS attacked
    FROM involved GROUP BY run_id, event_cluster, ts, seq
    QUALIFY row_number() OVER (PARTITION BY event_cluster, ts ORDER BY seq DESC) = 1)
SELECT run_id, hostname, s.ts, s.seq, {INBOUND}, {OUTBOUND}, num_users,
    (list_contains(attacked, node) IS TRUE)::INT AS ddos
FROM (SELECT * FROM {sql.SERVICE_SAMPLES} JOIN cluster_nodes USING (hostname)) s
ASOF JOIN states ON cluster_name = event_cluster AND s.ts >= states.ts
WHERE node_type = 'lab'"""

TASK_EVENT_IMPACT = f"""
SELECT e.seq, n.hostname, e.ts, op, task,
    count(*) FILTER (s.ts < e.ts) AS samples_before,
    count(*) FILTER (s.ts >= e.ts) AS samples_after,
    avg({INBOUND}) FILTER (s.ts < e.ts) AS mean_in_before,
    avg({INBOUND}) FILTER (s.ts >= e.ts) AS mean_in_after
FROM task_events e JOIN cluster_nodes n USING (cluster_name)
LEFT JOIN {sql.SERVICE_SAMPLES} s ON s.hostname = n.hostname AND {INBOUND} IS NOT NULL
    AND epoch_us(s.ts) >= epoch_us(e.ts) - 60000000 AND epoch_us(s.ts) < epoch_us(e.ts) + 60000000
WHERE op IN ('start', 'kill') AND task IS NOT NULL AND node_type = 'lab'
GROUP BY ALL"""
