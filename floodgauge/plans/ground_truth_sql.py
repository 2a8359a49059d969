"""DuckDB SQL queries for the reports that use the ground-truth label log."""

from floodgauge.plans import common_sql as sql
from floodgauge.plans.common_sql import INBOUND, OUTBOUND, SERIES

_F1 = "if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn))"

LABEL_ASOF = f"""
SELECT {SERIES}, ts, seq, {INBOUND}, {OUTBOUND}, run_id, label_ts, num_users, ddos
FROM {sql.with_labels("(SELECT DISTINCT * FROM network_samples)")}"""

_BUCKET_MEANS = f"""(
    SELECT * FROM (
        SELECT hostname, {sql.bucket(30)} AS bucket_start, count(*) AS samples,
            avg({INBOUND}) AS mean_in, avg({OUTBOUND}) AS mean_out
        FROM {sql.SERVICE_SAMPLES} GROUP BY ALL)
    LEFT JOIN (
        SELECT hostname, {sql.bucket(30)} AS bucket_start, avg(cpu_usage) AS mean_cpu,
            avg(memory_usage) AS mean_memory
        FROM {sql.DNS_READINGS} GROUP BY ALL) USING (hostname, bucket_start))"""

TRAINING_SET = (
    f"SELECT * EXCLUDE (label_ts) FROM {sql.with_labels(_BUCKET_MEANS, 'bucket_start')}"
)

RUN_PHASES = f"""
SELECT run_id, p.hostname, p.seq, p.ts AS start_ts, end_ts, num_users, ddos,
    count(s.seq) AS samples, avg({INBOUND}) AS mean_in, avg({OUTBOUND}) AS mean_out,
    max({INBOUND}) AS max_in
FROM (SELECT *, lead(ts) OVER (PARTITION BY hostname ORDER BY ts, seq) AS end_ts FROM label_log) p
LEFT JOIN {sql.SERVICE_SAMPLES} s
    ON s.hostname = p.hostname AND s.ts >= p.ts AND s.ts < coalesce(end_ts, 'infinity')
GROUP BY ALL"""

SCORE_DETECTOR = f"""
SELECT run_id, hostname, {sql.confusion_counts()},
    tp / nullif(tp + fp, 0) AS alarm_precision, tp / nullif(tp + fn, 0) AS alarm_recall
FROM {sql.with_labels(sql.HOST_VOTES)}
WHERE run_id IS NOT NULL GROUP BY run_id, hostname"""

DETECTION_DELAY = f"""
WITH turns AS (
    SELECT * FROM label_log
    QUALIFY (ddos = 1)
        <> (lag(ddos, 1, 0) OVER (PARTITION BY run_id, hostname ORDER BY ts, seq) = 1)),
attacks AS (
    SELECT run_id, hostname, seq AS start_seq, ts AS start_ts,
        lead(ts) OVER (PARTITION BY run_id, hostname ORDER BY ts, seq) AS end_ts
    FROM turns QUALIFY ddos = 1)
SELECT a.*, min(ts) AS first_alarm_ts, min({sql.seconds_between("start_ts", "ts")}) AS delay_seconds
FROM attacks a LEFT JOIN (SELECT * FROM {sql.HOST_VOTES} WHERE vote_ddos) v
    ON v.hostname = a.hostname AND ts >= start_ts AND ts < coalesce(end_ts, 'infinity')
GROUP BY ALL"""

POLICY_SCORES = f"""
SELECT *, (row_number() OVER (ORDER BY f1 DESC, policy_id))::INT AS place
FROM (
    SELECT policy_id, {sql.confusion_counts()}, {_F1} AS f1
    FROM policies LEFT JOIN {sql.with_labels(sql.VOTES_BY_POLICY)} USING (policy_id)
    GROUP BY policy_id)"""

_WINDOWS = f"""(
    SELECT *, list({INBOUND}) OVER five AS levels,
        list(if({OUTBOUND} = 0, if({INBOUND} > 0, 'infinity'::DOUBLE, 0), {INBOUND} / {OUTBOUND}))
            OVER five AS ratios
    FROM {sql.SERVICE_SAMPLES}
    WINDOW five AS (PARTITION BY hostname ORDER BY ts, seq ROWS 4 PRECEDING))"""

TUNE_THRESHOLDS = f"""
WITH patterns AS (
    SELECT ddos,
        [len([x FOR x IN levels IF x > h]) FOR h IN range(10000, 50001, 5000)] AS high_counts,
        [len([x FOR x IN ratios IF x > r / 100]) FOR r IN range(40, 121, 10)] AS ratio_counts,
        count(*) AS windows
    FROM {sql.with_labels(_WINDOWS)} GROUP BY ALL),
judged AS (
    SELECT *, 10000 + 5000 * (setting // 45) AS high_in,
        (40 + 10 * (setting // 5 % 9))::INT AS ratio_percent, (setting % 5)::INT AS tolerate,
        least(high_counts[setting // 45 + 1], ratio_counts[setting // 5 % 9 + 1]) > tolerate
            AS alarm
    FROM (SELECT *, unnest(range(9 * 9 * 5)) AS setting FROM patterns)),
scores AS (
    SELECT high_in, ratio_percent, tolerate,
        sum(if(alarm AND ddos = 1, windows, 0))::BIGINT AS tp,
        sum(if(alarm AND ddos <> 1, windows, 0))::BIGINT AS fp,
        sum(if(NOT alarm AND ddos = 1, windows, 0))::BIGINT AS fn, {_F1} AS f1
    FROM judged GROUP BY high_in, ratio_percent, tolerate)
SELECT *, row_number() OVER (ORDER BY f1 DESC, high_in, ratio_percent, tolerate) = 1 AS is_best
FROM scores"""

CAPACITY_FIT = f"""
SELECT run_id, hostname, count(*) AS samples,
    regr_slope({INBOUND}, num_users) AS bytes_per_user,
    regr_intercept({INBOUND}, num_users) AS base_bytes,
    CASE WHEN bytes_per_user >= 1 THEN (30000 - base_bytes) / bytes_per_user END AS users_at_high
FROM {sql.with_labels(sql.SERVICE_SAMPLES)}
WHERE ddos = 0 AND {INBOUND} BETWEEN 0 AND 1000000000
GROUP BY run_id, hostname HAVING count(DISTINCT num_users) >= 2"""
