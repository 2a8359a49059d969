"""DuckDB SQL equivalents of the traffic reports."""

from floodgauge.plans import common_sql as sql
from floodgauge.plans.common_sql import INBOUND, OUTBOUND, SERIES

TRAFFIC_ROLLUP = f"""
SELECT CASE grouping(hour_start, cluster_name, hostname)
        WHEN 0 THEN 'host' WHEN 1 THEN 'cluster' WHEN 3 THEN 'fleet' ELSE 'total' END AS grain,
    hour_start, cluster_name, hostname, count(*) AS samples, count(DISTINCT host) AS hosts,
    count(*) FILTER ({INBOUND} > 30000) AS high_samples, avg({INBOUND}) AS mean_in,
    avg({OUTBOUND}) AS mean_out, max({INBOUND}) AS max_in
FROM (
    SELECT *, hostname AS host, {sql.bucket(3600)} AS hour_start
    FROM {sql.SERVICE_SAMPLES} LEFT JOIN cluster_nodes USING (hostname))
GROUP BY ROLLUP (hour_start, cluster_name, hostname) HAVING count(*) > 0"""

SAMPLE_GAPS = f"""
WITH gaps AS (
    SELECT {SERIES}, lag(ts) OVER (PARTITION BY {SERIES} ORDER BY ts) AS gap_start, ts AS gap_end,
        {sql.seconds_between("gap_start", "ts")} AS seconds
    FROM (SELECT DISTINCT {SERIES}, ts FROM {sql.TAGGED_SAMPLES}))
SELECT *, quantile_disc(seconds, 0.5) OVER (PARTITION BY {SERIES}) AS usual_seconds
FROM gaps QUALIFY round(seconds * 1e6) > 3 * round(usual_seconds * 1e6)"""
