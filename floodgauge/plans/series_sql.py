"""DuckDB SQL queries for the metric series reports."""

from floodgauge.plans import common_sql as sql
from floodgauge.plans.common_sql import INBOUND, OUTBOUND, SERIES

FILTER_TAGS = f"""
SELECT ts, seq, hostname, {INBOUND}, {OUTBOUND}
FROM network_samples WHERE interface_name = 'eth1'"""

FILTER_TAG_REGEX = (
    "SELECT DISTINCT * FROM container_stats WHERE contains(container_name, 'dns-s')"
)

LATEST_N_PER_KEY = f"""
SELECT {SERIES},
    (row_number() OVER (PARTITION BY {SERIES} ORDER BY ts DESC, seq DESC))::INT AS recency,
    ts, seq, {INBOUND}, {OUTBOUND}
FROM {sql.TAGGED_SAMPLES}
QUALIFY recency <= 5"""

STORE_SERIES = f"""
WITH feeds AS (
    SELECT 'network' AS series_name, ts, seq, hostname, interface_name AS tag FROM network_samples
    UNION ALL SELECT 'stats', ts, seq, hostname, container_name FROM container_stats),
counted AS (
    SELECT *, (hostname <> '' AND tag <> '') IS TRUE AS is_stored, count(*) AS copies
    FROM feeds GROUP BY ALL)
SELECT series_name, {sql.utc_date()} AS sample_date, sum(copies)::BIGINT AS received,
    sum(copies - 1)::BIGINT AS repeats, count(*) FILTER (NOT is_stored) AS quarantined,
    count(*) FILTER (is_stored) AS stored, count(DISTINCT hostname) FILTER (is_stored) AS hosts,
    min(ts) FILTER (is_stored) AS first_ts, max(ts) FILTER (is_stored) AS last_ts
FROM counted GROUP BY ALL"""

EXPORT_RUN = f"""
SELECT (SELECT strftime(make_timestamp(epoch_us(max(ts))), '%Y%m%d%H%M') FROM network_samples)
        || suffix AS folder,
    hostname, ts, seq, interface_name, {INBOUND}, {OUTBOUND},
    container_name, cpu_usage, memory_usage
FROM (
    SELECT DISTINCT *, '-network' AS suffix FROM network_samples
    UNION ALL BY NAME SELECT *, '-dns' AS suffix FROM {sql.DNS_READINGS})
WHERE hostname <> ''"""

EXPORT_QUERY_CSV = f"""
SELECT DISTINCT ts, seq, {INBOUND}, {OUTBOUND} FROM network_samples
WHERE interface_name = 'eth1' AND hostname = 'ns1.core.test'
ORDER BY ts DESC, seq DESC LIMIT 10000"""

_PAYLOAD_SERIES = """(
    SELECT payload_id, fetched_at, result_name, generate_subscripts(parsed, 1)::INT AS series_no,
        unnest(parsed, max_depth := 2)
    FROM (
        SELECT *, CASE WHEN json_valid(payload) THEN from_json(
            if(json_type(payload) = 'OBJECT', '[' || payload || ']', payload),
            '[{"name": "VARCHAR", "columns": ["VARCHAR"], "points": [["VARCHAR"]]}]') END AS parsed
        FROM series_payloads))"""

_POINTS = f"""(
    SELECT * FROM (
        SELECT * EXCLUDE (points), generate_subscripts(points, 1)::INT AS point_no,
            unnest(points) AS cells
        FROM {_PAYLOAD_SERIES})
    WHERE len(cells) = len("columns"))"""


def _text_field(name: str) -> str:
    return f"""cells[list_position("columns", '{name}')]"""


def _integer_field(name: str) -> str:
    return f"try_cast(regexp_extract({_text_field(name)}, '^-?[0-9]+$') AS BIGINT)"


_SAMPLE = f"""
    timezone('UTC', epoch_ms({_integer_field("time")})) AS ts, {_integer_field("sequence_number")} AS seq,
    {_text_field("hostname")} AS hostname, {_text_field("interface_name")} AS interface_name"""
_TRAFFIC = (
    f"{_integer_field(INBOUND)} AS {INBOUND}, {_integer_field(OUTBOUND)} AS {OUTBOUND}"
)

DECODE_SERIES_JSON = f"""
SELECT payload_id, series_no, point_no, name AS series_name, {_SAMPLE},
    {_text_field("container_name")} AS container_name, {_TRAFFIC},
    {_integer_field("cpu_usage")} AS cpu_usage, {_integer_field("memory_usage")} AS memory_usage
FROM {_POINTS}"""

COLLECT_RESULTS_CSV = rf"""
SELECT payload_id, series_no, point_no AS line_no,
    strftime(make_timestamp(epoch_us(fetched_at)), '%Y%m%d%H%M-') || result_name || '.csv'
        AS file_name,
    array_to_string([
        if(regexp_matches(cell, '[,"\r\n]'), '"' || replace(cell, '"', '""') || '"',
            coalesce(cell, ''))
        FOR cell IN cells], ',') AS line
FROM (
    SELECT * FROM {_POINTS}
    UNION ALL BY NAME SELECT *, 0 AS point_no, "columns" AS cells FROM {_PAYLOAD_SERIES})"""

MERGE_SERIES_ARCHIVE = f"""
WITH winners AS (
    SELECT {_SAMPLE}, {_TRAFFIC} FROM {_POINTS}
    WHERE name = 'network' AND ts IS NOT NULL AND seq IS NOT NULL
        AND hostname IS NOT NULL AND interface_name IS NOT NULL
        AND ({_text_field(INBOUND)} IS NULL OR {INBOUND} IS NOT NULL)
        AND ({_text_field(OUTBOUND)} IS NULL OR {OUTBOUND} IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY ts, seq
        ORDER BY fetched_at DESC, payload_id DESC, series_no DESC, point_no DESC) = 1),
originals AS (SELECT DISTINCT ts, seq, {SERIES}, {INBOUND}, {OUTBOUND} FROM network_samples)
SELECT w.*, CASE WHEN o.seq IS NULL THEN 'inserted'
    WHEN w IS DISTINCT FROM o THEN 'updated' ELSE 'kept' END AS outcome
FROM winners w LEFT JOIN originals o ON w.ts = o.ts AND w.seq = o.seq
UNION ALL SELECT *, 'kept' FROM originals ANTI JOIN winners USING (ts, seq)"""
