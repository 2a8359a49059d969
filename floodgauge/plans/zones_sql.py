"""DuckDB SQL equivalents of the zone reports."""

from floodgauge.plans.common_sql import normalize_dns_name
from floodgauge.plans.files_sql import READ_QUERY_LIST

_RECORDS = f"""
records AS (
    SELECT {normalize_dns_name("zone_name")} AS zone_name, {normalize_dns_name("owner_name")} AS owner_name,
        upper(rtype) AS rtype, preference, rdata, {normalize_dns_name("rdata")} AS target
    FROM zone_records)"""


def _longest_zone_match(names_sql: str) -> str:
    """Build a subquery matching each name to its longest zone suffix on label boundaries."""
    return f"""(
        SELECT name, arg_max(suffix, length(suffix)) AS zone_name
        FROM (
            SELECT name, unnest([name, '.'] || [name[i + 1:] FOR i IN range(1, length(name))
                IF name[i] = '.']) AS suffix
            FROM (SELECT DISTINCT name FROM ({names_sql}) AS given (name)))
        WHERE suffix IN (SELECT zone_name FROM records) GROUP BY name)"""


def _resolution_ctes(requests_sql: str) -> str:
    """Build the ``asked`` and ``outcomes`` CTEs, resolving DNS queries one CNAME hop at a time."""
    names_sql = (
        "SELECT qname FROM asked UNION SELECT unnest([owner_name, target]) FROM records"
    )
    return f"""
    WITH RECURSIVE {_RECORDS},
    asked AS (
        SELECT * REPLACE ({normalize_dns_name("qname")} AS qname, upper(qtype) AS qtype) FROM ({requests_sql})
        WHERE qname IS NOT NULL AND qtype IS NOT NULL),
    zones AS {_longest_zone_match(names_sql)},
    visible AS (
        SELECT r.* FROM records r JOIN zones z ON name = owner_name AND z.zone_name = r.zone_name),
    aliases AS (
        SELECT owner_name, min(target) AS target FROM visible WHERE rtype = 'CNAME' GROUP BY 1),
    walk AS (
        SELECT DISTINCT qname, qtype, qname AS reached, 0 AS steps FROM asked
        UNION ALL
        SELECT qname, qtype, target, steps + 1 FROM walk JOIN aliases ON reached = owner_name
        WHERE qtype <> 'CNAME' AND steps < 9),
    ends AS (
        SELECT qname, qtype, least(max(steps), 8) AS hops,
            CASE WHEN max(steps) < 9 THEN arg_max(reached, steps) END AS final_name
        FROM walk GROUP BY ALL),
    outcomes AS (
        SELECT qname, qtype, own.zone_name, final_name, hops,
            CASE WHEN final_name IS NULL THEN 'loop'
                WHEN max(final.zone_name) IS NULL THEN 'out_of_zone'
                WHEN bool_or(rtype = qtype) THEN 'answer'
                WHEN count(rtype) > 0 THEN 'nodata' ELSE 'nxdomain' END AS status,
            coalesce(list(DISTINCT rdata ORDER BY rdata) FILTER (rtype = qtype), []) AS answers
        FROM ends LEFT JOIN zones own ON own.name = qname
        LEFT JOIN zones final ON final.name = final_name
        LEFT JOIN visible ON owner_name = final_name
        GROUP BY 1, 2, 3, 4, 5)"""


RESOLVE_QUERIES = f"""
{_resolution_ctes("SELECT DISTINCT * FROM dns_requests")}
SELECT ts, seq, outcomes.* FROM asked JOIN outcomes USING (qname, qtype)"""

QUERY_LIST_COVERAGE = f"""
{_resolution_ctes(READ_QUERY_LIST)}
SELECT file_id, count(qname) AS queries, count(DISTINCT qname) AS distinct_names,
    count(*) FILTER (status = 'answer') AS answer_count,
    count(*) FILTER (status = 'nodata') AS nodata_count,
    count(*) FILTER (status = 'nxdomain') AS nxdomain_count,
    count(*) FILTER (status = 'out_of_zone') AS out_of_zone_count,
    count(*) FILTER (status = 'loop') AS loop_count
FROM lab_files LEFT JOIN (SELECT * FROM asked JOIN outcomes USING (qname, qtype)) USING (file_id)
WHERE kind = 'query_list' GROUP BY file_id"""

REVERSE_LOOKUP = f"""
WITH {_RECORDS}
SELECT a.owner_name, a.rdata AS address,
    coalesce(list(DISTINCT p.target ORDER BY p.target) FILTER (p.target IS NOT NULL), [])
        AS ptr_names,
    CASE WHEN count(p.target) = 0 THEN 'missing'
        WHEN bool_or(p.target = a.owner_name) THEN 'match' ELSE 'mismatch' END AS status
FROM records a LEFT JOIN records p ON p.rtype = 'PTR' AND p.owner_name
    = array_to_string(list_reverse(string_split(a.rdata, '.')), '.') || '.in-addr.arpa.'
WHERE a.rtype = 'A' GROUP BY ALL"""

ZONE_AUDIT = f"""
WITH {_RECORDS}
SELECT zone_name, zone_name AS owner_name, 'no_soa' AS finding FROM records r
GROUP BY zone_name HAVING NOT bool_or(r.owner_name = zone_name AND rtype = 'SOA')
UNION SELECT zone_name, zone_name, 'no_ns' FROM records
GROUP BY zone_name HAVING NOT bool_or(owner_name = zone_name AND rtype = 'NS')
UNION SELECT zone_name, owner_name, 'duplicate' FROM records
GROUP BY zone_name, owner_name, rtype, preference, rdata HAVING count(*) > 1
UNION SELECT zone_name, owner_name, 'cname_conflict' FROM records
GROUP BY zone_name, owner_name
HAVING bool_or(rtype = 'CNAME') AND count(DISTINCT (rtype, target)) > 1
UNION SELECT zone_name, owner_name, 'dangling' FROM records
WHERE rtype IN ('CNAME', 'MX', 'NS') AND target NOT IN (SELECT owner_name FROM records)
    AND target IN (SELECT name FROM {_longest_zone_match("SELECT target FROM records")})
UNION SELECT zone_name, owner_name, 'alias_target' FROM records
WHERE rtype IN ('MX', 'NS') AND target IN (SELECT owner_name FROM records WHERE rtype = 'CNAME')"""

ALIAS_CHAINS = f"""
WITH RECURSIVE {_RECORDS},
aliases AS (
    SELECT owner_name AS alias_name, min(target) AS target FROM records
    WHERE rtype = 'CNAME' GROUP BY 1),
ending AS (
    SELECT alias_name, target AS final_name, 1 AS hops FROM aliases
    WHERE target NOT IN (SELECT alias_name FROM aliases)
    UNION ALL
    SELECT a.alias_name, final_name, hops + 1 FROM aliases a JOIN ending e ON target = e.alias_name)
SELECT alias_name, final_name, hops,
    CASE WHEN hops IS NULL THEN 'loop'
        WHEN final_name IN (SELECT owner_name FROM records) THEN 'resolved'
        ELSE 'dangling' END AS status
FROM aliases LEFT JOIN ending USING (alias_name)"""
