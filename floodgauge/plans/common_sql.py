"""Shared SQL fragments for the DuckDB reference queries. Each table is a view of the same name.

The queries are written for clarity rather than scalability.
"""

INBOUND = "network_in_bytes"
OUTBOUND = "network_out_bytes"
SERIES = "hostname, interface_name"

TAGGED_SAMPLES = """(
    SELECT DISTINCT * FROM network_samples
    WHERE hostname IS NOT NULL AND interface_name IS NOT NULL)"""
SERVICE_SAMPLES = """(
    SELECT DISTINCT * FROM network_samples
    WHERE hostname IS NOT NULL AND interface_name = 'eth1')"""
DNS_READINGS = """(
    SELECT DISTINCT * FROM container_stats
    WHERE hostname IS NOT NULL AND contains(container_name, 'dns-s'))"""
REQUESTS = """(
    SELECT DISTINCT *, CASE WHEN isfinite(response_ms) THEN response_ms END AS ms
    FROM dns_requests)"""

DEFAULT_THRESHOLDS = """
    17000 AS low_in, 30000 AS high_in, 10000 AS baseline, 0.6::DOUBLE AS ratio_inout,
    2 AS tolerate"""
STORED_THRESHOLDS = """
    coalesce(low_in, 17000) AS low_in, coalesce(high_in, 30000) AS high_in,
    coalesce(baseline, 10000) AS baseline, coalesce(ratio_inout, 0.6) AS ratio_inout,
    coalesce(tolerate, 2) AS tolerate"""
VOTE_COUNT_COLUMNS = """
    samples, high_count, low_count, idle_count, ratio_count,
    vote_up, vote_down, vote_idle, vote_ddos"""


def normalize_dns_name(name: str) -> str:
    """Return SQL that lowercases a DNS name's ASCII letters and ensures a trailing dot."""
    fqdn = f"CASE WHEN ends_with({name}, '.') THEN {name} ELSE {name} || '.' END"
    return (
        f"translate({fqdn}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def bucket(seconds: int, ts: str = "ts") -> str:
    """Return SQL for the start of the epoch-aligned bucket containing ``ts``."""
    return f"to_timestamp(floor(epoch({ts}) / {seconds}) * {seconds})"


def utc_date(ts: str = "ts") -> str:
    """Return SQL for the UTC date of ``ts``."""
    return f"make_timestamp(epoch_us({ts}))::DATE"


def seconds_between(start: str, end: str) -> str:
    """Return SQL for the seconds elapsed from ``start`` to ``end``."""
    return f"(epoch_us({end}) - epoch_us({start})) / 1e6"


def tally(over: str = "") -> str:
    """Return SQL for counts and votes over a group or window frame. Requires threshold columns."""
    exceeds_ratio = (
        f"if({OUTBOUND} = 0, {INBOUND} > 0, {INBOUND} / {OUTBOUND} > ratio_inout)"
    )
    return f"""
        count(*) {over} AS samples,
        count(*) FILTER ({INBOUND} > high_in) {over} AS high_count,
        count(*) FILTER ({INBOUND} < low_in) {over} AS low_count,
        count(*) FILTER ({INBOUND} < baseline) {over} AS idle_count,
        count(*) FILTER ({exceeds_ratio}) {over} AS ratio_count,
        high_count > tolerate AS vote_up,
        low_count > tolerate AS vote_down,
        idle_count > tolerate AS vote_idle,
        high_count > tolerate AND ratio_count > tolerate AS vote_ddos"""


def with_default_thresholds(samples: str) -> str:
    """Add the default threshold columns to ``samples``."""
    return f"(SELECT *, {DEFAULT_THRESHOLDS} FROM {samples})"


def with_votes(samples: str, keys: str) -> str:
    """Add counts and votes over a trailing five-row window per key. Requires threshold columns."""
    return f"""(
        SELECT *, {tally("OVER five")} FROM {samples}
        WINDOW five AS (PARTITION BY {keys} ORDER BY ts, seq ROWS 4 PRECEDING))"""


def with_decisions(votes: str, keys: str, order: str = "ts, seq") -> str:
    """Add ``scaled_before``, ``action`` and ``scaled_after`` to ``votes``.

    A window that can only start a replica, or only stop one, begins a new stage with a known
    state. Within a stage, each window that can do both toggles the state.
    """
    return f"""(
        WITH able AS (
            SELECT *, vote_up AND NOT vote_ddos AND NOT vote_idle AS can_start,
                vote_down AND NOT vote_ddos AS can_stop
            FROM {votes}),
        staged AS (
            SELECT *, sum((can_start <> can_stop)::INT)
                OVER (PARTITION BY {keys} ORDER BY {order}) AS stage
            FROM able),
        states AS (
            SELECT *, sum(can_start::INT)
                OVER (PARTITION BY {keys}, stage ORDER BY {order}) % 2 = 1 AS scaled_after
            FROM staged)
        SELECT *,
            lag(scaled_after, 1, false) OVER (PARTITION BY {keys} ORDER BY {order})
                AS scaled_before,
            CASE WHEN vote_idle AND NOT scaled_before THEN 'none'
                WHEN vote_ddos THEN 'mitigate'
                WHEN vote_up AND NOT scaled_before THEN 'scale_up'
                WHEN vote_down AND scaled_before THEN 'scale_down'
                ELSE 'none' END AS action
        FROM states)"""


def with_labels(relation: str, ts: str = "ts", hostname: str = "hostname") -> str:
    """As-of join ``relation`` to each host's labels, with nulls where no label applies."""
    return f"""(
        SELECT r.*, l.run_id, l.ts AS label_ts, l.num_users, l.ddos
        FROM {relation} r ASOF LEFT JOIN (
            SELECT * FROM label_log
            QUALIFY row_number() OVER (PARTITION BY hostname, ts ORDER BY seq DESC) = 1) l
        ON r.{hostname} = l.hostname AND r.{ts} >= l.ts)"""


def confusion_counts(prediction: str = "vote_ddos") -> str:
    """Return SQL for the ``tp``, ``fp``, ``fn`` and ``tn`` counts over labelled rows."""
    return f"""
        count(*) FILTER ({prediction} AND ddos = 1) AS tp,
        count(*) FILTER ({prediction} AND ddos <> 1) AS fp,
        count(*) FILTER (NOT {prediction} AND ddos = 1) AS fn,
        count(*) FILTER (NOT {prediction} AND ddos <> 1) AS tn"""


SERIES_VOTES = with_votes(with_default_thresholds(TAGGED_SAMPLES), SERIES)
HOST_VOTES = with_votes(with_default_thresholds(SERVICE_SAMPLES), "hostname")
HOST_DECISIONS = with_decisions(HOST_VOTES, "hostname")
VOTES_BY_POLICY = with_votes(
    f"""(SELECT *, unnest((SELECT list(p) FROM (SELECT policy_id, {STORED_THRESHOLDS}
        FROM policies) p), recursive := true) FROM {SERVICE_SAMPLES})""",
    "policy_id, hostname",
)
