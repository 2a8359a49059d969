"""Input table schemas and schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

INBOUND = "network_in_bytes"
OUTBOUND = "network_out_bytes"

HOST = ("hostname",)
SERIES = ("hostname", "interface_name")
EVENT_ORDER = ("ts", "seq")

# A cluster's two DNS nodes, in the order of their flags in a label file, and their node type.
PRIMARY_NODE, REPLICA_NODE = DNS_NODES = ("ns1", "ns2")
DNS_NODE_TYPE = "lab"

NETWORK_SAMPLES = """
    seq bigint, ts timestamp, hostname string, interface_name string,
    network_in_bytes bigint, network_out_bytes bigint"""
CONTAINER_STATS = """
    seq bigint, ts timestamp, hostname string, container_name string,
    cpu_usage bigint, memory_usage bigint"""
SERIES_PAYLOADS = (
    "payload_id bigint, fetched_at timestamp, result_name string, payload string"
)
LABEL_LOG = "seq bigint, ts timestamp, run_id string, hostname string, num_users bigint, ddos int"
TASK_EVENTS = "seq bigint, ts timestamp, run_id string, cluster_name string, op string, task string"
DESCRIPTOR_FIELDS = """
    dockerimage string, mem string, sla string, nodename string, nodetype string,
    networkmode string, notmetered boolean, reshuffleable boolean, arguments array<string>,
    volumes array<struct<host_path: string, container_path: string, mode: string>>"""
TASKS = f"task string, {DESCRIPTOR_FIELDS}, users bigint, attack_node string"
POLICIES = """
    policy_id string, low_in bigint, high_in bigint, baseline bigint, ratio_inout double,
    tolerate int"""
CLUSTER_NODES = """
    hostname string, cluster_name string, node string, node_type string, mem_mb bigint, cpus int,
    policy_id string"""
DNS_REQUESTS = """
    seq bigint, ts timestamp, client_id bigint, server_name string, qname string, qtype string,
    response_ms double"""
CANARY_REQUESTS = (
    "seq bigint, ts timestamp, run_id string, server_name string, response_ms double"
)
HEALTH_PROBES = "seq bigint, ts timestamp, server_name string, responded boolean"
ZONE_RECORDS = """
    zone_name string, owner_name string, ttl bigint, rtype string, preference int, rdata string"""
LAB_FILES = """
    file_id bigint, kind string, file_name string, origin string, modified_at timestamp,
    body string"""

TABLES = {
    "network_samples": NETWORK_SAMPLES,
    "container_stats": CONTAINER_STATS,
    "series_payloads": SERIES_PAYLOADS,
    "label_log": LABEL_LOG,
    "task_events": TASK_EVENTS,
    "tasks": TASKS,
    "policies": POLICIES,
    "cluster_nodes": CLUSTER_NODES,
    "dns_requests": DNS_REQUESTS,
    "canary_requests": CANARY_REQUESTS,
    "health_probes": HEALTH_PROBES,
    "zone_records": ZONE_RECORDS,
    "lab_files": LAB_FILES,
}


class InputError(ValueError):
    """Raised when a job's input fails validation."""


def column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema, in order."""
    return StructType.fromDDL(schema).fieldNames()


def require_columns(df: DataFrame, schema: str, input_name: str) -> DataFrame:
    """Validate column names and types against ``schema`` and return ``df``; allow extra columns."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} must be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in StructType.fromDDL(schema)
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise InputError(f"{input_name}: {'; '.join(errors)}")
    return df
