"""Build scheduler commands from controller decisions and audit their execution."""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodgauge.analysis.controller import get_host_actions
from floodgauge.functions.clock import seconds_between
from floodgauge.functions.votes import MITIGATE, NONE, SCALE_DOWN, SCALE_UP
from floodgauge.operators.asof import asof_join
from floodgauge.operators.joins import skew_aware_join
from floodgauge.policy import DEFAULT_POLICY, Policy
from floodgauge.schemas import (
    DESCRIPTOR_FIELDS,
    EVENT_ORDER,
    PRIMARY_NODE,
    column_names,
)
from floodgauge.workspace import materialize

REPLICA_TASK = "dns-slot2"
ATTACK_TASK_PREFIX = "flood"


@dataclass(frozen=True)
class Targets:
    """Command targets: the replica's task descriptor and the name prefix of attack tasks."""

    replica: dict
    attack_prefix: str = ATTACK_TASK_PREFIX

    def __post_init__(self) -> None:
        if not isinstance(self.replica, dict) or not isinstance(
            self.replica.get("id"), str
        ):
            raise ValueError(
                "the replica's descriptor must be a JSON object with a text id"
            )

    @classmethod
    def from_catalog(
        cls, tasks: DataFrame, replica_task: str = REPLICA_TASK
    ) -> "Targets":
        """Look up the replica's descriptor in the task catalog, falling back to just its id."""
        descriptor = F.to_json(F.struct(*column_names(DESCRIPTOR_FIELDS)))
        row = tasks.where(F.col("task") == replica_task).select(descriptor).first()
        return cls({"id": replica_task, **(json.loads(row[0]) if row else {})})


def build_action_commands(decisions: DataFrame, targets: Targets) -> DataFrame:
    """Build one scheduler command per action from batch or streaming decisions.

    Scaling up posts the replica's ``descriptor``; scaling down deletes the replica; mitigating
    deletes the attack tasks.
    """
    action = F.col("action")
    is_post = action == SCALE_UP

    def lit_if_post(value: object) -> Column:
        return F.when(is_post, F.lit(value).cast("string"))

    task = F.when(action == MITIGATE, targets.attack_prefix).otherwise(
        targets.replica["id"]
    )
    return decisions.where(action != NONE).select(
        "hostname",
        *EVENT_ORDER,
        "action",
        F.when(is_post, "POST").otherwise("DELETE").alias("method"),
        task.alias("task"),
        *(
            lit_if_post(targets.replica.get(n)).alias(n)
            for n in ("dockerimage", "mem", "nodename")
        ),
        lit_if_post(json.dumps(targets.replica)).alias("descriptor"),
    )


def audit_commands(
    network: DataFrame,
    nodes: DataFrame,
    task_events: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    within_seconds: float = 120,
    targets: Targets = Targets({"id": REPLICA_TASK}),
) -> DataFrame:
    """Match each action on a primary server to the first scheduler event that executed it.

    The event columns are null if there is no match within ``within_seconds``. Only clusters
    present in the scheduler log are audited.
    """
    logged_clusters = task_events.select("cluster_name").distinct()
    primaries = skew_aware_join(
        nodes.where(F.col("node") == PRIMARY_NODE),
        logged_clusters,
        "cluster_name",
        "semi",
    )
    actions = materialize(
        get_host_actions(network, policy)
        .attach(primaries.select("hostname", "cluster_name"))
        .rows.where(F.col("cluster_name").isNotNull())
        .select("cluster_name", "hostname", *EVENT_ORDER, "action")
    )
    events = task_events.select(
        "cluster_name",
        _action_for_event(targets).alias("action"),
        *EVENT_ORDER,
        F.struct(*EVENT_ORDER).alias("event"),
    )
    delay = seconds_between("ts", "event.ts")
    is_on_time = delay <= within_seconds
    return asof_join(
        actions, events, ["cluster_name", "action"], forward=True
    ).rows.select(
        "hostname",
        *EVENT_ORDER,
        "action",
        F.when(is_on_time, F.col("event.seq")).alias("event_seq"),
        F.when(is_on_time, delay).alias("delay_seconds"),
    )


def _action_for_event(targets: Targets) -> Column:
    """Map a scheduler event to the action it executes, or null if there is none."""
    is_replica = F.col("task") == targets.replica["id"]
    is_kill = F.col("op") == "kill"
    return (
        F.when(is_replica & (F.col("op") == "start"), SCALE_UP)
        .when(is_replica & is_kill, SCALE_DOWN)
        .when(F.col("task").startswith(targets.attack_prefix) & is_kill, MITIGATE)
    )
