"""Learn a scaling and mitigation policy from recorded runs.

Each 30-second step of a cluster is discretized into a traffic state. The runs in the scheduler log
provide the state transitions, the attack probability per state, the transitions after an attack
ends, and response time as a function of the busiest server's load. These define a Markov decision
process (MDP). Spark aggregates the history into the MDP parameters, whose size depends only on the
number of states, and value iteration finds the action with the lowest long-run cost in each state.
A third of the runs is held out to evaluate the learned policy against the fixed rule.
"""

from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodgauge.analysis.commands import REPLICA_TASK
from floodgauge.analysis.labels import (
    TRAINING_BUCKET_SECONDS,
    aggregate_container_buckets,
)
from floodgauge.analysis.requests import deduplicate_requests
from floodgauge.analysis.runs import (
    get_dns_hosts,
    to_instance_deltas,
    pair_starts_with_kills,
    compute_running_totals,
)
from floodgauge.functions.clock import floor_time, seconds_between, shift_time
from floodgauge.functions.responses import answer_ms
from floodgauge.functions.votes import (
    MITIGATE,
    NONE,
    SCALE_DOWN,
    SCALE_UP,
    null_as_false,
)
from floodgauge.models.training import assign_folds, is_held_out
from floodgauge.operators.asof import asof_join
from floodgauge.operators.joins import skew_aware_join
from floodgauge.operators.latch import Switch, latch
from floodgauge.operators.selection import service_samples
from floodgauge.operators.timeline import Timeline
from floodgauge.policy import DEFAULT_POLICY, Policy
from floodgauge.schemas import EVENT_ORDER, INBOUND, OUTBOUND
from floodgauge.sinks.tables import overwrite_table
from floodgauge.workspace import materialize

# Bin edges for a cluster's inbound bytes, its busiest server's in/out ratio,
# and its CPU usage.
LOAD_EDGES = (
    2_000,
    5_000,
    10_000,
    15_000,
    20_000,
    25_000,
    30_000,
    40_000,
    55_000,
    80_000,
)
RATIO_EDGES = (0.5, 0.6, 0.8)
CPU_EDGES = (400_000,)
STATE_SHAPE = tuple(len(edges) + 1 for edges in (LOAD_EDGES, RATIO_EDGES, CPU_EDGES))
NUM_STATES = int(np.prod(STATE_SHAPE))
# Representative load for each level, defined even for levels that were never observed.
LOAD_BIN_MIDPOINTS = tuple(
    (low + high) / 2 for low, high in pairwise((0, *LOAD_EDGES, 120_000))
)

POLICY_TABLE_SCHEMA = """
    state int, load_level int, ratio_level int, cpu_level int, scaled boolean, action string,
    expected_cost double, steps_seen bigint"""
REPORT_SCHEMA = "policy string, held_out_steps bigint, cost_per_step double"

_CALM, _ATTACK_LASTS, _ATTACK_ENDS = range(3)


@dataclass(frozen=True)
class Costs:
    """Cost parameters, expressed in milliseconds of mean response time over a 30-second step.

    ``replica`` is charged for each step a replica runs, and ``command`` for each scheduler
    command. An unnecessary mitigation costs only ``command``, as there is no task to kill. If
    ``replica`` is None, it is set to the latency saved at the fixed rule's scale-up threshold.
    """

    replica: float | None = None
    command: float = 1.0
    lost_request: float = 50.0
    discount: float = 0.9


class Dynamics(NamedTuple):
    """Estimated MDP parameters. Arrays are indexed by state, the last two by (scaled, state)."""

    steps_seen: np.ndarray
    if_left: np.ndarray
    if_mitigated: np.ndarray
    delay_ms: np.ndarray
    busiest_in: np.ndarray


def learned_scaling_policy(
    network: DataFrame,
    stats: DataFrame,
    task_events: DataFrame,
    tasks: DataFrame,
    nodes: DataFrame,
    requests: DataFrame,
    output: str,
    costs: Costs = Costs(),
    rule: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Learn a policy, save it as ``<output>/policy``, and replay it on every cluster's history.

    ``<output>/report`` compares its cost on the held-out runs with that of the fixed ``rule``.
    """
    spark = network.sparkSession
    traffic = materialize(build_cluster_steps(network, stats, nodes))
    steps = materialize(with_run_state(traffic, task_events, tasks))
    response_times = materialize(compute_response_times(requests, nodes, steps, costs))
    is_training = ~null_as_false(is_held_out())
    train_dynamics, test_dynamics = (
        estimate_dynamics(steps.where(in_split), response_times.where(in_split))
        for in_split in (is_training, is_held_out())
    )
    if costs.replica is None:
        baseline_slope = _fit_delay_slopes(response_times.where(is_training))[0]
        costs = replace(costs, replica=baseline_slope * rule.high_in / 2)
    policy_rows = compute_optimal_actions(train_dynamics, costs, rule)
    actions_by_policy = {
        "learned": np.reshape([row[5] for row in policy_rows], (2, NUM_STATES))
    }
    actions_by_policy["rule"] = compute_rule_actions(train_dynamics, rule)
    report_rows = [
        (
            name,
            int(test_dynamics.steps_seen.sum()),
            cost_per_step(actions, test_dynamics, costs),
        )
        for name, actions in actions_by_policy.items()
    ]
    overwrite_table(
        spark.createDataFrame(report_rows, REPORT_SCHEMA), f"{output}/report"
    )
    policy = overwrite_table(
        spark.createDataFrame(policy_rows, POLICY_TABLE_SCHEMA), f"{output}/policy"
    )
    return apply_policy(traffic, policy)


def build_cluster_steps(
    network: DataFrame, stats: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Compute the traffic ``state`` for each cluster and 30-second step.

    The policy acts at the end of a step, so rates are each host's last readings in that step, with
    no upper limit. Negative rates are treated as missing.
    """
    bucket = floor_time("ts", TRAINING_BUCKET_SECONDS).alias("bucket_start")
    sort_key = F.struct(*EVENT_ORDER)
    latest_rates = [
        F.max_by(rate, F.when(F.col(rate) >= 0, sort_key)).cast("double").alias(rate)
        for rate in (INBOUND, OUTBOUND)
    ]
    levels = (
        _bin_index(F.col("inbound"), LOAD_EDGES),
        _ratio_level(),
        _bin_index(F.col("cpu"), CPU_EDGES),
    )
    return (
        service_samples(network)
        .groupBy("hostname", bucket)
        .agg(*latest_rates)
        .join(aggregate_container_buckets(stats), ["hostname", "bucket_start"], "left")
        .join(get_dns_hosts(nodes), "hostname")
        .groupBy("cluster_name", "bucket_start")
        .agg(
            F.sum(INBOUND).alias("inbound"),
            F.max(INBOUND).alias("busiest_in"),
            F.max(F.struct(INBOUND, OUTBOUND))[OUTBOUND].alias("busiest_out"),
            F.sum("mean_cpu").alias("cpu"),
        )
        .withColumn(
            "state",
            (levels[0] * STATE_SHAPE[1] + levels[1]) * STATE_SHAPE[2] + levels[2],
        )
    )


def with_run_state(
    steps: DataFrame, task_events: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Add the ``next`` step, the run's ``fold``, and ``scaled`` and ``attacked`` as of step end.

    The run columns are null after a run's last event, because the log may be truncated or an
    unlogged run may follow.
    """
    totals = compute_running_totals(
        to_instance_deltas(pair_starts_with_kills(task_events)).join(tasks, "task"),
        ["cluster_name", "run_id"],
        replicas=(F.col("task") == REPLICA_TASK).cast("int"),
        attacks=F.col("attack_node").isNotNull().cast("int"),
    )
    events = totals.following(is_covered=F.lit(True)).rows
    exprs = {"fold": "fold", "scaled": "replicas > 0", "attacked": "attacks > 0"}
    run_states = skew_aware_join(
        events, assign_folds(task_events, "run_id"), "run_id"
    ).select(
        *("cluster_name", "ts", "seq"),
        *(
            F.when(F.col("is_covered"), F.expr(expr)).alias(name)
            for name, expr in exprs.items()
        ),
    )
    joined = asof_join(_with_step_end_time(steps), run_states, ["cluster_name"])
    return joined.following(next=F.struct("ts", "state", "attacked")).rows


def compute_response_times(
    requests: DataFrame, nodes: DataFrame, steps: DataFrame, costs: Costs
) -> DataFrame:
    """Compute mean response time per cluster and step, joined to the latest reported traffic."""
    servers = get_dns_hosts(nodes).withColumnRenamed("hostname", "server_name")
    response_times = (
        skew_aware_join(
            deduplicate_requests(requests, "server_name", "response_ms"),
            servers,
            "server_name",
        )
        .groupBy(
            "cluster_name",
            floor_time("ts", TRAINING_BUCKET_SECONDS).alias("bucket_start"),
        )
        .agg(
            F.avg(F.coalesce(answer_ms(), F.lit(costs.lost_request))).alias("delay_ms")
        )
    )
    traffic = steps.select(
        "cluster_name", "ts", "seq", "fold", "busiest_in", "busiest_out"
    )
    return asof_join(
        _with_step_end_time(materialize(response_times)), traffic, ["cluster_name"]
    ).rows


def estimate_dynamics(steps: DataFrame, response_times: DataFrame) -> Dynamics:
    """Estimate the MDP parameters, collecting at most ``3 * NUM_STATES**2`` rows to the driver.

    Unobserved states fall back to the pooled transitions of their load level.
    """
    transition_type = F.when(~F.col("attacked"), _CALM).when(
        F.col("next.attacked"), _ATTACK_LASTS
    )
    transitions = (
        steps.where(seconds_between("ts", "next.ts") == TRAINING_BUCKET_SECONDS)
        .where(F.isnotnull("attacked") & F.isnotnull("next.attacked"))
        .groupBy(
            transition_type.otherwise(_ATTACK_ENDS),
            "state",
            F.col("next.state").alias("next_state"),
        )
        .count()
    )
    counts = np.zeros((3, NUM_STATES, NUM_STATES))
    for kind, state, next_state, count in transitions.collect():
        counts[kind, state, next_state] = count
    steps_seen = counts.sum(axis=(0, 2))
    pooled = counts.reshape(3, len(LOAD_BIN_MIDPOINTS), -1, NUM_STATES).sum(axis=2)
    pooled /= np.maximum(pooled.sum(axis=(0, 2), keepdims=True), 1)
    counts[:, steps_seen == 0] = pooled[:, _unravel_states()[0][steps_seen == 0]]

    totals = counts.sum(axis=2, keepdims=True)
    probs = np.where(
        totals > 0, counts / np.where(totals > 0, totals, 1), np.eye(NUM_STATES)
    )
    attack_prob = (totals[_ATTACK_LASTS] + totals[_ATTACK_ENDS]) / (
        totals.sum(axis=0) + 1
    )
    # Smooth with one no-effect pseudo-count so sparse data cannot overstate mitigation's benefit.
    post_attack_probs = (counts[_ATTACK_ENDS] + probs[_ATTACK_LASTS]) / (
        totals[_ATTACK_ENDS] + 1
    )
    no_attack_probs = (1 - attack_prob) * probs[_CALM]
    busiest_in = _estimate_busiest_server_loads(steps)
    return Dynamics(
        steps_seen=steps_seen,
        if_left=no_attack_probs + attack_prob * probs[_ATTACK_LASTS],
        if_mitigated=no_attack_probs + attack_prob * post_attack_probs,
        delay_ms=busiest_in * _fit_delay_slopes(response_times)[_unravel_states()[1]],
        busiest_in=busiest_in,
    )


def compute_optimal_actions(
    dynamics: Dynamics, costs: Costs, rule: Policy = DEFAULT_POLICY
) -> list[tuple]:
    """Run value iteration and return a policy row with the lowest-cost action per (scaled, state).

    Deviating from ``rule`` incurs a penalty that is larger for rarely observed states, so sparse
    data does not override it. Scaling down is disallowed when the load on a single server would
    exceed ``rule.high_in``.
    """
    running_cost = _running_costs(dynamics, costs)
    actions = np.array([[NONE, NONE], [SCALE_UP, SCALE_DOWN], [MITIGATE, MITIGATE]])[
        ..., None
    ]
    penalty = dynamics.delay_ms / np.sqrt(1 + dynamics.steps_seen)
    action_costs = costs.command * (actions != NONE) + penalty * (
        actions != compute_rule_actions(dynamics, rule)
    )
    is_high_load = np.take(LOAD_BIN_MIDPOINTS, _unravel_states()[0]) > rule.high_in
    action_costs[(actions == SCALE_DOWN) & is_high_load] = np.inf
    value, previous_value = np.zeros((2, NUM_STATES)), np.ones((2, NUM_STATES))
    while not np.allclose(value, previous_value):
        next_cost = running_cost + costs.discount * value
        noop_cost = next_cost @ dynamics.if_left.T
        mitigated_cost = next_cost @ dynamics.if_mitigated.T
        q_values = action_costs + [noop_cost, noop_cost[::-1], mitigated_cost]
        value, previous_value = q_values.min(axis=0), value
    best_action_index = q_values.argmin(axis=0)
    return [
        (
            state,
            *map(int, np.unravel_index(state, STATE_SHAPE)),
            bool(scaled),
            actions[best_action_index[scaled, state], scaled].item(),
            float(value[scaled, state]),
            int(dynamics.steps_seen[state]),
        )
        for scaled, state in np.ndindex(2, NUM_STATES)
    ]


def compute_rule_actions(dynamics: Dynamics, rule: Policy) -> np.ndarray:
    """Return the action per (scaled, state) from fixed thresholds on the busiest server."""
    is_high = dynamics.busiest_in > rule.high_in
    is_low = dynamics.busiest_in < rule.low_in
    has_flood_ratio = (
        np.take((0, *RATIO_EDGES), _unravel_states()[1]) >= rule.ratio_inout
    )
    scaled = np.array([[False], [True]])
    conditions = [is_high & has_flood_ratio, is_high & ~scaled, is_low & scaled]
    return np.select(conditions, [MITIGATE, SCALE_UP, SCALE_DOWN], NONE)


def cost_per_step(
    actions: np.ndarray, dynamics: Dynamics, costs: Costs
) -> float | None:
    """Return the discounted mean cost of ``actions``, starting unscaled from the observed states.

    Recorded traffic does not react to a policy, so the cost is computed on the estimated MDP.
    Returns None if no states were observed.
    """
    if not dynamics.steps_seen.any():
        return None
    transitions = np.zeros((2, NUM_STATES, 2, NUM_STATES))
    for scaled, state in np.ndindex(2, NUM_STATES):
        action = actions[scaled, state]
        probs = dynamics.if_mitigated if action == MITIGATE else dynamics.if_left
        transitions[scaled, state, scaled ^ (action in (SCALE_UP, SCALE_DOWN))] = probs[
            state
        ]
    transitions = transitions.reshape(2 * NUM_STATES, -1)
    is_command = (actions != NONE).ravel()
    step_costs = (
        transitions @ _running_costs(dynamics, costs).ravel()
        + costs.command * is_command
    )
    value = np.linalg.solve(
        np.eye(2 * NUM_STATES) - costs.discount * transitions, step_costs
    )
    return float(
        (1 - costs.discount)
        * np.average(value[:NUM_STATES], weights=dynamics.steps_seen)
    )


def apply_policy(steps: DataFrame, policy: DataFrame) -> DataFrame:
    """Replay a policy table over each cluster's steps, starting without a replica."""

    def action_if(condition: Column) -> Column:
        return F.max(F.when(condition, F.col("action")))

    state_actions = policy.groupBy(
        "state", "load_level", "ratio_level", "cpu_level"
    ).agg(
        action_if(~F.col("scaled")).alias("if_unscaled"),
        action_if(F.col("scaled")).alias("if_scaled"),
    )
    replica_switch = Switch(
        F.col("if_unscaled") == SCALE_UP, F.col("if_scaled") == SCALE_DOWN
    )
    timeline = Timeline.of(
        steps.join(state_actions, "state"), ["cluster_name"], ["bucket_start"]
    )
    scaled = F.col("scaled")
    return latch(timeline, {"scaled": replica_switch}).rows.select(
        "cluster_name",
        "bucket_start",
        "inbound",
        "load_level",
        "ratio_level",
        "cpu_level",
        F.when(scaled, F.col("if_scaled"))
        .otherwise(F.col("if_unscaled"))
        .alias("action"),
        F.when(scaled, ~replica_switch.off)
        .otherwise(replica_switch.on)
        .alias("scaled_after"),
    )


def _bin_index(value: Column, edges: tuple[float, ...]) -> Column:
    return sum(null_as_false(value > edge).cast("int") for edge in edges)


def _ratio_level() -> Column:
    return _bin_index(F.col("busiest_in") / (F.col("busiest_out") + 1), RATIO_EDGES)


def _unravel_states() -> tuple[np.ndarray, ...]:
    """Return the load, ratio and CPU levels of every state."""
    return np.unravel_index(np.arange(NUM_STATES), STATE_SHAPE)


def _with_step_end_time(steps: DataFrame) -> DataFrame:
    end_time = shift_time("bucket_start", F.lit(TRAINING_BUCKET_SECONDS))
    return steps.withColumns({"ts": end_time, "seq": F.expr("0L")})


def _running_costs(dynamics: Dynamics, costs: Costs) -> np.ndarray:
    return dynamics.delay_ms + np.array([[0.0], [costs.replica]])


def _estimate_busiest_server_loads(steps: DataFrame) -> np.ndarray:
    """Estimate the busiest server's inbound traffic in each state, without and with a replica.

    Its share of cluster traffic depends on the ratio level, because floods are not load-balanced.
    Steps are weighted by load.
    """
    weight = F.get(
        F.lit(list(LOAD_BIN_MIDPOINTS)), _bin_index(F.col("inbound"), LOAD_EDGES)
    )
    totals = (
        steps.where(F.isnotnull("scaled") & (F.col("inbound") > 0))
        .groupBy("scaled", _ratio_level())
        .agg(F.sum(weight * F.col("busiest_in") / F.col("inbound")), F.sum(weight))
    )
    shares = np.repeat([[1.0], [0.5]], STATE_SHAPE[1], axis=1)
    for scaled, ratio_level, weighted_sum, total_weight in totals.collect():
        shares[int(scaled), ratio_level] = weighted_sum / total_weight
    load_levels, ratio_levels, _ = _unravel_states()
    return shares[:, ratio_levels] * np.take(LOAD_BIN_MIDPOINTS, load_levels)


def _fit_delay_slopes(response_times: DataFrame) -> np.ndarray:
    """Estimate, for each ratio level, the response time added per byte/s on the busiest server.

    Fits lines with a shared intercept to the median response time at each load level, which is
    robust to a few stalled responses. Ratio levels without requests use the mean fitted slope.
    """
    medians = (
        response_times.where(F.isnotnull("busiest_in"))
        .groupBy(_bin_index(F.col("busiest_in"), LOAD_EDGES), _ratio_level())
        .agg(F.percentile_approx("delay_ms", 0.5), F.sqrt(F.count("*")))
        .collect()
    )
    if not medians:
        return np.zeros(STATE_SHAPE[1])
    load_levels, ratio_levels, delays, weights = map(np.array, zip(*medians))
    loads = (
        np.eye(STATE_SHAPE[1])[ratio_levels]
        * np.take(LOAD_BIN_MIDPOINTS, load_levels)[:, None]
    )
    design_matrix = np.column_stack([loads, np.ones(len(loads))]) * weights[:, None]
    slopes = np.linalg.lstsq(design_matrix, delays * weights)[0][:-1]
    is_fitted = loads.any(axis=0)
    return np.where(is_fitted, slopes, slopes[is_fitted].mean()).clip(min=0)
