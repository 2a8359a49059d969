"""Table-driven threshold policies: apply them per host or replay them for comparison."""

from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floodgauge.analysis.controller import decide, build_replica_switch
from floodgauge.analysis.labels import build_labelled_timeline
from floodgauge.analysis.voting import tally_policies
from floodgauge.functions.scores import confusion_counts, f1_score
from floodgauge.functions.votes import MITIGATE, SCALE_DOWN, SCALE_UP, Votes
from floodgauge.operators.latch import latch
from floodgauge.operators.selection import service_samples
from floodgauge.operators.timeline import Timeline
from floodgauge.policy import DEFAULT_POLICY, THRESHOLDS, Policy
from floodgauge.schemas import EVENT_ORDER, HOST, InputError

# Policies are replayed as separate columns, so samples are shuffled and sorted once per group
# instead of being duplicated per policy. This embeds the policies in the query plan, so tables
# larger than MAX_POLICIES are rejected; tune_thresholds scores grids of any size.
POLICIES_PER_PASS = 16
MAX_POLICIES = 256

_PolicyGroup = dict[str, Policy]


def resolve_host_policies(nodes: DataFrame, policies: DataFrame) -> DataFrame:
    """Return the effective thresholds for each host in ``nodes``. Unknown policy ids become null."""
    known_policies = policies.withColumn("is_known", F.lit(True))
    return (
        nodes.join(known_policies, "policy_id", "left")
        .withColumns(
            {"policy_id": F.when(F.col("is_known"), F.col("policy_id")), **_in_force()}
        )
        .select("hostname", "policy_id", *THRESHOLDS)
    )


def compute_host_policy_decisions(
    network: DataFrame, nodes: DataFrame, policies: DataFrame
) -> DataFrame:
    """Compute the decision for each service sample using its host's assigned policy."""
    timeline = Timeline.of(service_samples(network), HOST).with_lookback(
        DEFAULT_POLICY.window - 1
    )
    with_policy = (
        timeline.in_bounded_tasks()
        .distinct()
        .attach(resolve_host_policies(nodes, policies))
    )
    decisions = decide(with_policy, Policy(**_in_force()))
    return decisions.rows.select(
        "hostname", *EVENT_ORDER, "policy_id", "action", "scaled_after"
    )


def policy_comparison(network: DataFrame, policies: DataFrame) -> DataFrame:
    """Count the actions and the samples with a running replica per policy and host."""
    timeline = Timeline.of(service_samples(network), HOST).with_lookback(
        DEFAULT_POLICY.window - 1
    )

    def replay_group(group: _PolicyGroup) -> DataFrame:
        with_counts, policy_votes = tally_policies(timeline, list(group.values()))
        switches, count_exprs = {}, []
        for index, (policy_id, votes) in enumerate(zip(group, policy_votes)):
            switches[f"scaled{index}"] = build_replica_switch(votes, group[policy_id])
            count_exprs.append(
                _action_counts(policy_id, votes, F.col(f"scaled{index}"))
            )
        with_state = latch(with_counts, switches).rows
        per_host = with_state.groupBy("hostname").agg(
            F.array(count_exprs).alias("tallies")
        )
        per_policy = per_host.select("hostname", F.inline("tallies"))
        return per_policy.select("policy_id", *per_policy.drop("policy_id").columns)

    return _evaluate_policy_groups(policies, replay_group)


def score_policies(
    network: DataFrame, labels: DataFrame, policies: DataFrame
) -> DataFrame:
    """Rank the policies by the F1 score of their attack vote over all labelled samples."""
    timeline = build_labelled_timeline(
        service_samples(network), labels, DEFAULT_POLICY.window - 1
    )

    def score_group(group: _PolicyGroup) -> DataFrame:
        with_counts, policy_votes = tally_policies(timeline, list(group.values()))
        is_attack = F.col("ddos") == 1
        count_exprs = [
            F.struct(
                F.lit(policy_id).alias("policy_id"),
                *confusion_counts(votes.ddos, is_attack),
            )
            for policy_id, votes in zip(group, policy_votes)
        ]
        labelled = with_counts.rows.where(is_attack.isNotNull())
        return labelled.agg(F.array(count_exprs).alias("outcomes")).select(
            F.inline("outcomes")
        )

    rank_window = Window.orderBy(F.desc("f1"), "policy_id")
    policy_scores = _evaluate_policy_groups(policies, score_group).withColumn(
        "f1", f1_score()
    )
    return policy_scores.withColumn("place", F.row_number().over(rank_window))


def _in_force() -> dict[str, Column]:
    """Return the threshold columns with nulls filled from the default policy."""
    return {
        name: F.coalesce(name, F.lit(getattr(DEFAULT_POLICY, name)))
        for name in THRESHOLDS
    }


def _action_counts(policy_id: str, votes: Votes, scaled: Column) -> Column:
    action = votes.action(scaled)
    return F.struct(
        F.lit(policy_id).alias("policy_id"),
        F.count("*").alias("samples"),
        F.count_if(action == MITIGATE).alias("mitigations"),
        F.count_if(action == SCALE_UP).alias("scale_ups"),
        F.count_if(action == SCALE_DOWN).alias("scale_downs"),
        F.count_if(votes.scaled_after(scaled)).alias("scaled_samples"),
    )


def _evaluate_policy_groups(
    policies: DataFrame, evaluate: Callable[[_PolicyGroup], DataFrame]
) -> DataFrame:
    results = [evaluate(group) for group in _iter_policy_groups(policies)]
    if not results:
        return evaluate({"": DEFAULT_POLICY}).limit(0)
    return reduce(DataFrame.unionByName, results)


def _iter_policy_groups(policies: DataFrame) -> Iterator[_PolicyGroup]:
    """Collect the small, manually maintained policy table and yield groups keyed by policy id."""
    rows = policies.take(MAX_POLICIES + 1)
    if len(rows) > MAX_POLICIES:
        raise InputError(
            f"at most {MAX_POLICIES} policies can be replayed side by side"
        )
    for start in range(0, len(rows), POLICIES_PER_PASS):
        yield {
            row.policy_id: Policy(
                **{key: row[key] for key in THRESHOLDS if row[key] is not None}
            )
            for row in rows[start : start + POLICIES_PER_PASS]
        }
