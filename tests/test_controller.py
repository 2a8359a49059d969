"""Test controller rules on fixed windows and against a sequential reference on random traffic."""

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from floodgauge import schemas
from floodgauge.analysis import policies
from floodgauge.analysis.commands import Targets
from floodgauge.analysis.controller import scaling_decisions
from floodgauge.analysis.polling import poll_snapshots, polled_actions
from floodgauge.analysis.voting import compute_group_votes
from floodgauge.functions.votes import COUNT_COLUMNS, Votes
from floodgauge.functions.window_votes import greatest
from floodgauge.policy import DEFAULT_POLICY, Policy
from tests.builders import at, network, collect_sorted, sample, table
from tests.sequential import choose_action, decide_in_order

# Each case holds a window of (repeats, in, out) tuples with traffic in thousands of bytes, whether
# a replica is running, the expected high, low, idle and ratio counts, and the expected action.
STANDARD_WINDOWS = {
    "steady": ([(5, 20, 60)], False, (0, 0, 0, 0), "none"),
    "tolerated spike": ([(2, 40, 100), (3, 20, 60)], False, (2, 0, 0, 0), "none"),
    "heavy load": ([(3, 40, 100), (2, 20, 60)], False, (3, 0, 0, 0), "scale_up"),
    "already scaled": ([(5, 40, 100)], True, (5, 0, 0, 0), "none"),
    "load drops": ([(3, 15, 50), (2, 20, 60)], True, (0, 3, 0, 0), "scale_down"),
    "idle": ([(5, 5, 20)], False, (0, 5, 5, 0), "none"),
    "idle while scaled": ([(5, 5, 20)], True, (0, 5, 5, 0), "scale_down"),
    "attack outranks scaling": ([(5, 40, 50)], False, (5, 0, 0, 5), "mitigate"),
    "attack while scaled": ([(5, 40, 50)], True, (5, 0, 0, 5), "mitigate"),
    "separate counts": (
        [(2, 40, 100), (1, 40, 50), (2, 20, 20)],
        False,
        (3, 0, 0, 3),
        "mitigate",
    ),
    "on the high level": ([(5, 30, 30)], False, (0, 0, 0, 5), "none"),
    "on the ratio": ([(5, 60, 100)], False, (5, 0, 0, 0), "scale_up"),
    "on the low level": ([(5, 17, 60)], True, (0, 0, 0, 0), "none"),
    "nothing goes out": ([(3, 40, 0)], False, (3, 0, 0, 3), "mitigate"),
    "silence is no flood": (
        [(2, 40, 100), (1, 40, 0), (2, 0, 0)],
        False,
        (3, 2, 2, 1),
        "scale_up",
    ),
    "too few samples": ([(2, 40, 0)], False, (2, 0, 0, 2), "none"),
}
OVERLAPPING_WINDOWS = {
    "idle host is left alone": ([(5, 7, 7)], False, (5, 5, 5, 5), "none"),
    "idle replica is defended": ([(5, 7, 7)], True, (5, 5, 5, 5), "mitigate"),
    "flaps up": ([(5, 12, 60)], False, (5, 5, 0, 0), "scale_up"),
    "flaps down": ([(5, 12, 60)], True, (5, 5, 0, 0), "scale_down"),
}
POLICIES = [
    DEFAULT_POLICY,
    Policy(high_in=5000),
    Policy(tolerate=0, baseline=0),
    Policy(high_in=24000, baseline=36000),
    Policy(window=10),
    Policy(window=1, tolerate=0),
]


def make_random_traffic(seed, count=300):
    rng = random.Random(seed)
    inbound_rates = [None, 0, 6000, 12000, 12000, 17000, 26000, 31000, 31000, 60000]
    return [
        sample(
            rng.randrange(count * 2) * 2.5,
            rng.choice(inbound_rates),
            rng.choice([None, 0, 20000, 100000, 200000]),
            host=rng.choice(["hot", "hot", "hot", "cold"]),
            seq=seq,
        )
        for seq in range(count)
    ]


@pytest.mark.parametrize(
    "policy, cases",
    [(DEFAULT_POLICY, STANDARD_WINDOWS), (Policy(high_in=5000), OVERLAPPING_WINDOWS)],
)
def test_windows_produce_expected_counts_and_actions(spark, policy, cases):
    rows = [
        (name, scaled, at(0), inbound * 1000, outbound * 1000)
        for name, (window, scaled, _, _) in cases.items()
        for repeats, inbound, outbound in window
        for _ in range(repeats)
    ]
    traffic_fields = f"{schemas.INBOUND} bigint, {schemas.OUTBOUND} bigint"
    schema = f"name string, scaled boolean, ts timestamp, {traffic_fields}"
    votes = compute_group_votes(table(spark, schema, rows), ["name", "scaled"], policy)
    decisions = votes.withColumn("action", Votes.from_columns().action(F.col("scaled")))
    expected = [
        (name, *counts, action) for name, (_, _, counts, action) in cases.items()
    ]
    assert collect_sorted(decisions, "name", *COUNT_COLUMNS, "action") == sorted(
        expected
    )


@pytest.mark.parametrize("seed, policy", list(enumerate(POLICIES)))
def test_decisions_match_sequential_reference(spark, either_slicing, seed, policy):
    samples = make_random_traffic(seed)
    decisions = scaling_decisions(network(spark, samples + samples[::9]), policy=policy)
    assert collect_sorted(
        decisions, "seq", "action", "scaled_after"
    ) == decide_in_order(samples, policy)


@pytest.mark.parametrize("policy", POLICIES[:3])
def test_polling_matches_sequential_reference(spark, either_slicing, policy):
    samples = sorted(
        (s for s in make_random_traffic(7, 120) if s[2] == "hot"),
        key=lambda s: s[1::-1],
    )
    expected, scaled = [], False
    for tick in map(at, range(0, 600, 3)):
        visible_samples = [row for row in samples if row[1] <= tick <= samples[-1][1]]
        action = choose_action(
            [row[4:] for row in visible_samples[-5:]], scaled, policy
        )
        scaled ^= action.startswith("scale")
        if action != "none":
            expected.append((tick, visible_samples[-1][1], action, scaled))
    actions = polled_actions(network(spark, samples), every=3, policy=policy)
    assert (
        collect_sorted(actions, "tick", "sample_ts", "action", "scaled_after")
        == expected
    )


def test_polling_emits_each_tick_once_across_long_gap(spark):
    samples = [sample(1, 0), sample(150_000, 0), sample(2, 0, host="between-ticks")]
    snapshots = poll_snapshots(network(spark, samples))
    assert snapshots.agg(F.count("*"), F.count_distinct("tick")).first() == (
        30_000,
        30_000,
    )


def test_votes_can_be_overridden_individually(spark):
    samples = make_random_traffic(3)

    def collect_decisions(policy):
        return collect_sorted(
            scaling_decisions(network(spark, samples), policy=policy), "seq", "action"
        )

    def custom_scale_up_vote(window):
        return F.size(F.filter(window, lambda row: row[schemas.INBOUND] > 24000)) > 2

    assert collect_decisions(
        Policy(scale_up=custom_scale_up_vote)
    ) == collect_decisions(Policy(high_in=24000))
    no_mitigation_policy = Policy(
        attack=lambda window: greatest(window, schemas.INBOUND) < -1
    )
    assert collect_decisions(no_mitigation_policy) == collect_decisions(
        Policy(ratio_inout=None)
    )


def test_policy_comparison_replays_all_policies_across_multiple_passes(
    spark, monkeypatch
):
    monkeypatch.setattr(policies, "POLICIES_PER_PASS", 2)
    samples = [row for row in make_random_traffic(5) if row[2] == "hot"]
    thresholds = [5000, 20000, 30000]
    policies_df = table(
        spark,
        schemas.POLICIES,
        [(f"{high_in:06}", None, high_in) for high_in in thresholds],
    )
    comparison_df = policies.policy_comparison(network(spark, samples), policies_df)
    replays = [
        decide_in_order(samples, replace(DEFAULT_POLICY, high_in=high_in))
        for high_in in thresholds
    ]
    expected = [sum(scaled for _, _, scaled in replay) for replay in replays]
    assert [
        row[1] for row in collect_sorted(comparison_df, "policy_id", "scaled_samples")
    ] == expected
    assert policies.policy_comparison(
        network(spark, samples), policies_df.limit(0)
    ).isEmpty()


def test_invalid_settings_raise_value_error():
    with pytest.raises(ValueError, match="high_in"):
        Policy(high_in="30000")
    with pytest.raises(ValueError, match="window"):
        Policy(window=0)
    with pytest.raises(ValueError, match="descriptor"):
        Targets({"dockerimage": "nameserver"})


def test_decisions_need_one_shuffle_and_one_sort(spark, fleet, capsys):
    scaling_decisions(spark.read.parquet(f"{fleet}/network_samples.parquet")).explain()
    plan = capsys.readouterr().out
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)
    assert "PushedFilters: [IsNotNull(hostname), IsNotNull(interface_name)]" in plan
