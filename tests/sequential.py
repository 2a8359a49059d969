"""Sequential reference implementation of the controller, used to verify the Spark jobs."""

from collections import defaultdict

from floodgauge.policy import DEFAULT_POLICY, Policy


def choose_action(
    window: list[tuple], scaled: bool, policy: Policy = DEFAULT_POLICY
) -> str:
    """Return the action for a window of ``(inbound, outbound)`` pairs."""

    def exceeds_tolerance(predicate) -> bool:
        return (
            sum(1 for i, o in window if i is not None and predicate(i, o))
            > policy.tolerate
        )

    high_inbound = exceeds_tolerance(lambda i, _: i > policy.high_in)
    high_ratio = exceeds_tolerance(
        lambda i, o: o is not None and (i / o > policy.ratio_inout if o else i > 0)
    )
    rules = [
        (exceeds_tolerance(lambda i, _: i < policy.baseline) and not scaled, "none"),
        (high_inbound and high_ratio, "mitigate"),
        (high_inbound and not scaled, "scale_up"),
        (exceeds_tolerance(lambda i, _: i < policy.low_in) and scaled, "scale_down"),
    ]
    return next((action for applies, action in rules if applies), "none")


def decide_on_arrival(
    samples: list[tuple], policy: Policy = DEFAULT_POLICY
) -> list[tuple]:
    """Return ``(seq, action, scaled_after)`` for each sample that is its host's latest on arrival."""
    history = defaultdict(dict)
    scaled = defaultdict(bool)
    decisions = []
    for seq, ts, host, _, inbound, outbound in samples:
        is_latest = all((ts, seq) > key for key in history[host])
        history[host][ts, seq] = inbound, outbound
        if is_latest:
            window = [
                history[host][key] for key in sorted(history[host])[-policy.window :]
            ]
            action = choose_action(window, scaled[host], policy)
            scaled[host] ^= action.startswith("scale")
            decisions.append((seq, action, scaled[host]))
    return sorted(decisions)


def decide_in_order(
    samples: list[tuple], policy: Policy = DEFAULT_POLICY
) -> list[tuple]:
    """Return the decisions for samples processed in event-time order."""
    return decide_on_arrival(sorted(samples, key=lambda row: (row[1], row[0])), policy)
