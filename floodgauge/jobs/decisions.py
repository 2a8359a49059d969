"""Jobs that replay the controller over recorded samples, overwriting their output on each run."""

from pyspark.sql import DataFrame

from floodgauge.analysis.controller import scaling_decisions
from floodgauge.analysis.polling import POLL_SECONDS, polled_actions
from floodgauge.policy import DEFAULT_POLICY, Policy
from floodgauge.schemas import NETWORK_SAMPLES, require_columns
from floodgauge.sinks.tables import overwrite_table


def write_decisions(
    network: DataFrame, output: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Write the scaling decision for every sample of every series to ``<output>/decisions``."""
    require_columns(network, NETWORK_SAMPLES, "network samples")
    return overwrite_table(
        scaling_decisions(network, policy=policy), f"{output}/decisions"
    )


def write_polled_actions(
    network: DataFrame,
    output: str,
    interval: float = POLL_SECONDS,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Simulate polling every ``interval`` seconds and write the actions to ``<output>/actions``."""
    require_columns(network, NETWORK_SAMPLES, "network samples")
    return overwrite_table(
        polled_actions(network, interval, policy), f"{output}/actions"
    )
