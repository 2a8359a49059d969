"""Helpers for custom votes: aggregates over a window represented as an array of samples."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from floodgauge.policy import DEFAULT_POLICY, Policy
from floodgauge.schemas import INBOUND, OUTBOUND

_EXACT_DECIMAL_TYPE = "decimal(30, 0)"


def median(window: Column, field: str) -> Column:
    """Return the median of a field's non-null values, averaging the middle two for even counts."""
    values = F.sort_array(F.array_compact(window[field]))
    count = F.size(values)
    lower = F.get(values, F.shiftright(count - 1, 1))
    upper = F.get(values, F.shiftright(count, 1))
    return lower / 2 + upper / 2


def greatest(window: Column, field: str) -> Column:
    """Return the maximum of a field's non-null values."""
    return F.array_max(window[field])


def total_ratio_exceeds(window: Column, numerator: int, denominator: int) -> Column:
    """Return whether total inbound bytes exceed the given fraction of total outbound bytes.

    Uses exact decimal arithmetic and skips samples where either value is null.
    """

    def add_excess(acc: Column, sample: Column) -> Column:
        inbound = sample[INBOUND].cast(_EXACT_DECIMAL_TYPE)
        outbound = sample[OUTBOUND].cast(_EXACT_DECIMAL_TYPE)
        return F.coalesce(acc + inbound * denominator - outbound * numerator, acc).cast(
            _EXACT_DECIMAL_TYPE
        )

    return F.aggregate(window, F.lit(0).cast(_EXACT_DECIMAL_TYPE), add_excess) > 0


def smoothed_policy(
    low_in: int = DEFAULT_POLICY.low_in, high_in: int = DEFAULT_POLICY.high_in
) -> Policy:
    """Build a policy based on window aggregates instead of sample counts.

    It scales up on the median, scales down only when every sample is low, and flags an attack
    when load is high and inbound traffic exceeds 60% of outbound.
    """

    def is_high(window: Column) -> Column:
        return median(window, INBOUND) > high_in

    return Policy(
        low_in=low_in,
        high_in=high_in,
        scale_up=is_high,
        scale_down=lambda window: greatest(window, INBOUND) < low_in,
        attack=lambda window: is_high(window) & total_ratio_exceeds(window, 3, 5),
    )
