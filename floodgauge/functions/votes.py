"""Controller rules: per-sample threshold tests, per-window votes, and the resulting action."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from floodgauge.policy import MAX_WINDOW, CustomVote, Policy

NONE, MITIGATE, SCALE_UP, SCALE_DOWN = ACTIONS = (
    "none",
    "mitigate",
    "scale_up",
    "scale_down",
)

TESTS = ("high", "low", "idle", "ratio")
COUNT_COLUMNS = tuple(f"{test}_count" for test in TESTS)
VOTE_COLUMNS = ("vote_up", "vote_down", "vote_idle", "vote_ddos")

_COUNTER_BITS = MAX_WINDOW.bit_length()


def null_as_false(condition: Column) -> Column:
    """Return ``condition`` with nulls replaced by false."""
    return F.coalesce(condition, F.lit(False))


def ratio_exceeds(
    inbound: Column, outbound: Column, threshold: float | Column
) -> Column:
    """Return whether the in/out ratio exceeds ``threshold``, indicating a possible flood.

    If ``outbound`` is zero, any positive ``inbound`` exceeds the threshold.
    """
    return F.when(outbound == 0, inbound > 0).otherwise(
        F.try_divide(inbound, outbound) > threshold
    )


def sample_tests(policy: Policy) -> dict[str, Column]:
    """Return the four strict per-sample threshold tests by name, treating null results as false."""
    metric = F.col(policy.metric)
    always_false = F.lit(False)
    is_idle = always_false if policy.baseline is None else metric < policy.baseline
    is_high_ratio = (
        always_false
        if policy.ratio_inout is None
        else ratio_exceeds(metric, F.col(policy.ratio_to), policy.ratio_inout)
    )
    conditions = (
        metric > policy.high_in,
        metric < policy.low_in,
        is_idle,
        is_high_ratio,
    )
    return {
        name: null_as_false(condition) for name, condition in zip(TESTS, conditions)
    }


def ballot(policy: Policy) -> Column:
    """Bit-pack a sample into one integer, with a counter per test and one for the sample count.

    Summing the packed values computes a window's counts in one aggregate and keeps rows narrow
    during sorting.
    """
    flags = [*sample_tests(policy).values(), F.lit(True)]
    return sum(
        F.shiftleft(flag.cast("bigint"), _COUNTER_BITS * index)
        for index, flag in enumerate(flags)
    )


def unpack_counts(packed_counts: Column) -> dict[str, Column]:
    """Unpack a sum of ``ballot`` values into the four ``<test>_count`` columns and ``samples``."""
    return {
        name: F.shiftright(packed_counts, _COUNTER_BITS * index).bitwiseAND(MAX_WINDOW)
        for index, name in enumerate((*COUNT_COLUMNS, "samples"))
    }


class Votes(NamedTuple):
    """The votes for one window of samples, as non-null Boolean columns."""

    up: Column
    down: Column
    idle: Column
    ddos: Column

    @classmethod
    def from_counts(
        cls, policy: Policy, counts: Mapping[str, Column], window: Column | None = None
    ) -> "Votes":
        """Build votes from per-test sample counts; custom votes receive the ``window`` array."""
        triggered = {test: counts[f"{test}_count"] > policy.tolerate for test in TESTS}

        def resolve_vote(
            custom_vote: CustomVote | None, default_vote: Column
        ) -> Column:
            return (
                default_vote
                if custom_vote is None
                else null_as_false(custom_vote(window))
            )

        up = resolve_vote(policy.scale_up, triggered["high"])
        down = resolve_vote(policy.scale_down, triggered["low"])
        return cls(
            up,
            down,
            triggered["idle"],
            resolve_vote(policy.attack, up & triggered["ratio"]),
        )

    @classmethod
    def from_columns(cls) -> "Votes":
        """Read votes from the columns produced by ``as_columns``."""
        return cls(*map(F.col, VOTE_COLUMNS))

    def as_columns(self) -> dict[str, Column]:
        """Return the votes keyed by column name."""
        return dict(zip(VOTE_COLUMNS, self))

    @property
    def starts_replica(self) -> Column:
        """Whether a host without a replica should start one. False during a flood or when idle."""
        return self.up & ~self.ddos & ~self.idle

    @property
    def stops_replica(self) -> Column:
        """Whether a host with a replica should stop it. False during a flood."""
        return self.down & ~self.ddos

    def scaled_after(self, has_replica: Column) -> Column:
        """Return whether the host has a replica after this window, given its previous state."""
        return F.when(has_replica, ~self.stops_replica).otherwise(self.starts_replica)

    def action(self, has_replica: Column) -> Column:
        """Return the controller action. No action is taken for an idle host without a replica."""
        return (
            F.when(self.ddos & (has_replica | ~self.idle), MITIGATE)
            .when(self.starts_replica & ~has_replica, SCALE_UP)
            .when(self.stops_replica & has_replica, SCALE_DOWN)
            .otherwise(NONE)
        )
