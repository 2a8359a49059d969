"""Incremental evaluation of the controller's rules, with minimal state between steps."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodgauge.analysis.controller import outcome
from floodgauge.analysis.voting import sample_struct, with_votes
from floodgauge.functions.votes import (
    COUNT_COLUMNS,
    NONE,
    Votes,
    ballot,
    unpack_counts,
    null_as_false,
)
from floodgauge.operators.latch import Switch, latch
from floodgauge.operators.ranking import running_top_n
from floodgauge.operators.selection import latest_n_single_pass
from floodgauge.operators.timeline import Timeline
from floodgauge.policy import DEFAULT_POLICY, Policy
from floodgauge.schemas import EVENT_ORDER
from floodgauge.streaming.job import SteppedJob
from floodgauge.workspace import cached


@dataclass(frozen=True)
class LiveController:
    """Makes scaling decisions incrementally, storing only each series' window and scaled flag.

    Samples are processed in the job's order: event time or arrival. The window holds the latest
    samples seen so far. A sample that is not newer than all previous ones is late: it may enter the
    window and is logged with the job's late rows, but it neither produces nor revises a decision.
    State never expires, because that would lose track of a running replica.
    """

    job: SteppedJob
    keys: Sequence[str]
    policy: Policy = DEFAULT_POLICY

    @contextmanager
    def advance(self, samples: DataFrame, step: int) -> Iterator[DataFrame]:
        """Yield the decisions for one step, then save the state after the ``with`` block.

        Each action includes a ``grounds`` struct: ``scaled_before``, the counts and, when samples
        are processed in arrival order, the ``window`` itself, newest first.
        """
        schema = samples.withColumns(
            {"recency": F.lit(1), "scaled_after": F.lit(False)}
        ).schema
        state_df = self.job.state.before(step, schema)
        with cached(self._decide(samples, state_df)) as outcomes:
            yield outcomes.where("decides")
            self.job.report_late(
                outcomes.where("is_late").select(samples.columns), step
            )
            windows = latest_n_single_pass(outcomes, self.keys, self.policy.window)
            self.job.state.save(windows.select(schema.names), step)

    def _decide(self, samples: DataFrame, state_df: DataFrame) -> DataFrame:
        """Return each distinct sample, new or from state, with its outcome and ``decides`` flag."""
        sort_key = F.struct(*EVENT_ORDER)
        state_by_key = state_df.groupBy(*self.keys).agg(
            F.collect_list(sort_key).alias("known"),
            F.min_by("scaled_after", "recency").alias("was_scaled"),
        )
        should_decide = F.col("is_newest") & ~null_as_false(
            sort_key <= F.array_max("known")
        )
        voted = self._vote(samples, state_df.select(samples.columns)).attach(
            state_by_key
        )
        is_late = ~should_decide & ~null_as_false(F.array_contains("known", sort_key))
        flagged = voted.with_columns(decides=should_decide, is_late=is_late).drop(
            "known"
        )
        votes = Votes.from_columns()
        replica_switch = Switch(
            on=F.col("decides") & votes.starts_replica,
            off=F.col("decides") & votes.stops_replica,
            may_toggle=self.policy.may_flap,
            initially=null_as_false(F.col("was_scaled")),
        )
        outcomes = latch(flagged, {"scaled_before": replica_switch}).rows.withColumns(
            outcome(votes)
        )
        window_cols = (
            [F.col("top").alias("window")] if self.job.takes_arrival_order else []
        )
        grounds = F.struct("scaled_before", "samples", *COUNT_COLUMNS, *window_cols)
        return outcomes.select(
            *samples.columns,
            *("decides", "is_late", "vote_ddos", "action", "scaled_after"),
            F.when(F.col("action") != NONE, grounds).alias("grounds"),
        )

    def _vote(self, samples: DataFrame, state_df: DataFrame) -> Timeline:
        """Compute the counts, votes and ``is_newest`` flag as of each sample."""
        if not self.job.takes_arrival_order:
            timeline = Timeline.of(samples.union(state_df), self.keys)
            return with_votes(timeline, self.policy).with_columns(is_newest=F.lit(True))
        # Samples loaded from state have a null arrival number, so they sort first.
        numbered = samples.withColumn("arrival", F.col("seq"))
        combined = numbered.unionByName(state_df, allowMissingColumns=True)
        arrivals = Timeline.of(
            combined, self.keys, ["arrival", *EVENT_ORDER]
        ).distinct()
        sample = sample_struct(samples, self.keys).withField(
            "ballot", ballot(self.policy)
        )
        top = F.col("top")
        packed_counts = F.aggregate(
            top["ballot"], F.lit(0).cast("bigint"), lambda acc, x: acc + x
        )
        counts = unpack_counts(F.col("tally"))
        votes = Votes.from_counts(self.policy, counts, F.reverse(top))
        return (
            running_top_n(arrivals, sample, self.policy.window)
            .with_columns(tally=packed_counts, is_newest=top[0] == sample)
            .with_columns(**counts, **votes.as_columns())
        )
