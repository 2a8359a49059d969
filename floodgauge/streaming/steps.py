"""Split a large micro-batch into steps without changing the job's result.

Row order across files is not guaranteed, so a backlog is never split by file. A micro-batch reads
all available files, and its rows are split into consecutive ranges of the job's order column.
"""

import json
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from itertools import pairwise
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodgauge import filesystem
from floodgauge.workspace import estimate_size_bytes, store_pass, temporary_passes

EVENT_TIME, ARRIVAL = "ts", "seq"
MAX_STEPS_PER_BATCH = 10_000


def compute_range_boundaries(rows: DataFrame, by: str, num_ranges: int) -> list[int]:
    """Return the values of ``by`` that split ``rows`` into ranges of roughly equal size.

    Timestamps are returned as epoch microseconds.
    """
    if num_ranges < 2:
        return []
    sort_key = F.unix_micros(by) if by == EVENT_TIME else F.col(by)
    quantiles = [index / num_ranges for index in range(num_ranges)]
    (lower_bounds,) = rows.agg(
        F.percentile_approx(sort_key, quantiles, 20 * num_ranges)
    ).first()
    return sorted(set(lower_bounds or []))[1:]


def build_range_filters(boundaries: Sequence[int], by: str) -> list[Column]:
    """Build one filter per range of ``by``, split at ``boundaries``. Nulls go in the first range."""
    literals = [
        F.timestamp_micros(F.lit(b)) if by == EVENT_TIME else F.lit(b)
        for b in boundaries
    ]
    at_or_above = [F.col(by).isNotNull() & (F.col(by) >= bound) for bound in literals]
    conditions = [F.lit(True), *at_or_above, F.lit(False)]
    return [ge_lower & ~ge_upper for ge_lower, ge_upper in pairwise(conditions)]


class BatchPlan(NamedTuple):
    """The range boundaries of one micro-batch and the number of its first step."""

    batch_id: int
    first_step: int
    cuts: list[int]


@dataclass(frozen=True)
class StepRunner:
    """Runs each micro-batch as one or more steps, numbered consecutively within a checkpoint.

    The batch plan and the last completed step are recorded in ``folder``, so a retried batch
    resumes at the failed step with the same boundaries. Each record type alternates between two
    files, so a failed write leaves the previous record intact. Temporary tables last only as long
    as the batch or step that created them.
    """

    spark: SparkSession
    folder: str
    order: str
    work: Callable[[DataFrame, int], None]
    max_bytes: int | None = None

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        with temporary_passes(self.spark):
            self._follow(self._plan(rows, batch_id), rows)

    def _follow(self, plan: BatchPlan, rows: DataFrame) -> None:
        if plan.cuts:
            rows = store_pass(
                rows.repartitionByRange(self.order).sortWithinPartitions(self.order)
            )
        (last_completed,) = self._newest("finished") or [-1]
        for step, in_range in enumerate(
            build_range_filters(plan.cuts, self.order), plan.first_step
        ):
            if step > last_completed:
                with temporary_passes(self.spark):
                    self.work(rows.where(in_range), step)
                self._note("finished", [step])

    def _plan(self, rows: DataFrame, batch_id: int) -> BatchPlan:
        last_plan = BatchPlan(*self._newest("plan") or (batch_id - 1, batch_id - 1, []))
        if last_plan.batch_id == batch_id:
            return last_plan
        num_steps = (
            ceil(estimate_size_bytes(rows) / self.max_bytes) if self.max_bytes else 1
        )
        boundaries = compute_range_boundaries(
            rows, self.order, min(num_steps, MAX_STEPS_PER_BATCH)
        )
        plan = BatchPlan(
            batch_id, last_plan.first_step + len(last_plan.cuts) + 1, boundaries
        )
        self._note("plan", plan)
        return plan

    def _note(self, record_type: str, record: Sequence) -> None:
        path = f"{self.folder}/{record_type}-{record[0] % 2}"
        filesystem.write_text(self.spark, path, json.dumps(record))

    def _newest(self, record_type: str) -> list:
        records = [[]]
        for slot in (0, 1):
            text = filesystem.read_text(
                self.spark, f"{self.folder}/{record_type}-{slot}"
            )
            with suppress(json.JSONDecodeError):
                records.append(json.loads(text))
        return max(records)
