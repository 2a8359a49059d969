"""Backfill a streaming job by replaying historical tables in their recorded order."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from floodgauge.session import session_settings
from floodgauge.streaming.job import StreamJob
from floodgauge.streaming.steps import (
    EVENT_TIME,
    compute_range_boundaries,
    build_range_filters,
)


def replay(
    job: StreamJob,
    tables: Sequence[DataFrame],
    by: str = EVENT_TIME,
    deliveries: int = 3,
    partitions: int | None = None,
) -> DataFrame:
    """Replay ``tables`` through a new ``job`` in consecutive ranges of ``by``; return its result.

    Rows are copied unchanged into ``<output>/feeds``. The job is started and stopped once per
    range, so every run after the first resumes from the checkpoint. ``partitions`` overrides the
    session's shuffle partition count, which cannot change once the checkpoint exists.
    """
    feeds = [f"{job.output}/feeds/{index}" for index in range(len(tables))]
    order_values = reduce(DataFrame.union, (table.select(by) for table in tables))
    settings = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    if partitions:
        settings["spark.sql.shuffle.partitions"] = partitions
    for in_range in build_range_filters(
        compute_range_boundaries(order_values, by, deliveries), by
    ):
        for table, feed in zip(tables, feeds):
            table.where(in_range).write.mode("append").parquet(feed)
        with session_settings(job.spark, settings):
            job.start(*feeds, interval=None).awaitTermination()
    job.save_pending()
    return job.result()
