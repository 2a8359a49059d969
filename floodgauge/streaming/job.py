"""Base classes for streaming jobs: sources, triggers, checkpointing and persisted results."""

import json
import warnings
from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from floodgauge import filesystem
from floodgauge.schemas import InputError
from floodgauge.sinks.tables import empty_table
from floodgauge.sinks.versioned import STEP_COLUMN, StepLog
from floodgauge.streaming.steps import ARRIVAL, EVENT_TIME, StepRunner

DEFAULT_INTERVAL = 5


@dataclass
class StreamJob(ABC):
    """A streaming job that reads Parquet directories and maintains its result in ``output``.

    The checkpoint and any state are also stored in ``output``, so a new job on the same directory
    resumes where the last one stopped, without data loss or duplicates. It must be of the same
    class and have the same ``fixed_settings``, which determine how stored rows are interpreted.
    """

    spark: SparkSession
    output: str

    feed_schemas: ClassVar[tuple[str, ...]]
    fixed_settings: ClassVar[tuple[str, ...]] = ()

    @property
    def checkpoint(self) -> str:
        """The checkpoint location of the streaming query."""
        return f"{self.output}/checkpoint"

    def start(
        self,
        *feeds: str,
        interval: float | None = DEFAULT_INTERVAL,
        max_batch_bytes: int | None = None,
    ) -> StreamingQuery:
        """Process new files every ``interval`` seconds, or only the available files if ``None``.

        ``max_batch_bytes`` requests that a backlog be processed in chunks of roughly that size. It
        never changes the result.
        """
        self._claim_output()
        if interval is None:
            trigger = {"availableNow": True}
        else:
            trigger = {"processingTime": f"{round(interval * 1000)} milliseconds"}
        writer = self.connect(feeds, max_batch_bytes).option(
            "checkpointLocation", self.checkpoint
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, *feeds: str, max_batch_bytes: int | None = None) -> None:
        """Process all currently available files, then stop."""
        self.start(
            *feeds, interval=None, max_batch_bytes=max_batch_bytes
        ).awaitTermination()
        self.save_pending()

    def save_pending(self) -> None:
        """Write out any rows still buffered in the stream's state. Does nothing by default."""

    def open_feeds(self, feeds: tuple[str, ...], **options: int) -> list[DataFrame]:
        """Read each feed directory as a stream with its declared schema."""
        return [
            self.spark.readStream.schema(schema).options(**options).parquet(feed)
            for feed, schema in zip(feeds, self.feed_schemas, strict=True)
        ]

    @abstractmethod
    def connect(
        self, feeds: tuple[str, ...], max_batch_bytes: int | None
    ) -> DataStreamWriter:
        """Build the query from the feeds to the sink and return its writer."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result table as of the last completed micro-batch."""

    def _claim_output(self) -> None:
        """Record this job's metadata in ``output``, or raise if it belongs to an incompatible job."""
        settings = {name: getattr(self, name) for name in self.fixed_settings}
        path = f"{self.output}/_job.json"
        metadata = json.dumps({"job": type(self).__name__, **settings})
        try:
            existing = json.loads(filesystem.read_text(self.spark, path))
        except json.JSONDecodeError:
            filesystem.write_text(self.spark, path, metadata)
            return
        for name, value in json.loads(metadata).items():
            if existing.get(name, value) != value:
                raise InputError(
                    f"{self.output} was started with {name}={existing[name]!r}; "
                    f"{value!r} needs a new output folder"
                )


class WatermarkedJob(StreamJob):
    """A job that uses Spark's built-in stateful operators and never splits a backlog.

    Processing a subset of the files would advance the watermark past rows in the remaining files.
    """

    def connect(
        self, feeds: tuple[str, ...], max_batch_bytes: int | None
    ) -> DataStreamWriter:
        if max_batch_bytes:
            warnings.warn(
                f"{type(self).__name__} takes each delivery whole", stacklevel=3
            )
        return self.writer(*self.open_feeds(feeds))

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Transform the input streams and return the writer for the sink."""


class SteppedJob(StreamJob):
    """A job that processes its feeds with batch operators, in numbered steps.

    A step is a whole micro-batch or, with a size limit, one range of its ``order`` column.
    """

    order: ClassVar[str] = EVENT_TIME

    @property
    def takes_arrival_order(self) -> bool:
        """Whether rows are processed in order of first arrival rather than by event time."""
        return self.order == ARRIVAL

    @property
    def state(self) -> "CarriedState":
        """The state persisted between steps."""
        return CarriedState(self.spark, f"{self.output}/state")

    def connect(
        self, feeds: tuple[str, ...], max_batch_bytes: int | None
    ) -> DataStreamWriter:
        steps_dir = f"{self.checkpoint}/steps"
        runner = StepRunner(
            self.spark, steps_dir, self.order, self.take, max_batch_bytes
        )
        return self.select(*self.open_feeds(feeds)).writeStream.foreachBatch(runner)

    def report_late(self, df: DataFrame, step: int) -> None:
        """Write any rows that arrived too late to be processed to ``<output>/late``."""
        if not df.isEmpty():
            self._late_log.write(df, step)

    def late_rows(self) -> DataFrame:
        """Return the rows rejected as late, including duplicates of rows evicted from state."""
        return self._late_log.read().drop(STEP_COLUMN)

    @abstractmethod
    def select(self, *feeds: DataFrame) -> DataFrame:
        """Return the rows and columns the job needs from its feeds as a single DataFrame."""

    @abstractmethod
    def take(self, df: DataFrame, step: int) -> None:
        """Process one step. Must be idempotent, because a failed step is retried."""

    @property
    def _late_log(self) -> StepLog:
        schema = self.select(
            *(empty_table(self.spark, ddl) for ddl in self.feed_schemas)
        ).schema
        return StepLog(self.spark, f"{self.output}/late", schema)


@dataclass(frozen=True)
class CarriedState:
    """A small state table persisted from one step to the next.

    Spark's keyed state sends all of a key's rows in a micro-batch to one task. Storing state as
    rows allows using the timeline operators instead, which split hot keys across tasks. Writes
    alternate between two directories, so a step retried after a failure finds its input unchanged.
    """

    spark: SparkSession
    path: str

    def before(self, step: int, schema: str | StructType) -> DataFrame:
        """Load the state saved by the previous step."""
        if step == 0:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self._folder(step - 1))

    def save(self, df: DataFrame, step: int) -> None:
        """Save ``df`` as the state for the next step. Every step must call this."""
        df.write.mode("overwrite").parquet(self._folder(step))

    def _folder(self, step: int) -> str:
        return f"{self.path}/{'odd' if step % 2 else 'even'}"
