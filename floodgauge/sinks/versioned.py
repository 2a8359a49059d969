"""Versioned Parquet tables written in numbered, atomically committed steps.

Each step is a directory that is committed once Spark writes its ``_SUCCESS`` marker. Retrying a
step, as a stream does after a failure, rewrites it if incomplete and is otherwise a no-op. Old
steps are never deleted here; cleanup is left to the storage retention policy.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from floodgauge import filesystem
from floodgauge.sinks.tables import empty_table

STEP_COLUMN = "step"


@dataclass(frozen=True)
class StepLog:
    """A table stored as ``<path>/step=<n>`` directories, written in ascending step order."""

    spark: SparkSession
    path: str
    schema: str | StructType

    def steps(self) -> list[int]:
        """Return the committed step numbers. Only the last directory can be incomplete."""
        names = filesystem.list_names(self.spark, self.path)
        steps = sorted(
            int(n.partition("=")[2]) for n in names if n.startswith(f"{STEP_COLUMN}=")
        )
        if steps and not self._is_complete(steps[-1]):
            steps.pop()
        return steps

    def write(self, df: DataFrame, step: int) -> None:
        """Write a step unless it is already committed, since readers may have seen it."""
        if not self._is_complete(step):
            df.write.mode("overwrite").parquet(self._folder(step))

    def read(self, steps: Sequence[int] | None = None) -> DataFrame:
        """Read the given steps (all committed steps by default), including the ``step`` column."""
        folders = [
            self._folder(step) for step in (self.steps() if steps is None else steps)
        ]
        if not folders:
            return empty_table(self.spark, self.schema).withColumn(
                STEP_COLUMN, F.lit(0)
            )
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )

    def latest(self) -> DataFrame:
        """Read the latest committed step, for logs in which each step is a full snapshot."""
        return self.read(self.steps()[-1:]).drop(STEP_COLUMN)

    def publish(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next step and read it back."""
        self.write(df, max(self.steps(), default=-1) + 1)
        return self.latest()

    def _folder(self, step: int) -> str:
        return f"{self.path}/{STEP_COLUMN}={step}"

    def _is_complete(self, step: int) -> bool:
        return filesystem.exists(self.spark, f"{self._folder(step)}/_SUCCESS")
