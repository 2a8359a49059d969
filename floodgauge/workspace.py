"""Scratch storage shared by all executors, so intermediate data survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from floodgauge import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_TEMPORARY_PASSES: ContextVar[list[str]] = ContextVar("temporary passes")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory configured by ``spark.checkpoint.dir``.

    It may be unset only in local mode, which falls back to a temporary directory that is
    deleted on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="floodgauge-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/floodgauge/{label}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, truncating the lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def store_pass(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in the checkpoint directory, so later scans can be pruned.

    A checkpoint inherits its plan's size estimate, and joins in a loop multiply that estimate on
    every iteration until computing it stalls planning. Parquet estimates come from file sizes.
    """
    path = new_folder(rows.sparkSession, "pass")
    rows.write.parquet(path)
    _TEMPORARY_PASSES.get([]).append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_passes(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables this thread wrote with ``store_pass`` inside the block.

    Jobs that repeat indefinitely need this cleanup. DataFrames derived from these tables must not
    be used after the block.
    """
    temp_paths: list[str] = []
    token = _TEMPORARY_PASSES.set(temp_paths)
    try:
        yield
    finally:
        _TEMPORARY_PASSES.reset(token)
        for path in temp_paths:
            fs, hadoop_path = filesystem.resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, based on file sizes without a scan."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` while writing to multiple sinks. Lost cache blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
