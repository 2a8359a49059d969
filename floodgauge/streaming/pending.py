"""Read rows that are still buffered in a stream's state store.

In append mode, a row is emitted only when no later input can change it, so the last rows of a
feed stay in the checkpoint. Spark's state data source exposes them without ending the stream.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodgauge import filesystem
from floodgauge.streaming.job import StreamJob


def read_operator_state(
    job: StreamJob, operator: str, **options: str
) -> DataFrame | None:
    """Return the state store values of ``operator``, or ``None`` if no batch has been committed."""
    if not filesystem.list_names(job.spark, f"{job.checkpoint}/commits"):
        return None
    operators = job.spark.read.format("state-metadata").load(job.checkpoint)
    operator_id = operators.where(F.col("operatorName") == operator).first().operatorId
    reader = job.spark.read.format("statestore").options(
        operatorId=operator_id, **options
    )
    return reader.load(job.checkpoint).select("value.*")
