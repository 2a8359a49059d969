"""Column expressions for DNS response times and unanswered requests."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def answer_ms() -> Column:
    """Return ``response_ms`` for answered requests, or null if it is null, NaN or infinite."""
    response_ms = F.col("response_ms")
    return F.when(F.abs(response_ms) < float("inf"), response_ms)


def request_counts() -> list[Column]:
    """Return aggregate expressions for the ``requests`` and ``unanswered`` counts."""
    is_unanswered = answer_ms().isNull().cast("int")
    return [F.count("*").alias("requests"), F.sum(is_unanswered).alias("unanswered")]
