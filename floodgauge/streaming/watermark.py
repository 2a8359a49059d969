"""Watermarking that supports timestamps at or before the epoch, such as those from an unset clock.

A stream's watermark starts at the epoch, and Spark drops rows at or before it. The watermark is
therefore set on a copy of the event time, shifted forward by a fixed whole number of days.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodgauge.functions.clock import DAY, shift_time

WATERMARK_COLUMN = "clock"
_WATERMARK_OFFSET_SECONDS = 2000 * 365 * DAY


def deduplicate_stream(df: DataFrame, lateness: str) -> DataFrame:
    """Add the watermarked ``clock`` column and deduplicate the stream on it and ``seq``."""
    shifted = df.withColumn(
        WATERMARK_COLUMN, shift_time("ts", F.lit(_WATERMARK_OFFSET_SECONDS))
    )
    return shifted.withWatermark(WATERMARK_COLUMN, lateness).dropDuplicates(
        [WATERMARK_COLUMN, "seq"]
    )


def to_event_time(shifted_ts: Column | str) -> Column:
    """Convert a shifted watermark timestamp back to event time."""
    return shift_time(shifted_ts, F.lit(-_WATERMARK_OFFSET_SECONDS))
