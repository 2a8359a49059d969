"""A persistent archive of network samples, with upserts from metric store responses."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floodgauge.schemas import (
    EVENT_ORDER,
    INBOUND,
    NETWORK_SAMPLES,
    OUTBOUND,
    SERIES,
    SERIES_PAYLOADS,
    require_columns,
)
from floodgauge.sinks.tables import append_missing, read_if_exists, overwrite_table
from floodgauge.sources.checked import Checked
from floodgauge.sources.payloads import (
    ERROR_COLUMNS,
    POINT_KEY,
    SAMPLE_FIELDS,
    extract_fields,
    cast_fields,
)
from floodgauge.sources.series import NETWORK
from floodgauge.workspace import materialize

_KEY = list(EVENT_ORDER)
_VALUE_COLUMNS = (*SERIES, INBOUND, OUTBOUND)
_PRECEDENCE = ("fetched_at", *POINT_KEY)
_POINTS_SCHEMA = f"""{NETWORK_SAMPLES},
    fetched_at timestamp, payload_id bigint, series_no int, point_no int"""


@dataclass(frozen=True)
class NetworkArchive:
    """A merge-on-read archive of base samples and an append-only log of valid points.

    Loads only append points, and reads select the most recently fetched point for each sample.
    A load therefore never reads or rewrites the base samples, and loads can be split, reordered,
    repeated or resumed after a failure without changing the result.
    """

    spark: SparkSession
    path: str

    def begin(self, network_df: DataFrame) -> None:
        """Initialize the archive by writing the deduplicated base samples."""
        require_columns(network_df, NETWORK_SAMPLES, "network samples")
        overwrite_table(
            network_df.select(*_KEY, *_VALUE_COLUMNS).distinct(), f"{self.path}/samples"
        )

    def load(self, payloads_df: DataFrame) -> None:
        """Append new network points from ``payloads_df`` and write invalid ones to ``quarantine``."""
        valid_df, invalid_df = validate_network_points(
            require_columns(payloads_df, SERIES_PAYLOADS, "payloads")
        )
        append_missing(invalid_df, f"{self.path}/quarantine", POINT_KEY)
        append_missing(valid_df, f"{self.path}/points", POINT_KEY)

    def read(self) -> DataFrame:
        """Return all archived samples with their merge ``outcome`` relative to the base samples.

        A single shuffle and sort places each key's latest point just before the sample it replaces.
        """
        values = F.struct(*_VALUE_COLUMNS)
        is_point = F.col("is_point")
        latest_df = (
            read_if_exists(self.spark, f"{self.path}/points", _POINTS_SCHEMA)
            .groupBy(_KEY)
            .agg(F.max_by(values, F.struct(*_PRECEDENCE)).alias("winner"))
            .select(*_KEY, "winner.*", F.lit(True).alias("is_point"))
        )
        key_window = Window.partitionBy(_KEY).orderBy(is_point.desc())
        unchanged = [
            F.lead(name).over(key_window).eqNullSafe(F.col(name))
            for name in _VALUE_COLUMNS
        ]
        outcome = (
            F.when(~is_point, "kept")
            .when(F.lead(is_point).over(key_window).isNull(), "inserted")
            .when(F.least(*unchanged), "kept")
            .otherwise("updated")
        )
        is_current = is_point == F.first(is_point).over(key_window)
        return (
            latest_df.unionByName(
                self._starting_samples().withColumn("is_point", F.lit(False))
            )
            .withColumns({"outcome": outcome, "stands": is_current})
            .where("stands")
            .select(*_KEY, *_VALUE_COLUMNS, "outcome")
        )

    def _starting_samples(self) -> DataFrame:
        return self.spark.read.schema(NETWORK_SAMPLES).parquet(f"{self.path}/samples")


def validate_network_points(payloads_df: DataFrame) -> Checked:
    """Validate that network points have a key and tags, and that numeric fields are integers."""
    required_fields = ("time", "sequence_number", *SERIES)
    fields = {
        name: SAMPLE_FIELDS[name] for name in (*required_fields, INBOUND, OUTBOUND)
    }
    typed_fields = cast_fields(fields)
    null_checks = [F.when(F.isnull(name), f"no_{name}") for name in required_fields]
    cast_checks = [
        F.when(F.isnotnull(name) & F.isnull(value), f"bad_{name}")
        for name, value in zip(fields, typed_fields.values())
    ]
    content = F.coalesce("content", F.when(F.isnotnull("reason"), F.to_json("cells")))
    columns = [*_PRECEDENCE, *typed_fields]
    points_df = (
        extract_fields(payloads_df, fields)
        .where((F.col("series_name") == NETWORK) | F.isnull("series_no"))
        .withColumns(
            {"reason": F.coalesce("reason", *null_checks, *cast_checks), **typed_fields}
        )
        .select(*columns, "reason", content.alias("content"))
    )
    return Checked(materialize(points_df), columns, ERROR_COLUMNS)
