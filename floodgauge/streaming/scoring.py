"""Streaming model inference per sample, and evaluation of the rule-based detector against labels."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodgauge.analysis.labels import get_labelled_rows
from floodgauge.analysis.traffic import filter_plausible_samples
from floodgauge.functions.clock import HOUR, floor_time
from floodgauge.functions.scores import OUTCOMES, confusion_counts
from floodgauge.models.attacks import predict_attacks
from floodgauge.models.features import build_sample_features
from floodgauge.operators.selection import service_samples
from floodgauge.operators.timeline import Timeline
from floodgauge.policy import DEFAULT_POLICY, Policy
from floodgauge.schemas import (
    EVENT_ORDER,
    HOST,
    INBOUND,
    NETWORK_SAMPLES,
    OUTBOUND,
    column_names,
)
from floodgauge.sinks.partitioned import PartitionedTable, by_hour
from floodgauge.streaming.job import SteppedJob
from floodgauge.streaming.live_controller import LiveController
from floodgauge.workspace import new_folder

SCORE_SCHEMA = f"""
    hostname string, ts timestamp, seq bigint, {INBOUND} bigint, {OUTBOUND} bigint,
    probability double, predicted int"""
HOURLY_SCORE_SCHEMA = "hour_start timestamp, tp bigint, fp bigint, fn bigint, tn bigint"

# Labels are sorted by host hash and written in small Parquet pages, so scans can skip most pages.
HOST_BUCKETS = 4096
LABELS_PER_PAGE = 500


@dataclass
class AttackScoreStream(SteppedJob):
    """Appends a score for every plausible service sample, using the model at ``model_path``.

    Samples may arrive out of order, and duplicates may arrive at any time. Instead of keeping all
    samples in state, each step deduplicates against the matching hourly partitions of the table.
    """

    model_path: str

    feed_schemas = (NETWORK_SAMPLES,)

    def __post_init__(self) -> None:
        self.model = PipelineModel.load(self.model_path)

    @property
    def table(self) -> PartitionedTable:
        path = f"{self.output}/scores"
        return PartitionedTable(
            self.spark, path, SCORE_SCHEMA, EVENT_ORDER, by_hour("ts")
        )

    def select(self, network: DataFrame) -> DataFrame:
        return filter_plausible_samples(network)

    def take(self, samples: DataFrame, step: int) -> None:
        scores = predict_attacks(
            self.model, samples.withColumns(build_sample_features())
        )
        self.table.append_missing(scores.select(column_names(SCORE_SCHEMA)))

    def result(self) -> DataFrame:
        return self.table.read()


class LabelIntervals:
    """Labels materialized once as validity intervals (``ts`` to ``until``) for selective lookups."""

    def __init__(self, labels: DataFrame) -> None:
        spark = labels.sparkSession
        intervals = Timeline.of(labels, HOST).following(until=F.col("ts")).rows
        bucketed = intervals.withColumn("bucket", self._bucket())
        path = new_folder(spark, "labels")
        writer = bucketed.orderBy("bucket", "hostname", "ts").write
        writer.option("parquet.page.row.count.limit", LABELS_PER_PAGE).parquet(path)
        self.stored = spark.read.schema(bucketed.schema).parquet(path)

    def covering(self, df: DataFrame) -> DataFrame:
        """Return candidate labels for the hosts and time range of ``df``, via predicate pushdown."""
        micros = F.unix_micros("ts")
        bucket = self._bucket()
        buckets, *bounds = df.agg(
            F.collect_set(bucket), F.min(micros), F.max(micros)
        ).first()
        min_ts, max_ts = (F.timestamp_micros(F.lit(bound or 0)) for bound in bounds)
        overlaps = (F.col("ts") <= max_ts) & (
            (F.col("until") > min_ts) | F.col("until").isNull()
        )
        return self.stored.where(F.col("bucket").isin(buckets) & overlaps)

    @staticmethod
    def _bucket() -> Column:
        return F.pmod(F.hash("hostname"), F.lit(HOST_BUCKETS))


@dataclass
class DetectorScoreStream(SteppedJob):
    """Maintains an hourly confusion matrix for the live detector against stored labels."""

    labels: DataFrame
    policy: Policy = DEFAULT_POLICY

    feed_schemas = (NETWORK_SAMPLES,)

    @cached_property
    def intervals(self) -> LabelIntervals:
        return LabelIntervals(self.labels)

    @property
    def table(self) -> PartitionedTable:
        path = f"{self.output}/scores"
        by_day = F.floor(by_hour("hour_start") / 24)
        return PartitionedTable(
            self.spark, path, HOURLY_SCORE_SCHEMA, ["hour_start"], by_day
        )

    def select(self, network: DataFrame) -> DataFrame:
        return service_samples(network)

    def take(self, samples: DataFrame, step: int) -> None:
        with LiveController(self, HOST, self.policy).advance(
            samples, step
        ) as decisions:
            predictions = decisions.select("hostname", *EVENT_ORDER, "vote_ddos")
            counts = (
                get_labelled_rows(predictions, self.intervals.covering(predictions))
                .groupBy(floor_time("ts", HOUR).alias("hour_start"))
                .agg(*confusion_counts(F.col("vote_ddos"), F.col("ddos") == 1))
            )
            self.table.accumulate(
                counts, step, [F.sum(name).alias(name) for name in OUTCOMES]
            )

    def result(self) -> DataFrame:
        return self.table.read()
