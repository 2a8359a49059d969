"""Streaming jobs for the metric feeds: filtering, latest samples, per-minute rollups and joins."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from floodgauge.functions.clock import (
    floor_time,
    interval_micros,
    micros_between,
    shift_time,
)
from floodgauge.functions.votes import null_as_false
from floodgauge.operators.selection import (
    SERVICE_INTERFACE,
    dns_readings,
    filter_tags,
    latest_n_single_pass,
    latest_n_per_key,
    select_metrics,
    service_samples,
    tagged_samples,
    drop_nulls,
)
from floodgauge.policy import DEFAULT_POLICY
from floodgauge.schemas import (
    CONTAINER_STATS,
    EVENT_ORDER,
    INBOUND,
    NETWORK_SAMPLES,
    OUTBOUND,
    SERIES,
    column_names,
)
from floodgauge.session import shuffle_partitions
from floodgauge.sinks.partitioned import (
    NUM_KEY_BUCKETS,
    PartitionedTable,
    by_hour,
    by_key_hash,
)
from floodgauge.sinks.tables import empty_table, read_if_exists, overwrite_table
from floodgauge.sinks.versioned import STEP_COLUMN, StepLog
from floodgauge.sources.series import NETWORK, get_series_schema
from floodgauge.streaming.job import SteppedJob, StreamJob, WatermarkedJob
from floodgauge.streaming.watermark import (
    WATERMARK_COLUMN,
    deduplicate_stream,
    to_event_time,
)

LATEST_SAMPLE_SCHEMA = f"""
    hostname string, interface_name string, recency int, ts timestamp, seq bigint,
    {INBOUND} bigint, {OUTBOUND} bigint"""
MINUTE_ROLLUP_SCHEMA = "hostname string, minute_start timestamp, samples bigint, max_in bigint, mean_in double"
PAIR_SCHEMA = f"""
    hostname string, stats_ts timestamp, stats_seq bigint, cpu_usage bigint,
    network_ts timestamp, network_seq bigint, {INBOUND} bigint"""
PAIR_INPUT_SCHEMA = (
    "is_reading boolean, hostname string, ts timestamp, seq bigint, value bigint"
)
PAIR_STATE_SCHEMA = f"{PAIR_INPUT_SCHEMA}, horizon bigint"

_JOIN_KEYS = ("bucket", "hostname")


@dataclass
class MetricStream(StreamJob):
    """Appends the selected ``fields`` of ``series`` rows that have a hostname and match ``tags``."""

    tags: Mapping[str, str] = field(
        default_factory=lambda: {"interface_name": SERVICE_INTERFACE}
    )
    fields: Sequence[str] = (INBOUND, OUTBOUND)
    series: str = NETWORK

    fixed_settings = ("series", "fields")

    @property
    def feed_schemas(self) -> tuple[str]:
        return (get_series_schema(self.series),)

    def connect(
        self, feeds: tuple[str, ...], max_batch_bytes: int | None
    ) -> DataStreamWriter:
        """Build the writer. The query is stateless, so a backlog can safely be split by file."""
        options = {"maxBytesPerTrigger": max_batch_bytes} if max_batch_bytes else {}
        sink = self._select(*self.open_feeds(feeds, **options)).writeStream.format(
            "parquet"
        )
        return sink.option("path", f"{self.output}/samples")

    def result(self) -> DataFrame:
        schema = self._select(empty_table(self.spark, *self.feed_schemas)).schema
        return read_if_exists(self.spark, f"{self.output}/samples", schema)

    def _select(self, feed: DataFrame) -> DataFrame:
        filtered = drop_nulls(filter_tags(feed, **self.tags), "hostname")
        return select_metrics(filtered, ["hostname", *EVENT_ORDER, *self.fields])


@dataclass
class LatestSamplesStream(SteppedJob):
    """Maintains the latest ``count`` samples of each series, regardless of arrival order.

    Each step rewrites only the table ``buckets`` that contain one of its series.
    """

    count: int = DEFAULT_POLICY.window
    buckets: int = NUM_KEY_BUCKETS

    feed_schemas = (NETWORK_SAMPLES,)
    fixed_settings = ("buckets",)

    @property
    def table(self) -> PartitionedTable:
        path = f"{self.output}/latest"
        keys = [*SERIES, "recency"]
        bucket = by_key_hash(SERIES, self.buckets)
        return PartitionedTable(self.spark, path, LATEST_SAMPLE_SCHEMA, keys, bucket)

    def select(self, network: DataFrame) -> DataFrame:
        return tagged_samples(network)

    def take(self, samples: DataFrame, step: int) -> None:
        def merge(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return latest_n_single_pass(
                existing.unionByName(updates), SERIES, self.count
            )

        self.table.update(latest_n_per_key(samples, SERIES, self.count), step, merge)

    def result(self) -> DataFrame:
        return self.table.read()


@dataclass
class TrafficRollupStream(WatermarkedJob):
    """Aggregates each host's service traffic per minute.

    Each window is updated as its samples arrive and evicted from state once it is older than
    ``lateness``. Samples that arrive after that may be dropped.
    """

    lateness: str = "10 minutes"

    feed_schemas = (NETWORK_SAMPLES,)

    @property
    def table(self) -> PartitionedTable:
        path = f"{self.output}/minutes"
        keys = ["hostname", "minute_start"]
        return PartitionedTable(
            self.spark, path, MINUTE_ROLLUP_SCHEMA, keys, by_hour("minute_start")
        )

    def writer(self, network: DataFrame) -> DataStreamWriter:
        rollups = (
            deduplicate_stream(service_samples(network), self.lateness)
            .groupBy("hostname", F.window(WATERMARK_COLUMN, "1 minute"))
            .agg(
                F.count("*").alias("samples"),
                F.max(INBOUND).alias("max_in"),
                F.avg(INBOUND).alias("mean_in"),
            )
            .withColumn("minute_start", to_event_time("window.start"))
            .drop("window")
        )
        return rollups.writeStream.outputMode("update").foreachBatch(self.table.upsert)

    def result(self) -> DataFrame:
        return self.table.read()


@dataclass
class MetricPairStream(SteppedJob):
    """Joins each DNS container reading to its host's service samples in the preceding ``seconds``.

    The feeds are container stats and network samples, in that order. Joining on host and time
    bucket reduces skew from busy hosts and compares each reading only with samples close in time.
    The watermark (``horizon``) trails the slower feed by ``lateness``. Rows that arrive behind it
    are rejected, and the state retains only rows that could still match a future on-time row.
    """

    seconds: int = 20
    lateness: str = "10 minutes"

    feed_schemas = (CONTAINER_STATS, NETWORK_SAMPLES)
    fixed_settings = ("seconds",)

    @property
    def table(self) -> StepLog:
        return StepLog(self.spark, f"{self.output}/pairs", PAIR_SCHEMA)

    def select(self, stats: DataFrame, network: DataFrame) -> DataFrame:
        readings = dns_readings(stats).select(
            F.lit(True), "hostname", *EVENT_ORDER, "cpu_usage"
        )
        timestamped = drop_nulls(service_samples(network), "ts")
        samples = timestamped.select(F.lit(False), "hostname", *EVENT_ORDER, INBOUND)
        return readings.union(samples).toDF(*column_names(PAIR_INPUT_SCHEMA))

    def take(self, df: DataFrame, step: int) -> None:
        state_df = self.state.before(step, PAIR_STATE_SCHEMA)
        combined = state_df.withColumn("is_new", F.lit(False)).unionByName(
            df.withColumn("is_new", F.lit(True)), allowMissingColumns=True
        )
        prev_watermark, watermark, min_new_ts = self._horizons(combined)
        if None not in (prev_watermark, min_new_ts) and min_new_ts < prev_watermark:
            self.report_late(df.where(_is_before("ts", prev_watermark)), step)
        accepted = combined.where(~(F.col("is_new") & _is_before("ts", prev_watermark)))

        expires_at = shift_time(
            "ts", F.when(F.col("is_reading"), 0).otherwise(self.seconds)
        )
        unexpired = accepted.where(~_is_before(expires_at, watermark)).select(
            df.columns
        )
        deduplicated = unexpired.dropDuplicates(
            ["is_reading", "hostname", *EVENT_ORDER]
        )
        self.state.save(
            deduplicated.withColumn("horizon", F.lit(watermark).cast("bigint")), step
        )

        emit_unmatched = F.when(
            F.isnull("network_ts"), _is_before("stats_ts", watermark)
        )
        output_df = self._pairs(accepted).where(
            emit_unmatched.otherwise(F.col("is_new"))
        )
        self.table.write(output_df.drop("is_new"), step)

    def save_pending(self) -> None:
        """Write the buffered readings that are still unmatched to ``<output>/waiting``."""
        if steps := self.table.steps():
            overwrite_table(self._waiting(steps), f"{self.output}/waiting")

    def result(self) -> DataFrame:
        """Return the emitted pairs, plus one row per buffered reading that is still unmatched."""
        steps = self.table.steps()
        return (
            self.table.read(steps).drop(STEP_COLUMN).unionByName(self._waiting(steps))
        )

    def _waiting(self, steps: Sequence[int]) -> DataFrame:
        """Return the unmatched readings in state.

        Any matches of a buffered reading are also in state, so the output need not be scanned.
        """
        state_df = self.state.before(max(steps, default=-1) + 1, PAIR_STATE_SCHEMA)
        pairs = self._pairs(state_df.withColumn("is_new", F.lit(False)))
        return pairs.where(F.isnull("network_ts")).drop("is_new")

    def _horizons(self, df: DataFrame) -> Row:
        """Return the old and new watermarks and the earliest new timestamp, in epoch microseconds."""
        micros = F.unix_micros("ts")
        is_reading = F.col("is_reading")
        reading_ts, sample_ts = (
            F.max(F.when(side, micros)) for side in (is_reading, ~is_reading)
        )
        slower_ts = F.when(reading_ts <= sample_ts, reading_ts).when(
            sample_ts < reading_ts, sample_ts
        )
        lateness = F.expr(
            f"unix_micros(timestamp_micros(0) + INTERVAL '{self.lateness}')"
        )
        prev_watermark = F.max("horizon")
        min_new_ts = F.min(F.when(F.col("is_new"), micros))
        return df.agg(
            prev_watermark, F.greatest(prev_watermark, slower_ts - lateness), min_new_ts
        ).first()

    def _pairs(self, df: DataFrame) -> DataFrame:
        """Left join readings to matching samples, setting ``is_new`` if either side is new."""
        bucket = floor_time("ts", self.seconds)
        is_reading = F.col("is_reading")
        sample_buckets = F.explode(
            F.array(bucket, shift_time(bucket, F.lit(self.seconds)))
        )
        readings = _deduplicate_per_bucket(df.where(is_reading), bucket).alias(
            "reading"
        )
        samples = _deduplicate_per_bucket(df.where(~is_reading), sample_buckets).alias(
            "sample"
        )
        join_conditions = [
            *(
                F.col(f"reading.{name}") == F.col(f"sample.{name}")
                for name in _JOIN_KEYS
            ),
            micros_between("sample.ts", "reading.ts").between(
                0, interval_micros(self.seconds) - 1
            ),
        ]
        cols = [
            f"{side}.{n}"
            for side in ("reading", "sample")
            for n in (*EVENT_ORDER, "value")
        ]
        is_new = F.col("reading.is_new") | F.col("sample.is_new")
        pairs = readings.join(samples.hint("merge"), join_conditions, "left")
        return pairs.select("reading.hostname", *cols, is_new).toDF(
            *column_names(PAIR_SCHEMA), "is_new"
        )


def _is_before(ts: Column | str, micros: int | None) -> Column:
    return null_as_false(F.unix_micros(ts) < F.lit(micros))


def _deduplicate_per_bucket(df: DataFrame, bucket: Column) -> DataFrame:
    """Deduplicate using the join's own shuffle and sort, preferring existing rows over new ones."""
    window_spec = Window.partitionBy(*_JOIN_KEYS).orderBy(*EVENT_ORDER, "is_new")
    sort_key = F.struct(*EVENT_ORDER)
    return (
        df.withColumn("bucket", bucket)
        .repartition(shuffle_partitions(df.sparkSession), *_JOIN_KEYS)
        .withColumn("is_copy", F.lag(sort_key).over(window_spec).eqNullSafe(sort_key))
        .where(~F.col("is_copy"))
    )
