"""Field selection, tag filters and latest-N queries for metric series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floodgauge.operators.timeline import Timeline
from floodgauge.schemas import EVENT_ORDER, SERIES, InputError
from floodgauge.workspace import store_pass

# The interface that carries DNS traffic, and the pattern that matches DNS server containers.
SERVICE_INTERFACE = "eth1"
DNS_CONTAINER_PATTERN = "dns-sl*"

# Spark evaluates a limit in a single task, so larger limits filter on a row number instead.
MAX_GATHERED_ROWS = 100_000


def select_metrics(series: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Select ``fields`` in the given order, prepending ``ts`` and ``seq`` if they are not listed."""
    _require_fields(series, fields)
    leading_cols = [name for name in EVENT_ORDER if name not in fields]
    return series.select(*leading_cols, *dict.fromkeys(fields))


def filter_tags(series: DataFrame, **tags: str) -> DataFrame:
    """Keep the rows whose tags exactly match all the given values."""
    _require_fields(series, list(tags))
    for tag, value in tags.items():
        series = series.where(F.col(tag) == value)
    return series


def filter_tag_regex(series: DataFrame, tag: str, pattern: str) -> DataFrame:
    """Keep the rows whose tag matches a Java regular expression (unanchored)."""
    _require_fields(series, [tag])
    return series.where(F.col(tag).rlike(pattern))


def drop_nulls(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``, using filters that allow predicate pushdown."""
    for column in columns:
        rows = rows.where(F.col(column).isNotNull())
    return rows


def tagged_samples(network: DataFrame) -> DataFrame:
    """Return the network samples whose series key (host and interface) has no nulls."""
    return drop_nulls(network, *SERIES)


def service_samples(
    network: DataFrame, interface: str = SERVICE_INTERFACE
) -> DataFrame:
    """Return service interface samples with a non-null hostname, dropping the interface column."""
    interface_df = filter_tags(network, interface_name=interface)
    return drop_nulls(interface_df, "hostname").drop("interface_name")


def dns_readings(stats: DataFrame, pattern: str = DNS_CONTAINER_PATTERN) -> DataFrame:
    """Return DNS server container readings with a non-null hostname."""
    return drop_nulls(filter_tag_regex(stats, "container_name", pattern), "hostname")


def latest_n(series: DataFrame, n: int) -> DataFrame:
    """Return the latest ``n`` distinct rows, newest first.

    Candidates are taken from each partition's latest rows. Unless most of the top candidates are
    duplicates, they give a timestamp cutoff that keeps older rows out of the shuffle. When ``n``
    exceeds ``MAX_GATHERED_ROWS``, rows are selected slice by slice instead, with the same result.
    """
    newest_first = list(map(F.desc, EVENT_ORDER))
    if n > MAX_GATHERED_ROWS:
        distinct_df = store_pass(series.distinct())
        numbered_df = Timeline.of(distinct_df, []).running_sum(_number=F.lit(1)).rows
        latest_df = numbered_df.where(
            F.col("_number") > max(distinct_df.count() - n, 0)
        )
        return latest_df.select(series.columns).orderBy(newest_first)
    candidates_df = (
        series.select(*EVENT_ORDER).orderBy(newest_first).limit(min(2 * n, 2**31 - 1))
    )
    count, cutoff = (
        candidates_df.distinct().agg(F.count("*"), F.unix_micros(F.min("ts"))).first()
    )
    if count >= n > 0:
        series = series.where(F.col("ts") >= F.timestamp_micros(F.lit(cutoff)))
    return series.distinct().orderBy(newest_first).limit(n)


def latest_n_per_key(series: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Return the latest ``n`` distinct rows per key, with ``recency`` 1 for the newest.

    Each input partition is first reduced to its latest rows, so the full history is never shuffled.
    """
    df = series.withColumn("_part", F.spark_partition_id())
    candidates_df = (
        _filter_latest_n(df, [*keys, "_part"], n).select(series.columns).distinct()
    )
    return _filter_latest_n(candidates_df, keys, n)


def latest_n_single_pass(rows: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Compute ``latest_n_per_key`` in one pass, for input with at most a few duplicates per row."""
    return _filter_latest_n(rows, keys, n).dropDuplicates([*keys, "recency"])


def _filter_latest_n(rows: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Keep the latest ``n`` ranks per key. Spark also limits each partition before the shuffle."""
    recency = F.dense_rank().over(
        Window.partitionBy(*keys).orderBy(*map(F.desc, EVENT_ORDER))
    )
    return rows.withColumn("recency", recency).where(F.col("recency") <= n)


def _require_fields(series: DataFrame, columns: Sequence[str]) -> None:
    unknown = [name for name in columns if name not in series.columns]
    if unknown:
        raise InputError(
            f"unknown field {', '.join(unknown)}; found {', '.join(series.columns)}"
        )
