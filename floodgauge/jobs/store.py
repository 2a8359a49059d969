"""Job that loads the raw metric feeds into a database of named series, partitioned by UTC day."""

import datetime
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodgauge.functions.clock import utc_date
from floodgauge.functions.votes import null_as_false
from floodgauge.schemas import EVENT_ORDER, require_columns
from floodgauge.session import parallel_map
from floodgauge.sinks.tables import partition_writer, read_partitions
from floodgauge.sources.series import DAY_COLUMN, NETWORK, STATS, get_series_schema

TAGS_OF_SERIES = {
    NETWORK: ("hostname", "interface_name"),
    STATS: ("hostname", "container_name"),
}
QUARANTINE = "_quarantine"

Days = Collection[datetime.date]


def store_feeds(
    network: DataFrame, stats: DataFrame, database: str, reload_days: Days = ()
) -> DataFrame:
    """Validate both feeds, then load them and return reconciliation counts by series and day.

    Rows are merged into existing data on ``(ts, seq)``, so late rows and reruns cause no data loss.
    Only partitions in ``reload_days`` are overwritten, in both the series and its quarantine, and
    only if the feed has at least one row for that day.
    """
    feeds = {NETWORK: network, STATS: stats}
    for name, feed in feeds.items():
        require_columns(feed, get_series_schema(name), name)
    network_counts, stats_counts = parallel_map(
        network.sparkSession,
        lambda name: _store_feed(feeds[name], database, name, reload_days),
        list(feeds),
    )
    return network_counts.unionByName(stats_counts)


def _store_feed(
    feed: DataFrame, database: str, name: str, reload_days: Days
) -> DataFrame:
    """Load one feed into its series, quarantining rows with a null or empty tag."""
    reasons = [
        F.when(~null_as_false(F.col(tag) != ""), f"no_{tag}")
        for tag in TAGS_OF_SERIES[name]
    ]
    received = feed.withColumns(
        {"_reason": F.coalesce(*reasons), DAY_COLUMN: utc_date("ts")}
    )
    days = {day for (day,) in received.select(DAY_COLUMN).distinct().collect()}
    merge_days = days - set(reload_days)
    overwrite_days = days & set(reload_days)
    is_tagged = F.col("_reason").isNull()
    untagged = received.where(~is_tagged).withColumnRenamed(
        "_reason", "quarantine_reason"
    )
    tagged = received.where(is_tagged).drop("_reason")
    _load_partitions(
        untagged, f"{database}/{QUARANTINE}/{name}", merge_days, overwrite_days
    )
    _load_partitions(tagged, f"{database}/{name}", merge_days, overwrite_days)
    stored = read_partitions(
        feed.sparkSession, f"{database}/{name}", feed.schema, DAY_COLUMN, days
    )
    return _reconcile_counts(received, stored).select(
        F.lit(name).alias("series_name"), "*"
    )


def _load_partitions(
    df: DataFrame, path: str, merge_days: Days, overwrite_days: Days
) -> None:
    day, df = F.col(DAY_COLUMN), df.distinct()
    for date in overwrite_days:
        partition_path = f"{path}/{DAY_COLUMN}={date}"
        df.where(day == date).drop(DAY_COLUMN).write.mode("overwrite").parquet(
            partition_path
        )
    keys = df.select(*EVENT_ORDER)
    existing_keys = read_partitions(
        df.sparkSession, path, keys.schema, DAY_COLUMN, merge_days
    )
    new_rows = df.where(day.isin(*merge_days)).join(existing_keys, keys.columns, "anti")
    partition_writer(new_rows.select(df.columns), DAY_COLUMN).mode("append").parquet(
        path
    )


def _reconcile_counts(received: DataFrame, stored: DataFrame) -> DataFrame:
    """Reconcile the received rows against the stored series and return counts per day."""
    source = received.select(
        *EVENT_ORDER, "hostname", F.isnotnull("_reason").alias("is_refused")
    )
    target = stored.select(*EVENT_ORDER, "hostname", F.lit(None).alias("is_refused"))
    per_row = (
        source.union(target)
        .groupBy(*EVENT_ORDER, "hostname")
        .agg(
            F.count("is_refused").alias("copies"),
            F.bool_or("is_refused").alias("is_refused"),
            F.bool_or(F.isnull("is_refused")).alias("is_stored"),
        )
        .where(F.col("copies") > 0)
    )
    is_stored = F.col("is_stored")
    return per_row.groupBy(utc_date("ts").alias(DAY_COLUMN)).agg(
        F.sum("copies").alias("received"),
        F.sum(F.col("copies") - 1).alias("repeats"),
        F.count_if("is_refused").alias("quarantined"),
        F.count_if(is_stored).alias("stored"),
        F.count_distinct(F.when(is_stored, F.col("hostname"))).alias("hosts"),
        F.min(F.when(is_stored, F.col("ts"))).alias("first_ts"),
        F.max(F.when(is_stored, F.col("ts"))).alias("last_ts"),
    )
