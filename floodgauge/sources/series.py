"""Scans and ad-hoc queries over a database of named metric series.

A database is a folder with one Parquet table per series, as written by ``jobs.store``. A folder of
raw feed tables is also supported, under the same series names.
"""

import datetime
import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodgauge import filesystem
from floodgauge.operators.selection import latest_n, select_metrics
from floodgauge.schemas import TABLES, InputError, require_columns

NETWORK, STATS = "network", "stats"
FEED_BY_SERIES = {NETWORK: "network_samples", STATS: "container_stats"}
DAY_COLUMN = "sample_date"

_SELECT_PATTERN = re.compile(
    r"\s*select\s+(?P<fields>.+?)\s+from\s+(?P<series>[\w-]+)"
    r"(?:\s+where\s+(?P<condition>.+?))?(?:\s+limit\s+(?P<limit>\d+))?[\s;]*",
    re.IGNORECASE | re.DOTALL,
)
_STRING_OR_REGEX_MATCH_PATTERN = re.compile(
    r"'(?:[^'\\]|\\.)*'|(?P<sign>[=!])~\s*/(?P<regex>(?:[^/\\]|\\.)*)/"
)


def get_series_schema(name: str) -> str:
    """Return the schema of the source feed for a series."""
    if name not in FEED_BY_SERIES:
        raise InputError(
            f"unknown series {name!r}; there are feeds of {sorted(FEED_BY_SERIES)}"
        )
    return TABLES[FEED_BY_SERIES[name]]


def list_series(spark: SparkSession, database: str) -> dict[str, str]:
    """Map the name of each series in ``database`` to its path."""
    names = [
        name for name in filesystem.list_names(spark, database) if name[0] not in "._"
    ]
    raw = {
        s: f"{feed}.parquet"
        for s, feed in FEED_BY_SERIES.items()
        if f"{feed}.parquet" in names
    }
    stored = {name: name for name in names if "." not in name}
    return {series: f"{database}/{name}" for series, name in (raw | stored).items()}


def scan_series(
    spark: SparkSession, database: str, name: str, day: datetime.date | None = None
) -> DataFrame:
    """Read all columns of a series. For a stored series, ``day`` limits the scan to that date."""
    series = _open(spark, database, name)
    if day is not None:
        series = series.where(F.col(DAY_COLUMN) == day)
    return series.drop(DAY_COLUMN)


def register_views(spark: SparkSession, database: str) -> list[str]:
    """Register each series as a temporary view for ``spark.sql`` and return the view names."""
    names = list(list_series(spark, database))
    for name in names:
        _open(spark, database, name).createOrReplaceTempView(f"`{name}`")
    return names


def run_select_query(spark: SparkSession, database: str, query: str) -> DataFrame:
    """Run ``select <fields or *> from <series> [where <condition>] [limit <n>]``.

    The condition is Spark SQL, extended with ``tag =~ /regex/`` and ``tag !~ /regex/``.
    ``ts`` and ``seq`` are always selected, rows are deduplicated, and a limit keeps the
    latest rows.
    """
    clauses = _SELECT_PATTERN.fullmatch(query)
    if clauses is None:
        raise InputError(
            f"expected 'select ... from ... [where ...] [limit n]', not {query!r}"
        )
    series = _open(spark, database, clauses["series"])
    if clauses["condition"]:
        try:
            series = series.where(_parse_condition(clauses["condition"]))
        except AnalysisException as error:
            raise InputError(f"bad condition: {error.getMessage()}") from error
    fields = [field.strip() for field in clauses["fields"].split(",")]
    if fields == ["*"]:
        fields = series.drop(DAY_COLUMN).columns
    selected = select_metrics(series, fields)
    return (
        latest_n(selected, int(clauses["limit"]))
        if clauses["limit"]
        else selected.distinct()
    )


def _open(spark: SparkSession, database: str, name: str) -> DataFrame:
    paths = list_series(spark, database)
    if name not in paths:
        raise InputError(
            f"unknown series {name!r}; {database} has {sorted(paths) or 'none'}"
        )
    if name not in FEED_BY_SERIES:
        return spark.read.parquet(paths[name])
    schema = get_series_schema(name)
    if not filesystem.has_data_files(spark, paths[name]):
        return spark.createDataFrame([], f"{schema}, {DAY_COLUMN} date")
    return require_columns(spark.read.parquet(paths[name]), schema, name)


def _parse_condition(condition: str) -> Column:
    def rewrite_as_rlike(match: re.Match) -> str:
        if not match["sign"]:
            return match[0]
        escaped_regex = match["regex"].replace("\\", "\\\\").replace("'", "\\'")
        return f" {'RLIKE' if match['sign'] == '=' else 'NOT RLIKE'} '{escaped_regex}'"

    return F.expr(_STRING_OR_REGEX_MATCH_PATTERN.sub(rewrite_as_rlike, condition))
