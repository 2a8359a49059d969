"""Line-oriented lab files: label logs and DNS query lists.

The readers take a table of files (``schemas.LAB_FILES``). ``read_folder`` loads one from a folder.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodgauge.schemas import DNS_NODES
from floodgauge.sources.checked import Checked

LABEL_LOG = "label_log"
QUERY_LIST = "query_list"
ZONE = "zone"
DESCRIPTOR = "descriptor"
_LINE_COLUMNS = ("file_id", "file_name", "line_no", "line")

# epoch,users,flag[,flag] and name<TAB>type, with optional spaces around each field.
_LABEL_LINE_PATTERN = r"\A *[0-9]{1,10} *, *[0-9]{1,10} *(?:, *0{0,9}[01] *){1,2}\z"
_QUERY_LINE_PATTERN = r"\A *+[^\t]++\t *+[^\t]++\z"


def read_folder(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read a folder into one row per file, tagged with ``kind`` and keyed by a path hash."""
    return spark.read.text(path, wholetext=True, recursiveFileLookup=True).select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.lit(kind).alias("kind"),
        decode_path(F.col("_metadata.file_name")).alias("file_name"),
        F.lit(None).cast("string").alias("origin"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("body"),
    )


def decode_path(path: Column) -> Column:
    """URL-decode a path from file metadata, preserving literal plus signs."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def filter_by_kind(files: DataFrame, kind: str) -> DataFrame:
    """Return the files of the given ``kind``."""
    return files.where(F.col("kind") == kind)


def read_label_log(files: DataFrame, nodes: Sequence[str] = DNS_NODES) -> Checked:
    """Return one row per valid label line and attack flag; flags map to ``nodes`` by position."""
    lines = _validate_lines(
        filter_by_kind(files, LABEL_LOG), _LABEL_LINE_PATTERN, "not_a_label_line"
    )
    numbers = F.when(F.isnull("reason"), F.split("line", ",").try_cast("array<bigint>"))
    column_exprs = {
        "run_stamp": F.substring_index("file_name", "-", 1),
        "line_no": F.col("line_no"),
        "node": F.get(F.lit(list(nodes)), "index"),
        "ts": F.timestamp_seconds(F.get("numbers", 0)),
        "num_users": F.get("numbers", 1),
        "ddos": F.col("flag").cast("int"),
    }
    flags = lines.withColumn("numbers", numbers).select(
        "*", F.posexplode_outer(F.slice("numbers", 3, 2)).alias("index", "flag")
    )
    labels = flags.withColumns(column_exprs).drop("numbers", "index", "flag")
    return Checked(labels, ["file_id", *column_exprs], _LINE_COLUMNS)


def read_query_list(files: DataFrame) -> Checked:
    """Return one row per valid ``name<TAB>type`` line, without deduplicating or normalizing."""
    lines = _validate_lines(
        filter_by_kind(files, QUERY_LIST), _QUERY_LINE_PATTERN, "not_a_name_and_type"
    )
    column_exprs = {
        "qname": F.trim(F.substring_index("line", "\t", 1)),
        "qtype": F.trim(F.substring_index("line", "\t", -1)),
    }
    columns = ["file_id", "file_name", "line_no", *column_exprs]
    return Checked(lines.withColumns(column_exprs), columns, _LINE_COLUMNS)


def _validate_lines(files: DataFrame, pattern: str, reason: str) -> DataFrame:
    """Number all lines, drop blank ones, and set ``reason`` where ``pattern`` does not match."""
    lines = F.posexplode(F.split("body", r"\r?\n")).alias("line_no", "line")
    return (
        files.select("file_id", "file_name", lines)
        .where(F.col("line").rlike(r"[^ \t]"))
        .withColumn("line_no", F.col("line_no") + 1)
        .withColumn("reason", F.when(~F.col("line").rlike(pattern), reason))
    )
