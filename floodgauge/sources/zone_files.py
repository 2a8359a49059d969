"""DNS zone files in the master file format of RFC 1035, for the record types that labs serve.

Each file is read as one row, so per-file window partitions are bounded by the size of that row.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floodgauge.functions.names import absolute_name, with_trailing_dot
from floodgauge.sources.checked import Checked
from floodgauge.sources.lab_files import ZONE, filter_by_kind, read_folder

RECORD_COLUMNS = ("zone_name", "owner_name", "ttl", "rtype", "preference", "rdata")

# Entries are matched in lower case, with single spaces between their fields.
_FIELD_PATTERN = r"[^ ()]+"
_TYPE_AND_DATA_PATTERN = (
    rf"(?:a|aaaa|ns|cname|ptr) {_FIELD_PATTERN}"
    rf"|mx [0-9]{{1,9}} {_FIELD_PATTERN}"
    rf"|soa {_FIELD_PATTERN} {_FIELD_PATTERN}(?: [0-9]+){{5}}"
)
_RECORD_PATTERN = (
    rf"\A(?!\$)([^ ()]*) (?:([0-9]{{1,18}}) )?(?:in )?({_TYPE_AND_DATA_PATTERN})\z"
)
_TTL_DIRECTIVE_PATTERN = r"\A\$ttl ([0-9]{1,18})\z"

_COMMENT_PATTERN = r";[^\n]*"
_LINE_CONTINUATION_PATTERN = r"((?:\(|\G(?!\A))[^()\n]*+)\n"
_PARENTHESES_PATTERN = r"\(([^()\n]*)\)"

_ZONE_DECLARATION_PATTERN = (
    r'\bzone\s+"([^"]+)"[^{]*\{(?:[^{}]|\{[^{}]*\})*?\bfile\s+"([^"]+)"'
)
_STRING_OR_COMMENT_PATTERN = r'(?s)("[^"]*")|(?:#|//)[^\n]*|/\*.*?\*/'


def read_zone_folder(spark: SparkSession, path: str, origins: DataFrame) -> DataFrame:
    """Read a folder of zone files as a table of files, looking up ``origin`` by ``file_name``.

    A file that serves several zones appears once per zone.
    """
    files = read_folder(spark, path, ZONE)
    return (
        files.drop("origin")
        .join(origins.select("file_name", "origin").distinct(), "file_name", "left")
        .withColumn("file_id", F.xxhash64("file_id", "origin"))
        .select(files.columns)
    )


def read_zone_origins(spark: SparkSession, path: str) -> DataFrame:
    """Extract ``file_name`` and ``origin`` from a server's ``zone "..." { file "..."; };`` blocks."""
    text = F.regexp_replace("value", _STRING_OR_COMMENT_PATTERN, "$1")
    declarations = spark.read.text(path, wholetext=True).select(
        F.explode(
            F.regexp_extract_all(text, F.lit(_ZONE_DECLARATION_PATTERN), 0)
        ).alias("declaration")
    )
    origin, file_path = (
        F.regexp_extract("declaration", _ZONE_DECLARATION_PATTERN, n) for n in (1, 2)
    )
    return declarations.select(
        F.substring_index(file_path, "/", -1).alias("file_name"), origin.alias("origin")
    )


def read_zone_records(files: DataFrame) -> Checked:
    """Parse the records of all zone files that have an origin, fully qualifying their names.

    A missing owner is inherited from the previous record, and a missing TTL from the latest ``$TTL``.
    """

    def extract_group(pattern: str, group: int) -> Column:
        return F.nullif(F.regexp_extract("line", pattern, group), F.lit(""))

    file_window = Window.partitionBy("file_id").orderBy("index")
    running_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    field_exprs = {
        "owner": extract_group(_RECORD_PATTERN, 1),
        "own_ttl": extract_group(_RECORD_PATTERN, 2).cast("bigint"),
        "data": F.split(extract_group(_RECORD_PATTERN, 3), " "),
        "new_default_ttl": extract_group(_TTL_DIRECTIVE_PATTERN, 1).cast("bigint"),
    }
    forward_fill_exprs = {
        "owner": F.last("owner", ignorenulls=True).over(running_window),
        "ttl": F.coalesce(
            "own_ttl", F.last("new_default_ttl", ignorenulls=True).over(running_window)
        ),
    }
    reason = F.when(F.isnull("data"), "not_a_record").when(
        F.isnull("owner"), "no_owner"
    )
    columns = ["file_id", "record_no", *RECORD_COLUMNS]
    entries = (
        _split_logical_lines(files)
        .withColumns(field_exprs)
        .withColumns(forward_fill_exprs)
        .where(F.isnull("new_default_ttl"))
        .withColumn("reason", reason)
        .withColumn(
            "record_no", F.count_if(F.isnull("reason")).over(running_window).cast("int")
        )
        .withColumns(_parse_record_fields())
        .select(*columns, "file_name", "line", "reason")
    )
    return Checked(entries, columns, ["file_id", "file_name", "line"])


def _split_logical_lines(files: DataFrame) -> DataFrame:
    """Return non-blank lines with comments removed, continuations joined and spacing normalized."""
    text = F.regexp_replace(F.lower("body"), _COMMENT_PATTERN, "")
    text = F.regexp_replace(text, _LINE_CONTINUATION_PATTERN, "$1 ")
    text = F.regexp_replace(text, _PARENTHESES_PATTERN, " $1 ")
    text = F.regexp_replace(text, r"[^\S\n]+", " ")
    return (
        filter_by_kind(files, ZONE)
        .where(F.col("origin").isNotNull())
        .withColumn("zone_name", with_trailing_dot(F.lower("origin")))
        .select("*", F.posexplode(F.split(text, " ?\n")).alias("index", "line"))
        .withColumn("line", F.rtrim("line"))
        .where(F.col("line") != "")
    )


def _parse_record_fields() -> dict[str, Column]:
    """Derive a record's columns from ``owner`` and ``data``, which starts with the record type."""
    zone = F.col("zone_name")
    record_type = F.get("data", 0)
    first_field = F.get("data", 1)
    second_field = F.get("data", 2)
    soa_rdata = F.concat_ws(
        " ",
        absolute_name(first_field, zone),
        absolute_name(second_field, zone),
        F.slice("data", 4, 5),
    )
    return {
        "owner_name": absolute_name(F.col("owner"), zone),
        "rtype": F.upper(record_type),
        "preference": F.when(record_type == "mx", first_field.try_cast("int")),
        "rdata": F.when(record_type.isin("a", "aaaa"), first_field)
        .when(record_type == "mx", absolute_name(second_field, zone))
        .when(record_type == "soa", soa_rdata)
        .otherwise(absolute_name(first_field, zone)),
    }
