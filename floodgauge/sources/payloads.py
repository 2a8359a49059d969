"""Parsers for saved metric store responses: JSON envelopes of column names and points.

A payload is one series or an array of them, each ``{"name", "columns", "points"}``. Cells are
read as strings, which keeps large integers exact and lets the schema vary between responses.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodgauge.functions.clock import minute_stamp
from floodgauge.functions.text import (
    to_csv_line,
    parse_strict_integer,
    is_blank,
    parse_strict_json,
)
from floodgauge.functions.votes import null_as_false
from floodgauge.schemas import INBOUND, OUTBOUND
from floodgauge.sources.checked import Checked

POINT_KEY = ("payload_id", "series_no", "point_no")
ERROR_COLUMNS = (*POINT_KEY, "content")

# Sample field names in the metric store, with their types. ``time`` is in epoch milliseconds.
SAMPLE_FIELDS = {
    "time": "timestamp",
    "sequence_number": "bigint",
    "hostname": "string",
    "interface_name": "string",
    "container_name": "string",
    INBOUND: "bigint",
    OUTBOUND: "bigint",
    "cpu_usage": "bigint",
    "memory_usage": "bigint",
}
COLUMN_FOR_FIELD = {"time": "ts", "sequence_number": "seq"}

_SERIES_SCHEMA = (
    "struct<name: string, columns: array<string>, points: array<array<string>>>"
)
_MAX_MILLIS = (2**63 - 1) // 1000

# Regex fragments for the JSON grammar (RFC 8259).
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NUMBER_PATTERN = r"(?>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"
_SCALARS_PATTERN = rf'(?:[^\[\]{{}}"]++|"{_STRING_BODY_PATTERN}")*+'
_STRING_OR_NUMBER_PATTERN = rf'"({_STRING_BODY_PATTERN})"|({_NUMBER_PATTERN})(?!\s*:)'
_REFORMATTABLE_NUMBER_PATTERN = r"[0-9](?:\.[0-9]|[eE][-+0-9])|-0"
_NESTED_CELL_PATTERN = rf'"points"\s*:\s*\[(?:\s*\[{_SCALARS_PATTERN}\]\s*,)*+\s*\[{_SCALARS_PATTERN}[\[{{]'


def decode_series_json(
    payloads: DataFrame, fields: Mapping[str, str] = SAMPLE_FIELDS, strict: bool = False
) -> Checked:
    """Decode payloads into one typed row per point. Missing columns and failed casts yield null.

    Malformed payloads and points with the wrong number of cells are rejected. With ``strict``,
    a malformed payload instead raises an error when the rows are evaluated.
    """
    cast_exprs = cast_fields(fields)
    columns = [*POINT_KEY, "series_name", *cast_exprs]
    points = extract_fields(payloads, fields, strict).withColumns(cast_exprs)
    return Checked(points.select(*columns, "reason", "content"), columns, ERROR_COLUMNS)


def to_csv_records(payloads: DataFrame) -> Checked:
    """Convert each series to numbered CSV lines, with the header as line 0."""
    file_name = F.concat(
        minute_stamp("fetched_at"), F.lit("-"), "result_name", F.lit(".csv")
    )
    csv_exprs = {
        "file_name": file_name,
        "points": F.concat(F.array("columns"), "points"),
    }
    records = _explode_points(
        _parse_series(payloads).withColumns(csv_exprs), first_number=0
    ).select(
        *ERROR_COLUMNS,
        "reason",
        F.col("point_no").alias("line_no"),
        "file_name",
        to_csv_line("cells").alias("line"),
    )
    columns = ["payload_id", "series_no", "line_no", "file_name", "line"]
    return Checked(records, columns, ERROR_COLUMNS)


def extract_fields(
    payloads: DataFrame, fields: Mapping[str, str], strict: bool = False
) -> DataFrame:
    """Extract ``fields`` from each point as strings, keeping invalid rows with their ``reason``.

    If a series has duplicate column names, the first occurrence is used.
    """
    positions = {
        name: F.array_position("columns", name).cast("int") - 1 for name in fields
    }
    points = _explode_points(
        _parse_series(payloads, strict).withColumns(positions), first_number=1
    )
    return points.withColumns({name: F.get("cells", name) for name in fields})


def cast_fields(fields: Mapping[str, str]) -> dict[str, Column]:
    """Build casts for the string columns from ``extract_fields``, keyed by table column name."""
    return {
        COLUMN_FOR_FIELD.get(name, name): cast_field(name, fields[name])
        for name in fields
    }


def cast_field(name: str, data_type: str) -> Column:
    """Cast a string column to ``data_type``, returning null for invalid values."""
    if data_type == "timestamp":
        millis = parse_strict_integer(F.col(name))
        return F.timestamp_millis(
            F.when(millis.between(-_MAX_MILLIS, _MAX_MILLIS), millis)
        )
    return (
        parse_strict_integer(F.col(name))
        if data_type == "bigint"
        else F.col(name).try_cast(data_type)
    )


def _parse_series(payloads: DataFrame, strict: bool = False) -> DataFrame:
    """Return one row per series; a malformed payload yields one row with its text in ``fault``."""
    payload = F.col("payload")
    # Spark reformats numbers that it reads as strings (1.10 becomes 1.1), so quote them first.
    quoted = F.regexp_replace(payload, _STRING_OR_NUMBER_PATTERN, '"$1$2"')
    text = F.when(payload.rlike(_REFORMATTABLE_NUMBER_PATTERN), quoted).otherwise(
        payload
    )
    parsed = F.when(
        payload.rlike(r"\A\s*\{"), F.array(parse_strict_json(text, _SERIES_SCHEMA))
    ).otherwise(parse_strict_json(text, f"array<{_SERIES_SCHEMA}>"))
    is_complete = F.forall(
        "parsed", lambda s: s["columns"].isNotNull() & s["points"].isNotNull()
    )
    malformed = F.when(
        ~is_blank(payload)
        & ~null_as_false(is_complete & ~payload.rlike(_NESTED_CELL_PATTERN)),
        payload,
    )
    valid_series = F.when(F.isnull("fault"), F.col("parsed"))
    if strict:
        error_message = F.format_string("payload %d is malformed", "payload_id")
        valid_series = valid_series.otherwise(F.raise_error(error_message))
    return (
        payloads.withColumn("parsed", parsed)
        .withColumn("fault", malformed)
        .select("*", F.posexplode_outer(valid_series).alias("index", "series"))
        .select(
            "payload_id",
            "fetched_at",
            "result_name",
            "fault",
            (F.col("index") + 1).alias("series_no"),
            F.col("series.name").alias("series_name"),
            "series.columns",
            "series.points",
        )
    )


def _explode_points(series: DataFrame, first_number: int) -> DataFrame:
    """Return one row per point or malformed payload; errors have a ``reason`` and ``content``."""
    has_wrong_length = ~null_as_false(F.array_size("cells") == F.array_size("columns"))
    reason = F.when(F.isnotnull("fault"), "malformed_payload").when(
        has_wrong_length, "ragged_point"
    )
    content = F.coalesce("fault", F.when(has_wrong_length, F.to_json("cells")))
    return (
        series.select("*", F.posexplode_outer("points").alias("index", "cells"))
        .where(F.isnotnull("index") | F.isnotnull("fault"))
        .withColumn("point_no", F.col("index") + first_number)
        .withColumns({"reason": reason, "content": content})
    )
