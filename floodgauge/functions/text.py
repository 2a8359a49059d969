"""Strict parsing and formatting of string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's JSON reader accepts single quotes and NaN by default.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

MAX_FOLDER_NAME = 120


def is_blank(text: Column) -> Column:
    """Return whether ``text`` is null, empty or only whitespace."""
    return text.isNull() | ~text.rlike(r"\S")


def parse_strict_integer(text: Column) -> Column:
    """Parse a 64-bit integer, or return null if invalid. Whitespace and fractions are rejected."""
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))


def parse_megabytes(mem: Column) -> Column:
    """Parse a task's memory reservation (one to nine digits), or return null if invalid."""
    return F.when(mem.rlike(r"\A[0-9]{1,9}\z"), mem.try_cast("bigint"))


def parse_strict_json(text: Column, data_type: str) -> Column:
    """Parse ``text`` as a single JSON value of ``data_type``, or return null if invalid.

    ``from_json`` stops after the first value and ignores the rest. To reject trailing content,
    the text is wrapped in an outer document that must be parsed to the end.
    """
    wrapped = F.concat(F.lit('[{"values":['), text, F.lit('],"complete":true}]'))
    wrapper_schema = f"array<struct<values: array<{data_type}>, complete: boolean>>"
    valid_documents = F.filter(
        F.from_json(wrapped, wrapper_schema, STRICT_JSON),
        lambda document: document["complete"] & (F.size(document["values"]) == 1),
    )
    return F.get(F.get(valid_documents, 0)["values"], 0)


def to_csv_line(fields: Column | str) -> Column:
    """Format an array of strings as one RFC 4180 record. Nulls become empty fields."""

    def escape_field(field: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(field.rlike(r'[,"\r\n]'), quoted).otherwise(field)

    return F.array_join(F.transform(fields, escape_field), ",", "")


def sanitise_folder_name(text: Column) -> Column:
    """Convert ``text`` to a portable directory name that Spark does not treat as hidden.

    Modified names are suffixed with a hash of the original to avoid collisions.
    """
    valid_pattern = rf"\A[A-Za-z0-9][A-Za-z0-9._-]{{0,{MAX_FOLDER_NAME - 1}}}\z"
    cleaned = F.regexp_replace(
        F.regexp_replace(text, r"[^A-Za-z0-9._-]", "_"), r"\A[._-]+", ""
    )
    return F.when(text.rlike(valid_pattern), text).otherwise(
        F.concat(
            F.substring(cleaned, 1, MAX_FOLDER_NAME),
            F.lit("~"),
            F.hex(F.xxhash64(text)),
        )
    )
