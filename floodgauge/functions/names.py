"""Normalization of DNS names and record types for comparison."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

ROOT = "."


def with_trailing_dot(name: Column) -> Column:
    """Append a trailing dot to ``name`` if it is missing."""
    return F.when(name.endswith("."), name).otherwise(F.concat(name, F.lit(".")))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def canonical_name(col_name: str) -> Column:
    """Ensure a trailing dot and lowercase ASCII letters for RFC 4343 name comparison."""
    return ascii_lower(with_trailing_dot(F.col(col_name)))


def absolute_name(name: Column, zone: Column) -> Column:
    """Fully qualify a zone file name: expand ``@`` and append the zone to relative names."""
    zone_suffix = F.when(zone == ROOT, zone).otherwise(F.concat(F.lit("."), zone))
    return (
        F.when(name == "@", zone)
        .when(name.endswith("."), name)
        .otherwise(F.concat(name, zone_suffix))
    )


def label_count(name: Column) -> Column:
    """Count the labels in a canonical name; the root has zero."""
    return F.when(name == ROOT, 0).otherwise(
        F.length(name) - F.length(F.replace(name, F.lit(".")))
    )


def last_labels(name: Column, count: Column) -> Column:
    """Return the last ``count`` labels of a canonical name."""
    suffix = F.call_function("substring_index", name, F.lit("."), -(count + 1))
    return F.when(count == 0, ROOT).otherwise(suffix)


def reverse_name(address: Column | str) -> Column:
    """Return the reverse DNS (PTR) name for an IPv4 address."""
    return F.concat(
        F.array_join(F.reverse(F.split(address, r"\.")), "."), F.lit(".in-addr.arpa.")
    )
