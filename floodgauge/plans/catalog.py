"""Registry for looking up reports and their reference SQL by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame, SparkSession

from floodgauge.plans import (
    control,
    files,
    ground_truth,
    learning,
    runs,
    series,
    service,
    streams,
    traffic,
    zones,
)

Report = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    control,
    series,
    files,
    runs,
    ground_truth,
    traffic,
    service,
    zones,
    streams,
    learning,
)

REPORTS: dict[str, Report] = {
    name: member
    for topic in TOPICS
    for name, member in vars(topic).items()
    if inspect.isfunction(member)
    and member.__module__ == topic.__name__
    and name[0] != "_"
}


def get_report_sql(name: str) -> str | None:
    """Return a report's DuckDB reference query, or None if it has no SQL equivalent."""
    module = f"{REPORTS[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )
