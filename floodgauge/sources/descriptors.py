"""Task descriptors: one JSON object per file that tells the scheduler how to run a task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodgauge.functions.text import parse_megabytes, parse_strict_json
from floodgauge.functions.votes import null_as_false
from floodgauge.schemas import DESCRIPTOR_FIELDS, column_names
from floodgauge.sources.checked import Checked
from floodgauge.sources.lab_files import DESCRIPTOR, filter_by_kind


def read_descriptors(files: DataFrame) -> Checked:
    """Parse and validate descriptors, renaming ``id`` to ``task``. Unknown fields are ignored.

    A descriptor requires non-empty strings for ``id`` and ``dockerimage`` and a whole number of
    megabytes, quoted or not, for ``mem``.
    """
    body = F.col("body")

    def is_invalid_string(field: str) -> Column:
        is_string = F.schema_of_variant(F.col("typed")[field]) == "STRING"
        return ~null_as_false(is_string & (F.col("parsed")[field] != ""))

    reason = (
        F.when(F.col("parsed").isNull(), "not_a_json_object")
        .when(is_invalid_string("id"), "bad_id")
        .when(is_invalid_string("dockerimage"), "bad_dockerimage")
        .when(parse_megabytes(F.col("parsed.mem")).isNull(), "bad_mem")
    )
    validated = (
        filter_by_kind(files, DESCRIPTOR)
        .withColumn(
            "parsed", parse_strict_json(body, f"struct<id string, {DESCRIPTOR_FIELDS}>")
        )
        .withColumn("typed", F.from_json(body, "id variant, dockerimage variant"))
        .withColumn("reason", reason)
    )
    rows = validated.select(
        "file_id", "file_name", "modified_at", "body", "reason", "parsed.*"
    )
    columns = ["file_id", "modified_at", "task", *column_names(DESCRIPTOR_FIELDS)]
    return Checked(
        rows.withColumnRenamed("id", "task"), columns, ["file_id", "file_name", "body"]
    )
