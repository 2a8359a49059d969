"""The result of a validating reader, in which every input row is either accepted or rejected."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodgauge.workspace import store_pass


@dataclass(frozen=True)
class Checked:
    """Parsed ``rows`` with a ``reason`` on the invalid ones. Unpacks as ``(accepted, rejected)``.

    Both DataFrames are derived from ``rows``, so caching it avoids parsing the input twice.
    """

    rows: DataFrame
    columns: Sequence[str]
    fault_columns: Sequence[str]

    @property
    def accepted(self) -> DataFrame:
        """The rows that passed validation."""
        return self.rows.where(F.isnull("reason")).select(*self.columns)

    @property
    def rejected(self) -> DataFrame:
        """The rows that failed validation, with their source and rejection ``reason``."""
        return self.rows.where(F.isnotnull("reason")).select(
            *self.fault_columns, "reason"
        )

    def stored(self) -> "Checked":
        """Return a copy materialized in the shared folder, so the input is parsed only once."""
        required_columns = dict.fromkeys([*self.columns, *self.fault_columns, "reason"])
        return replace(self, rows=store_pass(self.rows.select(*required_columns)))

    def __iter__(self) -> Iterator[DataFrame]:
        return iter((self.accepted, self.rejected))
