"""Quarantine changes that a job cannot process."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kinledger.sources.warehouse import Warehouse

_TEXT_COLUMNS = ("lsn", "table_name", "change_type", "reason", "row_data", "old_data")


class QuarantineTable:
    """A table of rejected changes and their rejection ``reason``, deduplicated by log position."""

    def __init__(self, warehouse: Warehouse, name: str):
        schema = ", ".join(f"{column} string" for column in _TEXT_COLUMNS)
        self._table = warehouse.table(
            f"quarantine.{name}", f"{schema}, position bigint"
        )

    def add(self, changes: DataFrame, tag: str = "") -> None:
        """Append the ``changes`` that have a non-null ``reason``, skipping any already quarantined."""
        rejected_changes = changes.filter(col("reason").isNotNull())
        self._table.append_unseen(
            rejected_changes.select(*_TEXT_COLUMNS, "position"), "position", tag
        )

    def read(self) -> DataFrame:
        """Return all quarantined changes."""
        return self._table.read().drop("position")
