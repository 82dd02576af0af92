"""Test environment and helpers for end-to-end scenarios."""

from collections.abc import Callable, Mapping
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from kinledger.sources.warehouse import Warehouse
from tests.odd_inputs import BASE_TIME, make_ddl_event, lsn
from tests.support import Inputs, to_tuples


class ScenarioEnvironment:
    """An isolated input directory and warehouse for one scenario."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark, self.folder = spark, folder
        self.inputs = Inputs(folder / "in")
        self.warehouse = Warehouse(spark, str(folder / f"out_{folder.name}"))

    def log(self, changes: Mapping[int, tuple]) -> None:
        """Append to the change log. Each change is ``(table, change_type, row)``, plus an optional old row."""
        self.inputs.add(
            change_log=[
                (
                    lsn(step),
                    table,
                    change_type,
                    BASE_TIME,
                    BASE_TIME,
                    row,
                    old_row[0] if old_row else None,
                )
                for step, (table, change_type, row, *old_row) in changes.items()
            ]
        )

    def run(
        self, job: Callable[..., DataFrame], data: Inputs | None = None, **options
    ) -> list[tuple]:
        """Run a job on ``data`` (by default this environment's inputs) and return its rows as tuples."""
        return to_tuples(
            job(
                self.spark,
                (data or self.inputs).path,
                self.warehouse.root.path,
                **options,
            )
        )

    def crash(
        self, job: Callable[..., DataFrame], failing_table: str, **options
    ) -> None:
        """Simulate a crash on the job's first write to a table by creating a file at the table's directory path."""
        blocking_file = Path(self.warehouse.folder(failing_table).path)
        blocking_file.parent.mkdir(parents=True, exist_ok=True)
        blocking_file.touch(exist_ok=False)
        with pytest.raises(Exception, match=blocking_file.name):
            self.run(job, **options)
        blocking_file.unlink()

    def stored(self, table_name: str, *columns: str) -> pa.Table:
        """Read a warehouse table as an Arrow table, optionally selecting only the given columns."""
        return self.warehouse.table(table_name).read().select(*columns or "*").toArrow()


def command(table: str, statement: str, **fields: str) -> tuple:
    """Build the change log entry for a DDL statement."""
    return "public.ddl_history", "Insert", make_ddl_event(table, statement, **fields)


def make_reload_marker(table: str, action: str) -> tuple:
    """Build the change log entry that marks the start or end of reload ``r``."""
    return command(
        table,
        f"""COMMENT ON TABLE x IS 'CDC_RELOAD: {{"action":"EXPORT_{action}","export_id":"r"}}'""",
    )
