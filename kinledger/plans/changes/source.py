"""Input tables and derived DataFrames shared by the CDC jobs."""

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from kinledger.operators.changes.ddl import extract_ddl_events
from kinledger.operators.changes.full_export import Reloader
from kinledger.operators.changes.log import (
    filter_by_tables,
    with_position_and_batch,
    get_tables_in_scope,
)
from kinledger.operators.changes.registry import get_latest_entries
from kinledger.operators.changes.reloads import merged_operations, reload_markers
from kinledger.operators.changes.schemas import schema_versions
from kinledger.operators.changes.settings import DEFAULT_EXPORT_SETTINGS, ExportSettings
from kinledger.operators.changes.store import ExportStore
from kinledger.operators.frames import ensure_min_partitions
from kinledger.sources.inputs import read_input, stream_input
from kinledger.sources.storage import materialize
from kinledger.sources.warehouse import Warehouse

# Fixed defaults keep jobs that depend on a timestamp or LSN reproducible. A scheduler passes its own values.
DEFAULT_SNAPSHOT_TIME = datetime(2025, 3, 11, 10)
DEFAULT_NOW = datetime(2025, 3, 11, 12)
DEFAULT_CONSUMER_LSN = "800/0"


@dataclass(frozen=True)
class ChangeSource:
    """A replicated database, read from the input tables: catalog, snapshot, change log and export registry."""

    spark: SparkSession
    data_dir: str
    settings: ExportSettings = DEFAULT_EXPORT_SETTINGS

    def read(self, table_name: str) -> DataFrame:
        """Read an input table."""
        return read_input(self.spark, self.data_dir, table_name)

    def stream(self) -> DataFrame:
        """Read the change log as a stream, adding position and batch columns."""
        return with_position_and_batch(
            stream_input(self.spark, self.data_dir, "change_log"), self.settings
        )

    def read_log(self) -> DataFrame:
        """Read the current contents of the change log, adding position and batch columns."""
        return with_position_and_batch(self.read("change_log"), self.settings)

    def store(self, out_dir: str | None) -> ExportStore:
        """Return the export store for the warehouse at ``out_dir``."""
        return ExportStore(Warehouse(self.spark, out_dir), self.settings)

    def reloader(self, store: ExportStore) -> Reloader:
        """Create a :class:`Reloader` that reloads this database's tables into ``store``."""
        return Reloader(store, self.tables, self.snapshot, self.read_log)

    @cached_property
    def tables(self) -> DataFrame:
        """The catalog rows of the tables in scope."""
        return get_tables_in_scope(self.read("source_tables"), self.settings)

    @cached_property
    def log(self) -> DataFrame:
        """The full change log, with position and batch columns."""
        return self.read_log()

    @cached_property
    def changes(self) -> DataFrame:
        """The change log rows for tables in scope, including redelivered duplicates."""
        return filter_by_tables(self.log, self.tables).select(self.log.columns)

    @cached_property
    def log_to_parse(self) -> DataFrame:
        """:attr:`log` with a minimum partition count, for jobs that parse every payload before their first shuffle."""
        return with_position_and_batch(
            ensure_min_partitions(self.read("change_log")), self.settings
        )

    @cached_property
    def snapshot(self) -> DataFrame:
        """The initial snapshot of the source tables, before any changes are applied."""
        return ensure_min_partitions(self.read("source_rows"))

    @cached_property
    def files_to_unzip(self) -> DataFrame:
        """The stored files with a minimum partition count, for jobs that decompress them."""
        return ensure_min_partitions(self.read("stored_files"))

    @cached_property
    def ddl(self) -> DataFrame:
        """The DDL events in the change log."""
        return extract_ddl_events(self.log, self.settings)

    @cached_property
    def versions(self) -> DataFrame:
        """The schema version history of the tables in scope."""
        return schema_versions(self.tables, self.ddl)

    @cached_property
    def markers(self) -> DataFrame:
        """The reload markers in the change log."""
        return materialize(reload_markers(self.ddl, self.settings))

    @cached_property
    def reloads(self) -> DataFrame:
        """The registry's reload operations, merged with the reload markers."""
        return materialize(
            merged_operations(self.read("reload_operations"), self.markers)
        )

    @cached_property
    def entries(self) -> DataFrame:
        """The latest file registry entry for each path."""
        return get_latest_entries(self.read("file_log"))
