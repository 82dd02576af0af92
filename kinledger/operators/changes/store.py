"""Storage for an export: a base folder of data files and the three registry tables that track them."""

from collections.abc import Sequence
from datetime import datetime
from secrets import token_hex

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, struct, when, xxhash64

from kinledger.functions.clock import timestamp_ntz_lit, utc_now
from kinledger.operators.changes.registry import build_startup_plans
from kinledger.operators.changes.rules import ChangeRuleSet
from kinledger.operators.changes.settings import ExportSettings, StartupMode
from kinledger.operators.frames import create_literal_df
from kinledger.session import map_concurrently
from kinledger.sources.inputs import EXPORT_FILES, SCHEMAS, WAREHOUSE_TABLE_NAMES
from kinledger.sources.storage import Folder
from kinledger.sources.warehouse import Warehouse

# Maps each registry table to its unique key column.
REGISTRY_TABLES = {
    "file_log": "file_path",
    "table_state": "table_name",
    "reload_operations": "export_id",
}

# Number of interleaved sequences used to generate file IDs, so that no single task has to number all files.
ID_SEQUENCES = 64

# Marker file written once a table has been imported, so that rows that expire later are not imported again.
_ADOPTED = "_ADOPTED"


class ExportStore:
    """Manages the files and registry of one export. A file is part of the export only once it is registered."""

    def __init__(self, warehouse: Warehouse, settings: ExportSettings):
        self.warehouse = warehouse
        self.settings = settings
        self.base = Folder(
            warehouse.spark, settings.base_path or (warehouse.root / EXPORT_FILES).path
        )
        self.file_log, self.table_state, self.reload_operations = (
            warehouse.table(WAREHOUSE_TABLE_NAMES[name], SCHEMAS[name])
            for name in REGISTRY_TABLES
        )

    def adopt(self, **source_dfs: DataFrame) -> "ExportStore":
        """Import each named table from a previous registry once, skipping rows whose key already exists."""
        map_concurrently(source_dfs, lambda name: self._adopt(name, source_dfs[name]))
        return self

    def open(self) -> "ExportStore":
        """Check that the base folder is writable and create any missing registry tables."""
        self.base.require_writable("export's base path")
        map_concurrently(
            (getattr(self, name) for name in REGISTRY_TABLES),
            lambda table: table.create(table.read()),
        )
        return self

    def salt(self) -> str:
        """Return the masking salt. If none is configured, a random one is generated once and saved in the warehouse."""
        if self.settings.salt:
            return self.settings.salt
        salt_df = create_literal_df(
            self.warehouse.spark, [(token_hex(32),)], "salt string"
        )
        return (
            self.warehouse.table("secrets.mask_salt", salt_df.schema)
            .create(salt_df)
            .first()
            .salt
        )

    def rulebook(self, tables: DataFrame, schema_versions: DataFrame) -> ChangeRuleSet:
        """Return the export's rule set, bound to the given tables and schema versions."""
        return ChangeRuleSet(
            self.settings.rules,
            tables,
            schema_versions,
            self.salt() if self.settings.rules else "",
        )

    def start(
        self, tables: DataFrame, modes: Sequence[StartupMode] = (StartupMode.AUTO,)
    ) -> DataFrame:
        """Open the export and build a startup plan for each table and mode. This is the exporter's entry point."""
        self.open()
        return build_startup_plans(
            tables, self.table_state.read(), self.file_log.read(), modes
        )

    def register(
        self, files: DataFrame, removed_files: DataFrame | None = None, tag: str = ""
    ) -> None:
        """Atomically add the written ``files`` to the registry and remove ``removed_files`` by ``file_id``."""
        sequence_id = pmod(xxhash64("file_path"), lit(ID_SEQUENCES))
        row_number = (
            F.row_number()
            .over(Window.partitionBy(sequence_id).orderBy("file_path"))
            .cast("bigint")
        )
        entries = files.withColumn(
            "file_id", row_number * ID_SEQUENCES - sequence_id
        ).withColumns(
            {
                "file_id": col("file_id") + self._last_file_id(),
                "created_at": timestamp_ntz_lit(utc_now()),
            }
        )
        self.file_log.amend(
            entries.select(self.file_log.read().columns), removed_files, tag
        )

    def update_state(self, updates: DataFrame, now: datetime | None = None) -> None:
        """Upsert table state by ``table_name``. Columns missing from ``updates`` keep their existing values."""
        state, updates = self.table_state.read(), updates.withColumn(
            "updated_at", timestamp_ntz_lit(now or utc_now())
        )
        merged = state.join(
            updates.select("table_name", struct("*").alias("new")), "table_name", "full"
        )
        updated_columns = {
            name: when(col("new").isNull(), col(name)).otherwise(col("new")[name])
            for name in updates.columns
        }
        self.table_state.replace(
            merged.withColumns(updated_columns).select(state.columns)
        )

    def set_mode(
        self, tables: DataFrame, mode: str, now: datetime | None = None
    ) -> None:
        """Set the current mode of ``tables`` and clear their reload state."""
        cleared_reload = dict.fromkeys(
            ("reload_export_id", "reload_start_lsn"), lit(None).cast("string")
        )
        table_names = tables.select("table_name").distinct()
        self.update_state(
            table_names.withColumns({"current_mode": lit(mode), **cleared_reload}), now
        )

    def _adopt(self, name: str, df: DataFrame) -> None:
        table = getattr(self, name)
        if table.folder.find(_ADOPTED):
            return
        if table.exists():
            df = df.join(table.read(), REGISTRY_TABLES[name], "left_anti").select(
                df.columns
            )
            if "file_id" in df.columns:
                df = df.withColumn("file_id", col("file_id") + self._last_file_id())
        table.append(df)
        table.folder.write_text(_ADOPTED, "")

    def _last_file_id(self) -> Column:
        return self.file_log.read().agg(coalesce(F.max("file_id"), lit(0))).scalar()
