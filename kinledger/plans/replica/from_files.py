"""Export consumer jobs that load registered files and rebuild tables from them."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from kinledger.functions.csv_text import csv_record
from kinledger.operators.changes.consumer import FileLoader, rebuild_tables
from kinledger.operators.changes.mirror import Mirror
from kinledger.operators.changes.settings import (
    DEFAULT_EXPORT_SETTINGS,
    LOSSLESS_EXPORT_SETTINGS,
    ExportSettings,
    StartupMode,
)
from kinledger.plans.changes.source import (
    DEFAULT_CONSUMER_LSN,
    DEFAULT_SNAPSHOT_TIME,
    ChangeSource,
)
from kinledger.plans.export.exporter import LOG_START_LSN, update_export
from kinledger.sources.warehouse import Warehouse


def ingest_registered_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    last_lsn: str = DEFAULT_CONSUMER_LSN,
) -> DataFrame:
    """Verify the registered files after ``last_lsn``, load each into its target table, and return this run's records."""
    source = ChangeSource(spark, data_dir)
    records = FileLoader(Warehouse(spark, out_dir)).load(
        source.entries, source.read("stored_files"), last_lsn
    )
    return records.select(
        "file_path",
        "record_no",
        "table_name",
        "file_type",
        "lsn",
        "change_type",
        "commit_ts",
        _cell_text(),
    )


def rebuild_tables_from_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ExportSettings = DEFAULT_EXPORT_SETTINGS,
) -> DataFrame:
    """Rebuild each table using only the export: its latest completed full reload plus subsequent change files."""
    source = ChangeSource(spark, data_dir, settings)
    operations = source.read("reload_operations")
    stored_files = source.read("stored_files")
    rebuilt_df = rebuild_tables(
        Warehouse(spark, out_dir),
        source.tables,
        operations,
        source.entries,
        stored_files,
    )
    return rebuilt_df.select(
        "table_name", "row_key", _cell_text(), col("lsn").alias("last_lsn")
    )


def mirror_through_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    exported_at: datetime = DEFAULT_SNAPSHOT_TIME,
    settings: ExportSettings = LOSSLESS_EXPORT_SETTINGS,
) -> DataFrame:
    """Update the export, then refresh a typed mirror of every table using only the export's registry and files.

    Returns each mirrored row as a CSV record in its table's latest schema. ``base_lsn`` is the LSN of the table's
    base reload or snapshot, and ``last_lsn`` is the LSN of the latest change to the row since then.
    """
    source = ChangeSource(spark, data_dir, replace(settings, replayable=True))
    store = source.store(out_dir)
    update_export(source, store, StartupMode.AUTO, exported_at, LOG_START_LSN)
    mirror_df = Mirror(store.warehouse).update(
        store.reload_operations.read(), store.file_log.read(), store.base
    )
    header = array_join("names", ",").alias("header")
    record = csv_record(col("cells")).alias("csv_record")
    return mirror_df.select(
        "table_name", "row_key", header, record, "base_lsn", "last_lsn"
    )


def _cell_text() -> Column:
    return array_join("cells", "|", "").alias("cell_text")
