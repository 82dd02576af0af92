"""Jobs that keep the file registry, table state and storage consistent."""

import logging
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from kinledger.operators.changes import integrity, registry
from kinledger.operators.changes.archive import Archive
from kinledger.operators.changes.settings import DEFAULT_EXPORT_SETTINGS, ExportSettings
from kinledger.plans.changes.source import (
    DEFAULT_CONSUMER_LSN,
    DEFAULT_NOW,
    ChangeSource,
)
from kinledger.sources.inputs import read_input
from kinledger.sources.storage import materialize
from kinledger.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

DEFAULT_RESTART_TIME = datetime(2025, 3, 11, 10, 30)
RECENT_WINDOW = timedelta(hours=1)


def registry_files_since(
    spark: SparkSession, data_dir: str, last_lsn: str = DEFAULT_CONSUMER_LSN
) -> DataFrame:
    """List the files after a consumer's last processed LSN, per table in log order with DDL before data."""
    metadata_columns = ["batch_timestamp", "file_type", "end_lsn", "row_count"]
    pending_files = ChangeSource(spark, data_dir).entries.filter(
        registry.ends_after(last_lsn)
    )
    ordered_files = registry.with_load_order(
        pending_files.select("file_path", "table_name", *metadata_columns)
    )
    return ordered_files.select(
        "file_path", "table_name", "load_order", *metadata_columns
    )


def refresh_table_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Advance each streaming table's stored LSN to match the file registry, and flag the updated tables."""
    source = ChangeSource(spark, data_dir)
    store = source.store(out_dir).adopt(table_state=source.read("table_state"))
    refreshed_state = materialize(
        registry.advance_streaming_state(
            store.table_state.read(), source.read("file_log"), now
        )
    )
    store.update_state(
        refreshed_state.filter("was_updated").select(
            "table_name", "last_streaming_lsn"
        ),
        now,
    )
    return refreshed_state


def find_resume_point(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_RESTART_TIME
) -> DataFrame:
    """Return the exporter's resume point: its highest LSN, the last LSN safe for all tables, and its latest file."""
    return registry.get_resume_point(
        read_input(spark, data_dir, "file_log"), now - RECENT_WINDOW
    )


def expire_registry_entries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
    settings: ExportSettings = DEFAULT_EXPORT_SETTINGS,
) -> DataFrame:
    """Delete entries past their retention period from the stored registry, and return the remaining entries."""
    source = ChangeSource(spark, data_dir, settings)
    registry_table = (
        source.store(out_dir).adopt(file_log=source.read("file_log")).file_log
    )
    entries = registry_table.read()
    retained_entries = registry_table.replace(
        entries.filter(~registry.is_expired(now, settings))
    )
    logger.info(
        "Removed %d expired registry entries",
        entries.filter(registry.is_expired(now, settings)).count(),
    )
    return retained_entries


def plan_file_cleanup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
    settings: ExportSettings = DEFAULT_EXPORT_SETTINGS,
) -> DataFrame:
    """Write a manifest of the files eligible for deletion: partial, unregistered or expired. Nothing is deleted."""
    source = ChangeSource(spark, data_dir, settings)
    removable_files = integrity.removable_files(
        source.read("stored_files"), source.read("file_log"), now, settings
    )
    return (
        Warehouse(spark, out_dir)
        .table("cleanup.removable_files")
        .replace(removable_files)
    )


def archive_expired_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
    retention_days: float = DEFAULT_EXPORT_SETTINGS.retention.days,
) -> DataFrame:
    """Compact expired files into a verified archive per table and day, and return a summary of its contents.

    Run this before ``expire_registry_entries``. ``cleanup.archived_files`` lists the files whose records have been read
    back and which are safe to delete; ``cleanup.held_files`` lists the corrupt files with the reason.
    """
    source = ChangeSource(
        spark,
        data_dir,
        replace(DEFAULT_EXPORT_SETTINGS, retention=timedelta(days=retention_days)),
    )
    stored_files = source.read("stored_files")
    archive = Archive(Warehouse(spark, out_dir))
    removable_files = integrity.removable_files(
        stored_files, source.read("file_log"), now, source.settings
    )
    expired_entries = materialize(
        source.entries.join(
            removable_files.filter("reason = 'expired'").drop("reason"), "file_path"
        )
    )
    archive.add(expired_entries, stored_files)
    if held_count := archive.held.read().count():
        logger.warning(
            "Held back %d expired files; they are listed in %s",
            held_count,
            archive.held.folder.path,
        )
    return archive.summary(expired_entries)


def verify_stored_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that every registered file exists in storage with the expected checksum and record count."""
    source = ChangeSource(spark, data_dir)
    return integrity.audit_storage(source.entries, source.files_to_unzip)
