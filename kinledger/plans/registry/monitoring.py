"""Jobs that compute metrics for the export monitoring dashboards."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kinledger.operators.changes import metrics, registry
from kinledger.plans.changes.source import (
    DEFAULT_CONSUMER_LSN,
    DEFAULT_NOW,
    ChangeSource,
)


def reload_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load progress: each table's mode and exported row count, plus the number of completed tables."""
    source = ChangeSource(spark, data_dir)
    return registry.compute_reload_progress(source.read("table_state"), source.entries)


def hourly_file_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly export metrics: tables, folders, files, reloads and folder sizes."""
    source = ChangeSource(spark, data_dir)
    return metrics.compute_hourly_metrics(source.entries, source.read("stored_files"))


def compression_by_file_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the compression ratio per export file type, using only files with a valid checksum."""
    source = ChangeSource(spark, data_dir)
    return metrics.compute_compression_ratios(source.entries, source.files_to_unzip)


def table_export_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-table metrics: mode, last batch and reload, folders, average batch size and pending changes."""
    source = ChangeSource(spark, data_dir)
    return metrics.compute_table_metrics(
        source.read("table_state"),
        source.entries,
        source.read("stored_files"),
        source.log,
    )


def export_health_summary(
    spark: SparkSession,
    data_dir: str,
    last_lsn: str = DEFAULT_CONSUMER_LSN,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Summarise exporter health in one row: current batch, active tables and reloads, storage and consumer backlog."""
    source = ChangeSource(spark, data_dir)
    stored_files, table_state, operations = map(
        source.read, ("stored_files", "table_state", "reload_operations")
    )
    return metrics.summarise_health(
        source.entries, stored_files, table_state, operations, last_lsn, now
    )
