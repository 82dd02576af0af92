"""Validate export storage against the registry. Files are hashed in the read task; only digests are shuffled."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, sha2, when

from kinledger.functions.clock import timestamp_ntz_lit
from kinledger.operators.changes.registry import FULL_RELOAD, is_expired, is_file_type
from kinledger.operators.changes.reloads import ACTIVE, COMPLETED, apply_end_markers
from kinledger.operators.changes.settings import ExportSettings
from kinledger.operators.frames import broadcast_if_small
from kinledger.sources.export_reader import record_count, stored_size, with_file_bytes
from kinledger.sources.storage import StorageError, materialize

STATUS_OK = "ok"


def checksum() -> Column:
    """Return the SHA-256 of a stored file, in the format used by the registry."""
    return sha2("file_bytes", 256)


def with_integrity_status(entries: DataFrame, digests: DataFrame) -> DataFrame:
    """Add each entry's ``status``, given the stored files' ``actual_sha256``: missing, no_checksum, corrupt or ok."""
    digests = digests.select("file_path", "actual_sha256")
    status = _integrity_error().otherwise(STATUS_OK)
    return entries.join(digests, "file_path", "left").select(
        *entries.columns, status.alias("status")
    )


def require_intact(files: DataFrame) -> None:
    """Raise ``StorageError`` unless every file's ``status`` is ok."""
    failures = (
        files.filter(col("status") != STATUS_OK)
        .groupBy("status")
        .agg(F.count("*"), F.min("file_path"))
        .collect()
    )
    if failures:
        details = (
            f"{count} {status}, such as {path}"
            for status, count, path in sorted(failures)
        )
        raise StorageError(f"Registered files cannot be used: {'; '.join(details)}")


def audit_storage(entries: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Return the ``status``, actual checksum and actual record count of every registered or stored path."""
    num_records = record_count(
        when(col("file_path").endswith(".csv.gz"), col("file_bytes"))
    )
    file_stats = stored_files.select(
        "file_path", checksum().alias("actual_sha256"), num_records.alias("records")
    )
    actual_rows = when(col("actual_sha256") == col("sha256_hex"), col("records"))
    status = when(col("file_id").isNull(), "unregistered").otherwise(
        _integrity_error()
        .when(actual_rows != col("row_count"), "wrong_count")
        .otherwise(STATUS_OK)
    )
    return entries.join(file_stats, "file_path", "full").select(
        "file_path",
        status.alias("status"),
        "actual_sha256",
        actual_rows.alias("actual_rows"),
    )


def removable_files(
    stored_files: DataFrame,
    file_log: DataFrame,
    now: datetime,
    settings: ExportSettings,
) -> DataFrame:
    """Return the expired or orphaned files that can be deleted, with the ``reason`` and their size."""
    registered_files = file_log.groupBy("file_path").agg(
        bool_and(is_expired(now, settings)).alias("is_expired")
    )
    is_orphaned = col("is_expired").isNull() & (
        col("modified_at") < timestamp_ntz_lit(now - settings.registration_grace)
    )
    reason = (
        when(col("is_expired"), "expired")
        .when(is_orphaned & col("file_path").endswith(".tmp"), "partial")
        .when(is_orphaned, "unregistered")
    )
    files = stored_files.select(
        "file_path", "modified_at", stored_size(stored_files).alias("size_bytes")
    )
    classified_files = files.join(registered_files, "file_path", "left").select(
        "file_path", reason.alias("reason"), "size_bytes"
    )
    return classified_files.filter(col("reason").isNotNull())


def get_active_reload_files(
    operations: DataFrame, entries: DataFrame, stored_files: DataFrame
) -> DataFrame:
    """Return the registered files of each active reload (``export_id``), with their integrity ``status``."""
    active_reloads = operations.filter(col("status") == ACTIVE)
    reload_keys = broadcast_if_small(
        active_reloads.select(
            "export_id", "table_name", col("start_marker_lsn").alias("end_lsn")
        )
    )
    files = entries.filter(is_file_type(FULL_RELOAD)).join(
        reload_keys, ["table_name", "end_lsn"]
    )
    files = materialize(
        files.select("export_id", "table_name", "file_path", "sha256_hex")
    )
    digests = with_file_bytes(
        files.select("file_path").distinct(), stored_files
    ).withColumn("actual_sha256", checksum())
    return materialize(with_integrity_status(files, digests))


def recovery_decisions(
    operations: DataFrame, markers: DataFrame, files: DataFrame
) -> DataFrame:
    """Decide whether each active reload is ``complete``, can ``resume`` from its ``files``, or must ``restart``."""
    reloads = apply_end_markers(operations.filter(col("status") == ACTIVE), markers)
    counts = files.groupBy("export_id").agg(
        F.count("*").alias("file_count"),
        count_if(col("status") == STATUS_OK).alias("intact_count"),
    )
    is_completed = col("status") == COMPLETED
    decision = (
        when(is_completed, "complete")
        .when(col("file_count") == col("intact_count"), "resume")
        .otherwise("restart")
    )
    decisions = reloads.join(counts, "export_id", "left").select(
        "export_id",
        "table_name",
        "file_count",
        "intact_count",
        when(is_completed, col("end_marker_lsn")).alias("end_marker_lsn"),
        decision.alias("decision"),
    )
    return decisions.fillna(0)


def _integrity_error() -> Column:
    return (
        when(col("actual_sha256").isNull(), "missing")
        .when(col("sha256_hex").isNull(), "no_checksum")
        .when(col("actual_sha256") != col("sha256_hex"), "corrupt")
    )
