"""Monitoring metrics for the export, computed from the latest file registry entries."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    length,
    lit,
    try_divide,
    when,
)

from kinledger.functions.clock import timestamp_ntz_lit, seconds_between, window_start
from kinledger.functions.counting import zero_if_null, total
from kinledger.operators.changes.integrity import checksum
from kinledger.operators.changes.log import FOLDER_KEY
from kinledger.operators.changes.registry import (
    CHANGES,
    FULL_RELOAD,
    ends_after,
    is_file_type,
    get_streamed_positions,
)
from kinledger.operators.changes.reloads import ACTIVE
from kinledger.operators.changes.settings import RELOADING, STREAMING
from kinledger.operators.frames import broadcast_if_small
from kinledger.sources.export_reader import stored_size, unzipped_length


def compute_hourly_metrics(entries: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Return hourly table, folder, file and reload counts, and the average folder size."""
    return (
        _aggregate_by_folder(entries, stored_files)
        .groupBy(window_start(col("batch_timestamp"), 60).alias("hour_start"))
        .agg(
            count_distinct("table_name").alias("table_count"),
            count("*").alias("folder_count"),
            F.sum("files").alias("file_count"),
            F.sum("change_files").alias("streaming_files"),
            count_if("has_reload").alias("reload_count"),
            avg("files").alias("files_per_folder"),
            avg("bytes").alias("bytes_per_folder"),
        )
    )


def compute_table_metrics(
    state: DataFrame, entries: DataFrame, stored_files: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return each table's mode, latest batch and reload times, folder count, average batch size and export backlog."""
    export_stats = (
        _aggregate_by_folder(entries, stored_files)
        .groupBy("table_name")
        .agg(
            F.max(when(col("change_files") > 0, col("batch_timestamp"))).alias(
                "last_streaming_at"
            ),
            F.max(when(col("has_reload"), col("batch_timestamp"))).alias(
                "last_reload_at"
            ),
            count("*").alias("folder_count"),
            avg("change_rows").alias("avg_batch_rows"),
            avg("change_bytes").alias("avg_batch_bytes"),
        )
    )
    pending_counts = (
        changes.join(
            broadcast_if_small(get_streamed_positions(entries)), "table_name", "left"
        )
        .filter(coalesce(col("position") > col("registered"), lit(True)))
        .groupBy("table_name")
        .agg(count_distinct("position").alias("pending_changes"))
    )
    tables = state.select("table_name", "current_mode").join(
        export_stats, "table_name", "full"
    )
    return tables.join(pending_counts, "table_name", "left").fillna(
        0, ["folder_count", "pending_changes"]
    )


def compute_compression_ratios(
    entries: DataFrame, stored_files: DataFrame
) -> DataFrame:
    """Return stored bytes, uncompressed bytes and compression ratio per file type, for files with a valid checksum."""
    stored_bytes = length("file_bytes").cast("bigint")
    uncompressed_bytes = unzipped_length(
        when(col("file_path").endswith(".gz"), col("file_bytes"))
    )
    file_sizes = stored_files.select(
        "file_path",
        checksum().alias("sha256_hex"),
        stored_bytes.alias("stored_bytes"),
        coalesce(uncompressed_bytes, stored_bytes).alias("raw_bytes"),
    )
    totals = (
        entries.join(file_sizes, ["file_path", "sha256_hex"])
        .groupBy("file_type")
        .agg(
            count("*").alias("file_count"),
            *(F.sum(name).alias(name) for name in ("stored_bytes", "raw_bytes"))
        )
    )
    return totals.withColumn(
        "compression_ratio", try_divide("raw_bytes", "stored_bytes")
    )


def summarise_health(
    entries: DataFrame,
    stored_files: DataFrame,
    state: DataFrame,
    operations: DataFrame,
    consumer_lsn: str,
    now: datetime,
) -> DataFrame:
    """Return a single-row health summary for a consumer that has loaded everything up to ``consumer_lsn``."""
    mode = col("current_mode")
    batch_timestamp = col("batch_timestamp")
    registry_stats = entries.agg(
        F.max(when(is_file_type(CHANGES), batch_timestamp)).alias("current_batch"),
        count_distinct(*FOLDER_KEY).alias("total_folders"),
        count("*").alias("total_files"),
        total("row_count").alias("total_rows"),
        F.min(when(ends_after(consumer_lsn), batch_timestamp)).alias(
            "oldest_unprocessed"
        ),
    )
    lag_seconds = floor(
        seconds_between(col("oldest_unprocessed"), timestamp_ntz_lit(now))
    ).cast("bigint")
    return registry_stats.select(
        "current_batch",
        state.agg(count_if(mode.isin(STREAMING, RELOADING)))
        .scalar()
        .alias("active_tables"),
        state.agg(count_if(mode == STREAMING) > 0).scalar().alias("is_ready"),
        operations.agg(count_if(col("status") == ACTIVE))
        .scalar()
        .alias("active_reloads"),
        "total_folders",
        "total_files",
        "total_rows",
        stored_files.agg(total(stored_size(stored_files))).scalar().alias("disk_bytes"),
        lag_seconds.alias("oldest_unprocessed_seconds"),
    )


def _aggregate_by_folder(entries: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Aggregate entries to one row per folder. Change file sums are null for folders without change files."""

    def sum_over_change_files(value: Column) -> Column:
        return F.sum(when(is_file_type(CHANGES), value))

    file_sizes = stored_files.select(
        "file_path", stored_size(stored_files).alias("size")
    )
    return (
        entries.join(file_sizes, "file_path", "left")
        .groupBy(FOLDER_KEY)
        .agg(
            count("*").alias("files"),
            total("size").alias("bytes"),
            bool_or(is_file_type(FULL_RELOAD)).alias("has_reload"),
            count_if(is_file_type(CHANGES)).alias("change_files"),
            sum_over_change_files(col("row_count")).alias("change_rows"),
            sum_over_change_files(zero_if_null("size")).alias("change_bytes"),
        )
    )
