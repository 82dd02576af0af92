"""File registry queries, and the state updates and startup plans derived from them."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    row_number,
    struct,
    when,
)

from kinledger.functions.clock import timestamp_ntz_lit
from kinledger.functions.counting import zero_if_null
from kinledger.functions.lsn import position_to_lsn, lsn_to_position
from kinledger.operators.changes.log import FOLDER_KEY, folder_label
from kinledger.operators.changes.settings import (
    RELOADING,
    STREAMING,
    ExportSettings,
    StartupMode,
)
from kinledger.operators.keyed import last_per_key
from kinledger.operators.sequence import with_sequence_columns
from kinledger.sources.storage import materialize

# File types, in the order a consumer loads files that end at the same position.
DDL, FULL_RELOAD, CHANGES = FILE_TYPES = ("ddl", "full_reload", "streaming")


def is_file_type(*file_types: str) -> Column:
    """Check whether a registry entry has one of the given file types."""
    return col("file_type").isin(*file_types)


def ends_after(lsn: str) -> Column:
    """Check whether a registry entry's ``end_lsn`` is greater than ``lsn``."""
    return lsn_to_position("end_lsn") > lsn_to_position(lit(lsn))


def is_expired(now: datetime, settings: ExportSettings) -> Column:
    """Check whether a registry entry is past the retention period. Entries with a null ``created_at`` never expire."""
    return coalesce(
        col("created_at") < timestamp_ntz_lit(now - settings.retention), lit(False)
    )


def get_latest_entries(file_log: DataFrame) -> DataFrame:
    """Deduplicate the registry by file path, keeping the latest entry."""
    return last_per_key(file_log, ["file_path"], ["file_id"])


def get_streamed_positions(file_log: DataFrame) -> DataFrame:
    """Return the highest end position of each table's change files as ``registered``."""
    return (
        file_log.filter(is_file_type(CHANGES))
        .groupBy("table_name")
        .agg(F.max(lsn_to_position("end_lsn")).alias("registered"))
    )


def with_load_order(entries: DataFrame) -> DataFrame:
    """Add ``load_order``, which numbers each table's entries by position, with DDL before data files on ties."""
    type_rank = array_position(lit(list(FILE_TYPES)), col("file_type"))
    ranked_entries = materialize(
        entries.withColumns(
            {"position": lsn_to_position("end_lsn"), "type_rank": type_rank}
        )
    )
    sort_columns = ["position", "type_rank", "file_path"]
    return with_sequence_columns(
        ranked_entries, ["table_name"], sort_columns, totals={"load_order": lit(1)}
    ).drop("position", "type_rank")


def summarise_folders(entries: DataFrame) -> DataFrame:
    """Aggregate entries to one row per folder and file type. Each row carries its folder's highest ``end_lsn``."""
    stats_by_type = entries.groupBy(*FOLDER_KEY, "file_type").agg(
        F.sum("row_count").alias("row_count"),
        F.max(lsn_to_position("end_lsn")).alias("position"),
    )
    folder_window = Window.partitionBy(FOLDER_KEY)
    return stats_by_type.select(
        *FOLDER_KEY,
        "file_type",
        folder_label().alias("folder"),
        "row_count",
        position_to_lsn(F.max("position").over(folder_window)).alias("end_lsn"),
        bool_or(is_file_type(DDL)).over(folder_window).alias("has_ddl"),
    )


def advance_streaming_state(
    state: DataFrame, file_log: DataFrame, now: datetime
) -> DataFrame:
    """Advance each streaming table in ``state`` to its registered position; ``was_updated`` flags the changed rows."""
    is_registry_ahead = coalesce(
        col("registered") > lsn_to_position("last_streaming_lsn"),
        col("registered").isNotNull(),
    )
    joined = state.join(get_streamed_positions(file_log), "table_name", "left")
    flagged = joined.withColumn(
        "was_updated", (col("current_mode") == STREAMING) & is_registry_ahead
    )
    was_updated = col("was_updated")
    return flagged.withColumns(
        {
            "last_streaming_lsn": when(
                was_updated, position_to_lsn(col("registered"))
            ).otherwise(col("last_streaming_lsn")),
            "updated_at": when(was_updated, timestamp_ntz_lit(now)).otherwise(
                col("updated_at")
            ),
        }
    ).drop("registered")


def get_resume_point(file_log: DataFrame, recency_cutoff: datetime) -> DataFrame:
    """Return the exporter's resume point as one row. The last batch may lack tables, so ``safe_lsn`` excludes it."""
    position = lsn_to_position("end_lsn")
    streamed_batch = when(is_file_type(CHANGES), col("batch_timestamp"))
    recent_file = when(
        col("created_at") > timestamp_ntz_lit(recency_cutoff),
        struct("created_at", "file_id", "file_path"),
    )
    last_batch = file_log.agg(F.max(streamed_batch)).scalar()
    flagged = file_log.withColumn("in_last_batch", streamed_batch == last_batch)
    return flagged.agg(
        position_to_lsn(F.max(position)).alias("highest_lsn"),
        F.max(streamed_batch).alias("last_batch"),
        count_distinct(when(col("in_last_batch"), col("table_name"))).alias(
            "last_batch_tables"
        ),
        position_to_lsn(F.max(when(~col("in_last_batch"), position))).alias("safe_lsn"),
        F.max(recent_file)["file_id"].alias("recent_file_id"),
        F.max(recent_file)["file_path"].alias("recent_file_path"),
    )


def build_startup_plans(
    tables: DataFrame,
    state: DataFrame,
    file_log: DataFrame,
    modes: Sequence[StartupMode],
) -> DataFrame:
    """Return the ``next_action`` per startup mode and table, with the LSN to stream from or the reload order."""
    startup_mode = col("startup_mode")
    action = col("next_action")
    current_mode = col("current_mode")
    action_expr = (
        when(startup_mode == StartupMode.FORCE_RELOAD, "reload")
        .when(
            (startup_mode == StartupMode.STREAMING_ONLY) | (current_mode == STREAMING),
            "stream",
        )
        .when(current_mode == RELOADING, "recover")
        .otherwise("reload")
    )
    plans = (
        tables.join(state, "table_name", "left")
        .join(get_streamed_positions(file_log), "table_name", "left")
        .withColumn(
            "startup_mode", explode(lit([StartupMode(mode).value for mode in modes]))
        )
        .withColumn("next_action", action_expr)
    )
    size_window = Window.partitionBy(startup_mode, action).orderBy(
        asc_nulls_last("size_bytes"), "table_name"
    )
    return plans.select(
        startup_mode,
        "table_name",
        action,
        when(action == "stream", position_to_lsn(col("registered"))).alias("after_lsn"),
        when(action == "reload", row_number().over(size_window)).alias("reload_order"),
    )


def compute_reload_progress(state: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each table's mode, its exported row count if it is reloading, and the overall table counts."""
    mode = col("current_mode")
    entries_by_reload = entries.filter(is_file_type(FULL_RELOAD)).groupBy(
        "table_name", col("end_lsn").alias("reload_start_lsn")
    )
    table_counts = struct(
        count("*").alias("total_tables"),
        count_if(mode == STREAMING).alias("completed_tables"),
        count_if(mode.isin(STREAMING, RELOADING)).alias("active_tables"),
    )
    progress = state.join(
        entries_by_reload.agg(F.sum("row_count").alias("rows")),
        ["table_name", "reload_start_lsn"],
        "left",
    )
    return progress.withColumn("counts", state.agg(table_counts).scalar()).select(
        "table_name",
        mode,
        when(mode == RELOADING, zero_if_null("rows")).alias("exported_rows"),
        "counts.*",
    )
