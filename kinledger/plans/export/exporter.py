"""Exporter lifecycle jobs: startup, initial load, streaming and recovery."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, array_join, col, count, size, when

from kinledger.functions.clock import timestamp_ntz_lit
from kinledger.functions.counting import total
from kinledger.functions.lsn import position_to_lsn, lsn_to_position
from kinledger.operators.changes.full_export import export_snapshot
from kinledger.operators.changes.loading import (
    extract_file_records,
    read_files,
    read_verified_records,
)
from kinledger.operators.changes.log import folder_label, filter_by_tables
from kinledger.operators.changes.registry import (
    CHANGES,
    FULL_RELOAD,
    get_latest_entries,
    summarise_folders,
    is_file_type,
)
from kinledger.operators.changes.settings import (
    DEFAULT_EXPORT_SETTINGS,
    LOSSLESS_EXPORT_SETTINGS,
    STREAMING,
    ExportSettings,
    StartupMode,
)
from kinledger.operators.changes.store import REGISTRY_TABLES, ExportStore
from kinledger.operators.frames import materialise_small_df
from kinledger.plans.changes.source import (
    DEFAULT_NOW,
    DEFAULT_SNAPSHOT_TIME,
    ChangeSource,
)
from kinledger.sources.export_reader import list_stored_files
from kinledger.sources.storage import materialize
from kinledger.streaming.exporter import ChangeExporter
from kinledger.streaming.recovery import CrashRecovery
from kinledger.streaming.reloads import ReloadSupervisor

LOG_START_LSN = "0/0"


def start_exporter(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    modes: tuple[StartupMode, ...] = tuple(StartupMode),
    settings: ExportSettings = DEFAULT_EXPORT_SETTINGS,
) -> DataFrame:
    """Initialise the base path and registry, and report each table's action (reload, recover or stream) per startup mode.

    If the warehouse has no registry, it is seeded from the inputs. :func:`run_exporter` executes the plan for one mode.
    """
    source = ChangeSource(spark, data_dir, settings)
    store = source.store(out_dir).adopt(
        file_log=source.read("file_log"), table_state=source.read("table_state")
    )
    return store.start(source.tables, modes)


def export_initial_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    exported_at: datetime = DEFAULT_SNAPSHOT_TIME,
    snapshot_lsn: str = LOG_START_LSN,
    settings: ExportSettings = DEFAULT_EXPORT_SETTINGS,
) -> DataFrame:
    """Run a full export of every table in scope, register the files, and switch the tables to streaming.

    Tables are exported in groups by size, smallest first, and a rerun skips tables that have already completed. The
    reported counts come from reading the registered files back as a consumer would.
    """
    source = ChangeSource(spark, data_dir, settings)
    store = source.store(out_dir)
    plan_df = store.start(source.tables, [StartupMode.FORCE_RELOAD])
    is_current_load = (col("batch_timestamp") == timestamp_ntz_lit(exported_at)) & (
        col("end_lsn") == snapshot_lsn
    )
    registered_df = store.file_log.read().filter(
        is_file_type(FULL_RELOAD) & is_current_load
    )
    completed_df = (
        store.table_state.read()
        .filter(col("current_mode") == STREAMING)
        .join(registered_df, "table_name", "semi")
    )
    pending_df = materialise_small_df(
        source.tables.join(completed_df, "table_name", "left_anti")
    )
    export_snapshot(
        store, pending_df, source.read("source_rows"), snapshot_lsn, exported_at
    )

    entries_df = get_latest_entries(
        store.file_log.read().filter(is_file_type(FULL_RELOAD) & is_current_load)
    )
    null_cell_count = size("cells") - size(array_compact("cells"))
    exported_counts_df = (
        extract_file_records(
            read_files(
                materialize(entries_df),
                list_stored_files(store.base, f"{FULL_RELOAD}-*"),
            )
        )
        .groupBy("table_name")
        .agg(count("*").alias("row_count"), F.sum(null_cell_count).alias("null_cells"))
    )
    report_df = (
        source.tables.withColumn("batch_timestamp", timestamp_ntz_lit(exported_at))
        .join(plan_df, "table_name")
        .join(store.table_state.read(), "table_name")
        .join(exported_counts_df, "table_name", "left")
    )
    return report_df.select(
        "table_name",
        col("reload_order").alias("export_order"),
        folder_label().alias("folder"),
        array_join("column_defs.column_name", ",").alias("header"),
        "row_count",
        "null_cells",
        "current_mode",
    ).fillna(0)


def export_change_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ExportSettings = DEFAULT_EXPORT_SETTINGS,
) -> DataFrame:
    """Stream all changes to gzip CSV and DDL files per table and batch, register each file once, and return a summary."""
    source = ChangeSource(spark, data_dir, settings)
    exporter = ChangeExporter(
        source.store(out_dir).open(),
        source.tables,
        source.read_log,
        respect_modes=False,
    )
    return summarise_folders(exporter.follow(source.stream()))


def resume_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ExportSettings = DEFAULT_EXPORT_SETTINGS,
) -> DataFrame:
    """Resume an export that stopped mid-batch and summarise the new registry entries.

    Each table resumes from its own registered position, because the global maximum would skip tables that
    the interrupted batch never reached. Changes are exported only while their table is in streaming mode.
    """
    source = ChangeSource(spark, data_dir, settings)
    store = source.store(out_dir).adopt(
        file_log=source.read("file_log"), table_state=source.read("table_state")
    )
    exporter = ChangeExporter(
        store.open(), source.tables, source.read_log, respect_modes=True
    )
    return summarise_folders(exporter.follow(source.stream()))


def restart_after_crash(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
    settings: ExportSettings = DEFAULT_EXPORT_SETTINGS,
) -> DataFrame:
    """Close reloads left active by a crash, re-exporting the corrupt ones, and then resume the stream.

    The registry is seeded from the inputs, and files orphaned by a restarted reload are listed in
    ``cleanup.abandoned_reload_files``. Reloads started by markers in the log only change table modes. The report has
    one row per table, with counts from reading back everything exported since the first restart.
    """
    source = ChangeSource(spark, data_dir, settings)
    store = (
        source.store(out_dir)
        .adopt(**{name: source.read(name) for name in REGISTRY_TABLES})
        .open()
    )
    exporter = ChangeExporter(store, source.tables, source.read_log, respect_modes=True)
    recovery = CrashRecovery(
        ReloadSupervisor(exporter, source.reloader(store), LOG_START_LSN)
    )
    recovery.settle(source.markers, source.read("stored_files"), now)
    change_files_df = exporter.follow(source.stream()).filter(is_file_type(CHANGES))

    restarted_df = materialise_small_df(
        recovery.restarted().select(
            "table_name", col("start_marker_lsn").alias("end_lsn")
        )
    )
    reload_files_df = (
        store.file_log.read()
        .filter(is_file_type(FULL_RELOAD))
        .join(restarted_df, restarted_df.columns, "left_semi")
    )
    records_df = read_verified_records(
        materialize(change_files_df.unionByName(reload_files_df)),
        list_stored_files(store.base),
    )
    row_counts_df = (
        records_df.filter(is_file_type(FULL_RELOAD))
        .groupBy(restarted_df.columns)
        .count()
    )
    restart_stats = restarted_df.join(
        row_counts_df, restarted_df.columns, "left"
    ).groupBy("table_name")
    restart_stats = restart_stats.agg(
        count("*").alias("restarted_reloads"), F.sum("count").alias("reexported_rows")
    )
    change_stats = records_df.filter(is_file_type(CHANGES)).groupBy("table_name")
    change_stats = change_stats.agg(
        count("*").alias("exported_changes"),
        position_to_lsn(F.max(lsn_to_position("lsn"))).alias("end_lsn"),
    )
    report_df = (
        exporter.tracker.state()
        .join(restart_stats, "table_name", "left")
        .join(change_stats, "table_name", "left")
    )
    return report_df.select(
        *restart_stats.columns, "exported_changes", "end_lsn", "current_mode"
    ).fillna(0)


def run_exporter(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    mode: StartupMode = StartupMode.AUTO,
    exported_at: datetime = DEFAULT_SNAPSHOT_TIME,
    snapshot_lsn: str = LOG_START_LSN,
    settings: ExportSettings = LOSSLESS_EXPORT_SETTINGS,
) -> DataFrame:
    """Update the warehouse's own export end to end, and report each table's action, state and file statistics.

    The startup mode is applied first: tables are fully exported or switched to streaming, and active reloads with
    corrupt files are re-exported. The stream then exports new changes and any reloads started by markers.
    With the default settings, tables rebuilt from the files match the source regardless of how the log is delivered.
    """
    source = ChangeSource(spark, data_dir, settings)
    store = source.store(out_dir)
    plan_df, _ = update_export(source, store, mode, exported_at, snapshot_lsn)

    def sum_row_counts(file_type: str) -> Column:
        return total(when(is_file_type(file_type), col("row_count")))

    files_by_table = get_latest_entries(store.file_log.read()).groupBy("table_name")
    totals_df = files_by_table.agg(
        count("*").alias("file_count"),
        sum_row_counts(FULL_RELOAD).alias("reloaded_rows"),
        sum_row_counts(CHANGES).alias("changes"),
    )
    state_df = store.table_state.read().select(
        "table_name", "current_mode", "last_streaming_lsn"
    )
    return (
        plan_df.select("table_name", "next_action")
        .join(state_df, "table_name")
        .join(totals_df, "table_name", "left")
        .fillna(0)
    )


def update_export(
    source: ChangeSource,
    store: ExportStore,
    mode: StartupMode,
    exported_at: datetime,
    snapshot_lsn: str,
) -> tuple[DataFrame, ChangeExporter]:
    """Apply a startup mode and export the change stream. Return the startup plan and the exporter."""
    plan_df = materialise_small_df(store.start(source.tables, [mode]))
    exporter = ChangeExporter(store, source.tables, source.read_log, respect_modes=True)
    supervisor = ReloadSupervisor(exporter, source.reloader(store), snapshot_lsn)

    reload_tables_df = materialise_small_df(
        filter_by_tables(source.tables, plan_df.filter(col("next_action") == "reload"))
    )
    if not reload_tables_df.isEmpty():
        supervisor.reload_now(reload_tables_df, source.read("source_rows"), exported_at)
    if mode == StartupMode.STREAMING_ONLY:
        supervisor.release(source.tables)
    else:
        supervisor.recover()
    exporter.follow(source.stream(), supervisor.keep_up, source.read("source_tables"))
    return plan_df, exporter
