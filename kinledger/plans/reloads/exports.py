"""Jobs that run full reloads and recover reloads interrupted by a crash."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kinledger.operators.changes import integrity, reloads
from kinledger.operators.changes.settings import (
    DEFAULT_EXPORT_SETTINGS,
    STREAMING,
    ExportSettings,
)
from kinledger.operators.frames import materialise_small_df
from kinledger.plans.changes.source import ChangeSource


def export_table_reloads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ExportSettings = DEFAULT_EXPORT_SETTINGS,
) -> DataFrame:
    """Export a table snapshot as of each new reload's start marker, and return the exported rows.

    Reloads whose files are already registered in the warehouse are skipped.
    """
    source = ChangeSource(spark, data_dir, settings)
    operations = source.read("reload_operations")
    store = source.store(out_dir).adopt(reload_operations=operations)
    new_reloads = reloads.find_new_reloads(operations, source.markers).join(
        source.tables, "table_name", "left_semi"
    )
    return source.reloader(store).run(
        materialise_small_df(
            reloads.find_reloads_without_files(new_reloads, store.file_log.read())
        ),
        source.markers,
    )


def recover_incomplete_reloads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ExportSettings = DEFAULT_EXPORT_SETTINGS,
) -> DataFrame:
    """After a crash, decide whether each active reload is complete, can resume from its files, or must restart.

    Completed reloads are closed in the stored registry and their tables return to streaming mode. Files of reloads
    that must restart are listed in ``cleanup.abandoned_reload_files``; ``run_exporter`` re-exports those reloads.
    """
    source = ChangeSource(spark, data_dir, settings)
    store = source.store(out_dir)
    operations = source.read("reload_operations")
    reload_files = integrity.get_active_reload_files(
        operations, source.entries, source.read("stored_files")
    )
    decisions_table = store.warehouse.table("cdc_registry.recovery_decisions")
    decisions = decisions_table.replace(
        integrity.recovery_decisions(operations, source.markers, reload_files)
    )

    decision_col = col("decision")
    operations_table = store.adopt(reload_operations=operations).reload_operations
    operations_table.replace(
        reloads.apply_end_markers(operations_table.read(), source.markers)
    )
    store.set_mode(decisions.filter(decision_col == "complete"), STREAMING)
    abandoned_files = reload_files.join(
        decisions.filter(decision_col == "restart"), "export_id", "left_semi"
    )
    store.warehouse.table("cleanup.abandoned_reload_files").replace(
        abandoned_files.drop("sha256_hex")
    )
    return decisions
