"""Rule-based export, with a reconciliation report on the exported files."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_if,
    min_by,
    when,
)

from kinledger.functions.lsn import position_to_lsn
from kinledger.functions.structs import get_map_values
from kinledger.operators.changes.loading import (
    with_keys_and_values,
    read_verified_records,
)
from kinledger.operators.changes.log import join_effective_spans
from kinledger.operators.changes.registry import (
    CHANGES,
    FULL_RELOAD,
    get_latest_entries,
    is_file_type,
)
from kinledger.operators.changes.reloads import summarise_deltas
from kinledger.operators.changes.settings import (
    LOSSLESS_EXPORT_SETTINGS,
    DeltaPolicy,
    ExportSettings,
    StartupMode,
)
from kinledger.operators.keyed import last_per_key
from kinledger.plans.changes.data import DEFAULT_RULES
from kinledger.plans.changes.source import DEFAULT_SNAPSHOT_TIME, ChangeSource
from kinledger.plans.export.exporter import LOG_START_LSN, update_export
from kinledger.sources.export_reader import list_stored_files
from kinledger.sources.storage import materialize
from kinledger.streaming.exporter import ChangeExporter

RULE_BASED_EXPORT = replace(
    LOSSLESS_EXPORT_SETTINGS, rules=DEFAULT_RULES, distinct_snapshot=True
)


def export_under_rules(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    exported_at: datetime = DEFAULT_SNAPSHOT_TIME,
    settings: ExportSettings = RULE_BASED_EXPORT,
) -> DataFrame:
    """Export the snapshot, reloads and changes with the configured rules, and return all records read back.

    ``settings`` supplies the rules, salt, file format and delta policy; the export is always replayable.
    ``cell_text`` follows the source schema at the record's LSN, so columns dropped by a rule appear as empty values.
    Per-table change counts are written to ``monitoring.export_report`` and dead letters to
    ``quarantine.unexported_changes``. The ``validate`` policy writes per-reload counts to ``monitoring.reload_deltas``.
    """
    source = ChangeSource(spark, data_dir, replace(settings, replayable=True))
    store = source.store(out_dir)
    _, exporter = update_export(
        source, store, StartupMode.AUTO, exported_at, LOG_START_LSN
    )

    entries = materialize(
        get_latest_entries(store.file_log.read()).filter(
            is_file_type(CHANGES, FULL_RELOAD)
        )
    )
    layouts = store.rulebook(source.tables, source.versions).layouts()
    records = with_keys_and_values(
        read_verified_records(entries, list_stored_files(store.base)),
        source.tables,
        layouts,
    )
    exported = materialize(_collapse_key_updates(records, source.versions))

    store.warehouse.table("monitoring.export_report").replace(
        _build_export_report(exporter, exported)
    )
    if settings.delta_policy == DeltaPolicy.VALIDATE:
        reloads = store.reload_operations.read().filter(
            col("start_marker_lsn") != LOG_START_LSN
        )
        store.warehouse.table("monitoring.reload_deltas").replace(
            summarise_deltas(source.changes, reloads, source.markers)
        )
    return exported


def _collapse_key_updates(records: DataFrame, versions: DataFrame) -> DataFrame:
    """Return one row per exported row or change, merging the two file records written for a key-changing update."""
    full_load_type = when(col("end_lsn") == LOG_START_LSN, "Snapshot").otherwise(
        "Reload"
    )
    rows = join_effective_spans(records, versions).select(
        "table_name",
        coalesce("change_type", full_load_type).alias("record_type"),
        position_to_lsn(col("position")).alias("lsn"),
        "row_key",
        array_join(
            get_map_values(col("by_id"), col("columns.column_id")), "|", ""
        ).alias("cell_text"),
        "file_type",
    )
    old_key = when(count("*") > 1, min_by("row_key", "record_type")).alias("old_key")
    changes = last_per_key(
        rows.filter(is_file_type(CHANGES)), ["lsn"], ["record_type"], old_key
    )
    combined = changes.unionByName(
        rows.filter(is_file_type(FULL_RELOAD)), allowMissingColumns=True
    )
    return combined.select(
        "table_name", "record_type", "lsn", "row_key", "old_key", "cell_text"
    )


def _build_export_report(exporter: ChangeExporter, exported: DataFrame) -> DataFrame:
    """Report each table's mode, exported row count and change counts by outcome. Unknown tables have a null mode."""
    is_full_load = col("record_type").isin("Snapshot", "Reload")
    exported_counts = exported.groupBy("table_name").agg(
        count_if(is_full_load).alias("exported_rows"),
        count_if(~is_full_load).alias("exported_changes"),
    )
    applies_deltas = exporter.store.settings.delta_policy == DeltaPolicy.APPLY
    pending_count = F.sum("pending_count")
    reload_delta_count = F.sum("discarded_count")
    counts_by_table = exporter.tracker.tallies().groupBy("table_name")
    seen_counts = counts_by_table.agg(
        (F.sum("streamed_count") + reload_delta_count + pending_count).alias(
            "seen_changes"
        ),
        (pending_count if applies_deltas else pending_count + reload_delta_count).alias(
            "discarded_changes"
        ),
    )
    dead_letter_counts = (
        exporter.dead_letters.read()
        .groupBy("table_name")
        .agg(count("*").alias("diverted_changes"))
    )

    report = exporter.tracker.state().select("table_name", "current_mode")
    for counts in (seen_counts, exported_counts, dead_letter_counts):
        report = report.join(counts, "table_name", "full")
    reconciled_count = (
        col("exported_changes") + col("discarded_changes") + col("diverted_changes")
    )
    filtered_count = when(col("current_mode").isNull(), 0).otherwise(
        col("seen_changes") - reconciled_count
    )
    return (
        report.fillna(0)
        .withColumn("filtered_changes", filtered_count)
        .drop("seen_changes")
    )
