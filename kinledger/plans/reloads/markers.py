"""Jobs that process reload start and end markers and maintain the reload registry."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kinledger.functions.clock import timestamp_ntz_lit
from kinledger.operators.changes import reloads
from kinledger.operators.changes.settings import DEFAULT_EXPORT_SETTINGS, ExportSettings
from kinledger.plans.changes.source import DEFAULT_NOW, ChangeSource


def detect_reload_markers(
    spark: SparkSession,
    data_dir: str,
    settings: ExportSettings = DEFAULT_EXPORT_SETTINGS,
) -> DataFrame:
    """Parse full reload start and end markers from table comments in the log, ignoring malformed markers."""
    return reloads.reload_markers(
        ChangeSource(spark, data_dir, settings).ddl, settings
    ).drop("position")


def merge_reload_operations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ExportSettings = DEFAULT_EXPORT_SETTINGS,
) -> DataFrame:
    """Pair start and end markers, and upsert them into the stored reload registry, which is seeded from the input."""
    source = ChangeSource(spark, data_dir, settings)
    operations_table = (
        source.store(out_dir)
        .adopt(reload_operations=source.read("reload_operations"))
        .reload_operations
    )
    return operations_table.replace(
        reloads.merged_operations(operations_table.read(), source.markers)
    )


def validate_reload_markers(
    spark: SparkSession,
    data_dir: str,
    settings: ExportSettings = DEFAULT_EXPORT_SETTINGS,
) -> DataFrame:
    """Validate marker pairs, flagging unmatched end markers, end markers on the wrong table, and duplicates."""
    source = ChangeSource(spark, data_dir, settings)
    classified_markers = reloads.classify_markers(source.markers, source.reloads)
    return classified_markers.select(
        "lsn", "table_name", "marker_action", "export_id", "verdict"
    )


def unfinished_reloads(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_NOW,
    settings: ExportSettings = DEFAULT_EXPORT_SETTINGS,
) -> DataFrame:
    """List the reloads without an end marker, how long they have been open, and any reload that superseded them."""
    return reloads.get_active_reloads(
        ChangeSource(spark, data_dir, settings).reloads, timestamp_ntz_lit(now)
    )


def concurrent_reloads(
    spark: SparkSession,
    data_dir: str,
    settings: ExportSettings = DEFAULT_EXPORT_SETTINGS,
) -> DataFrame:
    """Report reload concurrency, and count overlapping reloads of the same table, which are not allowed."""
    return reloads.count_overlaps(ChangeSource(spark, data_dir, settings).reloads)
