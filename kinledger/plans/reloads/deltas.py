"""Jobs that track table modes and discard, apply or validate the changes made to a table during a reload."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kinledger.operators.changes import reloads
from kinledger.operators.changes.settings import DEFAULT_EXPORT_SETTINGS, ExportSettings
from kinledger.operators.sequence import with_sequence_columns
from kinledger.plans.changes.source import ChangeSource
from kinledger.sources.formats import FileFormat
from kinledger.sources.storage import materialize
from kinledger.sources.warehouse import Warehouse
from kinledger.streaming.modes import ModeTracker, discard_while_reloading


def stream_table_modes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ExportSettings = DEFAULT_EXPORT_SETTINGS,
) -> DataFrame:
    """Track each table's mode (pending, reloading or streaming), active reload and LSN from the change stream."""
    source = ChangeSource(spark, data_dir, settings)
    tracker = _create_mode_tracker(source, out_dir, "table_modes")
    tracker.follow(source.stream())
    return tracker.state().drop("updated_at")


def discard_reload_deltas(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ExportSettings = DEFAULT_EXPORT_SETTINGS,
) -> DataFrame:
    """Discard changes to reloading tables while other tables keep streaming, and return discard counts per batch."""
    source = ChangeSource(spark, data_dir, settings)
    tracker = _create_mode_tracker(source, out_dir, "discard_deltas")
    discard_while_reloading(source.stream(), tracker, source.read_log)
    return tracker.tallies()


def apply_reload_deltas(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ExportSettings = DEFAULT_EXPORT_SETTINGS,
) -> DataFrame:
    """Write the changes made during each reload, partitioned by ``export_id`` and numbered in apply order."""
    source = ChangeSource(spark, data_dir, settings)
    deltas = materialize(
        reloads.reload_deltas(
            source.log.drop("received_at", "batch_timestamp"), source.reloads
        )
    )
    sequenced_deltas = with_sequence_columns(
        deltas, ["export_id"], ["position"], totals={"apply_order": lit(1)}
    )
    columns = [
        "export_id",
        "lsn",
        "apply_order",
        "table_name",
        "change_type",
        "row_data",
    ]
    output_df = materialize(sequenced_deltas.select(*columns, "old_data", "commit_ts"))
    folder = Warehouse(spark, out_dir).new_export("reload_deltas")
    gzip_csv = FileFormat("csv", "gzip", settings.streaming_gzip_level)
    gzip_csv.write(
        output_df.sortWithinPartitions("export_id", "apply_order"), folder, "export_id"
    )
    return output_df.select(columns)


def validate_reload_deltas(
    spark: SparkSession,
    data_dir: str,
    settings: ExportSettings = DEFAULT_EXPORT_SETTINGS,
) -> DataFrame:
    """Compare the number of changes made during each reload with its exported row count."""
    source = ChangeSource(spark, data_dir, settings)
    return reloads.summarise_deltas(source.log, source.reloads, source.markers)


def _create_mode_tracker(
    source: ChangeSource, out_dir: str | None, name: str
) -> ModeTracker:
    return ModeTracker(
        source.store(out_dir).adopt(table_state=source.read("table_state")),
        name,
        source.tables,
    )
