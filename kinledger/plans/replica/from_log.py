"""Jobs that build replicas, row history and audits from the snapshot and the change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline

from kinledger.functions.payloads import parse_json_fields
from kinledger.functions.structs import get_map_values
from kinledger.operators.changes import loading, replay
from kinledger.operators.changes.log import filter_by_tables
from kinledger.operators.changes.replica import Replica
from kinledger.operators.changes.schemas import get_latest_columns, with_migrated_cells
from kinledger.operators.changes.settings import DEFAULT_EXPORT_SETTINGS, ExportSettings
from kinledger.operators.frames import with_columns_evaluated_once
from kinledger.plans.changes.source import ChangeSource
from kinledger.sources.storage import materialize
from kinledger.sources.warehouse import Warehouse
from kinledger.streaming.adoption import NewTableReplicator
from kinledger.streaming.changes import replicate


def replay_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ExportSettings = DEFAULT_EXPORT_SETTINGS,
) -> DataFrame:
    """Merge the change log into a stored replica of the snapshot, and return the replica's current rows."""
    source = ChangeSource(spark, data_dir, settings)
    replica = Replica(Warehouse(spark, out_dir), source.tables).load_snapshot(
        source.snapshot
    )
    replica.merge(source.log_to_parse)
    return replica.rows()


def stream_replica_upserts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ExportSettings = DEFAULT_EXPORT_SETTINGS,
) -> DataFrame:
    """Merge the change stream into a replica, tolerating duplicate and out-of-order events; also return deleted keys."""
    source = ChangeSource(spark, data_dir, settings)
    warehouse = Warehouse(spark, out_dir)
    replica = Replica(warehouse, source.tables).load_snapshot(source.snapshot)
    replicate(source.stream(), replica, warehouse)
    return replica.keys()


def adopt_new_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ExportSettings = DEFAULT_EXPORT_SETTINGS,
) -> DataFrame:
    """Replicate tables created mid-stream that have a primary key and are in a published schema; return their rows.

    Each is stored as ``adopted.<table>`` with the columns and types it was created with. It is also registered in the
    warehouse catalog, so a job that lists the warehouse first in its ``data_dir`` treats it like any other table.
    """
    source = ChangeSource(spark, data_dir, settings)
    warehouse = Warehouse(spark, out_dir)
    replicator = NewTableReplicator(
        warehouse, source.read("source_tables"), settings, source.read_log
    )
    replicator.follow(source.stream())
    new_tables = replicator.tables()
    replica_df = materialize(
        filter_by_tables(replicator.rows(), new_tables, "created_lsn"), "table_name"
    )

    with_names_df = filter_by_tables(
        replica_df,
        new_tables.withColumn("names", col("column_defs.column_name")),
        "names",
    )
    parsed_df = with_columns_evaluated_once(
        with_names_df, fields=parse_json_fields(col("row_data"))
    )
    cells_df = parsed_df.withColumn(
        "cells", get_map_values(col("fields"), col("names"))
    )
    warehouse.table("quarantine.misfit_adopted_cells").replace(
        loading.find_cast_failures(cells_df, new_tables, "column_defs")
    )
    layouts = loading.get_declared_layouts(new_tables, "column_defs")
    loading.write_per_table(
        cells_df,
        layouts,
        lambda table, typed_df: warehouse.table(f"adopted.{table}").replace(typed_df),
    )
    return replica_df.select(
        *replay.ROW_KEY_COLUMNS, "row_data", "last_lsn", "created_lsn"
    )


def migrate_replica_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ExportSettings = DEFAULT_EXPORT_SETTINGS,
) -> DataFrame:
    """Apply DDL and data changes, write each table with its current schema, and return one row per cell.

    A renamed column keeps its values, and an added column is null in older rows. Values that cannot be cast to
    their column's type are written to ``quarantine.misfit_replica_cells``.
    """
    source = ChangeSource(spark, data_dir, settings)
    warehouse = Warehouse(spark, out_dir)
    latest_schemas = get_latest_columns(source.versions)
    replica_df = filter_by_tables(
        replay.get_current_rows(source.snapshot, source.log_to_parse, source.tables),
        latest_schemas,
        "columns",
    )
    column_names = col("columns.column_name").alias("names")
    migrated_df = materialize(
        with_migrated_cells(replica_df, source.versions).select(
            *replay.ROW_KEY_COLUMNS, column_names, "cells"
        ),
        "table_name",
    )

    warehouse.table("quarantine.misfit_replica_cells").replace(
        loading.find_cast_failures(migrated_df, latest_schemas, "columns")
    )
    layouts = loading.get_declared_layouts(latest_schemas, "columns")
    loading.write_per_table(
        migrated_df,
        layouts,
        lambda table, typed_df: warehouse.table(f"migrated.{table}").replace(typed_df),
    )
    return migrated_df.select(
        *replay.ROW_KEY_COLUMNS,
        inline(arrays_zip("names", "cells")).alias("column_name", "cell_value"),
    )


def row_version_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ExportSettings = DEFAULT_EXPORT_SETTINGS,
) -> DataFrame:
    """Store every row version with its LSN validity range, to support point-in-time queries."""
    source = ChangeSource(spark, data_dir, settings)
    versions = replay.build_row_versions(
        source.snapshot, source.log_to_parse, source.tables
    )
    return Warehouse(spark, out_dir).table("replica.row_history").replace(versions)


def audit_change_continuity(
    spark: SparkSession,
    data_dir: str,
    settings: ExportSettings = DEFAULT_EXPORT_SETTINGS,
) -> DataFrame:
    """Detect missing changes: per table, count changes inconsistent with the replica state and reconcile row counts."""
    source = ChangeSource(spark, data_dir, settings)
    return replay.audit_continuity(source.snapshot, source.log_to_parse, source.tables)
