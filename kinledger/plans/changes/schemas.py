"""Jobs that process table schemas and DDL events."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, posexplode

from kinledger.functions.clock import timestamp_ntz_lit
from kinledger.functions.lsn import position_to_lsn
from kinledger.operators.changes.ddl import DDL_FILE, render_ddl_files
from kinledger.operators.changes.full_export import write_schema_files
from kinledger.operators.changes.log import folder_path, filter_by_tables
from kinledger.operators.changes.schemas import describe_columns
from kinledger.operators.changes.settings import DEFAULT_EXPORT_SETTINGS, ExportSettings
from kinledger.plans.changes.source import DEFAULT_SNAPSHOT_TIME, ChangeSource
from kinledger.sources.export_writer import write_text_files
from kinledger.sources.storage import materialize
from kinledger.sources.warehouse import Warehouse


def extract_ddl_events(
    spark: SparkSession,
    data_dir: str,
    settings: ExportSettings = DEFAULT_EXPORT_SETTINGS,
) -> DataFrame:
    """Extract DDL events from the change log, along with the table each one affects."""
    return ChangeSource(spark, data_dir, settings).ddl.select(
        "lsn",
        "batch_timestamp",
        "event_time",
        "command_tag",
        "object_type",
        "object_identity",
        col("table_name").alias("affected_table"),
        "ddl_command",
    )


def write_ddl_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ExportSettings = DEFAULT_EXPORT_SETTINGS,
) -> DataFrame:
    """Write each table's schema changes to ``ddl.txt`` in the corresponding batch folder, as an audit trail."""
    source = ChangeSource(spark, data_dir, settings)
    rendered_df = materialize(
        render_ddl_files(filter_by_tables(source.ddl, source.tables))
    )
    files_df = rendered_df.select(
        folder_path(lit(DDL_FILE)).alias("stem"), col("file_text").alias("text")
    )
    write_text_files(files_df, source.store(out_dir).base)
    return rendered_df


def describe_table_schemas(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    exported_at: datetime = DEFAULT_SNAPSHOT_TIME,
    settings: ExportSettings = DEFAULT_EXPORT_SETTINGS,
) -> DataFrame:
    """Write ``schema.yml`` for each table's full export and return its contents, one row per column."""
    source = ChangeSource(spark, data_dir, settings)
    counts_df = (
        source.read("source_rows")
        .groupBy("table_name")
        .agg(count("*").alias("row_count"))
    )
    tables_df = materialize(
        source.tables.join(counts_df, "table_name", "left").fillna(0, ["row_count"])
    )
    write_schema_files(
        tables_df.withColumn("batch_timestamp", timestamp_ntz_lit(exported_at)),
        source.store(out_dir).base,
    )
    return describe_columns(tables_df)


def evolve_table_schemas(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ExportSettings = DEFAULT_EXPORT_SETTINGS,
) -> DataFrame:
    """Replay the logged DDL, store every schema version with its LSN range, and return each table's current columns."""
    versions_df = ChangeSource(spark, data_dir, settings).versions
    lsn_range = (
        position_to_lsn(col("after")).alias("from_lsn"),
        position_to_lsn(col("until")).alias("to_lsn"),
    )
    table = Warehouse(spark, out_dir).table("cdc_registry.schema_versions")
    stored_df = table.replace(versions_df.select("table_name", *lsn_range, "columns"))
    columns_df = stored_df.filter("to_lsn IS NULL").select(
        "table_name", posexplode("columns").alias("index", "column")
    )
    ordinal = (col("index") + 1).alias("ordinal")
    return columns_df.select(
        "table_name",
        ordinal,
        "column.column_name",
        "column.data_type",
        "column.changed_lsn",
    )
