"""Export jobs for typed tables, configurable file formats and Avro messages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from kinledger.functions.lsn import position_to_lsn, lsn_to_position
from kinledger.operators.changes.log import deduplicate_changes, payload_bytes
from kinledger.operators.changes.messages import (
    MessageSchema,
    with_message_cells,
    message_schemas,
)
from kinledger.operators.changes.quarantine import QuarantineTable
from kinledger.operators.changes.settings import DEFAULT_EXPORT_SETTINGS, ExportSettings
from kinledger.operators.frames import (
    ensure_min_partitions,
    create_literal_df,
    union_all,
)
from kinledger.operators.profiling import profile_exact
from kinledger.plans.changes.source import DEFAULT_SNAPSHOT_TIME, ChangeSource
from kinledger.session import map_concurrently
from kinledger.sources.formats import FileFormat
from kinledger.sources.inputs import read_input
from kinledger.sources.storage import (
    escape_folder_name,
    escape_folder_name_column,
    materialize,
)
from kinledger.sources.typed_export import export_table, read_export, sql_type_name
from kinledger.sources.warehouse import Warehouse

WAREHOUSE_TABLES = ("customer", "orders", "lineitem", "events", "documents")
COMPARED_FORMATS = (
    FileFormat("csv", "gzip", level=6),
    FileFormat("parquet", "zstd", level=3),
)
MESSAGE_FORMAT = FileFormat("avro", "deflate")


def export_typed_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tables: tuple[str, ...] = WAREHOUSE_TABLES,
    exported_at: datetime = DEFAULT_SNAPSHOT_TIME,
) -> DataFrame:
    """Export typed tables as gzip CSV with schema metadata, then profile the exports to verify the round trip."""
    export_root = Warehouse(spark, out_dir).new_export("tables")

    def export_and_profile(name: str) -> DataFrame:
        folder = export_table(
            ensure_min_partitions(read_input(spark, data_dir, name)),
            name,
            export_root,
            exported_at,
        )
        return profile_exact(read_export(folder), sql_type_name).withColumn(
            "table_name", lit(name)
        )

    return union_all(map_concurrently(tables, export_and_profile)).select(
        "table_name",
        "column_name",
        "ordinal",
        "data_type",
        "row_count",
        "null_count",
        "distinct_count",
        "text_length",
    )


def export_format_options(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    formats: tuple[FileFormat, ...] = COMPARED_FORMATS,
    settings: ExportSettings = DEFAULT_EXPORT_SETTINGS,
) -> DataFrame:
    """Export changes in each format, partitioned by table, and return read-back statistics for comparison."""
    source = ChangeSource(spark, data_dir, settings)
    export_root = Warehouse(spark, out_dir).new_export("changes")
    columns = [
        *source.read("change_log").columns,
        escape_folder_name_column(col("table_name")).alias("table"),
    ]
    # Rebalancing coalesces a small table into one file while still splitting a large one across many tasks.
    changes = (
        deduplicate_changes(source.changes).select(columns).hint("rebalance", "table")
    )

    def export_and_summarise(file_format: FileFormat) -> DataFrame:
        folder = export_root / file_format.name
        file_format.write(changes, folder, "table")
        exported = file_format.read(folder, changes.schema)
        file_stats = exported.groupBy(
            "table_name", "_metadata.file_path", "_metadata.file_size"
        ).agg(
            count("*").alias("row_count"),
            count("old_data").alias("old_image_count"),
            F.sum(payload_bytes()).alias("payload_bytes"),
            F.max(lsn_to_position("lsn")).alias("position"),
            F.max("received_at").alias("received_at"),
        )
        return file_stats.groupBy(
            lit(file_format.name).alias("file_format"), "table_name"
        ).agg(
            *(
                F.sum(name).alias(name)
                for name in ("row_count", "old_image_count", "payload_bytes")
            ),
            position_to_lsn(F.max("position")).alias("end_lsn"),
            F.max("received_at").alias("last_received_at"),
            F.sum("file_size").alias("stored_bytes"),
        )

    return union_all(map_concurrently(formats, export_and_summarise))


def export_changes_as_messages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ExportSettings = DEFAULT_EXPORT_SETTINGS,
) -> DataFrame:
    """Export changes as typed Avro records, with one Avro schema per table and schema version.

    Returns each schema with its effective LSN and the number of messages read back. Changes that are malformed
    or do not match their column types are written to ``quarantine.unsent_messages``.
    """
    source = ChangeSource(spark, data_dir, settings)
    warehouse = Warehouse(spark, out_dir)
    export_root = warehouse.new_export("messages")
    schemas = message_schemas(source.versions)
    export_root.require_writable("message folder")
    changes = materialize(
        with_message_cells(deduplicate_changes(source.changes), source.versions),
        "table_name",
    )
    QuarantineTable(warehouse, "unsent_messages").add(changes)

    def write_messages(schema: MessageSchema) -> None:
        folder = (
            export_root
            / f"table={escape_folder_name(schema.table_name)}"
            / f"schema_version={schema.version}"
        )
        MESSAGE_FORMAT.write(
            schema.messages(changes.filter("reason IS NULL")),
            folder,
            avroSchema=schema.as_json(),
        )

    map_concurrently(schemas, write_messages)

    messages = MESSAGE_FORMAT.read(
        export_root, StructType.fromDDL("lsn string, table string, schema_version int")
    )
    message_counts = messages.groupBy("table", "schema_version").agg(
        count("*").alias("message_count"),
        position_to_lsn(F.max(lsn_to_position("lsn"))).alias("end_lsn"),
    )
    schemas_df = create_literal_df(
        spark,
        [
            (
                schema.table_name,
                escape_folder_name(schema.table_name),
                schema.version,
                schema.after,
                schema.as_json(),
            )
            for schema in schemas
        ],
        "table_name string, table string, schema_version int, after bigint, avro_schema string",
    ).withColumn("from_lsn", position_to_lsn(col("after")))
    report = schemas_df.join(
        message_counts, ["table", "schema_version"], "left"
    ).select(
        "table_name",
        "schema_version",
        "from_lsn",
        "message_count",
        "end_lsn",
        "avro_schema",
    )
    return warehouse.table("cdc_registry.message_schemas").replace(
        report.fillna(0, ["message_count"])
    )
