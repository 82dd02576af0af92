"""Schemas and path resolution for the input tables.

``data_dir`` is a folder or a comma-separated list of folders, and each table is read from the first one that
contains it. A folder contains a table if it has ``<name>.parquet``, or if it is a warehouse to which an upstream
job wrote that table. This lets one job's ``out_dir`` serve as the next job's ``data_dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from kinledger.sources.export_reader import list_stored_files
from kinledger.sources.storage import Folder, StorageError
from kinledger.sources.text_files import numbered_lines
from kinledger.sources.warehouse import Warehouse

SCHEMAS = {
    "person_records": (
        "unique_id bigint, first_name string, surname string, dob date, city string, email string, cluster_label bigint"
    ),
    "person_csv": "file_name string, line_no bigint, delivered_at timestamp_ntz, line_text string",
    "historical_persons": (
        "unique_id string, full_name string, first_name string, surname string, dob string, birth_place string, "
        "postcode_fake string, occupation string"
    ),
    "event_feed": (
        "arrival_no bigint, received_at timestamp_ntz, event_id string, event_time timestamp_ntz, user_id bigint, "
        "event_type string, props string"
    ),
    "link_model": "comparison string, gamma int, level_name string, m_prob double, u_prob double",
    "change_log": (
        "lsn string, table_name string, change_type string, commit_ts timestamp_ntz, received_at timestamp_ntz, "
        "row_data string, old_data string"
    ),
    "source_tables": (
        "table_name string, schema_name string, short_name string, size_bytes bigint, primary_keys array<string>, "
        "column_defs array<struct<column_name: string, data_type: string, max_length: int, is_nullable: boolean, "
        "is_unique: boolean, default_expr: string>>, "
        "index_defs array<struct<index_name: string, column_names: array<string>, is_unique: boolean>>"
    ),
    "source_rows": "table_name string, row_data string",
    "file_log": (
        "file_id bigint, table_name string, batch_timestamp timestamp_ntz, file_path string, file_type string, "
        "end_lsn string, row_count int, has_ddl boolean, created_at timestamp_ntz, sha256_hex string"
    ),
    "stored_files": "file_path string, modified_at timestamp_ntz, file_bytes binary",
    "table_state": (
        "table_name string, current_mode string, last_streaming_lsn string, reload_export_id string, "
        "reload_start_lsn string, updated_at timestamp_ntz"
    ),
    "reload_operations": (
        "export_id string, table_name string, start_marker_lsn string, end_marker_lsn string, status string, "
        "created_at timestamp_ntz"
    ),
}

# The warehouse tables that serve as inputs.
WAREHOUSE_TABLE_NAMES = {
    "person_records": "raw.person_records",
    "link_model": "linkage.match_model",
    "source_tables": "cdc_registry.source_tables",
    "file_log": "cdc_registry.file_log",
    "table_state": "cdc_registry.table_state",
    "reload_operations": "cdc_registry.reload_operations",
}
EXPORT_FILES = "files"

# Inputs that describe files can also be read directly from a subfolder of raw files.
_FILE_FOLDERS = {"person_csv": "deliveries", "stored_files": EXPORT_FILES}
_FILE_READERS = {"person_csv": numbered_lines, "stored_files": list_stored_files}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, or infer the schema from its files if none is declared."""
    locations = locate_input(spark, data_dir, name)
    if name in _FILE_FOLDERS and locations[0].name == _FILE_FOLDERS[name]:
        return _FILE_READERS[name](locations[0])
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(*(location.path for location in locations))


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read an input table as a stream of the files arriving in ``<name>.parquet``."""
    root, basename = locate_input(spark, data_dir, name)[0].path.rsplit("/", 1)
    if basename != f"{name}.parquet":
        raise StorageError(
            f"{root}/{basename} cannot be streamed; a stream needs {name}.parquet."
        )
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The streaming file source rejects a single-file path, but accepts a glob that matches it.
    return reader.parquet(f"{root}/{{{basename}}}")


def locate_input(spark: SparkSession, data_dir: str, name: str) -> list[Folder]:
    """Return the storage locations that make up an input table."""
    for warehouse in (Warehouse(spark, root) for root in str(data_dir).split(",")):
        for basename in filter(None, (f"{name}.parquet", _FILE_FOLDERS.get(name))):
            if warehouse.root.find(basename):
                return [warehouse.root / basename]
        if name in WAREHOUSE_TABLE_NAMES and (
            table_folders := warehouse.table(
                WAREHOUSE_TABLE_NAMES[name]
            ).current_folders()
        ):
            return table_folders
    raise StorageError(f"There is no input table {name} in {data_dir}.")
