"""Full exports of typed tables as gzip CSV, with a schema file that allows a lossless round trip."""

from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

from kinledger.sources.csv_files import read_csv, write_csv
from kinledger.sources.schema_files import (
    SCHEMA_FILE,
    parse_description,
    render_description,
)
from kinledger.sources.storage import Folder, escape_folder_name

# Spark type names mapped to the SQL type names used in schema files, where they differ.
SQL_TYPE_NAMES = {
    "int": "integer",
    "string": "text",
    "timestamp_ntz": "timestamp",
    "timestamp": "timestamptz",
}


def sql_type_name(field: StructField) -> str:
    """Return the SQL type name used for a field in the schema file."""
    return SQL_TYPE_NAMES.get(
        field.dataType.simpleString(), field.dataType.simpleString()
    )


def export_table(
    df: DataFrame, name: str, base_folder: Folder, exported_at: datetime
) -> Folder:
    """Export a table to ``<base_folder>/<name>/<time>``. The schema file is written last, as a completion marker."""
    folder = base_folder / escape_folder_name(name) / f"{exported_at:%Y-%m-%dT%H-%M-%S}"
    # Single-column tables need a null sentinel: an empty cell would produce a blank line, which CSV readers skip.
    null_text = f"null-{uuid4().hex}" if len(df.columns) == 1 else ""
    write_csv(df, folder, "gzip", null_text)
    description = {
        "table": {"name": name, "row_count": df.count()},
        "columns": [
            {"name": field.name, "type": sql_type_name(field)} for field in df.schema
        ],
        "metadata": {
            "exported_at": f"{exported_at.isoformat()}Z",
            "null_text": null_text,
        },
    }
    folder.write_text(SCHEMA_FILE, render_description(description))
    return folder


def read_export(folder: Folder) -> DataFrame:
    """Read an export using the column types and null sentinel recorded in its schema file."""
    spark_type_names = {
        sql_name: spark_name for spark_name, sql_name in SQL_TYPE_NAMES.items()
    }
    description = parse_description(folder.read_text(SCHEMA_FILE))
    schema = StructType()
    for column in description["columns"]:
        schema.add(
            column["name"],
            DataType.fromDDL(spark_type_names.get(column["type"], column["type"])),
        )
    return read_csv(folder, schema, description["metadata"]["null_text"])
