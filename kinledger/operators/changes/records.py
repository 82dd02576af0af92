"""Serialise changes as CSV records for each table's change files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, concat_ws, lit, when

from kinledger.functions.clock import format_timestamp_micros
from kinledger.functions.csv_text import csv_record
from kinledger.functions.lsn import format_sortable_lsn
from kinledger.functions.structs import get_map_values
from kinledger.operators.changes.log import join_effective_spans
from kinledger.operators.frames import with_json_fields

CHANGE_COLUMNS = ["_lsn", "_op", "_commit_ts"]
CORRUPT_RECORD_COLUMN = "_unparsed"


def build_change_records(changes: DataFrame, versions: DataFrame) -> DataFrame:
    """Add ``names`` and ``cells`` using each change's effective schema, plus the CSV ``header`` and ``csv_record``.

    A payload that is not a complete JSON object (``is_damaged``) is preserved verbatim in a single column. Parsing is
    skipped if ``changes`` already has a ``row_fields`` column.
    """
    layouts = versions.select(
        "table_name",
        "after",
        "until",
        col("columns.column_name").alias("_names"),
        csv_record(concat(lit(CHANGE_COLUMNS), "columns.column_name")).alias("_header"),
    )
    parsed = (
        changes
        if "row_fields" in changes.columns
        else with_json_fields(changes, row_fields=col("row_data"))
    )
    is_malformed = col("row_fields").isNull()
    cdc_metadata = array(
        "lsn", "change_type", format_timestamp_micros(col("commit_ts"))
    )
    values = get_map_values(col("row_fields"), col("_names"))
    cells = concat(
        cdc_metadata, when(is_malformed, array("row_data")).otherwise(values)
    )
    column_names = concat(
        lit(CHANGE_COLUMNS),
        when(is_malformed, lit([CORRUPT_RECORD_COLUMN])).otherwise(col("_names")),
    )
    records = join_effective_spans(parsed, layouts).select(
        *changes.columns,
        is_malformed.alias("is_damaged"),
        col("after").alias("layout_position"),
        column_names.alias("names"),
        cells.alias("cells"),
        when(is_malformed, ",".join([*CHANGE_COLUMNS, CORRUPT_RECORD_COLUMN]))
        .otherwise(col("_header"))
        .alias("header"),
    )
    return records.withColumn("csv_record", csv_record(col("cells")))


def file_stem(*name_parts: Column) -> Column:
    """Build a change file stem with a layout suffix, so records with different headers go to different files."""
    layout_suffix = when(col("is_damaged"), "damaged").otherwise(
        format_sortable_lsn(col("layout_position"))
    )
    return concat_ws("-", *name_parts, layout_suffix)
