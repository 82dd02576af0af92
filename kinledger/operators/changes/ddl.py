"""Schema changes, captured in the change log as inserts into the DDL history table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    format_string,
    lit,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from kinledger.functions.clock import format_timestamp_seconds
from kinledger.functions.payloads import parse_json_fields
from kinledger.functions.text import empty_if_null, null_if_empty
from kinledger.operators.changes.log import FOLDER_KEY, deduplicate_changes
from kinledger.operators.changes.settings import ExportSettings
from kinledger.operators.frames import with_columns_evaluated_once

DDL_FILE = "ddl.txt"
_FOOTER = "-- End of DDL for batch"
_ENTRY_PATTERN = rf"(?s)\n-- \[(?:[^\]\n]*\] \[([0-9A-F]+/[0-9A-F]+)\])?[^\n]*\n(.*?)(?=\n-- \[|\n{_FOOTER})"


def extract_ddl_events(changes: DataFrame, settings: ExportSettings) -> DataFrame:
    """Return parseable DDL events outside the system schemas. ``table_name`` is the affected table, or null."""
    ddl_inserts = changes.filter(
        (col("table_name") == settings.ddl_table) & (col("change_type") == "Insert")
    )
    parsed = with_columns_evaluated_once(
        deduplicate_changes(ddl_inserts), event=parse_json_fields(col("row_data"))
    )

    event = col("event")
    is_system_schema = coalesce(
        event["schema_name"].isin(*settings.system_schemas), lit(False)
    )
    has_date_prefix = event["event_time"].rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}")
    affected_table = when(
        event["object_type"].isin("table", "table column"),
        substring_index(event["object_identity"], ".", 2),
    ).when(
        event["object_type"] == "index",
        regexp_extract(event["ddl_command"], r"(?i) ON ([A-Z0-9_.]*)", 1),
    )
    return parsed.filter(event.isNotNull() & ~is_system_schema).select(
        "lsn",
        "position",
        "received_at",
        "batch_timestamp",
        null_if_empty(affected_table).alias("table_name"),
        when(has_date_prefix, event["event_time"].try_cast("timestamp_ntz")).alias(
            "event_time"
        ),
        *(
            event[name].alias(name)
            for name in ("command_tag", "object_type", "object_identity", "ddl_command")
        ),
    )


def render_ddl_files(events: DataFrame, with_lsns: bool = False) -> DataFrame:
    """Return the ``ddl_count`` and ``file_text`` for each table and batch, with commands in log order."""
    event_time = empty_if_null(format_timestamp_seconds(col("event_time"), " "))
    lsn_suffix = format_string(" [%s]", "lsn") if with_lsns else lit("")
    entry = _join_lines(
        format_string(
            "-- [%s]%s %s", event_time, lsn_suffix, empty_if_null(col("command_tag"))
        ),
        empty_if_null(col("ddl_command")),
        lit(""),
    )
    header = _join_lines(
        lit(f"-- {DDL_FILE}"),
        format_string("-- Batch: %s", format_timestamp_seconds(col("batch_timestamp"))),
        format_string("-- Table: %s", "table_name"),
        lit(""),
    )
    entries = sort_array(collect_list(struct("position", entry.alias("text"))))["text"]
    text = concat(header, array_join(entries, ""), _join_lines(lit(_FOOTER)))
    return events.groupBy(FOLDER_KEY).agg(
        count("*").alias("ddl_count"), text.alias("file_text")
    )


def parse_ddl_commands(text: Column) -> Column:
    """Extract the commands from the text of a DDL file, in order."""
    return regexp_extract_all(text, lit(_ENTRY_PATTERN), 2)


def parse_ddl_lsns(text: Column) -> Column:
    """Extract each command's LSN from the text of a DDL file; null where it is omitted."""
    return transform(regexp_extract_all(text, lit(_ENTRY_PATTERN), 1), null_if_empty)


def _join_lines(*lines: Column) -> Column:
    return concat_ws("\n", *lines, lit(""))
