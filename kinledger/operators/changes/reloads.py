"""Track full reloads, which are delimited by start and end markers logged as table comments.

Markers and reloads are operator actions, so their count does not grow with data volume. Window functions here
run only over these small datasets, which are joined to changes only through size-checked joins.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    lead,
    lit,
    regexp_extract,
    try_divide,
    when,
)

from kinledger.functions.clock import timestamp_ntz_lit, seconds_between
from kinledger.functions.lsn import position_to_lsn, lsn_to_position
from kinledger.functions.payloads import is_json, get_typed_field
from kinledger.operators.changes.registry import FULL_RELOAD, is_file_type
from kinledger.operators.changes.settings import ExportSettings
from kinledger.operators.frames import with_columns_evaluated_once, broadcast_if_small
from kinledger.operators.keyed import first_per_key

ACTIVE, COMPLETED = "active", "completed"
START, END = "EXPORT_START", "EXPORT_END"


def reload_markers(events: DataFrame, settings: ExportSettings) -> DataFrame:
    """Extract well-formed reload markers from DDL events. Each marker applies to the table that was commented on."""
    payload = regexp_extract(
        "ddl_command", rf"(?s)'\Q{settings.marker_prefix}\E(.*)'", 1
    )
    comments = (
        events.filter(col("object_identity").isNotNull())
        .withColumn("payload", payload)
        .filter("payload != ''")
    )
    parsed = with_columns_evaluated_once(
        comments.filter(is_json(col("payload"))),
        marker_action=get_typed_field(col("payload"), "action", "string"),
        export_id=get_typed_field(col("payload"), "export_id", "string"),
        rows_exported=get_typed_field(col("payload"), "rows_exported", "bigint"),
    )
    markers = parsed.filter(
        col("marker_action").isin(START, END) & col("export_id").isNotNull()
    )
    event_columns = (
        "lsn",
        "position",
        "received_at",
        col("object_identity").alias("table_name"),
    )
    return markers.select(*event_columns, "marker_action", "export_id", "rows_exported")


def find_new_reloads(operations: DataFrame, markers: DataFrame) -> DataFrame:
    """Return an active reload for the first start marker of each export ID not yet in ``operations``."""
    start_markers = first_per_key(
        markers.filter(col("marker_action") == START), ["export_id"], ["position"]
    )
    return start_markers.join(operations, "export_id", "left_anti").select(
        "export_id",
        "table_name",
        col("lsn").alias("start_marker_lsn"),
        lit(None).cast("string").alias("end_marker_lsn"),
        lit(ACTIVE).alias("status"),
        col("received_at").alias("created_at"),
    )


def find_reloads_without_files(reloads: DataFrame, file_log: DataFrame) -> DataFrame:
    """Return the reloads that have no registered files."""
    exported = file_log.filter(is_file_type(FULL_RELOAD)).select(
        "table_name", col("end_lsn").alias("start_marker_lsn")
    )
    return reloads.join(exported, exported.columns, "left_anti")


def find_reloads_awaiting_export(
    operations: DataFrame, markers: DataFrame, file_log: DataFrame
) -> DataFrame:
    """Return reloads with no registered files: new ones, and active ones whose export was interrupted."""
    active_reloads = operations.filter(col("status") == ACTIVE).unionByName(
        find_new_reloads(operations, markers)
    )
    return find_reloads_without_files(active_reloads, file_log)


def find_stale_reloads(operations: DataFrame, new_changes: DataFrame) -> DataFrame:
    """Return reloads that should include a late-arriving row of ``new_changes`` (``table_name``, ``position``)."""
    min_positions = new_changes.groupBy("table_name").agg(
        F.min("position").alias("lowest")
    )
    is_stale = col("lowest") <= lsn_to_position("start_marker_lsn")
    return operations.join(min_positions, "table_name").filter(is_stale).drop("lowest")


def build_instant_reloads(
    tables: DataFrame, lsn: Column, created_at: datetime
) -> DataFrame:
    """Build one completed reload per table that starts and ends at ``lsn`` and so has no markers."""
    return tables.select(
        concat_ws("@", "table_name", lsn).alias("export_id"),
        "table_name",
        lsn.alias("start_marker_lsn"),
        lsn.alias("end_marker_lsn"),
        lit(COMPLETED).alias("status"),
        timestamp_ntz_lit(created_at).alias("created_at"),
    )


def apply_end_markers(operations: DataFrame, markers: DataFrame) -> DataFrame:
    """Complete each active reload at the first subsequent end marker with the same export ID and table."""
    end_markers = markers.filter(col("marker_action") == END).select(
        "export_id", "table_name", "position"
    )
    completes_reload = (col("status") == ACTIVE) & (
        col("position") > lsn_to_position("start_marker_lsn")
    )
    with_end_lsn = (
        operations.join(end_markers, ["export_id", "table_name"], "left")
        .groupBy(operations.columns)
        .agg(
            position_to_lsn(F.min(when(completes_reload, col("position")))).alias(
                "found_end"
            )
        )
    )
    return with_end_lsn.withColumns(
        {
            "end_marker_lsn": coalesce("found_end", "end_marker_lsn"),
            "status": when(col("found_end").isNotNull(), COMPLETED).otherwise(
                col("status")
            ),
        }
    ).drop("found_end")


def merged_operations(operations: DataFrame, markers: DataFrame) -> DataFrame:
    """Return the reload registry with all start and end markers applied."""
    return apply_end_markers(
        operations.unionByName(find_new_reloads(operations, markers)), markers
    )


def classify_markers(markers: DataFrame, operations: DataFrame) -> DataFrame:
    """Validate each marker against the merged ``operations`` and add the result as ``verdict``."""
    lsn = col("lsn")
    start_lsn = col("start_marker_lsn")
    verdict = (
        when(
            col("marker_action") == START,
            when(lsn == start_lsn, "ok").otherwise("repeated_start"),
        )
        .when(
            start_lsn.isNull() | (lsn_to_position(start_lsn) >= col("position")),
            "no_start",
        )
        .when(col("reloaded_table") != col("table_name"), "wrong_table")
        .when(lsn == col("end_marker_lsn"), "ok")
        .otherwise("repeated_end")
    )
    reloads = operations.withColumnRenamed("table_name", "reloaded_table")
    return markers.join(reloads, "export_id", "left").select(
        *markers.columns, verdict.alias("verdict")
    )


def get_active_reloads(operations: DataFrame, now: Column) -> DataFrame:
    """Return active reloads with their age as ``open_seconds`` and the table's next reload as ``superseded_by``."""
    table_window = Window.partitionBy("table_name").orderBy(
        lsn_to_position("start_marker_lsn")
    )
    join_keys = ["table_name", "start_marker_lsn"]
    successors = operations.groupBy(join_keys).agg(F.min("export_id").alias("first_id"))
    successors = successors.select(
        *join_keys, lead("first_id").over(table_window).alias("superseded_by")
    )
    open_seconds = floor(seconds_between(col("created_at"), now)).cast("bigint")
    active_reloads = operations.filter(col("status") == ACTIVE).join(
        successors, join_keys
    )
    return active_reloads.select(
        "export_id", *join_keys, "superseded_by", open_seconds.alias("open_seconds")
    )


def count_overlaps(operations: DataFrame) -> DataFrame:
    """For each reload, count the others open at its start and its overlaps on other tables and on the same table.

    Avoids a self-join by using running counts over all interval boundaries. The reloads that overlap an
    interval are those opened before its end, minus those closed at or before its start.
    """
    boundaries = (
        _with_span(operations)
        .withColumn("is_ever_open", coalesce(col("start") < col("end"), lit(True)))
        .unpivot(
            ["export_id", "table_name", "is_ever_open"],
            ["start", "end"],
            "border",
            "position",
        )
        .withColumn("among", explode(array(lit(None), "table_name")))
    )
    is_start = col("border") == "start"
    is_global_scope = col("among").isNull()
    is_ever_open = col("is_ever_open")
    # Intervals are end-exclusive, so ends sort before starts at the same position.
    running_window = Window.partitionBy("among").orderBy(
        asc_nulls_last("position"), is_start
    )
    running_counts = boundaries.withColumns(
        {
            "opened": count_if(is_ever_open & is_start).over(running_window),
            "closed": count_if(is_ever_open & ~is_start).over(running_window),
        }
    )

    overlap = is_ever_open.cast("int") * when(is_start, -col("closed")).otherwise(
        col("opened") - 1
    )
    others_open = col("opened") - col("closed") - is_ever_open.cast("int")
    return running_counts.groupBy("export_id", "table_name").agg(
        F.sum(when(is_start & is_global_scope, others_open)).alias(
            "others_open_at_start"
        ),
        F.sum(when(is_global_scope, overlap).otherwise(-overlap)).alias(
            "other_table_overlaps"
        ),
        F.sum(when(~is_global_scope, overlap)).alias("same_table_overlaps"),
    )


def reload_deltas(changes: DataFrame, operations: DataFrame) -> DataFrame:
    """Return the changes made while their table was reloading, one row per change and reload (``export_id``)."""
    spans = _with_span(broadcast_if_small(operations)).select(
        "export_id", "table_name", "start", "end"
    )
    is_during_reload = (col("position") > col("start")) & coalesce(
        col("position") <= col("end"), lit(True)
    )
    deltas = (
        changes.join(spans, "table_name").filter(is_during_reload).drop("start", "end")
    )
    return deltas.dropDuplicates(["export_id", "position"])


def summarise_deltas(
    changes: DataFrame, operations: DataFrame, markers: DataFrame
) -> DataFrame:
    """Summarise each reload's delta size alongside the row count reported by its end marker."""
    row_count_change = (
        when(col("change_type") == "Insert", 1)
        .when(col("change_type") == "Delete", -1)
        .otherwise(0)
    )
    deltas = reload_deltas(
        changes.select("table_name", "position", row_count_change.alias("growth")),
        operations,
    )
    delta_stats = deltas.groupBy("export_id").agg(
        count("*").alias("delta_count"),
        F.sum("growth").alias("net_rows"),
        position_to_lsn(F.min("position")).alias("first_lsn"),
        position_to_lsn(F.max("position")).alias("last_lsn"),
    )
    reported_counts = markers.select(
        col("lsn").alias("end_marker_lsn"), "rows_exported"
    )
    summary = operations.join(delta_stats, "export_id", "left").fillna(
        0, ["delta_count", "net_rows"]
    )
    return summary.join(reported_counts, "end_marker_lsn", "left").select(
        "export_id",
        "table_name",
        "status",
        *delta_stats.columns[1:],
        "rows_exported",
        try_divide("delta_count", "rows_exported").alias("delta_ratio"),
    )


def _with_span(operations: DataFrame) -> DataFrame:
    return operations.withColumns(
        {
            "start": lsn_to_position("start_marker_lsn"),
            "end": lsn_to_position("end_marker_lsn"),
        }
    )
