"""Determine a table's mode (pending_reload, reloading or streaming) at each log position.

Only reload markers and startup decisions change a mode, so modes are derived from them as position ranges (spans)
and assigned to changes with a range join. No task has to scan a table's changes sequentially.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lag, last, lead, lit, when

from kinledger.functions.lsn import position_to_lsn, lsn_to_position
from kinledger.operators.changes.log import FOLDER_KEY, join_effective_spans
from kinledger.operators.changes.reloads import START
from kinledger.operators.changes.settings import PENDING_RELOAD, RELOADING, STREAMING
from kinledger.operators.frames import materialise_small_df

MODE_COUNTS_SCHEMA = (
    "table_name string, batch_timestamp timestamp_ntz, streamed_count bigint, discarded_count bigint, "
    "pending_count bigint, end_position bigint"
)
_COUNT_COLUMN_TO_MODE = {
    "streamed_count": STREAMING,
    "discarded_count": RELOADING,
    "pending_count": PENDING_RELOAD,
}
_MODE_COLUMNS = ["current_mode", "reload_export_id", "reload_start_lsn"]


def get_initial_state(tables: DataFrame, state: DataFrame) -> DataFrame:
    """Return the state row for each table in ``tables``, defaulting to pending_reload if it has none."""
    return (
        tables.select("table_name")
        .join(state, "table_name", "left")
        .fillna({"current_mode": PENDING_RELOAD})
    )


def build_mode_spans(
    state: DataFrame, markers: DataFrame, streaming_overrides: DataFrame
) -> DataFrame:
    """Return the mode and active reload of each table in ``state`` per span, from ``after`` (exclusive) to ``until``.

    Each row in ``streaming_overrides`` switches a table to streaming after its ``position``, even during a reload.
    """
    is_start = col("marker_action") == START
    is_marker = col("export_id").isNotNull()
    transitions = markers.join(state, "table_name", "left_semi").select(
        "table_name",
        "position",
        "export_id",
        when(is_start, RELOADING).otherwise(STREAMING).alias("current_mode"),
        when(is_start, col("export_id")).alias("reload_export_id"),
        when(is_start, col("lsn")).alias("reload_start_lsn"),
    )
    transitions = transitions.unionByName(
        state.select("table_name", *_MODE_COLUMNS), allowMissingColumns=True
    )
    transitions = transitions.unionByName(
        streaming_overrides.withColumn("current_mode", lit(STREAMING)),
        allowMissingColumns=True,
    )

    table_window = Window.partitionBy("table_name").orderBy("position", ~is_marker)
    # Drop end markers that do not match the most recently started reload.
    latest_reload_id = last("reload_export_id", ignorenulls=True).over(table_window)
    transitions = transitions.withColumn(
        "counts", ~is_marker | (col("export_id") == latest_reload_id)
    ).filter("counts")
    # Drop markers that leave the active reload unchanged.
    reload_changed = ~col("reload_export_id").eqNullSafe(
        lag("reload_export_id").over(table_window)
    )
    transitions = transitions.withColumn("counts", ~is_marker | reload_changed).filter(
        "counts"
    )
    next_position = lead("position").over(table_window)
    return materialise_small_df(
        transitions.select(
            "table_name",
            col("position").alias("after"),
            next_position.alias("until"),
            *_MODE_COLUMNS,
        )
    )


def with_mode(changes: DataFrame, spans: DataFrame) -> DataFrame:
    """Add the ``current_mode`` in effect at each change's position."""
    return join_effective_spans(changes, spans).select(*changes.columns, "current_mode")


def count_changes_by_mode(changes: DataFrame) -> DataFrame:
    """Return the change count for each mode and the highest streamed position, per table and batch."""
    current_mode = col("current_mode")
    return changes.groupBy(FOLDER_KEY).agg(
        *(
            count_if(current_mode == mode).alias(name)
            for name, mode in _COUNT_COLUMN_TO_MODE.items()
        ),
        F.max(when(current_mode == STREAMING, col("position"))).alias("end_position"),
    )


def merge_mode_counts(mode_counts: DataFrame) -> DataFrame:
    """Sum the mode counts of disjoint sets of changes, returning the highest streamed position as ``end_lsn``."""
    sums = (F.sum(name).alias(name) for name in _COUNT_COLUMN_TO_MODE)
    return mode_counts.groupBy(FOLDER_KEY).agg(
        *sums, position_to_lsn(F.max("end_position")).alias("end_lsn")
    )


def compute_final_state(
    state: DataFrame, spans: DataFrame, mode_counts: DataFrame
) -> DataFrame:
    """Update the initial ``state`` with each table's final mode and highest streamed LSN."""
    streamed_positions = mode_counts.groupBy("table_name").agg(
        F.max("end_position").alias("streamed")
    )
    last_streaming_lsn = position_to_lsn(
        greatest(lsn_to_position("last_streaming_lsn"), "streamed")
    )
    return (
        state.drop(*_MODE_COLUMNS)
        .join(spans.filter(col("until").isNull()), "table_name")
        .join(streamed_positions, "table_name", "left")
        .withColumn("last_streaming_lsn", last_streaming_lsn)
        .select(state.columns)
    )
