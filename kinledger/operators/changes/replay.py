"""Replay a change log over a snapshot to derive current rows, row history and a continuity audit.

All input is first normalised to *effects*: an upsert of ``row_data`` for a key, or a delete if that is null, at a
``position`` that is null for snapshot rows. A key's current row is its latest effect, found by an aggregation
that does not sort the log and is unaffected by duplicates or arrival order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    inline,
    lit,
    size,
    struct,
    substr,
    when,
)

from kinledger.functions.lsn import position_to_lsn
from kinledger.operators.changes.log import filter_by_tables, deduplicate_changes
from kinledger.operators.frames import (
    with_columns_evaluated_once,
    materialise_small_df,
    with_json_fields,
)
from kinledger.operators.keyed import last_per_key
from kinledger.operators.sequence import with_sequence_columns
from kinledger.sources.storage import materialize

ROW_KEY_COLUMNS = ["table_name", "row_key"]


def with_change_keys(
    changes: DataFrame, tables: DataFrame, keep_fields: bool = False
) -> DataFrame:
    """Filter changes to ``tables`` and add ``row_key``, ``old_key`` for updates, and a ``reason`` if there is no key.

    If ``keep_fields`` is set, also return the parsed payloads as ``row_fields`` and ``old_fields``.
    """
    parsed = with_json_fields(
        filter_by_tables(changes, tables, "primary_keys"),
        row_fields=col("row_data"),
        old_fields=when(col("change_type") == "Update", col("old_data")),
    )
    keyed_changes = parsed.withColumns(
        {"row_key": _row_key(col("row_fields")), "old_key": _row_key(col("old_fields"))}
    )
    reason = when(col("row_fields").isNull(), "bad_json").when(
        col("row_key").isNull(), "missing_key"
    )
    field_columns = ["row_fields", "old_fields"] if keep_fields else []
    return keyed_changes.select(
        *changes.columns, "row_key", "old_key", reason.alias("reason"), *field_columns
    )


def compute_change_effects(keyed_changes: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one effect per change, plus a delete of the old key when an update changes the key.

    ``presumes`` holds the change type, set only on the effect whose key the change expects to be present or absent.
    """
    change_type = col("change_type")
    null_string = lit(None).cast("string")
    is_key_change = coalesce(col("old_key") != col("row_key"), lit(False))

    def build_effect(key_column: str, row_data: Column, presumes: Column) -> Column:
        return struct(
            col(key_column).alias("row_key"),
            row_data.alias("row_data"),
            presumes.alias("presumes"),
        )

    effect = build_effect(
        "row_key",
        when(change_type != "Delete", col("row_data")),
        when(~is_key_change, change_type),
    )
    effects = when(
        is_key_change, array(effect, build_effect("old_key", null_string, change_type))
    ).otherwise(array(effect))
    return keyed_changes.select(
        "table_name", "position", "commit_ts", *extra_columns, inline(effects)
    )


def add_old_key_deletes(keyed_changes: DataFrame) -> DataFrame:
    """Add a delete of the old row for each update that changes the key and has no error ``reason``."""
    image_columns = {"row_data": "old_data"} | (
        {"row_fields": "old_fields"} if "row_fields" in keyed_changes.columns else {}
    )
    original = struct("change_type", *image_columns)
    old_key_delete = struct(
        lit("Delete").alias("change_type"),
        *(col(old).alias(new) for new, old in image_columns.items()),
    )
    is_key_change = col("reason").isNull() & (col("old_key") != col("row_key"))
    changes = when(is_key_change, array(old_key_delete, original)).otherwise(
        array(original)
    )
    return keyed_changes.select(
        *keyed_changes.drop("change_type", *image_columns).columns, inline(changes)
    )


def compute_snapshot_effects(snapshot: DataFrame, tables: DataFrame) -> DataFrame:
    """Return one effect per key in the snapshot of ``tables``."""
    parsed = with_json_fields(
        filter_by_tables(snapshot, tables, "primary_keys"), _fields=col("row_data")
    )
    keyed_rows = with_columns_evaluated_once(parsed, row_key=_row_key(col("_fields")))
    deduplicated = (
        keyed_rows.filter(col("row_key").isNotNull())
        .groupBy(ROW_KEY_COLUMNS)
        .agg(F.max("row_data").alias("row_data"))
    )
    return deduplicated.withColumn("position", lit(None).cast("bigint"))


def get_current_rows(
    snapshot: DataFrame, changes: DataFrame, tables: DataFrame
) -> DataFrame:
    """Return the rows that exist after applying all changes, each with the ``position`` of its last write."""
    return _get_latest_live_rows(
        _union_effects(snapshot, with_change_keys(changes, tables), tables),
        ROW_KEY_COLUMNS,
    )


def get_rows_as_of(
    snapshot: DataFrame, changes: DataFrame, tables: DataFrame, cutoffs: DataFrame
) -> DataFrame:
    """Return a table's point-in-time rows for each row of ``cutoffs`` (``export_id``, ``table_name``, ``start``)."""
    latest_cutoffs = materialise_small_df(
        cutoffs.groupBy("table_name").agg(F.max("start").alias("start"))
    )
    relevant_changes = (
        filter_by_tables(changes, latest_cutoffs, "start")
        .filter(col("position") <= col("start"))
        .drop("start")
    )
    effects = _union_effects(
        filter_by_tables(snapshot, latest_cutoffs),
        with_change_keys(relevant_changes, tables),
        tables,
    )
    effects_as_of = filter_by_tables(effects, cutoffs, "export_id", "start").filter(
        "position IS NULL OR position <= start"
    )
    return _get_latest_live_rows(effects_as_of, ["export_id", *ROW_KEY_COLUMNS])


def build_row_versions(
    snapshot: DataFrame, changes: DataFrame, tables: DataFrame
) -> DataFrame:
    """Build SCD Type 2 row history. Each version is valid from the effect that wrote it until the key's next effect."""
    effects = _union_effects(
        snapshot, deduplicate_changes(with_change_keys(changes, tables)), tables
    ).drop("presumes")
    sequenced = with_sequence_columns(
        materialize(effects),
        ROW_KEY_COLUMNS,
        ["position"],
        totals={"version_no": col("row_data").isNotNull().cast("int")},
        following={"closer": struct("position", "commit_ts")},
    )
    return sequenced.filter(col("row_data").isNotNull()).select(
        *ROW_KEY_COLUMNS,
        "version_no",
        "row_data",
        position_to_lsn(col("position")).alias("from_lsn"),
        position_to_lsn(col("closer.position")).alias("to_lsn"),
        col("commit_ts").alias("valid_from"),
        col("closer.commit_ts").alias("valid_to"),
    )


def audit_continuity(
    snapshot: DataFrame, changes: DataFrame, tables: DataFrame
) -> DataFrame:
    """Count each table's rows before and after replay, and the changes that conflict with their key's prior state."""
    # Only row existence matters here, so drop the payloads before the first shuffle.
    without_payload = {"row_data": when(col("row_data").isNotNull(), "")}
    keyed_changes = materialize(
        deduplicate_changes(
            with_change_keys(changes, tables)
            .withColumns(without_payload)
            .drop("old_data")
        )
    )
    effects = materialize(
        _union_effects(snapshot, keyed_changes, tables)
        .withColumns(without_payload)
        .drop("commit_ts")
    )

    is_live = col("row_data").isNotNull()
    sequenced = with_sequence_columns(
        effects, ROW_KEY_COLUMNS, ["position"], previous={"was_live": is_live}
    ).fillna({"was_live": False})
    change_type = col("presumes")
    was_live = col("was_live")
    counts = sequenced.groupBy("table_name").agg(
        count_if(col("position").isNull()).alias("snapshot_rows"),
        count("presumes").alias("applied_changes"),
        count_if((change_type == "Insert") & was_live).alias("inserts_of_live_keys"),
        count_if((change_type == "Update") & ~was_live).alias("updates_of_absent_keys"),
        count_if((change_type == "Delete") & ~was_live).alias("deletes_of_absent_keys"),
        F.sum(is_live.cast("int") - was_live.cast("int")).alias("final_rows"),
    )
    skipped_counts = keyed_changes.groupBy("table_name").agg(
        count("reason").alias("skipped_changes")
    )
    audit = (
        tables.select("table_name")
        .join(counts, "table_name", "left")
        .join(skipped_counts, "table_name", "left")
    )
    return audit.select(
        *counts.columns[:3], "skipped_changes", *counts.columns[3:]
    ).fillna(0)


def _union_effects(
    snapshot: DataFrame, keyed_changes: DataFrame, tables: DataFrame
) -> DataFrame:
    change_effects = compute_change_effects(
        keyed_changes.filter(col("row_key").isNotNull())
    )
    return change_effects.unionByName(
        compute_snapshot_effects(snapshot, tables), allowMissingColumns=True
    )


def _get_latest_live_rows(effects: DataFrame, keys: list[str]) -> DataFrame:
    latest_effects = last_per_key(
        effects.select(*keys, "row_data", "position"), keys, ["position"]
    )
    return latest_effects.filter(col("row_data").isNotNull())


def _row_key(fields: Column) -> Column:
    """Concatenate the primary key values with ``|``. Return null if any is missing or null."""
    composite_key = aggregate(
        "primary_keys", lit(""), lambda acc, name: concat(acc, lit("|"), fields[name])
    )
    return when(size("primary_keys") == 1, fields[get("primary_keys", 0)]).otherwise(
        substr(composite_key, lit(2))
    )
