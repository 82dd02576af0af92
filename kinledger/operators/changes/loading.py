"""Consumer-side loading: parse verified files into records and write the records to their tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_min,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    format_string,
    get,
    greatest,
    isnotnull,
    lit,
    lower,
    map_from_arrays,
    map_values,
    monotonically_increasing_id,
    nvl,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from kinledger.functions.lsn import lsn_to_position
from kinledger.functions.source_types import SOURCE_TYPES, is_castable_to, spark_type
from kinledger.functions.structs import get_map_values, bind_once
from kinledger.operators.changes.ddl import parse_ddl_commands
from kinledger.operators.changes.integrity import (
    checksum,
    require_intact,
    with_integrity_status,
)
from kinledger.operators.changes.log import join_effective_spans, filter_by_tables
from kinledger.operators.changes.records import CHANGE_COLUMNS
from kinledger.operators.changes.registry import CHANGES, DDL, FULL_RELOAD, is_file_type
from kinledger.operators.changes.reloads import COMPLETED
from kinledger.operators.changes.replay import ROW_KEY_COLUMNS
from kinledger.operators.frames import (
    with_columns_evaluated_once,
    iter_job_parameters,
    materialise_small_df,
    broadcast_if_small,
)
from kinledger.operators.keyed import last_per_key
from kinledger.session import map_concurrently
from kinledger.sources.export_reader import parse_stored_records, with_file_bytes
from kinledger.sources.storage import SMALL_GROUP_BYTES, materialize

type Layouts = Mapping[str, Mapping[str, str]]


def read_files(
    entries: DataFrame, stored_files: DataFrame, file_no_col: str | None = None
) -> DataFrame:
    """Hash each entry's file in the read task and parse it if its checksum matches, in a single pass.

    Each file found has a metadata row with its ``actual_sha256`` and ``record_no`` 0. ``entries`` should be
    materialized. If ``file_no_col`` is given, only that row holds the file's metadata, and the records reference
    it by the file number in that column.
    """
    file_metadata = entries.select(
        "file_path", "table_name", "file_type", "end_lsn", "sha256_hex"
    )
    hashed_files = with_file_bytes(file_metadata, stored_files).withColumn(
        "actual_sha256", checksum()
    )
    verified_bytes = when(col("actual_sha256") == col("sha256_hex"), col("file_bytes"))
    files = hashed_files.withColumn("file_bytes", verified_bytes).drop("sha256_hex")
    return parse_stored_records(
        (
            files.withColumn(file_no_col, monotonically_increasing_id())
            if file_no_col
            else files
        ),
        file_no_col,
    )


def with_read_status(entries: DataFrame, file_rows: DataFrame) -> DataFrame:
    """Add each entry's integrity ``status`` based on the output of :func:`read_files`."""
    return with_integrity_status(entries, file_rows.filter(col("record_no") == 0))


def extract_file_records(file_rows: DataFrame) -> DataFrame:
    """Extract the records from the output of :func:`read_files`, as ``names`` and ``cells`` of the table's columns.

    ``lsn``, ``change_type`` and ``commit_ts`` are null for the records of a full reload.
    """
    return _project_records(
        file_rows.withColumn("names", _strip_change_metadata("header"))
    )


def read_verified_records(entries: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Read the entries' files into records, in the format of :func:`extract_file_records`.

    Raises ``StorageError`` if any file is missing or fails checksum verification.
    """
    # Spark assigns the largest files to one task. Small row groups let their records be redistributed across tasks.
    file_rows = materialize(
        read_files(entries, stored_files, "file_no"), row_group_bytes=SMALL_GROUP_BYTES
    )
    file_metadata = materialise_small_df(
        file_rows.filter("record_no = 0")
        .withColumn("names", _strip_change_metadata("header"))
        .drop("header", "cells")
    )
    require_intact(with_read_status(entries, file_metadata))
    return _project_records(
        file_rows.select("file_no", "record_no", "cells").join(
            broadcast_if_small(file_metadata).drop("record_no"), "file_no"
        )
    )


def with_keys_and_values(
    records: DataFrame, tables: DataFrame, versions: DataFrame
) -> DataFrame:
    """Add each record's ``position``, ``row_key`` and ``by_id`` value map, using the schema at that position."""
    return with_values_by_id(with_row_keys(records, tables, versions), versions)


def with_row_keys(
    records: DataFrame, tables: DataFrame, versions: DataFrame
) -> DataFrame:
    """Add each record's ``position``, ``row_key`` and ``other_names``.

    ``other_names`` holds the record's column names if they differ from the effective schema, and is otherwise null.
    """
    declared_names = col("columns.column_name")
    name_by_id = map_from_arrays("columns.column_id", "columns.column_name")

    def get_candidate_names(key: Column) -> Column:
        return array(name_by_id[key], when(~array_contains(declared_names, key), key))

    def get_key_value(key_index: int) -> Column:
        candidate_names = get("_keys", key_index)
        cell_index = (
            greatest(
                *(array_position("names", candidate_names[i]) for i in range(2))
            ).cast("int")
            - 1
        )
        return when(
            candidate_names.isNotNull(), coalesce(get("cells", cell_index), lit(""))
        )

    layout_columns = declared_names.alias("_declared"), transform(
        "primary_keys", get_candidate_names
    ).alias("_keys")
    layouts = filter_by_tables(versions, tables, "primary_keys").select(
        "table_name", "after", "until", *layout_columns
    )
    # Unroll the expression for the widest primary key: without a lambda, Spark can use whole-stage code generation.
    max_key_columns = tables.agg(F.max(array_size("primary_keys"))).first()[0] or 1
    row_key = when(
        isnotnull("_keys"), concat_ws("|", *map(get_key_value, range(max_key_columns)))
    )
    other_names = when(~col("names").eqNullSafe(col("_declared")), col("names"))
    positioned_records = records.withColumn(
        "position", lsn_to_position(coalesce("lsn", "end_lsn"))
    )
    return join_effective_spans(positioned_records, layouts).select(
        *positioned_records.columns,
        row_key.alias("row_key"),
        other_names.alias("other_names"),
    )


def with_values_by_id(keyed_records: DataFrame, versions: DataFrame) -> DataFrame:
    """Add ``by_id``, a map from column ID to cell value, to the output of :func:`with_row_keys`.

    An unknown column uses its name as its ID.
    """
    id_by_name = map_from_arrays("columns.column_name", "columns.column_id").alias(
        "id_by_name"
    )
    versioned_records = join_effective_spans(
        keyed_records, versions.select("table_name", "after", "until", id_by_name)
    )
    other_names = col("other_names")
    resolved_ids = zip_with(
        get_map_values(col("id_by_name"), other_names),
        other_names,
        lambda column_id, name: nvl(column_id, name),
    )
    ids = when(other_names.isNull(), map_values("id_by_name")).otherwise(resolved_ids)
    return versioned_records.withColumn("by_id", map_from_arrays(ids, "cells")).drop(
        "after", "id_by_name", "other_names"
    )


def with_base_positions(tables: DataFrame, operations: DataFrame) -> DataFrame:
    """Add ``base``, the start position of each table's latest completed reload, or null if it has none."""
    completed_reloads = operations.filter(col("status") == COMPLETED)
    base_positions = completed_reloads.groupBy("table_name").agg(
        F.max(lsn_to_position("start_marker_lsn")).alias("base")
    )
    return materialise_small_df(tables.join(base_positions, "table_name", "left"))


def select_rebuild_files(entries: DataFrame, tables: DataFrame) -> DataFrame:
    """Select the change files of ``tables`` and the full reload files at their ``base`` position."""
    is_base_reload = is_file_type(FULL_RELOAD) & (
        lsn_to_position("end_lsn") == col("base")
    )
    return (
        filter_by_tables(entries, tables, "base")
        .filter(is_file_type(CHANGES) | is_base_reload)
        .drop("base")
    )


def read_exported_ddl(entries: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Read the commands in intact DDL files as events, with ``position`` as a per-table sequence number.

    A command's actual log position is only known to be at or below its file's ``end_position``.
    """
    files = with_file_bytes(
        materialize(entries.filter(is_file_type(DDL))), stored_files
    ).filter(checksum() == col("sha256_hex"))
    commands = files.select(
        "table_name",
        "file_id",
        lsn_to_position("end_lsn").alias("end_position"),
        posexplode(parse_ddl_commands(col("file_bytes").cast("string"))).alias(
            "place", "ddl_command"
        ),
    )
    sequence_number = row_number().over(
        Window.partitionBy("table_name").orderBy("end_position", "file_id", "place")
    )
    events = commands.withColumn("position", sequence_number.cast("bigint"))
    return materialize(
        events.withColumn("lsn", format_string("command %d", "position"))
    )


def with_column_ids(
    records: DataFrame, versions: DataFrame, ddl: DataFrame
) -> DataFrame:
    """Add column ``ids`` from the first schema version that matches a record's header and may have been in effect.

    ``versions`` are derived from :func:`read_exported_ddl`. ``ids`` is null if no version matches.
    """
    version_ends = ddl.select(
        "table_name", col("position").alias("until"), "end_position"
    )
    names_and_ids = (
        col("columns")[field].alias(field) for field in ("column_name", "column_id")
    )
    layout = struct("after", "end_position", *names_and_ids)
    layouts = versions.join(version_ends, ["table_name", "until"], "left").groupBy(
        "table_name"
    )
    layouts = layouts.agg(sort_array(collect_list(layout)).alias("layouts"))

    def matches_record(version: Column) -> Column:
        may_be_effective = coalesce(
            lsn_to_position(coalesce("lsn", "end_lsn")) <= version["end_position"],
            lit(True),
        )
        return (version["column_name"] == col("names")) & may_be_effective

    ids = get(F.filter("layouts", matches_record), 0)["column_id"]
    return (
        filter_by_tables(records, layouts, "layouts")
        .withColumn("ids", ids)
        .drop("layouts")
    )


def rebuild_rows(records: DataFrame, tables: DataFrame) -> DataFrame:
    """Return the latest record per key from the reload and the changes after ``base``, omitting deleted keys."""
    positioned_records = filter_by_tables(
        records, tables, "base", "primary_keys"
    ).withColumn("position", lsn_to_position("lsn"))
    column_ids = coalesce("ids", "names")
    key_indices = transform(
        "primary_keys", lambda name: array_position(column_ids, name).cast("int") - 1
    )
    eligible_records = positioned_records.filter(
        coalesce(col("position") > col("base"), lit(True))
        & (array_min(key_indices) >= 0)
    )
    row_key = array_join(
        transform(key_indices, lambda index: get("cells", index)), "|", ""
    )
    keyed_records = eligible_records.withColumn("row_key", row_key).drop(
        "base", "primary_keys", "file_type", "end_lsn", "commit_ts"
    )
    latest_records = last_per_key(
        keyed_records, ROW_KEY_COLUMNS, ["position", "file_path", "record_no"]
    )
    return latest_records.filter(~col("change_type").eqNullSafe("Delete")).select(
        *ROW_KEY_COLUMNS, "names", "ids", "cells", "lsn"
    )


def align_to_current_columns(rows: DataFrame, current_schemas: DataFrame) -> DataFrame:
    """Align rebuilt rows to their table's current ``columns``. Rows with null ``ids`` keep their names and cells."""
    aligned_cells = bind_once(
        map_from_arrays("ids", "cells"),
        lambda by_id: get_map_values(by_id, col("columns.column_id")),
    )
    replacements = {"cells": aligned_cells, "names": col("columns.column_name")}
    return filter_by_tables(rows, current_schemas, "columns").withColumns(
        {
            name: when(col("ids").isNull(), col(name)).otherwise(value)
            for name, value in replacements.items()
        }
    )


def get_declared_layouts(tables: DataFrame, definitions_col: str) -> Layouts:
    """Return each table's column names and source types, read from an array column of definitions."""
    table_definitions = iter_job_parameters(
        tables.select("table_name", definitions_col)
    )
    return {
        table: {column.column_name: column.data_type for column in definitions}
        for table, definitions in table_definitions
    }


def infer_layouts(rows: DataFrame, declared_layouts: Layouts | None = None) -> Layouts:
    """Return ``declared_layouts`` extended with any other columns found in ``rows``, typed as text."""
    layouts = {
        table: dict(columns) for table, columns in (declared_layouts or {}).items()
    }
    for table, names in sorted(
        iter_job_parameters(rows.select("table_name", "names").distinct())
    ):
        for name in names:
            layouts.setdefault(table, {}).setdefault(name, "text")
    return layouts


def find_cast_failures(
    rows: DataFrame, tables: DataFrame, definitions_col: str
) -> DataFrame:
    """Return the cells that cannot be cast to their column's type and therefore become null in a typed table.

    If ``rows`` has no ``names`` column, its ``cells`` must be in the table's column order.
    """
    column_defs = tables.select(
        "table_name", posexplode(definitions_col).alias("_place", "each")
    ).select(
        "table_name",
        "_place",
        "each.column_name",
        lower("each.data_type").alias("_type"),
    )
    typed_columns = column_defs.filter(
        col("_type").isin(
            [
                type_name
                for type_names in SOURCE_TYPES.values()
                for type_name in type_names
            ]
        )
    )
    cell_index = col("_place")
    column_name = col("column_name")
    if "names" in rows.columns:
        cell_index = when(
            get("names", cell_index) == column_name, cell_index
        ).otherwise(array_position("names", column_name).cast("int") - 1)
    cells = filter_by_tables(
        rows, typed_columns, "_place", "column_name", "_type"
    ).withColumn("cell_value", get("cells", cell_index))
    return cells.filter(~is_castable_to(col("cell_value"), col("_type"))).select(
        *ROW_KEY_COLUMNS, "column_name", "cell_value"
    )


def write_per_table(
    rows: DataFrame,
    layouts: Layouts,
    write: Callable[[str, DataFrame], object],
    *passthrough_cols: str,
) -> None:
    """Call ``write`` with each table's name and rows, with ``names`` and ``cells`` expanded into typed columns.

    ``rows`` should be materialized and partitioned by ``table_name``, so each job reads only its own partition.
    If ``rows`` has no ``names`` column, its ``cells`` must be in the order of the table's layout.
    """

    def write_table(table: str) -> None:
        layout = layouts[table]
        table_rows = rows.filter(col("table_name") == table)
        if "names" in rows.columns:
            names = lit(list(layout)).cast("array<string>")
            reordered_cells = bind_once(
                map_from_arrays("names", "cells"),
                lambda by_name: get_map_values(by_name, names),
            )
            table_rows = with_columns_evaluated_once(
                table_rows,
                _cells=when(col("names") == names, col("cells")).otherwise(
                    reordered_cells
                ),
            )
        else:
            table_rows = table_rows.withColumn("_cells", col("cells"))
        columns = (
            get("_cells", index).try_cast(spark_type(layout[name])).alias(name)
            for index, name in enumerate(layout)
        )
        write(table, table_rows.select(*passthrough_cols, *columns))

    map_concurrently(
        [table for table, columns in layouts.items() if columns or passthrough_cols],
        write_table,
    )


def _project_records(file_rows: DataFrame) -> DataFrame:
    lsn, change_type, commit_ts = (
        when(is_file_type(CHANGES), get("cells", index)) for index in range(3)
    )
    return file_rows.filter(col("record_no") > 0).select(
        "file_path",
        "record_no",
        "table_name",
        "file_type",
        "end_lsn",
        lsn.alias("lsn"),
        change_type.alias("change_type"),
        commit_ts.try_cast("timestamp_ntz").alias("commit_ts"),
        "names",
        _strip_change_metadata("cells").alias("cells"),
    )


def _strip_change_metadata(fields_col: str) -> Column:
    """Remove the leading change metadata fields, if any, from a file's header or record."""
    return F.slice(
        fields_col,
        when(is_file_type(CHANGES), len(CHANGE_COLUMNS) + 1).otherwise(1),
        size(fields_col),
    )
