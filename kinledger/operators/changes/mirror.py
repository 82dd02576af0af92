"""Maintain a mirror of the source database using only an export."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    from_json,
    get,
    inline,
    lit,
    nullif,
    regexp_replace,
    transform,
    when,
)

from kinledger.functions.lsn import position_to_lsn, lsn_to_position
from kinledger.functions.structs import build_struct, get_map_values, bind_once
from kinledger.operators.changes import loading
from kinledger.operators.changes.ddl import parse_ddl_commands, parse_ddl_lsns
from kinledger.operators.changes.integrity import (
    checksum,
    require_intact,
    with_integrity_status,
)
from kinledger.operators.changes.log import filter_by_tables
from kinledger.operators.changes.registry import (
    CHANGES,
    DDL,
    FULL_RELOAD,
    get_latest_entries,
    is_file_type,
)
from kinledger.operators.changes.replay import ROW_KEY_COLUMNS
from kinledger.operators.changes.schemas import (
    column_changes,
    get_latest_columns,
    schema_versions,
)
from kinledger.operators.frames import materialise_small_df
from kinledger.operators.keyed import first_per_key, last_per_key
from kinledger.session import run_concurrently
from kinledger.sources.export_reader import list_stored_files, with_file_bytes
from kinledger.sources.schema_files import SCHEMA_FILE, description_json
from kinledger.sources.storage import (
    SMALL_GROUP_BYTES,
    Folder,
    StorageError,
    materialize,
)
from kinledger.sources.warehouse import Warehouse

_FILE_KEY = ["file_id", "sha256_hex"]
_TABLE_METADATA_SCHEMA = (
    "columns array<struct<name: string, type: string, length: int, nullable: boolean, `unique`: boolean, "
    "`default`: string>>, constraints array<struct<type: string, columns: array<string>>>"
)


class Mirror:
    """Maintains ``mirror.<table>`` for each table that has a completed reload in a replayable export.

    Columns and primary keys come from ``schema.yml`` and the DDL files. Values are stored by column ID, so renaming
    or dropping a column does not require rereading earlier files. Runs are incremental and read only new data files.
    A table is rebuilt if an applied file is superseded (e.g. by a newer reload or late-arriving DDL), or if the
    previous run failed while updating it.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self.positions = warehouse.table(
            "consumer.mirror_positions", "table_name string, last_processed_lsn string"
        )
        self._files = warehouse.table(
            "consumer.mirror_files",
            "file_id bigint, sha256_hex string, table_name string, end_lsn string, run int",
        )
        self._keys = warehouse.table(
            "consumer.mirror_rows",
            "table_name string, row_key string, by_id map<string,string>, position bigint",
        )

    def update(
        self, operations: DataFrame, file_log: DataFrame, export_root: Folder
    ) -> DataFrame:
        """Apply new files and return all rows as ``names`` and ``cells`` with their ``base_lsn`` and ``last_lsn``.

        Raises ``StorageError`` before applying anything if a file is missing or corrupt.
        """
        entries = materialize(get_latest_entries(file_log))
        stored_files = list_stored_files(export_root, "*")
        tables = materialise_small_df(
            loading.with_base_positions(
                _read_table_schemas(entries, stored_files), operations
            ).filter("base IS NOT NULL")
        )
        versions = schema_versions(
            tables, _read_ddl_with_positions(entries, stored_files)
        )
        current_schemas = materialise_small_df(
            get_latest_columns(versions).join(
                tables.select("table_name", "base"), "table_name"
            )
        )

        end_position = lsn_to_position("end_lsn")
        base_position = col("base")
        is_required = (
            is_file_type(DDL)
            | (is_file_type(FULL_RELOAD) & (end_position == base_position))
            | (is_file_type(CHANGES) & (end_position > base_position))
        )
        new_entries, stale_tables = self._work(
            filter_by_tables(entries, tables, "base").filter(is_required).drop("base")
        )
        if not new_entries.isEmpty():
            records = loading.read_verified_records(
                new_entries.filter(~is_file_type(DDL)), stored_files
            )
            run_id = lit(self.positions.version()).alias("run")
            self._files.amend(
                new_entries.select(*_FILE_KEY, "table_name", "end_lsn", run_id),
                stale_tables,
            )
            self._keys.amend(
                _get_latest_effects(records, tables, versions), stale_tables
            )
            self._publish(
                materialise_small_df(
                    current_schemas.join(new_entries, "table_name", "left_semi")
                )
            )
            last_processed_lsn = position_to_lsn(
                F.max(lsn_to_position("end_lsn"))
            ).alias("last_processed_lsn")
            self.positions.replace(
                self._files.read().groupBy("table_name").agg(last_processed_lsn)
            )
        return _with_table_metadata(self._rows(current_schemas), current_schemas)

    def _work(self, required_entries: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Return the entries to apply and the stale tables to clear first (None if no table is stale)."""
        applied_files = self._files.read()
        uncommitted_files = applied_files.filter(col("run") == self.positions.version())
        stale_tables = materialise_small_df(
            applied_files.join(required_entries, _FILE_KEY, "left_anti")
            .unionByName(uncommitted_files)
            .select("table_name")
            .distinct()
        )
        new_entries = required_entries.join(
            applied_files.join(stale_tables, "table_name", "left_anti"),
            _FILE_KEY,
            "left_anti",
        )
        return materialize(new_entries), (
            None if stale_tables.isEmpty() else stale_tables
        )

    def _rows(self, current_schemas: DataFrame) -> DataFrame:
        row_states = self._keys.read()
        # Each run writes a key at most once, so deduplication is only needed after multiple runs.
        if self._keys.version() > 1:
            row_states = last_per_key(
                filter_by_tables(row_states, current_schemas),
                ROW_KEY_COLUMNS,
                ["position"],
            )
        layouts = current_schemas.selectExpr("table_name", "columns.column_id AS ids")
        cells = get_map_values(col("by_id"), col("ids")).alias("cells")
        return filter_by_tables(
            row_states.filter("by_id IS NOT NULL"), layouts, "ids"
        ).select(*ROW_KEY_COLUMNS, cells, "position")

    def _publish(self, updated_tables: DataFrame) -> None:
        rows = materialize(self._rows(updated_tables).drop("position"), "table_name")
        get_table = self._warehouse.table
        cast_failures = loading.find_cast_failures(rows, updated_tables, "columns")
        layouts = loading.get_declared_layouts(updated_tables, "columns")
        run_concurrently(
            lambda: get_table("quarantine.misfit_mirror_cells").amend(
                cast_failures, updated_tables.select("table_name")
            ),
            lambda: loading.write_per_table(
                rows,
                layouts,
                lambda name, typed_rows: get_table(f"mirror.{name}").replace(
                    typed_rows
                ),
            ),
        )


def _with_table_metadata(rows: DataFrame, current_schemas: DataFrame) -> DataFrame:
    """Add the table-level metadata (column names and base LSN) that is not stored per row."""
    layouts = current_schemas.select(
        "table_name",
        "base",
        col("columns.column_name").alias("names"),
        position_to_lsn(col("base")).alias("base_lsn"),
    )
    last_lsn = position_to_lsn(nullif("position", "base")).alias("last_lsn")
    return filter_by_tables(rows, layouts, "names", "base", "base_lsn").select(
        *ROW_KEY_COLUMNS, "names", "cells", "base_lsn", last_lsn
    )


def _get_latest_effects(
    records: DataFrame, tables: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return the latest record per key from its table's ``base`` position onwards. Deletes have null values."""
    keyed_records = filter_by_tables(
        loading.with_row_keys(records, tables, versions), tables, "base"
    )
    applicable_records = keyed_records.filter(
        is_file_type(FULL_RELOAD) | (col("position") > col("base"))
    )
    cells = when(~col("change_type").eqNullSafe("Delete"), col("cells"))
    latest_records = last_per_key(
        applicable_records.select(
            *ROW_KEY_COLUMNS, cells.alias("cells"), "other_names", "position"
        ),
        ROW_KEY_COLUMNS,
        ["position"],
    )
    # Add column IDs after deduplication to keep them out of the sort and shuffle.
    return loading.with_values_by_id(latest_records, versions).select(
        *ROW_KEY_COLUMNS, "by_id", "position"
    )


def _read_table_schemas(entries: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Read each table's ``column_defs`` and ``primary_keys`` from the schema file next to its first full export."""
    full_reloads = entries.filter(is_file_type(FULL_RELOAD)).withColumn(
        "position", lsn_to_position("end_lsn")
    )
    schema_path = regexp_replace("file_path", r"[^/]+\z", SCHEMA_FILE).alias(
        "file_path"
    )
    schema_files = materialise_small_df(
        first_per_key(full_reloads, ["table_name"], ["position"]).select(
            "table_name", schema_path
        )
    )
    metadata = from_json(
        description_json(col("file_bytes").cast("string")), _TABLE_METADATA_SCHEMA
    )
    parsed_schemas = materialise_small_df(
        with_file_bytes(schema_files, stored_files).select(
            "table_name", metadata.alias("description")
        )
    )
    if missing_file := schema_files.join(
        parsed_schemas, "table_name", "left_anti"
    ).first():
        raise StorageError(f"The export lacks {missing_file.file_path}.")

    def build_column_def(column: Column) -> Column:
        return build_struct(
            column_name=column["name"],
            data_type=column["type"],
            max_length=column["length"],
            is_nullable=column["nullable"],
            is_unique=column["unique"],
            default_expr=column["default"],
        )

    primary_key = get(
        F.filter(
            "description.constraints",
            lambda constraint: constraint["type"] == "primary_key",
        ),
        0,
    )
    column_defs = transform("description.columns", build_column_def)
    return parsed_schemas.select(
        "table_name",
        column_defs.alias("column_defs"),
        primary_key["columns"].alias("primary_keys"),
    )


def _read_ddl_with_positions(entries: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Read all DDL files and return one event per command, with its log position."""
    ddl_entries = entries.filter(is_file_type(DDL)).select(
        "file_path", "table_name", "sha256_hex"
    )
    ddl_files = materialize(
        with_file_bytes(ddl_entries, stored_files).withColumn(
            "actual_sha256", checksum()
        )
    )
    require_intact(with_integrity_status(ddl_entries, ddl_files))

    def parse_commands_with_lsns(text: Column) -> Column:
        return arrays_zip(parse_ddl_lsns(text), parse_ddl_commands(text))

    exploded_commands = inline(
        bind_once(col("file_bytes").cast("string"), parse_commands_with_lsns)
    ).alias("lsn", "ddl_command")
    events = (
        ddl_files.select("table_name", exploded_commands)
        .distinct()
        .withColumn("position", lsn_to_position("lsn"))
    )
    if not column_changes(events).filter(col("position").isNull()).isEmpty():
        raise StorageError(
            "The export's DDL files give no LSNs; only a replayable export can be mirrored."
        )
    return events
