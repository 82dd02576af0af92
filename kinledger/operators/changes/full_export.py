"""Full table exports: snapshot exports and marker-triggered reloads."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, struct, xxhash64

from kinledger.functions.clock import timestamp_ntz_lit, format_timestamp_seconds
from kinledger.functions.csv_text import csv_record
from kinledger.functions.lsn import lsn_to_position, format_sortable_lsn
from kinledger.functions.structs import get_map_values
from kinledger.operators.changes.ddl import extract_ddl_events
from kinledger.operators.changes.log import (
    FOLDER_KEY,
    folder_label,
    folder_path,
    join_effective_spans,
    filter_by_tables,
)
from kinledger.operators.changes.registry import FULL_RELOAD, is_file_type
from kinledger.operators.changes.reloads import (
    COMPLETED,
    apply_end_markers,
    build_instant_reloads,
)
from kinledger.operators.changes.replay import get_rows_as_of
from kinledger.operators.changes.rules import ChangeRuleSet
from kinledger.operators.changes.schemas import (
    evolve_catalog,
    get_initial_schema_versions,
    with_migrated_cells,
    render_schema_file,
    schema_versions,
)
from kinledger.operators.changes.settings import PENDING_RELOAD, RELOADING, STREAMING
from kinledger.operators.changes.store import ExportStore
from kinledger.operators.frames import (
    ensure_min_partitions,
    iter_job_parameters,
    materialise_small_df,
    broadcast_if_small,
    with_json_fields,
)
from kinledger.operators.keyed import last_per_key
from kinledger.session import run_concurrently
from kinledger.sources.export_writer import (
    encode_record,
    with_parts,
    write_record_files,
    write_text_files,
)
from kinledger.sources.schema_files import SCHEMA_FILE
from kinledger.sources.storage import SMALL_GROUP_BYTES, Folder, materialize

# Size boundaries in bytes. Tables are exported in size groups so that small tables do not wait for large ones.
SIZE_GROUP_THRESHOLDS = (2**30, 2**35, 2**40)


def export_snapshot(
    store: ExportStore,
    tables: DataFrame,
    snapshot: DataFrame,
    snapshot_lsn: str,
    exported_at: datetime,
) -> None:
    """Export ``tables`` from a Parquet snapshot. Each is pending until its files are registered, then streaming.

    Size groups are exported smallest first and committed independently; tables of unknown size are in the last group.
    Each export is also recorded as a completed reload, from which a consumer can rebuild the table.
    """
    store.set_mode(tables, PENDING_RELOAD, exported_at)
    rules = store.rulebook(tables, get_initial_schema_versions(tables))
    size_group = sum(
        coalesce(col("size_bytes") >= threshold, lit(True)).cast("int")
        for threshold in SIZE_GROUP_THRESHOLDS
    )
    for (group_index,) in sorted(
        iter_job_parameters(tables.select(size_group).distinct())
    ):
        group_tables = materialise_small_df(tables.filter(size_group == group_index))
        _export_snapshot_rows(
            store, rules, group_tables, snapshot, snapshot_lsn, exported_at
        )
        store.reload_operations.append_unseen(
            build_instant_reloads(group_tables, lit(snapshot_lsn), exported_at),
            "export_id",
        )
        store.set_mode(group_tables, STREAMING, exported_at)


@dataclass(frozen=True)
class Reloader:
    """Exports ``tables`` as of a log position, using their snapshot and the change log received so far."""

    store: ExportStore
    tables: DataFrame
    snapshot: DataFrame
    read_log: Callable[[], DataFrame]

    def run(self, opened: DataFrame, markers: DataFrame) -> DataFrame:
        """Record the ``opened`` reloads as active, export them, and complete those that have an end marker.

        Returns the exported rows.
        """
        operations = self.store.reload_operations
        latest_reloads = last_per_key(
            opened.withColumn("start", lsn_to_position("start_marker_lsn")),
            ["table_name"],
            ["start"],
        )
        state_updates = latest_reloads.select(
            "table_name",
            lit(RELOADING).alias("current_mode"),
            col("export_id").alias("reload_export_id"),
            col("start_marker_lsn").alias("reload_start_lsn"),
        )
        run_concurrently(
            lambda: operations.append_unseen(opened, "export_id"),
            lambda: self.store.update_state(state_updates),
        )
        rows = self.export(opened)
        operations.replace(apply_end_markers(operations.read(), markers))
        completed_reloads = operations.read().filter(col("status") == COMPLETED)
        self.store.set_mode(
            latest_reloads.join(completed_reloads, "export_id", "left_semi"), STREAMING
        )
        return rows

    def export(self, reloads: DataFrame) -> DataFrame:
        """Write and register the files for ``reloads``, replacing any existing ones, and return the exported rows."""
        log = self.read_log()
        rules = self.store.rulebook(
            self.tables,
            schema_versions(self.tables, extract_ddl_events(log, self.store.settings)),
        )
        layouts = rules.layouts()
        reload_points = reloads.select(
            "export_id",
            "table_name",
            col("start_marker_lsn").alias("end_lsn"),
            lsn_to_position("start_marker_lsn").alias("position"),
            format_timestamp_seconds(col("created_at"))
            .cast("timestamp_ntz")
            .alias("batch_timestamp"),
        )
        exports = _with_file_stems(
            evolve_catalog(
                join_effective_spans(reload_points, layouts).join(
                    self.tables, "table_name"
                )
            )
        )
        start_positions = exports.select(
            "export_id", "table_name", col("position").alias("start")
        )
        transformed_rows = rules.on_rows(
            get_rows_as_of(
                self.snapshot, ensure_min_partitions(log), self.tables, start_positions
            )
        )
        rows = materialize(transformed_rows, row_group_bytes=SMALL_GROUP_BYTES)

        targets = broadcast_if_small(exports).select(
            "export_id", "stem", "columns", "end_lsn", folder_label().alias("folder")
        )
        partitioned_rows = with_parts(
            rows, ["export_id"], "row_key", self.store.settings.limits.rows
        ).join(targets, "export_id")
        _export(
            self.store,
            exports,
            with_migrated_cells(partitioned_rows, layouts).withColumnRenamed(
                "row_key", "sort_key"
            ),
        )
        start_lsn = col("end_lsn").alias("start_lsn")
        return partitioned_rows.select(
            "export_id", "row_key", "table_name", "folder", start_lsn, "row_data"
        )


def write_schema_files(tables: DataFrame, base_folder: Folder) -> None:
    """Write ``schema.yml`` for catalog rows that have a ``row_count`` and a ``batch_timestamp``."""
    schema_files = tables.select(
        folder_path(lit(SCHEMA_FILE)).alias("stem"), render_schema_file().alias("text")
    )
    write_text_files(schema_files, base_folder)


def _export_snapshot_rows(
    store: ExportStore,
    rules: ChangeRuleSet,
    tables: DataFrame,
    snapshot: DataFrame,
    lsn: str,
    exported_at: datetime,
) -> None:
    catalog = evolve_catalog(tables.join(rules.layouts(), "table_name"))
    exports = _with_file_stems(
        catalog.withColumns(
            {"batch_timestamp": timestamp_ntz_lit(exported_at), "end_lsn": lit(lsn)}
        )
    )
    # Partition by source file and row index, not by content, so even exact duplicates are spread across tasks.
    row_location = struct(xxhash64("_metadata.file_path"), "_metadata.row_index")
    snapshot_rows = filter_by_tables(
        snapshot.withColumns(
            {"sort_key": row_location, "position": lit(None).cast("bigint")}
        ),
        tables,
    )
    if store.settings.distinct_snapshot:
        duplicate_groups = snapshot_rows.groupBy("table_name", "row_data", "position")
        snapshot_rows = materialize(
            duplicate_groups.agg(F.min("sort_key").alias("sort_key"))
        )
    partitioned_rows = rules.on_rows(
        with_parts(
            snapshot_rows, ["table_name"], "sort_key", store.settings.limits.rows
        )
    )
    rows = filter_by_tables(
        partitioned_rows,
        exports.withColumn("names", col("column_defs.column_name")),
        "stem",
        "names",
    )
    parsed = with_json_fields(rows, fields=col("row_data"))
    _export(
        store,
        exports,
        parsed.withColumn("cells", get_map_values(col("fields"), col("names"))),
    )


def _with_file_stems(exports: DataFrame) -> DataFrame:
    """Add each export's file ``stem``, which includes the LSN because two reloads can start in the same second."""
    name = concat_ws(
        "-", lit(FULL_RELOAD), format_sortable_lsn(lsn_to_position("end_lsn"))
    )
    return materialise_small_df(exports.withColumn("stem", folder_path(name)))


def _export(store: ExportStore, exports: DataFrame, rows: DataFrame) -> None:
    """Write the ``cells`` of all exports in one job, then the schema files, and only then register the data files."""
    limits = store.settings.limits
    file_format = store.settings.reload_format
    # Add a null placeholder record per export so that empty tables still get a header.
    placeholders = exports.select("stem", lit(0).alias("part"))
    names = col("column_defs.column_name")
    rows = rows.select("stem", "part", "sort_key", "cells").unionByName(
        placeholders, allowMissingColumns=True
    )
    headers = broadcast_if_small(exports).select(
        "stem", names.alias("names"), csv_record(names).alias("header")
    )
    records = rows.join(headers, "stem").withColumn(
        "record", encode_record(col("names"), col("cells"), file_format)
    )
    files = write_record_files(
        records.drop("names", "cells"),
        store.base,
        limits.rows,
        limits.bytes,
        file_format,
    )

    exports_with_counts = exports.join(
        files.groupBy("stem").agg(F.sum("row_count").alias("row_count")), "stem"
    )
    write_schema_files(
        last_per_key(exports_with_counts, FOLDER_KEY, ["stem"]), store.base
    )
    new_entries = files.join(
        broadcast_if_small(exports).select("stem", *FOLDER_KEY, "end_lsn"), "stem"
    )
    previous_entries = (
        store.file_log.read()
        .filter(is_file_type(FULL_RELOAD))
        .join(exports, ["table_name", "end_lsn"], "left_semi")
    )
    superseded_ids = (
        None if previous_entries.isEmpty() else previous_entries.select("file_id")
    )
    store.register(
        new_entries.withColumns({"file_type": lit(FULL_RELOAD), "has_ddl": lit(False)}),
        superseded_ids,
    )
