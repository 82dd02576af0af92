"""Consumer-side tables loaded or rebuilt from an export."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from kinledger.functions.lsn import position_to_lsn, lsn_to_position
from kinledger.operators.changes import loading, renames
from kinledger.operators.changes.integrity import STATUS_OK
from kinledger.operators.changes.log import filter_by_tables
from kinledger.operators.changes.records import CHANGE_COLUMNS
from kinledger.operators.changes.registry import (
    CHANGES,
    FULL_RELOAD,
    ends_after,
    is_file_type,
)
from kinledger.operators.changes.schemas import get_latest_columns, schema_versions
from kinledger.operators.frames import iter_job_parameters, materialise_small_df
from kinledger.sources.storage import materialize
from kinledger.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


class FileLoader:
    """Incrementally loads registered files into ``loaded.<table>``, each file exactly once.

    A run records the files it selected, appends their records under its run number, and finally checkpoints the
    positions. If it fails partway, the next run resumes with the same files. Files are tracked by path as well as
    by position, so a file that is registered late, or repaired after being skipped, is still loaded.

    DDL is applied before the data: a renamed column remains a single column under its latest name, which requires
    one rewrite of its table. Added columns are null in earlier records, and dropped columns in later records.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.positions = warehouse.table(
            "consumer.positions", "table_name string, last_processed_lsn string"
        )
        self.files = warehouse.table(
            "consumer.files",
            "file_path string, table_name string, file_type string, end_lsn string, sha256_hex string, status string",
        )
        self.renames = warehouse.table("consumer.renames", renames.RENAME_SCHEMA)

    def load(
        self, entries: DataFrame, stored_files: DataFrame, first_lsn: str
    ) -> DataFrame:
        """Load the data files that end after ``first_lsn`` and are not yet loaded, and return their records."""
        tag = f"load-{self.positions.version()}"
        is_intact = col("status") == STATUS_OK
        loaded_files = self.files.read().filter(is_intact).drop("status")
        candidate_files = entries.filter(
            is_file_type(CHANGES, FULL_RELOAD) & ends_after(first_lsn)
        ).select(loaded_files.columns)
        if self.files.has(tag):
            pending_files = self.files.read(tag).filter(is_intact).drop("status")
        else:
            pending_files = materialize(
                candidate_files.join(loaded_files, "file_path", "left_anti")
            )
        file_rows = materialize(
            loading.read_files(pending_files, stored_files), "table_name"
        )
        file_statuses = self.files.append(
            loading.with_read_status(pending_files, file_rows), tag
        )
        for status, count in sorted(
            file_statuses.filter(~is_intact).groupBy("status").count().collect()
        ):
            logger.warning(
                "Skipped %d files as %s; they are listed in %s",
                count,
                status,
                self.files.folder.path,
            )

        self._apply_renames(
            loading.read_exported_ddl(
                entries.filter(ends_after(first_lsn)), stored_files
            ),
            tag,
        )
        records = renames.apply_renames_to_records(
            loading.extract_file_records(file_rows), self.renames.read()
        )
        loading.write_per_table(
            records.withColumnsRenamed(
                dict(
                    zip(
                        ("lsn", "change_type", "commit_ts"), CHANGE_COLUMNS, strict=True
                    )
                )
            ),
            loading.infer_layouts(records),
            lambda table_name, rows: self.warehouse.table(
                f"loaded.{table_name}"
            ).append(rows, tag),
            *CHANGE_COLUMNS,
        )
        last_processed_lsn = position_to_lsn(F.max(lsn_to_position("end_lsn"))).alias(
            "last_processed_lsn"
        )
        self.positions.replace(
            self.files.read()
            .filter(is_intact)
            .groupBy("table_name")
            .agg(last_processed_lsn),
            tag,
        )
        return records

    def _apply_renames(self, ddl: DataFrame, tag: str) -> None:
        """Record new column renames and apply them to previously loaded tables."""
        known_renames = self.renames.read()
        new_renames = self.renames.append(
            renames.extract_column_renames(ddl).join(
                known_renames, known_renames.columns, "left_anti"
            ),
            tag,
        )
        for table_name, rename_steps in iter_job_parameters(
            renames.group_renames_by_table(new_renames)
        ):
            table = self.warehouse.table(f"loaded.{table_name}")
            if table.exists() and not table.has(tag):
                table.replace(
                    renames.with_renamed_columns(table.read(), rename_steps),
                    f"{tag}-renames",
                )


def rebuild_tables(
    warehouse: Warehouse,
    tables: DataFrame,
    operations: DataFrame,
    entries: DataFrame,
    stored_files: DataFrame,
) -> DataFrame:
    """Overwrite ``rebuilt.<table>`` for each of ``tables``, and return all rebuilt rows.

    The export's DDL files are applied first, so each table has its current schema regardless of its file headers.
    Tables with no completed reload or with unreadable files are listed in ``consumer.doubtful_tables``.
    """
    tables = loading.with_base_positions(tables, operations)
    ddl = loading.read_exported_ddl(filter_by_tables(entries, tables), stored_files)
    versions = schema_versions(tables, ddl)
    required_files = materialize(loading.select_rebuild_files(entries, tables))
    file_rows = materialize(loading.read_files(required_files, stored_files))
    file_statuses = loading.with_read_status(required_files, file_rows)
    unreadable_counts = file_statuses.groupBy("table_name").agg(
        count_if(col("status") != STATUS_OK).alias("unreadable_files")
    )
    reload_flags = tables.select(
        "table_name", col("base").isNull().alias("lacks_reload")
    )
    incomplete_tables = (
        reload_flags.join(unreadable_counts, "table_name", "left")
        .fillna(0)
        .filter("lacks_reload OR unreadable_files > 0")
    )
    report = warehouse.table("consumer.doubtful_tables")
    if incomplete_count := report.replace(incomplete_tables).count():
        logger.warning(
            "%d rebuilt tables may be incomplete; they are listed in %s",
            incomplete_count,
            report.folder.path,
        )

    records = loading.with_column_ids(
        loading.extract_file_records(file_rows), versions, ddl
    )
    rows = materialize(loading.rebuild_rows(records, tables), "table_name")
    current_schemas = materialise_small_df(get_latest_columns(versions))
    aligned_rows = loading.align_to_current_columns(rows, current_schemas)
    warehouse.table("quarantine.misfit_rebuilt_cells").replace(
        loading.find_cast_failures(aligned_rows, current_schemas, "columns")
    )
    layouts = loading.infer_layouts(
        aligned_rows, loading.get_declared_layouts(current_schemas, "columns")
    )
    loading.write_per_table(
        aligned_rows,
        layouts,
        lambda table_name, typed_rows: warehouse.table(f"rebuilt.{table_name}").replace(
            typed_rows
        ),
    )
    return rows
