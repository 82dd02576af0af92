"""Manage full exports for a running exporter: at startup, at reload markers, and to repair failed or stale ones."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from kinledger.functions.lsn import MIN_POSITION, position_to_lsn
from kinledger.operators.changes import integrity, reloads
from kinledger.operators.changes.full_export import Reloader, export_snapshot
from kinledger.operators.changes.log import filter_by_tables
from kinledger.operators.changes.registry import FULL_RELOAD, get_latest_entries
from kinledger.operators.changes.schemas import column_changes
from kinledger.operators.frames import materialise_small_df, union_all
from kinledger.sources.export_reader import list_stored_files
from kinledger.streaming.exporter import ChangeExporter
from kinledger.streaming.journal import JournalBatch


@dataclass(frozen=True)
class ReloadSupervisor:
    """Ensures that every reload has complete, intact files. Requires an ``exporter`` with ``respect_modes`` set."""

    exporter: ChangeExporter
    reloader: Reloader
    snapshot_lsn: str

    def reload_now(
        self, tables: DataFrame, snapshot: DataFrame, exported_at: datetime
    ) -> None:
        """Export ``tables`` in full and switch them to streaming.

        The export is taken as of the journal's latest position, or from ``snapshot`` if the journal is empty.
        """
        store = self.exporter.store
        latest_position = self.exporter.journal.reached()
        if latest_position is None:
            export_snapshot(store, tables, snapshot, self.snapshot_lsn, exported_at)
        else:
            forced_reloads = materialise_small_df(
                reloads.build_instant_reloads(
                    tables,
                    position_to_lsn(lit(latest_position).cast("bigint")),
                    exported_at,
                )
            )
            self.reloader.export(forced_reloads)
            store.reload_operations.append_unseen(forced_reloads, "export_id")
        self.release(tables)

    def release(self, tables: DataFrame) -> None:
        """Switch ``tables`` to streaming from the latest position, even if earlier markers left a reload open."""
        latest_position = self.exporter.journal.reached()
        self.exporter.tracker.release(
            tables, MIN_POSITION if latest_position is None else latest_position
        )

    def recover(self) -> None:
        """Verify the files of active reloads and re-export any reload with missing or corrupt files."""
        store = self.exporter.store
        operations = filter_by_tables(
            store.reload_operations.read(), self.exporter.tables
        )
        file_log = store.file_log.read()
        active_reloads = materialise_small_df(
            operations.filter(col("status") == reloads.ACTIVE)
        )
        if active_reloads.isEmpty():
            return
        stored_files = list_stored_files(store.base, f"{FULL_RELOAD}-*")
        files = integrity.get_active_reload_files(
            active_reloads, get_latest_entries(file_log), stored_files
        )
        failed_reloads = active_reloads.join(
            files.filter(col("status") != integrity.STATUS_OK), "export_id", "left_semi"
        )
        self._export(
            failed_reloads, reloads.find_reloads_without_files(active_reloads, file_log)
        )

    def keep_up(self, intake: JournalBatch) -> None:
        """Export reloads started in a micro-batch and re-export those made stale by its late-arriving changes."""
        store = self.exporter.store
        markers = materialise_small_df(self.exporter.tracker.markers(intake.ddl_so_far))
        known_reloads = store.reload_operations.read()
        change_positions = union_all(
            df.select("table_name", "position")
            for df in (intake.changes, column_changes(intake.ddl))
        )
        self._export(
            reloads.find_reloads_awaiting_export(
                known_reloads, markers, store.file_log.read()
            ),
            # The snapshot already includes all changes before its LSN, so it cannot be stale.
            reloads.find_stale_reloads(
                known_reloads.filter(col("start_marker_lsn") != self.snapshot_lsn),
                change_positions,
            ),
        )
        store.reload_operations.replace(
            reloads.apply_end_markers(store.reload_operations.read(), markers)
        )

    def _export(self, *candidates: DataFrame) -> None:
        reloads_to_export = materialise_small_df(
            filter_by_tables(union_all(candidates).distinct(), self.exporter.tables)
        )
        if not reloads_to_export.isEmpty():
            self.exporter.store.reload_operations.append_unseen(
                reloads_to_export, "export_id"
            )
            self.reloader.export(reloads_to_export)
