"""Complete reloads left active by a crash before the stream resumes."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from kinledger.functions.clock import timestamp_ntz_lit
from kinledger.operators.changes import integrity, reloads
from kinledger.operators.changes.log import filter_by_tables
from kinledger.operators.changes.registry import get_latest_entries
from kinledger.operators.frames import materialise_small_df
from kinledger.operators.keyed import first_per_key
from kinledger.streaming.reloads import ReloadSupervisor


class CrashRecovery:
    """Verifies each active reload, re-exports it if needed, resumes streaming for its table, and marks it completed.

    Recovery decisions are persisted before anything is changed, and a reload is marked completed last. An
    interrupted run therefore leaves it active, and the next run applies the same decision.
    """

    def __init__(self, supervisor: ReloadSupervisor):
        self._keeper = supervisor
        self._store = supervisor.exporter.store
        self._decisions = self._store.warehouse.table(
            "journal.recovery_decisions", "export_id string, decision string"
        )
        self._files = self._store.warehouse.table(
            "journal.recovery_files",
            "export_id string, table_name string, file_path string, status string",
        )

    def settle(
        self, markers: DataFrame, stored_files: DataFrame, now: datetime
    ) -> None:
        """Complete the active reloads of the exported tables, verifying their files against ``stored_files``."""
        operations = filter_by_tables(
            self._store.reload_operations.read(), self._keeper.exporter.tables
        )
        active_reloads = materialise_small_df(
            operations.filter(col("status") == reloads.ACTIVE)
        )
        if active_reloads.isEmpty():
            return
        self._decide(
            materialise_small_df(
                active_reloads.join(self._decisions.read(), "export_id", "left_anti")
            ),
            markers,
            stored_files,
        )
        self._export_again(
            active_reloads.join(self.restarted(), "export_id", "left_semi"), now
        )

        reload_keys = active_reloads.select(
            "table_name", col("export_id").alias("reload_export_id")
        )
        self._keeper.release(
            materialise_small_df(
                self._store.table_state.read().join(
                    reload_keys, reload_keys.columns, "left_semi"
                )
            )
        )
        completed_reloads = reloads.apply_end_markers(
            active_reloads, markers
        ).withColumn("status", lit(reloads.COMPLETED))
        self._store.reload_operations.amend(
            completed_reloads, active_reloads.select("export_id")
        )

    def restarted(self) -> DataFrame:
        """Return the reloads marked for restart by this or an earlier run."""
        restarts = self._decisions.read().filter(col("decision") == "restart")
        return self._store.reload_operations.read().join(
            restarts, "export_id", "left_semi"
        )

    def _decide(
        self, undecided_reloads: DataFrame, markers: DataFrame, stored_files: DataFrame
    ) -> None:
        files = integrity.get_active_reload_files(
            undecided_reloads,
            get_latest_entries(self._store.file_log.read()),
            stored_files,
        )
        self._files.append(files.drop("sha256_hex"))
        self._decisions.append(
            integrity.recovery_decisions(undecided_reloads, markers, files).select(
                "export_id", "decision"
            )
        )

    def _export_again(self, failed_reloads: DataFrame, now: datetime) -> None:
        # Reloads with the same table and start position share their files, so export only one of them.
        reloads_to_export = materialise_small_df(
            first_per_key(
                failed_reloads, ["table_name", "start_marker_lsn"], ["export_id"]
            )
        )
        if not reloads_to_export.isEmpty():
            self._keeper.reloader.export(
                reloads_to_export.withColumn(
                    "created_at", coalesce("created_at", timestamp_ntz_lit(now))
                )
            )
        # A file rewritten under the same name is registered again and must not be cleaned up.
        orphaned_files = (
            self._files.read()
            .distinct()
            .join(self._store.file_log.read(), "file_path", "left_anti")
        )
        manifest = self._store.warehouse.table("cleanup.abandoned_reload_files")
        manifest.replace(
            orphaned_files.join(self.restarted(), "export_id", "left_semi")
        )
