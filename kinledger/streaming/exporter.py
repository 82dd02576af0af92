"""Export the change stream as registered batches of per-table files."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    isnotnull,
    lit,
    struct,
    substring_index,
    when,
)

from kinledger.functions.clock import utc_now
from kinledger.functions.lsn import position_to_lsn, lsn_to_position
from kinledger.operators.changes.ddl import DDL_FILE, render_ddl_files
from kinledger.operators.changes.log import FOLDER_KEY, folder_path, filter_by_tables
from kinledger.operators.changes.quarantine import QuarantineTable
from kinledger.operators.changes.records import build_change_records, file_stem
from kinledger.operators.changes.registry import (
    CHANGES,
    DDL,
    is_file_type,
    advance_streaming_state,
)
from kinledger.operators.changes.replay import with_change_keys, add_old_key_deletes
from kinledger.operators.changes.rules import ChangeRuleSet
from kinledger.operators.changes.schemas import column_changes, schema_versions
from kinledger.operators.changes.settings import RELOADING, STREAMING, DeltaPolicy
from kinledger.operators.changes.store import ExportStore
from kinledger.operators.frames import materialise_small_df, broadcast_if_small
from kinledger.operators.keyed import join_lookup
from kinledger.session import run_concurrently
from kinledger.sources.export_writer import (
    encode_record,
    with_parts,
    write_record_files,
    write_text_files,
)
from kinledger.sources.storage import materialize
from kinledger.streaming.journal import ChangeJournal, JournalBatch
from kinledger.streaming.modes import ModeTracker
from kinledger.streaming.runner import MicroBatch, run_stream

logger = logging.getLogger(__name__)

_STREAM_NAME = "export"


class ChangeExporter:
    """Writes each micro-batch's files, registers them atomically, updates table state, and then commits the batch.

    Positions already in the registry when the stream first started are skipped, per table. With ``respect_modes``,
    a table's changes are exported only in the modes that the delta policy allows. If late DDL invalidates a
    folder, its registry entries are retracted and it is re-exported; consumers can deduplicate records by LSN.
    """

    def __init__(
        self,
        store: ExportStore,
        tables: DataFrame,
        read_log: Callable[[], DataFrame],
        respect_modes: bool,
    ):
        self.store, self.tables = store, tables
        self.tracker = (
            ModeTracker(store, _STREAM_NAME, tables) if respect_modes else None
        )
        self.dead_letters = QuarantineTable(store.warehouse, "unexported_changes")
        self._sifts = store.settings.replayable or bool(store.settings.rules)
        self.journal = ChangeJournal(
            store.warehouse,
            _STREAM_NAME,
            tables,
            store.settings,
            turning_points=(
                [column_changes, self.tracker.markers]
                if self.tracker
                else [column_changes]
            ),
            columns=[
                "lsn",
                "change_type",
                "commit_ts",
                "row_data",
                *(["old_data"] if self._sifts else []),
            ],
            read_log=read_log,
        )
        high_water_aggs = (
            F.max(lsn_to_position("end_lsn")).alias("covered"),
            F.max("file_id").alias("last_id"),
        )
        high_water_marks = (
            store.file_log.read()
            .groupBy("table_name", "file_type")
            .agg(*high_water_aggs)
        )
        # Persist on the first start only: advancing the high-water marks would skip out-of-order changes.
        self._covered = materialise_small_df(
            store.warehouse.table(
                f"journal.{_STREAM_NAME}_first_reach", high_water_marks.schema
            ).create(high_water_marks)
        )

    def follow(
        self,
        changes: DataFrame,
        prepare: Callable[[JournalBatch], None] | None = None,
        catalog: DataFrame | None = None,
    ) -> DataFrame:
        """Export the stream and return the registry entries it has created since its first start.

        ``prepare`` is called with each journal batch while its change files are written, and finishes before they are
        registered. If ``catalog`` is given, changes for tables missing from it go to the dead-letter table.
        """

        def process_batch(batch: MicroBatch) -> None:
            intake = self.journal.admit(batch)
            if catalog is not None:
                self._divert_unknown(intake.others, batch, catalog)
            export = partial(self._export, intake=intake, batch=batch, prepare=prepare)
            if self.tracker:
                self.tracker.track(
                    intake, batch.tag, lambda rows: export(self._due(rows, batch))
                )
            else:
                export(intake.changes)
                self._advance_state()

        run_stream(changes, self.store.warehouse, _STREAM_NAME, process_batch)
        return self._own_entries()

    def _divert_unknown(
        self, other_rows: DataFrame, batch: MicroBatch, catalog: DataFrame
    ) -> None:
        data_changes = other_rows.filter(
            col("table_name") != self.store.settings.ddl_table
        )
        unmatched = data_changes.join(
            broadcast_if_small(catalog.select("table_name")), "table_name", "left_anti"
        )
        self.dead_letters.add(
            unmatched.withColumn("reason", lit("unknown_table")), f"{batch.tag}-unknown"
        )

    def _due(self, changes_with_mode: DataFrame, batch: MicroBatch) -> DataFrame:
        """Return the changes whose ``current_mode`` allows export under the delta policy."""
        policy = self.store.settings.delta_policy
        mode = col("current_mode")
        if policy == DeltaPolicy.VALIDATE:
            lsn_range = (
                position_to_lsn(F.min("position")).alias("first_lsn"),
                position_to_lsn(F.max("position")).alias("last_lsn"),
            )
            deltas = (
                changes_with_mode.filter(mode == RELOADING)
                .groupBy(FOLDER_KEY)
                .agg(count("*").alias("delta_count"), *lsn_range)
            )
            report = self.store.warehouse.table("monitoring.dropped_deltas")
            if not report.append(deltas, batch.tag).isEmpty():
                logger.warning(
                    "Changes made during reloads are not exported; see %s",
                    report.folder.path,
                )
        return changes_with_mode.filter(
            mode.isin(STREAMING, RELOADING)
            if policy == DeltaPolicy.APPLY
            else mode == STREAMING
        )

    def _export(
        self,
        changes: DataFrame,
        intake: JournalBatch,
        batch: MicroBatch,
        prepare: Callable[[JournalBatch], None] | None,
    ) -> None:
        if self.store.file_log.has(batch.tag):
            return
        changes, ddl = self._uncovered(changes, CHANGES), self._uncovered(
            filter_by_tables(intake.ddl, self.tables), DDL
        )
        retracted_ids = None
        if intake.outdated is not None:
            retracted_ids = (
                self._own_entries().join(intake.outdated, FOLDER_KEY).select("file_id")
            )

        rules = self.store.rulebook(
            self.tables, schema_versions(self.tables, intake.ddl_so_far)
        )
        folders = materialise_small_df(
            changes.unionByName(ddl, allowMissingColumns=True)
            .groupBy(FOLDER_KEY)
            .agg(
                position_to_lsn(F.max("position")).alias("end_lsn"),
                bool_or(is_file_type(DDL)).alias("has_ddl"),
            )
            .withColumn("folder", folder_path())
        )

        def prepare_and_write_ddl() -> DataFrame:
            if prepare:
                prepare(intake)
            return self._write_ddl(ddl, retracted_ids, batch).withColumn(
                "file_type", lit(DDL)
            )

        change_files, ddl_files = run_concurrently(
            lambda: self._write_changes(changes, folders, rules, batch).withColumn(
                "file_type", lit(CHANGES)
            ),
            prepare_and_write_ddl,
        )
        files = change_files.unionByName(ddl_files).withColumn(
            "folder", substring_index("stem", "/", 2)
        )
        self.store.register(files.join(folders, "folder"), retracted_ids, batch.tag)

    def _write_changes(
        self,
        changes: DataFrame,
        folders: DataFrame,
        rules: ChangeRuleSet,
        batch: MicroBatch,
    ) -> DataFrame:
        limits = self.store.settings.limits
        file_format = self.store.settings.change_format
        if self._sifts:
            records = with_parts(
                self._sifted(changes, rules, batch), FOLDER_KEY, "position", limits.rows
            )
        else:
            records = self._formatted(
                with_parts(changes, FOLDER_KEY, "position", limits.rows), rules
            )
        lines = join_lookup(
            records,
            broadcast_if_small(folders).select(*FOLDER_KEY, "folder"),
            FOLDER_KEY,
        ).select(
            concat_ws("/", "folder", file_stem(lit(f"{CHANGES}-{batch.number}"))).alias(
                "stem"
            ),
            "part",
            "header",
            "record",
            struct("position", "change_type").alias("sort_key"),
        )
        return write_record_files(
            lines, self.store.base, limits.rows, limits.bytes, file_format
        )

    def _formatted(self, changes: DataFrame, rules: ChangeRuleSet) -> DataFrame:
        record = encode_record(
            col("names"), col("cells"), self.store.settings.change_format
        )
        return build_change_records(changes, rules.layouts()).withColumn(
            "record", record
        )

    def _sifted(
        self, changes: DataFrame, rules: ChangeRuleSet, batch: MicroBatch
    ) -> DataFrame:
        """Build records with the rules applied, replayable if configured; quarantine changes that fail either step.

        Changes are validated and formatted in one pass, and parsed only once unless there are rules to rewrite them.
        """
        if self.store.settings.replayable:
            changes = with_change_keys(
                changes, self.tables, keep_fields=not self.store.settings.rules
            )
        else:
            changes = changes.withColumns(
                dict.fromkeys(
                    ("row_key", "old_key", "reason"), lit(None).cast("string")
                )
            )
        reason = coalesce("reason", when(col("is_withheld"), "bad_json"))
        # The before image is only exported to delete its key, so corruption there alone should not reject a change.
        needs_old_row = isnotnull("reason") | (col("old_key") != col("row_key"))
        changes = changes.withColumn("old_data", when(needs_old_row, col("old_data")))
        records = self._formatted(
            add_old_key_deletes(rules.on_changes(changes).withColumn("reason", reason)),
            rules,
        )

        is_valid = col("reason").isNull()
        projected = records.select(
            *FOLDER_KEY,
            *(
                "position",
                "change_type",
                "reason",
                "is_damaged",
                "layout_position",
                "header",
            ),
            when(is_valid, col("record")).alias("record"),
            *(
                when(~is_valid, col(name)).alias(name)
                for name in ("lsn", "row_data", "old_data")
            ),
        )
        validated = materialize(projected)
        self.dead_letters.add(validated, batch.tag)
        return validated.filter(is_valid)

    def _write_ddl(
        self, events: DataFrame, retracted_ids: DataFrame | None, batch: MicroBatch
    ) -> DataFrame:
        """Write a folder's first DDL file as ``ddl.txt``; number later ones to avoid overwriting registered files."""
        registered_files = self.store.file_log.read().filter(is_file_type(DDL))
        if retracted_ids is not None:
            registered_files = registered_files.join(
                retracted_ids, "file_id", "left_anti"
            )
        numbered_names = registered_files.select(
            *FOLDER_KEY, lit(f"ddl-{batch.number}.txt").alias("other_name")
        ).distinct()
        rendered_ddl = render_ddl_files(
            events, with_lsns=self.store.settings.replayable
        ).join(numbered_names, FOLDER_KEY, "left")
        path = folder_path(coalesce("other_name", lit(DDL_FILE)))
        return write_text_files(
            rendered_ddl.select(path.alias("stem"), col("file_text").alias("text")),
            self.store.base,
        )

    def _uncovered(self, rows: DataFrame, file_type: str) -> DataFrame:
        high_water_marks = broadcast_if_small(
            self._covered.filter(is_file_type(file_type)).select(
                "table_name", "covered"
            )
        )
        is_new = coalesce(col("position") > col("covered"), lit(True))
        return (
            rows.join(high_water_marks, "table_name", "left")
            .filter(is_new)
            .withColumn("file_type", lit(file_type))
        )

    def _own_entries(self) -> DataFrame:
        is_after_first_start = coalesce(
            col("file_id") > self._covered.agg(F.max("last_id")).scalar(), lit(True)
        )
        return self.store.file_log.read().filter(
            is_file_type(CHANGES, DDL) & is_after_first_start
        )

    def _advance_state(self) -> None:
        state = self.tables.select("table_name").join(
            self.store.table_state.read(), "table_name", "left"
        )
        new_state = advance_streaming_state(
            state.fillna({"current_mode": STREAMING}),
            self.store.file_log.read(),
            utc_now(),
        )
        self.store.update_state(new_state.filter("was_updated").drop("was_updated"))
