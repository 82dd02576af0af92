"""Persistent journal for streams that process each change according to the preceding DDL.

DDL can arrive after changes that follow it in the log, meaning those changes were processed with the wrong
schema or mode. The journal stores the position and folder of every change, but not its payload: when folders
need reprocessing, their changes are fetched from the log.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.types import StructType

from kinledger.operators.changes.ddl import extract_ddl_events
from kinledger.operators.changes.log import (
    FOLDER_KEY,
    filter_by_tables,
    deduplicate_changes,
)
from kinledger.operators.changes.settings import ExportSettings
from kinledger.operators.frames import (
    materialise_small_df,
    broadcast_if_small,
    union_all,
)
from kinledger.operators.keyed import join_lookup
from kinledger.session import run_concurrently
from kinledger.sources.storage import SMALL_GROUP_BYTES, StorageError, materialize
from kinledger.sources.tables import Table, filter_to_key_range, get_new_rows
from kinledger.sources.warehouse import Warehouse
from kinledger.streaming.runner import MicroBatch

# Maximum number of duplicate positions to broadcast per micro-batch. Each row is two longs.
FEW_REPEATS = 1_000_000


@dataclass(frozen=True)
class JournalBatch:
    """The changes and DDL events to process for one micro-batch.

    Attributes:
        changes: new data changes, plus all earlier changes in the outdated folders.
        ddl: new DDL events, plus all earlier events in the outdated folders.
        ddl_so_far: all DDL events received so far.
        outdated: the folders whose earlier results must be retracted; None if there are none.
        others: the micro-batch's rows for the DDL table and for tables that the journal does not track.
    """

    changes: DataFrame
    ddl: DataFrame
    ddl_so_far: DataFrame
    outdated: DataFrame | None
    others: DataFrame


@dataclass(frozen=True)
class ChangeJournal:
    """Tracks changes to ``tables`` for the stream ``name`` and passes their payload ``columns`` downstream.

    Each function in ``turning_points`` selects the ``table_name`` and ``position`` of DDL events that affect how
    later changes are processed. If ``columns`` is not empty, ``read_log`` must return the log as of each call.
    """

    warehouse: Warehouse
    name: str
    tables: DataFrame
    settings: ExportSettings
    turning_points: Sequence[Callable[[DataFrame], DataFrame]]
    columns: Sequence[str] = ()
    read_log: Callable[[], DataFrame] | None = None

    def admit(self, batch: MicroBatch) -> JournalBatch:
        """Record a micro-batch and return the changes and DDL events to process or reprocess."""
        tracked_changes, other_rows = self._divided(batch.rows)
        (changes, all_changes), (ddl, all_ddl) = run_concurrently(
            lambda: self._record("changes", tracked_changes, batch, self.columns),
            lambda: self._record(
                "ddl", extract_ddl_events(other_rows, self.settings), batch
            ),
        )

        is_earlier = col("micro_batch") < batch.number
        outdated_folders = (
            self._outdated(ddl, all_changes.filter(is_earlier))
            if batch.number
            else None
        )
        if outdated_folders is not None:
            changes_to_reprocess, ddl_to_reprocess = (
                history.filter(is_earlier).join(
                    broadcast_if_small(outdated_folders), FOLDER_KEY
                )
                for history in (all_changes, all_ddl)
            )
            changes = changes.unionByName(self._fetched(changes_to_reprocess))
            ddl = ddl.unionByName(ddl_to_reprocess)
        return JournalBatch(changes, ddl, all_ddl, outdated_folders, other_rows)

    def reached(self) -> int | None:
        """Return the highest position received, or None if the journal is empty."""
        position_dfs = (
            self._table(kind, "position bigint").read() for kind in ("changes", "ddl")
        )
        return union_all(position_dfs).agg(F.max("position")).first()[0]

    def _divided(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into changes to ``tables`` and rows for the DDL table or untracked tables.

        If there are payload columns, the rows are materialized and each change gets a unique ``_copy`` ID.
        """
        tracked_tables = broadcast_if_small(self.tables).select(
            "table_name", lit(True).alias("_is_followed")
        )
        flagged = rows.join(tracked_tables, "table_name", "left")
        output_cols = [*FOLDER_KEY, "position", *self.columns]
        is_other = isnull("_is_followed") | (
            col("table_name") == self.settings.ddl_table
        )
        flagged = flagged.withColumn("_is_other", is_other)
        if self.columns:
            # Each action rescans the whole micro-batch. Materialize once so each step reads only its rows and columns.
            with_ids = flagged.withColumn("_copy", monotonically_increasing_id())
            output_cols = [*output_cols, "_copy"]
            flagged = materialize(
                with_ids, "_is_other", row_group_bytes=SMALL_GROUP_BYTES
            )
        return flagged.filter("_is_followed").select(output_cols), flagged.filter(
            "_is_other"
        ).select(rows.columns)

    def _table(self, kind: str, schema: StructType | str) -> Table:
        return self.warehouse.table(f"journal.{self.name}_{kind}", schema)

    def _record(
        self,
        kind: str,
        rows: DataFrame,
        batch: MicroBatch,
        payload_cols: Sequence[str] = (),
    ) -> tuple[DataFrame, DataFrame]:
        """Record rows not seen in earlier micro-batches; return them and the journal, which omits ``payload_cols``."""
        batch_rows = rows.withColumn("micro_batch", lit(batch.number).cast("bigint"))
        table = self._table(kind, batch_rows.drop(*payload_cols, "_copy").schema)
        earlier_rows = (
            table.read().filter(col("micro_batch") < batch.number)
            if batch.number
            else None
        )
        if not payload_cols:
            return (
                table.append(
                    get_new_rows(batch_rows, earlier_rows, "position"), batch.tag
                ),
                table.read(),
            )
        new_rows = _deduplicate_changes(batch_rows, earlier_rows)
        table.append(new_rows.drop(*payload_cols), batch.tag)
        return new_rows, table.read()

    def _fetched(self, entries: DataFrame) -> DataFrame:
        """Join journal entries to their payload columns from the log, which must still retain them."""
        if not self.columns:
            return entries
        log_rows = self.read_log().filter(
            col("position") >= entries.agg(F.min("position")).scalar()
        )
        with_payload = materialize(
            entries.join(
                deduplicate_changes(log_rows.select("position", *self.columns)),
                "position",
            )
        )
        if with_payload.count() < entries.count():
            raise StorageError(
                "Late DDL overturns changes that the log no longer holds; reload their tables."
            )
        return with_payload

    def _outdated(
        self, new_ddl: DataFrame, earlier_changes: DataFrame
    ) -> DataFrame | None:
        ddl_positions = union_all(
            selector(new_ddl).select("table_name", "position")
            for selector in self.turning_points
        )
        cutoffs = materialise_small_df(
            ddl_positions.groupBy("table_name").agg(F.min("position").alias("turn"))
        )
        min_cutoff = cutoffs.agg(F.min("turn")).first()[0]
        if min_cutoff is None:
            return None
        # For an in-order stream, Parquet predicate pushdown on this bound skips the whole journal.
        candidates = earlier_changes.filter(col("position") > min_cutoff)
        folders = materialise_small_df(
            filter_by_tables(candidates, cutoffs, "turn")
            .filter("position > turn")
            .select(FOLDER_KEY)
            .distinct()
        )
        return None if folders.isEmpty() else folders


def _deduplicate_changes(
    staged_changes: DataFrame, earlier_changes: DataFrame | None
) -> DataFrame:
    """Deduplicate materialized changes by position, keeping the lowest ``_copy``.

    Positions already in ``earlier_changes`` are dropped. Duplicates are detected from positions alone, so no
    payload is sorted or shuffled as long as they are few enough to broadcast.
    """
    positions = staged_changes.select("position", "_copy")
    if earlier_changes is not None:
        positions = positions.unionByName(
            filter_to_key_range(earlier_changes, staged_changes, "position").selectExpr(
                "position", "-1L AS _copy"
            )
        )
    position_counts = positions.groupBy("position").agg(
        F.min("_copy").alias("_first"), count("*").alias("copies")
    )
    duplicates = materialize(position_counts.filter("copies > 1").drop("copies"))
    can_broadcast = duplicates.count() <= FEW_REPEATS
    joined = join_lookup(
        staged_changes,
        broadcast(duplicates) if can_broadcast else duplicates,
        ["position"],
    )
    deduplicated = joined.filter("_first IS NULL OR _first = _copy").drop(
        "_first", "_copy"
    )
    return (
        deduplicated
        if can_broadcast
        else materialize(deduplicated, row_group_bytes=SMALL_GROUP_BYTES)
    )
