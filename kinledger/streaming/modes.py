"""Track table modes across the change stream."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from kinledger.operators.changes import modes
from kinledger.operators.changes.reloads import reload_markers
from kinledger.operators.changes.settings import STREAMING
from kinledger.operators.changes.store import ExportStore
from kinledger.operators.frames import materialise_small_df
from kinledger.operators.keyed import last_per_key
from kinledger.streaming.journal import ChangeJournal, JournalBatch
from kinledger.streaming.runner import MicroBatch, run_stream


class ModeTracker:
    """Labels changes in the stream ``name`` with their table's mode and keeps the registry's table state current.

    Modes are always derived from a table's state when the stream first saw it, plus all markers and releases
    since. They never depend on the previous micro-batch, so markers may arrive in any order.
    """

    def __init__(self, store: ExportStore, name: str, tables: DataFrame):
        self.store = store
        self.name = name
        self.tables = tables
        self.markers = partial(reload_markers, settings=store.settings)
        state = modes.get_initial_state(tables, store.table_state.read())
        initial_state_table = store.warehouse.table(
            f"journal.{name}_first_state", state.schema
        )
        initial_state_table.append_unseen(state, "table_name")
        self._initial = materialise_small_df(initial_state_table.read())
        self._tallies = store.warehouse.table(
            f"monitoring.{name}_tallies", modes.MODE_COUNTS_SCHEMA
        )
        self._releases = store.warehouse.table(
            f"journal.{name}_releases", "table_name string, position bigint"
        )

    def release(self, tables: DataFrame, position: int) -> None:
        """Switch ``tables`` to streaming after ``position``, even if they are pending or have an unfinished reload."""
        self._releases.append(
            tables.select("table_name", lit(position).cast("bigint").alias("position"))
        )
        self.store.set_mode(tables, STREAMING)

    def track(
        self,
        intake: JournalBatch,
        tag: str,
        sink: Callable[[DataFrame], object] | None = None,
    ) -> None:
        """Pass the changes with their ``current_mode`` to ``sink`` before updating mode counts and table state."""
        spans = modes.build_mode_spans(
            self._initial, self.markers(intake.ddl_so_far), self._releases.read()
        )
        changes_with_mode = modes.with_mode(intake.changes, spans)
        if sink:
            sink(changes_with_mode)
        self._tallies.amend(
            modes.count_changes_by_mode(changes_with_mode), intake.outdated, tag
        )
        self.store.update_state(
            modes.compute_final_state(self._initial, spans, self._tallies.read())
        )

    def follow(
        self,
        changes: DataFrame,
        payload_cols: Sequence[str] = (),
        read_log: Callable[[], DataFrame] | None = None,
        sink: Callable[[MicroBatch, DataFrame], object] | None = None,
    ) -> None:
        """Run the stream, passing each micro-batch's changes to ``sink`` with their mode and ``payload_cols``."""
        warehouse = self.store.warehouse
        settings = self.store.settings
        journal = ChangeJournal(
            warehouse,
            self.name,
            self.tables,
            settings,
            [self.markers],
            payload_cols,
            read_log,
        )

        def process_batch(batch: MicroBatch) -> None:
            self.track(journal.admit(batch), batch.tag, sink and partial(sink, batch))

        run_stream(changes, warehouse, self.name, process_batch)

    def state(self) -> DataFrame:
        """Return the stored state of the tracked tables."""
        return modes.get_initial_state(self.tables, self.store.table_state.read())

    def tallies(self) -> DataFrame:
        """Return the number of changes in each mode, per table and batch."""
        return modes.merge_mode_counts(self._tallies.read())


def discard_while_reloading(
    changes: DataFrame, tracker: ModeTracker, read_log: Callable[[], DataFrame]
) -> DataFrame:
    """Write changes made while their table was in streaming mode to ``egress.streamed_changes`` and return them.

    If a late marker shows that a change should not have been written, it is retracted with a tombstone.
    """
    payload_cols = [
        "lsn",
        "change_type",
        "commit_ts",
        "received_at",
        "row_data",
        "old_data",
    ]
    change = struct("table_name", *payload_cols)
    is_streaming = col("current_mode") == STREAMING
    schema = changes.select(
        "position", change.alias("change"), lit(0).cast("bigint").alias("revision")
    ).schema
    output_table = tracker.store.warehouse.table("egress.streamed_changes", schema)

    def write_batch(batch: MicroBatch, changes_with_mode: DataFrame) -> None:
        revision = lit(batch.number).cast("bigint")
        changes_to_write = changes_with_mode.filter(
            is_streaming | (col("micro_batch") < revision)
        )
        rows = changes_to_write.select(
            "position",
            when(is_streaming, change).alias("change"),
            revision.alias("revision"),
        )
        output_table.append(rows, batch.tag)

    tracker.follow(changes, payload_cols, read_log, write_batch)
    return (
        last_per_key(output_table.read(), ["position"], ["revision"])
        .filter(col("change").isNotNull())
        .select("change.*")
    )
