"""Tests that streaming results are independent of batch boundaries, input order and restarts."""

from collections.abc import Iterator
from concurrent.futures import Future
from dataclasses import dataclass
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from kinledger.plans import get_all_jobs
from kinledger.plans.changes.source import ChangeSource
from kinledger.plans.definitions import get_sql_definition
from kinledger.sources.inputs import SCHEMAS, stream_input
from kinledger.sources.tables import Table
from kinledger.sources.warehouse import Warehouse
from kinledger.streaming.modes import ModeTracker, discard_while_reloading
from kinledger.streaming.runner import TRIGGER_SETTING, MicroBatch, run_stream
from tests.support import (
    Inputs,
    assert_same_rows,
    configured,
    read_verified_export,
    run_concurrently,
    to_tuples,
)

# Per job: the streaming input, then the tables whose writes trigger an injected crash in the second and third runs.
STREAMS = {
    "ingest_events": ("event_feed", "invalid_events", "events"),
    "daily_event_aggregates": ("event_feed", "counted_events", "daily_events"),
    "batch_change_counts": ("change_log", "counted_changes", "batch_change_counts"),
    "dead_letter_changes": ("change_log", "dead_letters", "accepted_changes"),
    "stream_replica_upserts": ("change_log", "skipped_changes", "rows"),
    "stream_table_modes": ("change_log", "table_modes_ddl", "table_state"),
    "discard_reload_deltas": (
        "change_log",
        "streamed_changes",
        "discard_deltas_tallies",
    ),
    "export_change_batches": ("change_log", "export_changes", "file_log"),
    "resume_export": ("change_log", "file_log", "export_ddl"),
}


@dataclass(frozen=True)
class StreamRunResult:
    result: list[tuple]
    inputs: Inputs
    warehouse: Warehouse


@pytest.fixture(scope="module")
def crash_after() -> Iterator[set[str]]:
    """Yield a set of crash points. Add ``<warehouse name>/<table>`` to fail once after the next write to that table."""
    crash_points, original_write = set(), Table._write

    def write_then_crash(table: Table, *args):
        write_result = original_write(table, *args)
        *_, warehouse_name, _, table_name = table.folder.path.split("/")
        if f"{warehouse_name}/{table_name}" in crash_points:
            crash_points.remove(f"{warehouse_name}/{table_name}")
            raise RuntimeError("crash made up for the test")
        return write_result

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_write", write_then_crash)
        yield crash_points


@pytest.fixture(scope="module")
def outcomes(
    spark, odd, tmp_path_factory, crash_after
) -> dict[str, Future[StreamRunResult]]:
    """Run each job on three out-of-order input chunks, with two injected crashes and a final run with no new data."""
    base_dir = tmp_path_factory.mktemp("streams")
    jobs = get_all_jobs()

    def run_job(job_name: str, stream_name: str, *crash_tables: str) -> StreamRunResult:
        inputs = Inputs(base_dir / f"{job_name}_inputs").add(
            **{name: odd.rows(name) for name in SCHEMAS if name != stream_name}
        )
        job = partial(jobs[job_name], spark, inputs.path, str(base_dir / job_name))
        for chunk_index, crash_table in enumerate([None, *crash_tables]):
            inputs.add(**{stream_name: odd.rows(stream_name)[chunk_index::3]})
            if crash_table:
                crash_after.add(f"{job_name}/{crash_table}")
                with pytest.raises(StreamingQueryException, match="crash made up"):
                    job()
            job()
        return StreamRunResult(
            to_tuples(job()), inputs, Warehouse(spark, str(base_dir / job_name))
        )

    return run_concurrently(
        {
            job_name: partial(run_job, job_name, *scenario)
            for job_name, scenario in reversed(STREAMS.items())
        }
    )


def select_distinct_rows(
    inputs: Inputs, columns: str, definition: str, condition: str = "true"
) -> list[tuple]:
    return to_tuples(
        inputs.query(
            f"SELECT DISTINCT {columns} FROM ({get_sql_definition(definition)}) WHERE {condition}"
        )
    )


def test_invalid_events_are_quarantined_exactly_once(outcomes, odd):
    invalid_df = (
        outcomes["ingest_events"]
        .result()
        .warehouse.table("quarantine.invalid_events")
        .read()
    )
    violations_df = invalid_df.selectExpr(
        "arrival_no", "explode(violations)", "event_id"
    )
    assert_same_rows(violations_df, odd.expected("own_violations"))


def test_accepted_changes_are_emitted_exactly_once(outcomes, odd):
    accepted_df = (
        outcomes["dead_letter_changes"]
        .result()
        .warehouse.table("egress.accepted_changes")
        .read()
    )
    assert_same_rows(
        accepted_df.select("lsn"),
        select_distinct_rows(odd, "lsn", "row_effects", "lsn IS NOT NULL"),
    )


def test_replica_quarantines_skipped_changes_exactly_once(outcomes, odd):
    skipped_df = (
        outcomes["stream_replica_upserts"]
        .result()
        .warehouse.table("quarantine.skipped_changes")
        .read()
    )
    assert_same_rows(
        skipped_df.drop("position"),
        select_distinct_rows(
            odd, "*", "dead_letter_changes", "reason <> 'unknown_table'"
        ),
    )


def test_output_keeps_only_streaming_mode_changes_after_late_markers(
    spark, outcomes, odd
):
    run_result = outcomes["discard_reload_deltas"].result()
    source = ChangeSource(spark, run_result.inputs.path)
    tracker = ModeTracker(
        source.store(run_result.warehouse.root.path), "discard_deltas", source.tables
    )
    assert_same_rows(
        discard_while_reloading(source.stream(), tracker, source.read_log).select(
            "lsn", "row_data"
        ),
        select_distinct_rows(
            odd, "lsn, row_data", "changes_with_mode", "current_mode = 'streaming'"
        ),
    )


def test_registered_files_contain_each_change_once_with_matching_header(outcomes, odd):
    warehouse = outcomes["export_change_batches"].result().warehouse
    entries = warehouse.table("cdc_registry.file_log").read().collect()
    assert (
        len({entry.file_id for entry in entries})
        == len({entry.file_path for entry in entries})
        == len(entries)
    )

    file_contents = [read_verified_export(entry) for entry in entries]
    for _, _, _, header, record in odd.expected("format_change_records"):
        assert [
            text.split("\n")[0] for text in file_contents if f"\n{record}\n" in text
        ] == [header]
    assert sum(text.count("\n-- [") for text in file_contents) == sum(
        row[2] for row in odd.expected("write_ddl_files")
    )
    assert not warehouse.root.find("files/*/*/*.tmp") and not warehouse.root.find(
        "files/staging*"
    )
    assert "row_data" not in warehouse.table("journal.export_changes").read().columns
    assert (
        warehouse.table("cdc_registry.table_state")
        .read()
        .filter("last_streaming_lsn IS NOT NULL")
        .count()
        == 3
    )


def test_resume_preserves_existing_entries_and_updates_table_state(outcomes, odd):
    warehouse = outcomes["resume_export"].result().warehouse
    existing_entries = odd.rows("file_log")
    assert_same_rows(
        warehouse.table("cdc_registry.file_log")
        .read()
        .filter(f"file_id < {len(existing_entries)}"),
        existing_entries,
    )
    state_df = warehouse.table("cdc_registry.table_state").read().drop("updated_at")
    assert_same_rows(
        state_df,
        [
            *odd.expected("stream_table_modes"),
            ("public.gone", "reloading", None, None, None),
        ],
    )


def test_stream_with_a_trigger_interval_keeps_running(spark, odd, inputs, warehouse):
    events, row_counts = odd.rows("event_feed"), []

    def process_batch(batch: MicroBatch) -> None:
        row_counts.append(batch.rows.count())
        if batch.number:
            raise RuntimeError("stop made up for the test")
        inputs.add(event_feed=events[:2])

    stream = stream_input(spark, inputs.add(event_feed=events[:5]).path, "event_feed")
    with configured(spark, {TRIGGER_SETTING: "1 second"}), pytest.raises(
        StreamingQueryException, match="stop made up"
    ):
        run_stream(stream, warehouse, "endless", process_batch)
    assert row_counts == [5, 2]
