"""Scenarios verifying that a restart closes all active reloads, then resumes the export from the recovered state."""

from collections import defaultdict

from kinledger.plans.export.exporter import restart_after_crash
from tests.flows.stage import ScenarioEnvironment
from tests.odd_inputs import BASE_TIME, make_catalog_row, lsn
from tests.support import Inputs, assert_same_rows, lsn_number, read_verified_export


def equals_recovery_and_resume(stage: ScenarioEnvironment, data: Inputs) -> None:
    decisions = {
        row[:2]: row[-1] for row in data.expected("recover_incomplete_reloads")
    }
    recovered_states = [
        (
            row._replace(
                current_mode="streaming", reload_export_id=None, reload_start_lsn=None
            )
            if (row.reload_export_id, row.table_name) in decisions
            else row
        )
        for row in data.rows("table_state")
    ]
    unchanged = {
        name: data.rows(name) for name in ("change_log", "source_tables", "file_log")
    }
    recovered = stage.inputs.add(table_state=recovered_states, **unchanged)

    watermarks = {row[:2]: row[2] for row in recovered.expected("registered_reach")}
    change_lsns = defaultdict(list)
    for table, _, file_type, change_lsn, position, mode in recovered.expected(
        "exportable_items"
    ):
        if mode == "streaming" and position > watermarks.get((table, file_type), ""):
            change_lsns[table].append(change_lsn)
    effects = sorted(data.expected("row_effects"), key=lambda effect: effect[4])
    reload_row_counts = defaultdict(list)
    for export_id, table, start_lsn, *_ in data.rows("reload_operations"):
        if decisions.get((export_id, table)) == "restart":
            prior_effects = (
                row
                for row in effects
                if row[0] == table and int(row[4] or "-1", 16) < lsn_number(start_lsn)
            )
            reload_row_counts[table].append(
                sum(map(bool, {row[1]: row[2] for row in prior_effects}.values()))
            )

    def build_report_row(table: str, mode: str) -> tuple:
        end_lsn = max(change_lsns[table], key=lsn_number, default=None)
        return (
            table,
            len(reload_row_counts[table]),
            sum(reload_row_counts[table]),
            len(change_lsns[table]),
            end_lsn,
            mode,
        )

    expected = [
        build_report_row(table, mode)
        for table, mode, *_ in recovered.expected("stream_table_modes")
    ]
    assert_same_rows(stage.run(restart_after_crash, data), expected)


def survives_a_stop_during_recovery(stage: ScenarioEnvironment) -> None:
    table = "public.items"
    corrupt_path = "/data/public.items/full_reload-0.csv.gz"
    stage.inputs.add(
        source_tables=[make_catalog_row(table, ["id"], id="bigint")],
        source_rows=[(table, '{"id":1}')],
        file_log=[
            (
                1,
                table,
                BASE_TIME,
                corrupt_path,
                "full_reload",
                lsn(2),
                2,
                False,
                BASE_TIME,
                "0" * 64,
            )
        ],
        stored_files=[(corrupt_path, BASE_TIME, b"corrupt")],
        table_state=[(table, "reloading", None, "r", lsn(2), BASE_TIME)],
        reload_operations=[("r", table, lsn(2), None, "active", None)],
    )
    stage.log({1: (table, "Insert", '{"id":2}'), 3: (table, "Insert", '{"id":3}')})
    stage.crash(restart_after_crash, "cleanup.abandoned_reload_files")
    assert_same_rows(
        stage.stored("cdc_registry.reload_operations", "status"), [("active",)]
    )

    for _ in range(2):
        assert stage.run(restart_after_crash) == [(table, 1, 2, 2, lsn(3), "streaming")]
    entries = (
        stage.warehouse.table("cdc_registry.file_log")
        .read()
        .filter("file_type = 'full_reload'")
        .collect()
    )
    assert [read_verified_export(entry) for entry in entries] == ["id\n1\n2\n"]
    assert_same_rows(
        stage.stored("cdc_registry.reload_operations", "status"), [("completed",)]
    )
    assert_same_rows(
        stage.stored("cleanup.abandoned_reload_files", "file_path", "status"),
        [(corrupt_path, "corrupt")],
    )
