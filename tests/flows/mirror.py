"""Scenarios verifying that the mirror built from export files matches the replica built from the change log."""

import re
from collections import defaultdict
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest

from kinledger.plans.replica.from_files import mirror_through_files
from kinledger.sources.storage import StorageError
from tests.flows.stage import ScenarioEnvironment, command
from tests.odd_inputs import make_catalog_row, lsn
from tests.support import Inputs, assert_same_rows, lsn_number


def equals_the_migrated_replica(
    stage: ScenarioEnvironment, data: Inputs, instalments: int
) -> None:
    stage.inputs.add(
        reload_operations=[],
        **{name: data.rows(name) for name in ("source_tables", "source_rows")},
    )
    changes = data.rows("change_log")
    Random(0).shuffle(changes)
    for batch_index in range(instalments):
        stage.inputs.add(change_log=changes[batch_index::instalments])
        assert_same_rows(stage.run(mirror_through_files), _expected_rows(stage.inputs))


def applies_each_file_once_and_in_order(stage: ScenarioEnvironment) -> None:
    table = "public.items"
    stage.inputs.add(
        source_tables=[make_catalog_row(table, ["id"], id="bigint", note="text")],
        source_rows=[],
    )
    stage.log(
        {
            1: (table, "Insert", '{"id":1,"note":"5"}'),
            2: command(table, "ALTER TABLE items DROP COLUMN note"),
            3: command(table, "ALTER TABLE items ADD COLUMN note integer"),
            4: (table, "Insert", '{"id":2,"note":7}'),
        }
    )
    stage.crash(mirror_through_files, "consumer.mirror_positions")
    stage.run(mirror_through_files)
    stage.log(
        {
            5: command(table, "ALTER TABLE items RENAME COLUMN note TO stars"),
            6: (table, "Insert", '{"id":3}'),
        }
    )
    stage.run(mirror_through_files)
    mirror_table = stage.stored(f"mirror.{table}")
    assert mirror_table.schema == pa.schema({"id": pa.int64(), "stars": pa.int32()})
    assert_same_rows(mirror_table, [(1, None), (2, 7), (3, None)])
    assert_same_rows(stage.stored("consumer.mirror_positions"), [(table, lsn(6))])
    assert (
        len(stage.run(mirror_through_files))
        == len(stage.stored("consumer.mirror_rows"))
        == 3
    )

    next(Path(stage.warehouse.root.path).glob("files/*/*/ddl.txt")).write_text(
        "corrupt"
    )
    with pytest.raises(StorageError, match="1 corrupt"):
        stage.run(mirror_through_files)


def _expected_rows(data: Inputs) -> list[tuple]:
    base_lsns = defaultdict(lambda: "0/0")
    for _, table, start_lsn, _, status, _ in data.expected("merge_reload_operations"):
        if status == "completed":
            base_lsns[table] = max(base_lsns[table], start_lsn, key=lsn_number)
    current_versions = (
        row for row in data.expected("column_versions") if row[2] == "open"
    )
    column_names = {
        table: [column["name"] for column in columns]
        for table, _, _, columns in current_versions
    }
    cells = {row[:3]: row[3] for row in data.expected("migrate_replica_rows")}

    def build_mirror_row(table: str, key: str, last_lsn: str | None) -> tuple:
        record = ",".join(
            _quote_csv_cell(cells[table, key, name]) for name in column_names[table]
        )
        is_after_base = last_lsn and lsn_number(last_lsn) > lsn_number(base_lsns[table])
        return (
            table,
            key,
            ",".join(column_names[table]),
            record,
            base_lsns[table],
            last_lsn if is_after_base else None,
        )

    return [
        build_mirror_row(table, key, last_lsn)
        for table, key, _, last_lsn in data.expected("replay_changes")
    ]


def _quote_csv_cell(cell: str | None) -> str:
    return (
        '"' + cell.replace('"', '""') + '"'
        if cell == "" or re.search('[",\r\n]', cell or "")
        else cell or ""
    )
