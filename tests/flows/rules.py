"""Scenarios comparing rule-based exports of snapshots, reloads and the change log with a pure-Python reference."""

import hashlib
import json
from collections.abc import Iterator
from dataclasses import replace
from pathlib import Path

from kinledger.operators.changes.settings import DeltaPolicy
from kinledger.plans.export.ruled import RULE_BASED_EXPORT, export_under_rules
from kinledger.sources.formats import FileFormat
from tests.flows.stage import ScenarioEnvironment, make_reload_marker
from tests.odd_inputs import make_catalog_row, lsn
from tests.support import Inputs, assert_same_rows, lsn_number

SALTED_EXPORT = replace(RULE_BASED_EXPORT, salt="pepper")
USERS, EVENTS = "public.users", "analytics.events"


def equals_the_rules_applied_by_hand(
    stage: ScenarioEnvironment, data: Inputs, file_format: FileFormat
) -> None:
    tables = {
        name: data.rows(name) for name in ("source_tables", "source_rows", "change_log")
    }
    stage.inputs.add(reload_operations=[], **tables)
    exported = stage.run(
        export_under_rules, settings=replace(SALTED_EXPORT, file_format=file_format)
    )
    assert_same_rows(exported, _expected_rows(stage.inputs))
    file_names = [
        file.name for file in Path(stage.warehouse.root.path).glob("files/*/*/[!.]*")
    ]
    assert file_names and all(
        name.endswith((file_format.suffix, ".txt", ".yml")) for name in file_names
    )


def accounts_for_every_change_after_a_stop(stage: ScenarioEnvironment) -> None:
    user_json = '{"id":1,"email":"a@b.example","name":"Ann"}'
    users = make_catalog_row(USERS, ["id"], id="bigint", email="text", name="text")
    events = make_catalog_row(EVENTS, ["id"], id="bigint", kind="text")
    stage.inputs.add(
        source_tables=[users, events], source_rows=[(USERS, user_json)] * 2
    )
    stage.log(
        {
            1: (USERS, "Update", user_json.replace("1", "2"), user_json),
            2: (USERS, "Insert", user_json[:-1]),
            3: (
                EVENTS,
                "Update",
                '{"id":2,"kind":"scroll"}',
                '{"id":1,"kind":"scroll"}',
            ),
            4: ("public.stranger", "Insert", user_json),
            5: make_reload_marker(USERS, "START"),
            6: (USERS, "Delete", '{"id":2}'),
            7: make_reload_marker(USERS, "END"),
        }
    )
    settings = replace(
        SALTED_EXPORT,
        delta_policy=DeltaPolicy.VALIDATE,
        file_format=FileFormat("csv", "bzip2"),
    )
    stage.crash(export_under_rules, "monitoring.export_tallies", settings=settings)
    masked_email = _mask_value("a@b.example")
    assert_same_rows(
        stage.run(export_under_rules, settings=settings),
        [
            (USERS, "Snapshot", "0/0", "1", None, f"1|{masked_email}|"),
            (USERS, "Update", lsn(1), "2", "1", f"2|{masked_email}|"),
            (USERS, "Reload", lsn(5), "2", None, f"2|{masked_email}|"),
        ],
    )
    count_columns = [
        "exported_rows",
        *(
            f"{outcome}_changes"
            for outcome in ("exported", "filtered", "diverted", "discarded")
        ),
    ]
    assert_same_rows(
        stage.stored("monitoring.export_report", "table_name", *count_columns),
        [
            (USERS, 2, 1, 0, 1, 1),
            (EVENTS, 0, 0, 1, 0, 0),
            ("public.stranger", 0, 0, 0, 1, 0),
        ],
    )
    assert_same_rows(
        stage.stored("monitoring.reload_deltas", "export_id", "delta_count"), [("r", 1)]
    )


def _mask_value(value: str) -> str:
    return hashlib.sha256(f"{SALTED_EXPORT.salt}{value}".encode()).hexdigest()


def _expected_rows(data: Inputs) -> Iterator[tuple]:
    key_columns = {row[0]: row[4] for row in data.expected("scoped_tables")}
    versions = data.expected("column_versions")
    items = {
        (table, "Snapshot", "0/0", "0/0", row, None)
        for table, row in data.rows("source_rows")
    }
    items |= {
        (table, op, item_lsn, item_lsn, row, old_row)
        for item_lsn, table, op, _, _, row, old_row in data.rows("change_log")
    }
    effects = sorted(data.expected("row_effects"), key=lambda effect: effect[4])
    for _, table, start_lsn, *_ in data.expected("merge_reload_operations"):
        latest = {
            row[1]: row
            for row in effects
            if row[0] == table and int(row[4] or "0", 16) < lsn_number(start_lsn)
        }
        items |= {
            (table, "Reload", start_lsn, write_lsn or "0/0", row, None)
            for _, _, row, write_lsn, *_ in latest.values()
            if row
        }

    def get_columns(table: str, as_of_lsn: str) -> list[dict]:
        return next(
            row[3]
            for row in versions
            if row[0] == table and row[1] < f"{lsn_number(as_of_lsn):016X}" <= row[2]
        )

    def build_key(table: str, fields: dict[str, str]) -> str | None:
        return (
            "|".join(fields[name] for name in key_columns[table])
            if fields.keys() >= set(key_columns[table])
            else None
        )

    for table, op, item_lsn, write_lsn, row, old_row in items:
        fields = _fields(row)
        if (
            table in key_columns
            and (key := build_key(table, fields)) is not None
            and _passes_filter(table, op, fields)
        ):
            values = {
                column["id"]: fields.get(column["name"])
                for column in get_columns(table, write_lsn)
            }
            if table in (USERS, "public.customers"):
                values |= {
                    "name": None,
                    "email": (
                        None
                        if values["email"] is None
                        else _mask_value(values["email"])
                    ),
                }
            old_key = build_key(table, _fields(old_row)) if op == "Update" else None
            text = "|".join(
                values.get(column["id"]) or ""
                for column in get_columns(table, item_lsn)
            )
            yield table, op, item_lsn, key, None if old_key == key else old_key, text


def _passes_filter(table: str, op: str, fields: dict[str, str]) -> bool:
    if table == EVENTS:
        return op == "Delete" or fields.get("kind") != "scroll"
    return table != "analytics.page_views" or op not in ("Update", "Delete")


def _fields(payload: str | None) -> dict[str, str]:
    """Return the non-null fields of a JSON object as strings, or an empty dict for any other payload."""
    try:
        fields = json.loads(payload or "").items()
    except (ValueError, AttributeError):
        return {}
    return {
        name: value if isinstance(value, str) else json.dumps(value)
        for name, value in fields
        if value is not None
    }
