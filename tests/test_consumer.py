"""Tests for export file verification, ingestion and table rebuilds, checked against a sequential reference reader."""

import gzip
import hashlib
import json
import re
from collections import defaultdict
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from kinledger.functions.csv_text import csv_record
from kinledger.functions.structs import MAX_DIRECT_LOOKUP_KEYS
from kinledger.operators.changes import loading
from kinledger.operators.frames import create_literal_df
from kinledger.plans.changes.data import format_change_records
from kinledger.plans.changes.source import ChangeSource
from kinledger.plans.registry.maintenance import verify_stored_files
from kinledger.plans.registry.monitoring import compression_by_file_type
from kinledger.plans.replica import from_files, from_log
from kinledger.sources import export_reader
from kinledger.sources.export_writer import write_record_files
from kinledger.sources.formats import FileFormat
from kinledger.sources.storage import materialize
from tests.odd_inputs import BASE_TIME, make_catalog_row, make_ddl_event, lsn
from tests.support import (
    Inputs,
    assert_same_rows,
    configured,
    lsn_number,
    parse_csv,
    to_tuples,
)


class ReferenceExport:
    """Reference reader holding the latest registry entries, file contents and entries with a matching checksum."""

    def __init__(self, data: Inputs):
        self.entries = {
            entry.file_path: entry for entry in sorted(data.rows("file_log"))
        }
        self.stored = {
            file.file_path: file.file_bytes for file in data.rows("stored_files")
        }
        self.digests = {
            path: hashlib.sha256(content).hexdigest()
            for path, content in self.stored.items()
        }
        self.intact = [
            entry
            for path, entry in self.entries.items()
            if self.digests.get(path, "") == entry.sha256_hex
        ]

    def unzipped(self, path: str) -> bytes:
        return (
            gzip.decompress(self.stored[path])
            if path.endswith(".gz")
            else self.stored[path]
        )

    def records(self) -> list[tuple]:
        """Return (registry entry, record number, CDC metadata, data fields) for each record in the intact data files."""
        parsed_records = []
        for entry in self.intact:
            if entry.file_type != "ddl":
                header, *records = parse_csv(self.unzipped(entry.file_path).decode())
                for record_no, cells in enumerate(records, start=1):
                    fields = dict(zip(header, cells, strict=True))
                    lsn, change_type, commit_ts = (
                        fields.pop(name, None) for name in ("_lsn", "_op", "_commit_ts")
                    )
                    cdc_metadata = (
                        lsn,
                        change_type,
                        commit_ts and datetime.fromisoformat(commit_ts),
                    )
                    parsed_records.append((entry, record_no, cdc_metadata, fields))
        return parsed_records


def test_file_verification_matches_reference(spark, data):
    export, expected = ReferenceExport(data), []
    for path in export.entries.keys() | export.stored.keys():
        entry, row_count = export.entries.get(path), None
        if entry in export.intact and path.endswith(".csv.gz"):
            row_count = len(parse_csv(export.unzipped(path).decode())) - 1
        if path not in export.stored:
            status = "missing"
        elif entry is None:
            status = "unregistered"
        elif entry not in export.intact:
            status = "corrupt" if entry.sha256_hex else "no_checksum"
        else:
            status = "ok" if row_count in (None, entry.row_count) else "wrong_count"
        expected.append((path, status, export.digests.get(path), row_count))
    assert_same_rows(verify_stored_files(spark, data.path), expected)


def test_compression_stats_match_reference(spark, data):
    export = ReferenceExport(data)
    sizes = defaultdict(list)
    for entry in export.intact:
        sizes[entry.file_type].append(
            (
                1,
                len(export.stored[entry.file_path]),
                len(export.unzipped(entry.file_path)),
            )
        )
    totals = {
        file_type: map(sum, zip(*files, strict=True))
        for file_type, files in sizes.items()
    }
    expected = [
        (file_type, count, stored, raw, raw / stored)
        for file_type, (count, stored, raw) in totals.items()
    ]
    assert_same_rows(compression_by_file_type(spark, data.path), expected)


def test_files_are_ingested_into_target_tables_exactly_once(spark, data, warehouse):
    records = [
        record
        for record in ReferenceExport(data).records()
        if lsn_number(record[0].end_lsn) > lsn_number("800/0")
    ]
    assert_same_rows(
        from_files.ingest_registered_files(spark, data.path, warehouse.root.path),
        [
            (
                entry.file_path,
                record_no,
                entry.table_name,
                entry.file_type,
                *cdc_metadata,
                "|".join(fields.values()),
            )
            for entry, record_no, cdc_metadata, fields in records
        ],
    )
    assert from_files.ingest_registered_files(
        spark, data.path, warehouse.root.path
    ).isEmpty()

    table = records[0][0].table_name
    columns = list(records[0][3])
    table_entries = [entry for entry, *_ in records if entry.table_name == table]
    target_df = warehouse.table(f"loaded.{table}").read()
    assert (target_df.columns, target_df.count()) == (
        ["_lsn", "_op", "_commit_ts", *columns],
        len(table_entries),
    )
    positions = dict(to_tuples(warehouse.table("consumer.positions").read()))
    assert positions[table] == max(
        (entry.end_lsn for entry in table_entries), key=lsn_number
    )


def register(inputs: Inputs, step: int, content: str) -> None:
    """Add a file of ``public.items`` that ends at a step of the log: one command, or a header and one record."""
    if content.startswith("ALTER"):
        file_type = "ddl"
        file_bytes = (
            f"-- ddl.txt\n-- [] DDL\n{content}\n\n-- End of DDL for batch\n".encode()
        )
    else:
        header, record = content.split()
        text = f"_lsn,_op,_commit_ts,{header}\n{lsn(step)},Insert,,{record}\n"
        file_type = "streaming"
        file_bytes = gzip.compress(text.encode())
    digest = hashlib.sha256(file_bytes).hexdigest()
    entry = (
        step,
        "public.items",
        BASE_TIME,
        f"file{step}",
        file_type,
        lsn(step),
        1,
        False,
        BASE_TIME,
        digest,
    )
    inputs.add(file_log=[entry], stored_files=[(f"file{step}", BASE_TIME, file_bytes)])


@pytest.mark.parametrize(
    "runs",
    [["123456"], ["1", "234", "56"], ["134", "256"]],
    ids=["at once", "in turn", "late"],
)
def test_renamed_column_maps_to_single_target_column(spark, inputs, warehouse, runs):
    file_contents = [
        "id,note 1,a",
        "ALTER TABLE items RENAME COLUMN note TO remark",
        "id,remark 2,b",
        "id,remark,note 3,,added",
        "ALTER TABLE items RENAME COLUMN remark TO memo",
        "id,memo,note 4,d,again",
    ]
    for run in runs:
        for step in map(int, run):
            register(inputs, step, file_contents[step - 1])
        from_files.ingest_registered_files(
            spark, inputs.path, warehouse.root.path, last_lsn="0/0"
        )
    loaded_df = warehouse.table("loaded.public.items").read()
    assert sorted(loaded_df.columns[3:]) == ["id", "memo", "note"]
    expected = [
        ("1", "a", None),
        ("2", "b", None),
        ("3", None, "added"),
        ("4", "d", "again"),
    ]
    assert_same_rows(loaded_df.select("id", "memo", "note"), expected)


def test_rebuilt_tables_match_reference(spark, data):
    primary_keys = {row[0]: row[4] for row in data.expected("scoped_tables")}
    snapshot_lsns = defaultdict(lambda: -1)
    for reload in data.rows("reload_operations"):
        if reload.status == "completed":
            snapshot_lsns[reload.table_name] = max(
                snapshot_lsns[reload.table_name], lsn_number(reload.start_marker_lsn)
            )

    def sort_key(record: tuple) -> tuple:
        entry, record_no, (lsn, _, _), _ = record
        return lsn_number(lsn) if lsn else -1, entry.file_path, record_no

    latest_rows = {}
    for entry, _, (lsn, change_type, _), fields in sorted(
        ReferenceExport(data).records(), key=sort_key
    ):
        table = entry.table_name
        should_apply = (
            lsn_number(lsn) > snapshot_lsns[table]
            if lsn
            else lsn_number(entry.end_lsn) == snapshot_lsns[table]
        )
        if table in primary_keys and should_apply:
            key = (table, "|".join(fields[name] for name in primary_keys[table]))
            latest_rows[key] = (
                None if change_type == "Delete" else ("|".join(fields.values()), lsn)
            )
    expected = [(*key, *row) for key, row in latest_rows.items() if row]
    assert_same_rows(from_files.rebuild_tables_from_files(spark, data.path), expected)


def test_rebuild_casts_columns_and_reports_data_quality_issues(spark, odd, warehouse):
    from_files.rebuild_tables_from_files(spark, odd.path, warehouse.root.path)
    assert_same_rows(
        warehouse.table("rebuilt.public.items").read(),
        [
            (1, 'two\nlines, "quoted"', 1, True),
            (2, "wins", None, None),
            (4, " padded ", None, True),
        ],
    )
    assert to_tuples(warehouse.table("quarantine.misfit_rebuilt_cells").read()) == [
        ("public.items", "4", "amount", "x")
    ]
    never_reloaded = [
        (name, True, 0)
        for name in ("public.pairs", "public.empty", "analytics.odd name")
    ]
    assert_same_rows(
        warehouse.table("consumer.doubtful_tables").read(),
        [("public.items", False, 2), *never_reloaded],
    )


def test_files_are_hashed_once_and_parsed_without_shuffle(
    spark, odd, monkeypatch, capsys
):
    monkeypatch.setattr(export_reader, "FILES_PER_PORTION", 3)
    source = ChangeSource(spark, odd.path)
    entries_df = materialize(source.entries.filter("file_type != 'ddl'"))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        records_df = loading.extract_file_records(
            loading.read_files(entries_df, source.read("stored_files"))
        )
        records_df.explain()
        assert records_df.count() == len(ReferenceExport(odd).records())
    plan = capsys.readouterr().out
    assert (
        not re.search(r"\bExchange", plan)
        and plan.count("sha2(") == plan.count("BroadcastHashJoin") > 1
    )


def test_edge_case_values_round_trip_through_csv_files(spark, warehouse):
    cells = [
        [left, right]
        for left, right in product(
            [None, "", "a\r\nb", '"', "a\\", '\x00",', "\xe9"], repeat=2
        )
    ]
    input_df = create_literal_df(
        spark, enumerate(cells), "sort_key int, cells array<string>"
    ).selectExpr("*", "'a,b' header")
    records_df = input_df.withColumns(
        {"stem": lit("t/a+b"), "part": lit(0), "record": csv_record(col("cells"))}
    )
    written_files_df = write_record_files(
        records_df, warehouse.root, 1_000, 10**6, FileFormat("csv", "gzip", 1)
    )
    stored_files_df = export_reader.list_stored_files(warehouse.root)
    parsed_df = export_reader.parse_stored_records(
        export_reader.with_file_bytes(written_files_df, stored_files_df)
    )
    assert [row.cells for row in parsed_df.orderBy("record_no").collect()] == [
        None,
        *cells,
    ]


def test_log_replay_is_idempotent(spark, odd, warehouse):
    from_log.replay_changes(spark, odd.path, warehouse.root.path)
    skipped_rows = to_tuples(warehouse.table("quarantine.skipped_changes").read())
    assert_same_rows(
        from_log.replay_changes(spark, odd.path, warehouse.root.path),
        odd.expected("replay_changes"),
    )
    assert_same_rows(warehouse.table("quarantine.skipped_changes").read(), skipped_rows)


def test_migrated_table_has_latest_schema(spark, odd, warehouse):
    from_log.migrate_replica_rows(spark, odd.path, warehouse.root.path)
    migrated_df = warehouse.table("migrated.public.items").read()
    expected_fields = (
        "id:bigint,remark:string,amount:bigint,flag:boolean,extra:string,note:string"
    )
    assert migrated_df.schema.simpleString() == f"struct<{expected_fields}>"
    assert migrated_df.count() == sum(
        row[0] == "public.items" for row in odd.expected("replay_changes")
    )


def test_wide_table_maps_values_to_correct_columns(spark, inputs, warehouse):
    columns = [f"c{n}" for n in range(2 * MAX_DIRECT_LOOKUP_KEYS)]

    def make_row_json(key: int, first_column: str) -> str:
        return json.dumps(
            {
                "stray": 0,
                **{name: name for name in columns[:1:-1]},
                first_column: "kept",
                "id": key,
            }
        )

    rename_event = make_ddl_event(
        "public.wide", "ALTER TABLE wide RENAME COLUMN c0 TO first"
    )
    inputs.add(
        source_tables=[
            make_catalog_row(
                "public.wide", ["id"], id="bigint", **dict.fromkeys(columns, "text")
            )
        ],
        source_rows=[("public.wide", make_row_json(1, "c0"))],
        change_log=[
            (
                lsn(1),
                "public.ddl_history",
                "Insert",
                BASE_TIME,
                BASE_TIME,
                rename_event,
                None,
            ),
            (
                lsn(2),
                "public.wide",
                "Insert",
                BASE_TIME,
                BASE_TIME,
                make_row_json(2, "first"),
                None,
            ),
        ],
    )
    from_log.migrate_replica_rows(spark, inputs.path, warehouse.root.path)
    expected = [(key, "kept", None, *columns[2:]) for key in (1, 2)]
    assert_same_rows(warehouse.table("migrated.public.wide").read(), expected)
    assert_same_rows(
        format_change_records(spark, inputs.path),
        inputs.expected("format_change_records"),
    )
