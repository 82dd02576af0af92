"""Tests that the export and mirror jobs avoid redundant per-row work and that their fast paths preserve results."""

import gzip
import hashlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from kinledger.functions.csv_text import csv_record
from kinledger.functions.structs import MAX_DIRECT_LOOKUP_KEYS, get_map_values
from kinledger.operators.changes import loading
from kinledger.operators.changes.log import with_position_and_batch
from kinledger.operators.changes.schemas import column_changes
from kinledger.operators.changes.settings import DEFAULT_EXPORT_SETTINGS
from kinledger.operators.frames import create_literal_df
from kinledger.plans.replica.from_files import mirror_through_files
from kinledger.sources.inputs import SCHEMAS
from kinledger.sources.storage import materialize
from kinledger.streaming import exporter, journal
from kinledger.streaming.runner import MicroBatch
from tests.flows.stage import ScenarioEnvironment
from tests.odd_inputs import BASE_TIME, make_catalog_row, lsn
from tests.support import assert_same_rows, to_tuples


def get_optimized_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_initial_mirror_parses_each_payload_once_and_merges_keys_once(
    spark, tmp_path, monkeypatch
):
    plans = []

    def capture_plan(write_fn):
        def wrapper(df, *args):
            plans.append(get_optimized_plan(df))
            return write_fn(df, *args)

        return wrapper

    for name in ("materialize", "write_record_files"):
        monkeypatch.setattr(exporter, name, capture_plan(getattr(exporter, name)))
    env = ScenarioEnvironment(spark, tmp_path)
    table = "public.items"
    env.inputs.add(
        source_tables=[make_catalog_row(table, ["id"], id="bigint", note="text")],
        source_rows=[],
    )
    env.log(
        {
            1: (table, "Insert", '{"id":1,"note":"a"}'),
            2: (table, "Update", '{"note":"b,c","id":2}', '{"id":1,"note":"a"}'),
            # Synthetic payload, deliberately malformed.
            3: (table, "Update", '{"id":3,"no', '{"id":2}'),
        }
    )
    mirror_df = mirror_through_files(spark, env.inputs.path, env.warehouse.root.path)

    assert_same_rows(mirror_df, [(table, "2", "id,note", '2,"b,c"', "0/0", lsn(2))])
    dead_letters = env.stored(
        "quarantine.unexported_changes", "lsn", "reason", "row_data", "old_data"
    )
    assert_same_rows(dead_letters, [(lsn(3), "bad_json", '{"id":3,"no', '{"id":2}')])
    # The after image and the before image are each parsed once.
    assert sum(plan.count("from_json(") for plan in plans) == 2
    assert "Aggregate" not in get_optimized_plan(mirror_df)


def test_large_file_is_split_into_row_groups_for_parallel_reads(spark):
    lines = [hashlib.shake_256(str(i).encode()).hexdigest(500) for i in range(12_000)]
    content = gzip.compress("\n".join(["digest", *lines]).encode(), 1)
    entry = (
        "a.csv.gz",
        "public.items",
        "full_reload",
        "0/0",
        hashlib.sha256(content).hexdigest(),
    )
    entry_schema = "file_path string, table_name string, file_type string, end_lsn string, sha256_hex string"
    files_df = create_literal_df(
        spark, [("a.csv.gz", content)], "file_path string, file_bytes binary"
    )

    records_df = loading.read_verified_records(
        create_literal_df(spark, [entry], entry_schema), materialize(files_df)
    )

    assert records_df.count() == len(lines)
    footers = [
        pq.read_metadata(Path(uri.removeprefix("file:")))
        for uri in records_df.inputFiles()
    ]
    row_group_sizes = [
        footer.row_group(i).num_rows
        for footer in footers
        for i in range(footer.num_row_groups)
    ]
    assert max(row_group_sizes) < len(lines) / 2


def test_csv_fields_are_quoted_only_when_needed(spark):
    cases = {
        ("a", "b c"): "a,b c",
        (None, "a", None): ",a,",
        (None, ""): ',""',
        (None, "a,b"): ',"a,b"',
        ("a", '"'): 'a,""""',
        ("\r", "é"): '"\r",é',
        ("a\n",): '"a\n"',
        (): "",
        None: None,
    }
    df = create_literal_df(spark, [(cells,) for cells in cases], "cells array<string>")
    assert to_tuples(df.select(csv_record(col("cells")))) == [
        (record,) for record in cases.values()
    ]


def test_map_lookup_handles_any_key_order_and_count(spark):
    cases = []
    for key_count in (0, 1, 3, MAX_DIRECT_LOOKUP_KEYS + 1):
        keys = [f"k{i}" for i in range(key_count)]
        for map_keys in (keys, keys[::-1], keys[1:], [*keys, "other"]):
            cases.append(({key: key.upper() for key in map_keys}, keys))
    df = create_literal_df(
        spark, cases, "mapping map<string,string>, keys array<string>"
    )
    actual = to_tuples(df.select(get_map_values(col("mapping"), col("keys"))))
    assert actual == [([mapping.get(key) for key in keys],) for mapping, keys in cases]


def test_cast_failures_are_detected_per_column_type(spark):
    columns = [("id", "BIGINT"), ("day", "date"), ("note", "text")]
    tables_df = create_literal_df(
        spark,
        [("t", columns)],
        "table_name string, columns array<struct<column_name: string, data_type: string>>",
    )
    rows = [
        ("t", "1", ["id", "day", "note"], ["one", None, "x"]),
        ("t", "2", ["day", "other", "id"], ["soon", "x", "2"]),
        ("t", "3", ["id", "day", "note"], ["3", "2025-03-11", None]),
    ]
    records_df = create_literal_df(
        spark,
        rows,
        "table_name string, row_key string, names array<string>, cells array<string>",
    )
    cast_failures_df = loading.find_cast_failures(records_df, tables_df, "columns")
    assert_same_rows(
        cast_failures_df, [("t", "1", "id", "one"), ("t", "2", "day", "soon")]
    )


def test_file_metadata_is_stored_once_per_file(spark):
    csv_by_path = {
        "a.csv.gz": "id,note\n1,x\n2,\n",
        "b.csv.gz": "note\ny\n",
        "c.csv.gz": "id\n",
    }
    files = {path: gzip.compress(text.encode()) for path, text in csv_by_path.items()}
    entries = [
        (path, "t", "full_reload", "0/0", hashlib.sha256(content).hexdigest())
        for path, content in files.items()
    ]
    entry_schema = "file_path string, table_name string, file_type string, end_lsn string, sha256_hex string"
    files_df = create_literal_df(
        spark, files.items(), "file_path string, file_bytes binary"
    )

    records_df = loading.read_verified_records(
        create_literal_df(spark, entries, entry_schema), materialize(files_df)
    )

    assert sorted(
        to_tuples(records_df.select("file_path", "record_no", "names", "cells"))
    ) == [
        ("a.csv.gz", 1, ["id", "note"], ["1", "x"]),
        ("a.csv.gz", 2, ["id", "note"], ["2", None]),
        ("b.csv.gz", 1, ["note"], ["y"]),
    ]
    # Expect one path per file, and one header per file that has records.
    assert to_tuples(
        spark.read.parquet(*records_df.inputFiles()).agg(
            count("file_path"), count("header")
        )
    ) == [(3, 2)]


def test_keys_and_values_are_extracted_for_any_header_layout(spark):
    tables_df = create_literal_df(
        spark,
        [("t", ["a", "b"]), ("u", ["a"])],
        "table_name string, primary_keys array<string>",
    )
    schema_versions_df = create_literal_df(
        spark,
        [
            ("t", None, None, [("renamed", "a"), ("b", "b")]),
            ("u", None, None, [("a", "a")]),
        ],
        "table_name string, after bigint, until bigint, columns array<struct<column_name: string, column_id: string>>",
    )
    cases = [
        ("t", ["renamed", "b"], ["1", "2"], "1|2", {"a": "1", "b": "2"}),
        (
            "t",
            ["b", "other", "renamed"],
            [None, "x", "2"],
            "2|",
            {"b": None, "other": "x", "a": "2"},
        ),
        ("t", ["a"], ["3"], "3|", {"a": "3"}),
        ("u", ["a"], ["4"], "4", {"a": "4"}),
    ]
    records_df = create_literal_df(
        spark,
        [(None, "0/0", *case[:3]) for case in cases],
        "lsn string, end_lsn string, table_name string, names array<string>, cells array<string>",
    )
    keyed_df = loading.with_keys_and_values(
        records_df, tables_df, schema_versions_df
    ).select("row_key", "by_id")
    assert dict(keyed_df.collect()) == dict(case[3:] for case in cases)


@pytest.mark.parametrize("few_repeats", [100, 0])
def test_journal_deduplicates_without_aggregating_payloads(
    spark, warehouse, monkeypatch, few_repeats
):
    plans = []

    def materialize_spy(df, *args, **kwargs):
        plans.append(get_optimized_plan(df))
        return materialize(df, *args, **kwargs)

    monkeypatch.setattr(journal, "materialize", materialize_spy)
    monkeypatch.setattr(journal, "FEW_REPEATS", few_repeats, raising=False)
    tables_df = create_literal_df(spark, [("t",)], "table_name string")
    change_journal = journal.ChangeJournal(
        warehouse,
        "test",
        tables_df,
        DEFAULT_EXPORT_SETTINGS,
        [column_changes],
        ["row_data"],
    )

    def ingest_batch(batch_id: int, offsets: list[int]) -> DataFrame:
        log_rows = [
            (
                lsn(offset),
                "t" if offset else "other",
                "Insert",
                BASE_TIME,
                BASE_TIME,
                str(offset),
                None,
            )
            for offset in offsets
        ]
        batch_df = with_position_and_batch(
            create_literal_df(spark, log_rows, SCHEMAS["change_log"]),
            DEFAULT_EXPORT_SETTINGS,
        )
        changes_df = change_journal.admit(
            MicroBatch(batch_df, batch_id, f"test-{batch_id}")
        ).changes
        plans.append(get_optimized_plan(changes_df))
        return changes_df.select("row_data")

    assert_same_rows(ingest_batch(0, [1, 3, 0, 1, 1]), [("1",), ("3",)])
    assert_same_rows(ingest_batch(1, [3, 2, 4, 2, 3]), [("2",), ("4",)])
    assert not [
        line
        for plan in plans
        for line in plan.splitlines()
        if "Aggregate" in line and "row_data" in line
    ]
