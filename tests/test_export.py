"""Tests for the output files and registry updates of the export jobs. All changes are synthetic."""

import gzip
import json
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
import yaml

from kinledger.operators.changes.settings import (
    DEFAULT_EXPORT_SETTINGS,
    BatchLimits,
    DeltaPolicy,
    StartupMode,
)
from kinledger.plans.changes import schemas
from kinledger.plans.definitions import get_sql_definition
from kinledger.plans.export import exporter, formats
from kinledger.plans.registry import maintenance
from kinledger.plans.reloads import deltas, exports, markers
from kinledger.plans.replica.from_files import rebuild_tables_from_files
from kinledger.sources import export_writer
from kinledger.sources.formats import AVRO_SOURCE
from kinledger.sources.formats import FileFormat
from kinledger.sources.storage import StorageError, escape_folder_name
from tests.odd_inputs import BASE_TIME, make_catalog_row, make_ddl_event, lsn
from tests.support import assert_same_rows, parse_csv, read_verified_export, to_tuples


def test_initial_load_splits_large_tables_and_writes_schema_file(
    spark, inputs, warehouse, monkeypatch
):
    monkeypatch.setattr(export_writer, "FEWEST_ROWS_PER_PART", 10)
    rows = [
        ("public.big", json.dumps({"id": max(n, 100), "note": "" if n < 200 else None}))
        for n in range(300)
    ]
    tables = [
        make_catalog_row(f"public.{name}", ["id"], id="bigint", note="text")
        for name in ("big", "empty")
    ]
    inputs.add(source_rows=rows, source_tables=tables)
    settings = replace(DEFAULT_EXPORT_SETTINGS, limits=BatchLimits(rows=30, bytes=170))
    report_df = exporter.export_initial_load(
        spark, inputs.path, warehouse.root.path, settings=settings
    )
    assert_same_rows(report_df.select("row_count", "null_cells"), [(300, 100), (0, 0)])

    for entry in warehouse.table("cdc_registry.file_log").read().collect():
        header, *records = read_verified_export(entry).splitlines(keepends=True)
        assert (header, len(records), entry.file_type) == (
            "id,note\n",
            entry.row_count,
            "full_reload",
        )
        assert len(records) <= 30 and len("".join(records[:-1])) < 170
    schema_yaml = Path(
        warehouse.root.path, "files/public.big/2025-03-11T10-00-00/schema.yml"
    ).read_text()
    assert yaml.safe_load(schema_yaml) == {
        "table": {"schema": "public", "name": "big", "row_count": 300},
        "columns": [
            {"name": "id", "type": "bigint", "nullable": False, "primary_key": True},
            {"name": "note", "type": "text", "nullable": True, "primary_key": False},
        ],
        "indexes": [{"name": "ix: #1", "columns": ["id", "note"], "unique": True}],
        "constraints": [{"name": "pk_big", "type": "primary_key", "columns": ["id"]}],
        "metadata": {"exported_at": "2025-03-11T10:00:00Z"},
    }


def test_initial_load_commits_small_tables_first_and_skips_them_on_retry(
    spark, inputs, warehouse
):
    tables = [
        make_catalog_row(f"public.{name}", ["id"], size, id="bigint")
        for name, size in (("small", 1), ("big", 2**36))
    ]
    inputs.add(
        source_rows=[(table[0], '{"id":1}') for table in tables], source_tables=tables
    )
    # Make the large table's export fail by creating a file at its output directory path.
    (warehouse.root / "files").write_text("public.big", "")
    with pytest.raises(Exception, match="public.big"):
        exporter.export_initial_load(spark, inputs.path, warehouse.root.path)
    modes_df = (
        warehouse.table("cdc_registry.table_state")
        .read()
        .select("table_name", "current_mode")
    )
    assert_same_rows(
        modes_df, [("public.small", "streaming"), ("public.big", "pending_reload")]
    )

    first_entry = warehouse.table("cdc_registry.file_log").read().first()
    Path(warehouse.root.path, "files/public.big").unlink()
    report_df = exporter.export_initial_load(spark, inputs.path, warehouse.root.path)
    assert to_tuples(report_df.select("row_count")) == [(1,), (1,)]
    assert first_entry in warehouse.table("cdc_registry.file_log").read().collect()


def test_output_files_are_independent_of_input_partitioning(spark, warehouse):
    def write_files(num_partitions: int) -> list[tuple]:
        records_df = spark.range(0, 500, numPartitions=num_partitions).selectExpr(
            "concat('t/', id % 2) AS stem",
            "id % 3 AS part",
            "'n' AS header",
            "string(id) AS record",
            "-id AS sort_key",
        )
        gzip_csv = FileFormat("csv", "gzip", 6)
        return sorted(
            to_tuples(
                export_writer.write_record_files(
                    records_df, warehouse.root, 50, 10**6, gzip_csv
                )
            )
        )

    baseline_files = write_files(1)
    assert write_files(7) == baseline_files
    assert len(warehouse.root.find("t/*")) == len(baseline_files) == 12


def test_exporter_fails_to_start_with_invalid_base_path(spark, odd, tmp_path):
    (tmp_path / "file").touch()
    with pytest.raises(StorageError, match="base path"):
        exporter.start_exporter(
            spark,
            odd.path,
            settings=replace(
                DEFAULT_EXPORT_SETTINGS, base_path=f"{tmp_path}/file/below"
            ),
        )


def test_consumer_rebuilds_source_tables_from_exported_files(spark, inputs, warehouse):
    def make_reload_marker(action: str) -> str:
        return make_ddl_event(
            "public.b",
            f"""COMMENT ON TABLE b IS 'CDC_RELOAD: {{"action":"{action}","export_id":"r"}}'""",
        )

    events = [
        ("public.a", "Update", '{"id":1,"note":"x,\\n"}'),
        ("public.b", "Delete", '{"id":1}'),
        ("public.ddl_history", "Insert", make_reload_marker("EXPORT_START")),
        ("public.b", "Insert", '{"id":3,"note":"during"}'),
        ("public.ddl_history", "Insert", make_reload_marker("EXPORT_END")),
        ("public.a", "Insert", '{"id":4,"no'),
        ("public.a", "Insert", '{"id":3,"note":""}'),
    ]
    log = [
        (lsn(step), table, op, BASE_TIME, BASE_TIME, row, None)
        for step, (table, op, row) in enumerate(events)
    ]
    inputs.add(
        source_tables=[
            make_catalog_row(f"public.{name}", ["id"], id="bigint", note="text")
            for name in "ab"
        ],
        source_rows=[
            (f"public.{name}", f'{{"id":{n}}}') for name in "ab" for n in (1, 2)
        ],
    )
    settings = replace(DEFAULT_EXPORT_SETTINGS, delta_policy=DeltaPolicy.APPLY)

    def export_changes(changes: list[tuple]) -> list[tuple]:
        path = inputs.add(change_log=changes).path
        report_df = exporter.run_exporter(
            spark, path, warehouse.root.path, StartupMode.AUTO, settings=settings
        )
        return sorted(to_tuples(report_df.drop("file_count")))

    assert export_changes(log[:4]) == [
        ("public.a", "reload", "streaming", lsn(0), 2, 1),
        ("public.b", "reload", "reloading", lsn(1), 3, 2),
    ]
    assert export_changes(log[3:]) == [
        ("public.a", "stream", "streaming", lsn(6), 2, 3),
        ("public.b", "recover", "streaming", lsn(1), 3, 2),
    ]

    assert to_tuples(
        maintenance.verify_stored_files(spark, warehouse.root.path)
        .select("status")
        .distinct()
    ) == [("ok",)]
    rebuild_tables_from_files(
        spark, f"{warehouse.root.path},{inputs.path}", warehouse.root.path
    )
    assert_same_rows(
        warehouse.table("rebuilt.public.a").read(), [(1, "x,\n"), (2, None), (3, "")]
    )
    assert_same_rows(
        warehouse.table("rebuilt.public.b").read(), [(2, None), (3, "during")]
    )


def test_ddl_file_contents_match_returned_text(spark, odd, warehouse):
    for table, batch, _, text in to_tuples(
        schemas.write_ddl_files(spark, odd.path, warehouse.root.path)
    ):
        ddl_path = Path(
            warehouse.root.path,
            "files",
            escape_folder_name(table),
            f"{batch:%Y-%m-%dT%H-%M-%S}",
            "ddl.txt",
        )
        assert ddl_path.read_bytes() == text.encode()


def test_reloads_are_written_registered_and_completed(spark, odd, warehouse):
    rows = exports.export_table_reloads(spark, odd.path, warehouse.root.path).collect()
    entries = warehouse.table("cdc_registry.file_log").read().collect()
    records_by_lsn = {
        entry.end_lsn: parse_csv(read_verified_export(entry)) for entry in entries
    }
    written_counts = Counter(
        {start_lsn: len(records) - 1 for start_lsn, records in records_by_lsn.items()}
    )
    assert written_counts == Counter(row.start_lsn for row in rows)
    header = records_by_lsn[
        next(row.start_lsn for row in rows if row.export_id == "b")
    ][0]
    assert header == ["id", "remark", "amount", "flag", "extra"]

    operations_df = warehouse.table("cdc_registry.reload_operations").read()
    assert_same_rows(
        operations_df,
        [
            row
            for row in odd.expected("merge_reload_operations")
            if row[1] != "other.items"
        ],
    )
    state_df = (
        warehouse.table("cdc_registry.table_state")
        .read()
        .select("table_name", "current_mode", "reload_export_id")
    )
    assert sorted(to_tuples(state_df)) == [
        ("analytics.odd name", "streaming", None),
        ("public.empty", "reloading", "d"),
        ("public.items", "streaming", None),
        ("public.pairs", "reloading", "g"),
    ]

    assert exports.export_table_reloads(spark, odd.path, warehouse.root.path).isEmpty()
    assert_same_rows(warehouse.table("cdc_registry.file_log").read().collect(), entries)


def test_reload_deltas_are_partitioned_by_export_id(spark, odd, warehouse):
    deltas.apply_reload_deltas(spark, odd.path, warehouse.root.path)
    written_rows = [
        (
            file.parent.name.removeprefix("export_id="),
            record[0],
            int(record[1]),
            *record[2:5],
        )
        for file in Path(warehouse.root.path).glob("exports/reload_deltas/*/*/*.csv.gz")
        for record in parse_csv(gzip.decompress(file.read_bytes()).decode())[1:]
    ]
    assert_same_rows(written_rows, odd.expected("apply_reload_deltas"))


def test_recovery_closes_complete_reloads_and_lists_abandoned_files(
    spark, odd, warehouse
):
    exports.recover_incomplete_reloads(spark, odd.path, warehouse.root.path)
    operations_df = warehouse.table("cdc_registry.reload_operations").read()
    assert_same_rows(
        operations_df.filter("status = 'active'").select("export_id"),
        [("whole",), ("lost",), ("unwritten",)],
    )
    assert to_tuples(warehouse.table("cdc_registry.table_state").read())[0][:2] == (
        "public.pairs",
        "streaming",
    )
    abandoned_df = warehouse.table("cleanup.abandoned_reload_files").read()
    assert to_tuples(abandoned_df.select("file_path")) == [
        ("/data/public.lost/full_reload-0.csv.gz",)
    ]


def test_registry_maintenance_is_idempotent(spark, odd, warehouse):
    jobs = (
        markers.merge_reload_operations,
        maintenance.expire_registry_entries,
        maintenance.refresh_table_state,
    )
    for job in jobs:
        first_df, second_df = (
            job(spark, odd.path, warehouse.root.path) for _ in range(2)
        )
        assert_same_rows(second_df.drop("was_updated"), first_df.drop("was_updated"))
    assert second_df.filter("was_updated").isEmpty()


def test_typed_table_export_preserves_schema_and_column_stats(spark, sample):
    type_names = {
        "int32": "integer",
        "int64": "bigint",
        "double": "double",
        "string": "text",
    }
    expected = []
    for name in formats.WAREHOUSE_TABLES:
        table = pq.read_table(sample.folder / f"{name}.parquet")
        for ordinal, (field, column) in enumerate(
            zip(table.schema, table.columns, strict=True), start=1
        ):
            data_type = type_names.get(str(field.type), "timestamp")
            total_length = (
                pc.sum(pc.utf8_length(column)).as_py() if data_type == "text" else None
            )
            stats = (
                len(column),
                column.null_count,
                pc.count_distinct(column).as_py(),
                total_length,
            )
            expected.append((name, field.name, ordinal, data_type, *stats))
    assert_same_rows(formats.export_typed_tables(spark, sample.path), expected)


def test_export_formats_match_change_log_aggregates(spark, odd):
    table_stats = odd.query(
        "SELECT table_name, count(*), count(old_data), sum(size)::BIGINT, arg_max(lsn, pos), max(received_at) "
        f"FROM ({get_sql_definition('scoped_changes')}) GROUP BY ALL"
    )
    report_df = (
        formats.export_format_options(spark, odd.path)
        .filter("stored_bytes > 0")
        .drop("stored_bytes")
    )
    assert_same_rows(
        report_df,
        [
            (name, *row)
            for name in ("csv_gzip", "parquet_zstd")
            for row in to_tuples(table_stats)
        ],
    )


def test_latest_avro_schema_is_backward_compatible_with_all_versions(
    spark, odd, warehouse
):
    report = formats.export_changes_as_messages(
        spark, odd.path, warehouse.root.path
    ).collect()
    unsent_count = warehouse.table("quarantine.unsent_messages").read().count()
    assert sum(row.message_count for row in report) + unsent_count == len(
        odd.expected("scoped_changes")
    )

    latest = max(
        (row for row in report if row.table_name == "public.items"),
        key=lambda row: row.schema_version,
    )
    reader = spark.read.format(AVRO_SOURCE).options(
        avroSchema=latest.avro_schema, recursiveFileLookup=True
    )
    messages = reader.load(
        f"{warehouse.root.path}/exports/messages/00000001/table=public.items"
    ).collect()
    assert len(messages) == sum(
        row.message_count for row in report if row.table_name == "public.items"
    )

    changes_by_lsn = {change.lsn: change for change in odd.rows("change_log")}
    headers_by_lsn = {
        row[0]: row[3].split(",") for row in odd.expected("format_change_records")
    }
    for message in messages:
        change, column_name_at_lsn = (
            changes_by_lsn[message.lsn],
            headers_by_lsn[message.lsn][4],
        )
        values = json.loads(change.row_data)
        assert (message.change_type, message.commit_ts) == (
            change.change_type,
            change.commit_ts,
        )
        assert message.row[:4] == tuple(
            values.get(name) for name in ("id", column_name_at_lsn, "amount", "flag")
        )
        assert (message.old_row is None) == (change.old_data is None)
