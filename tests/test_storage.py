"""Tests for warehouse tables, the shared checkpoint directory and file formats."""

from datetime import date, datetime
from decimal import Decimal
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
import yaml
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from kinledger.operators.changes.log import with_position_and_batch
from kinledger.operators.changes.replica import Replica
from kinledger.operators.changes.settings import DEFAULT_EXPORT_SETTINGS
from kinledger.operators.frames import create_literal_df
from kinledger.sources import storage, tables
from kinledger.sources.formats import LEVEL_OPTIONS, FileFormat
from kinledger.sources.inputs import SCHEMAS, stream_input
from kinledger.sources.jdbc import JdbcTable
from kinledger.sources.schema_files import parse_description, render_description
from kinledger.sources.storage import Folder, StorageError
from kinledger.sources.typed_export import export_table, read_export
from kinledger.streaming.runner import MicroBatch, run_stream
from tests.support import assert_same_rows, to_tuples

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "a\r\nb",
    "\r",
    "\n",
    '"',
    '""',
    "a\\",
    '\\"',
    "#",
    '\x00"',
    "\\N",
    "null",
    "a,b",
]


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_failed_replace_preserves_existing_data(spark, warehouse):
    table = warehouse.table("raw.numbers")
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(spark.range(9).filter(assert_true(col("id") < 8).isNull()))
    assert ids(table.read()) == [0, 1, 2]
    table.replace(table.read().filter("id > 0"))
    assert ids(table.read()) == [1, 2]


def test_data_that_fails_validation_is_not_published(spark, warehouse):
    def fail_validation(staged_df) -> None:
        raise ValueError(f"refused {ids(staged_df)}")

    table = warehouse.table("raw.numbers")
    table.replace(spark.range(1))
    with pytest.raises(ValueError, match=r"refused \[0, 1\]"):
        table.replace(spark.range(2), test=fail_validation)
    assert ids(table.read()) == [0]


def test_tagged_append_is_idempotent_after_compaction(spark, warehouse, monkeypatch):
    monkeypatch.setattr(tables, "MERGE_AT", 2)
    table = warehouse.table("raw.numbers")
    table.append(spark.range(2), "batch-1")
    table.append(spark.range(2, 3), "batch-11")
    assert ids(table.append(spark.range(50), "batch-1")) == [0, 1]
    assert ids(table.read()) == [0, 1, 2]
    assert len(table.current_folders()) == 1


def test_only_unseen_keys_are_appended(spark, warehouse):
    table = warehouse.table("raw.numbers", "id bigint")
    assert ids(table.read()) == []
    table.append_unseen(spark.range(3), "id")
    assert ids(
        table.append_unseen(spark.range(1, 5).union(spark.range(4, 5)), "id")
    ) == [3, 4]
    assert ids(table.append_unseen(spark.range(0), "id")) == []


def test_replica_keeps_latest_rows_after_out_of_order_merges_and_compaction(
    spark, warehouse
):
    replica = Replica(
        warehouse,
        create_literal_df(
            spark, [("t", ["id"])], "table_name string, primary_keys array<string>"
        ),
    )
    for batch in ([(1, 2), (1, 3)], [(1, 1), (2, 1)], [(2, 4)]):
        changes = [
            (f"0/{offset}", "t", "Update", None, None, f'{{"id":{key}}}', None)
            for key, offset in batch
        ]
        replica.merge(
            with_position_and_batch(
                create_literal_df(spark, changes, SCHEMAS["change_log"]),
                DEFAULT_EXPORT_SETTINGS,
            )
        )
    replica.compact()
    assert_same_rows(
        replica.rows().select("row_key", "last_lsn"), [("1", "0/3"), ("2", "0/4")]
    )
    assert warehouse.table("replica.rows").read().count() == 2


def test_long_stream_limits_folder_count_without_full_table_rewrite(
    spark, inputs, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "MERGE_AT", 3)
    numbers = warehouse.table("raw.numbers", "id bigint")
    latest = warehouse.table("raw.latest")
    row_counts = {}
    numbers.replace(spark.range(-100, 0))
    latest.replace(spark.range(1))
    for arrival_no in range(22):
        inputs.add(event_feed=[(arrival_no, *[None] * 6)])

    def process_batch(batch: MicroBatch) -> None:
        latest.replace(
            numbers.append(batch.rows.selectExpr("arrival_no AS id"), batch.tag)
        )
        row_counts.update(
            {
                folder.name: len(pq.read_table(folder.path))
                for folder in numbers.current_folders()
            }
        )

    run_stream(
        stream_input(spark, inputs.path, "event_feed", files_per_batch=1),
        warehouse,
        "long",
        process_batch,
    )
    assert ids(numbers.read()) == list(range(-100, 22))
    assert [row_counts[folder.name] for folder in numbers.current_folders()] == [
        100,
        9,
        9,
        3,
        1,
    ]
    assert (
        sorted(row_counts.values())[-2:] == [9, 100]
        and len(numbers.folder.find("*")) == 8
    )
    # Cleanup must not remove versions written before the stream started.
    assert [name[:8] for name in latest.folder.find("*")] == [
        "00000001",
        "00000022",
        "00000023",
    ]


def test_intermediate_results_remain_in_checkpoint_dir_until_scope_exits(spark):
    with storage.intermediate_scope():
        file = Path.from_uri(storage.materialize(spark.range(3)).inputFiles()[0])
        assert (
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and file.exists()
        )
    assert not file.parent.exists()


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_folder(cluster_session)


def test_storage_errors_identify_unreachable_folder_and_jdbc_table(spark, tmp_path):
    (tmp_path / "file").touch()
    with pytest.raises(StorageError, match="The warehouse at .* cannot be reached"):
        Folder(spark, str(tmp_path / "file" / "below")).require_writable("warehouse")
    with pytest.raises(StorageError, match="persons cannot be reached"):
        JdbcTable(spark, "jdbc:nowhere:db", "persons", split_by="id").replace(
            spark.range(1)
        )


def test_folder_name_escaping_prevents_path_traversal(spark):
    names = ["public.users", "../up", "a b+c*", "~41", "[x]{y}?", "\xe9%:"]
    segments = [storage.escape_folder_name(name) for name in names]
    names_df = create_literal_df(spark, [(name,) for name in names], "name string")
    assert to_tuples(
        names_df.select(storage.escape_folder_name_column(col("name")))
    ) == [(segment,) for segment in segments]
    assert segments[:4] == ["public.users", "~2E~2E~2Fup", "a~20b~2Bc~2A", "~7E41"]


def test_description_round_trips_as_yaml():
    name = "a: #b\x85\N{LINE SEPARATOR}\U0001f600"
    description = {"table": {"name": name}, "columns": [{"name": "no"}], "indexes": []}
    text = render_description(description)
    assert yaml.safe_load(text) == parse_description(text) == description


def test_typed_export_round_trip_is_lossless(spark, warehouse):
    values = [
        (
            2**63 - 1,
            0.1 + 0.2,
            datetime(2025, 3, 9, 2, 30, 0, 1),
            date(1, 1, 1),
            True,
            Decimal("1.50"),
        ),
        (-1, 5e-324, datetime(1, 1, 1), date(9999, 12, 31), False, Decimal("-0.01")),
        (None, float("inf"), None, None, None, None),
    ]
    rows = [
        (*strings, *rest)
        for *strings, rest in product(EDGE_CASE_STRINGS, EDGE_CASE_STRINGS, values)
    ]
    schema = "a string, b string, n bigint, x double, at timestamp_ntz, day date, flag boolean, price decimal(5,2)"
    source_df = create_literal_df(spark, rows, schema)
    result_df = read_export(
        export_table(source_df, "t", warehouse.root, datetime(2025, 1, 1))
    )
    assert result_df.dtypes == source_df.dtypes
    assert sorted(to_tuples(result_df), key=repr) == sorted(rows, key=repr)


def test_typed_export_preserves_nulls_in_single_column_table(spark, warehouse):
    for dtype, values in {"string": EDGE_CASE_STRINGS, "int": [1, None, None]}.items():
        rows = [(value,) for value in values]
        folder = export_table(
            create_literal_df(spark, rows, f"only {dtype}"),
            dtype,
            warehouse.root,
            datetime(2025, 1, 1),
        )
        assert_same_rows(read_export(folder), rows)


@pytest.mark.parametrize("choice", LEVEL_OPTIONS, ids="_".join)
def test_supported_formats_round_trip(spark, warehouse, choice):
    df = create_literal_df(
        spark, list(enumerate(EDGE_CASE_STRINGS)), "id int, text string"
    )
    FileFormat(*choice).write(df, warehouse.root)
    assert_same_rows(FileFormat(*choice).read(warehouse.root, df.schema), df)


@pytest.mark.parametrize("choice", [("csv", "gzip"), ("parquet", "zstd")], ids="_".join)
def test_compression_level_takes_effect(spark, tmp_path, choice):
    df = spark.range(0, 40_000, numPartitions=1).selectExpr(
        "concat(id % 977, ' words ', id * id % 10007, id)"
    )
    sizes = []
    for level in (1, 9):
        FileFormat(*choice, level).write(df, Folder(spark, str(tmp_path / str(level))))
        sizes.append(
            sum(file.stat().st_size for file in (tmp_path / str(level)).glob("part-*"))
        )
    assert sizes[0] != sizes[1]


@pytest.mark.parametrize(
    "choice",
    [("csv", "zstd"), ("xml", "gzip"), ("csv", "gzip", 10), ("parquet", "snappy", 1)],
)
def test_unsupported_format_is_rejected(choice):
    with pytest.raises(ValueError, match="not available|no compression level"):
        FileFormat(*choice)
