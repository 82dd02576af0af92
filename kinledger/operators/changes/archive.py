"""Archive the records of export files before the files are cleaned up."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    col,
    count,
    count_if,
    get,
    length,
    lit,
    when,
)
from pyspark.sql.types import StructType

from kinledger.functions.counting import total
from kinledger.functions.lsn import position_to_lsn, lsn_to_position
from kinledger.operators.changes.integrity import (
    STATUS_OK,
    checksum,
    with_integrity_status,
)
from kinledger.operators.changes.records import CHANGE_COLUMNS
from kinledger.operators.frames import iter_job_parameters, create_literal_df, union_all
from kinledger.sources.export_reader import (
    is_data_file,
    record_count,
    parse_stored_records,
    with_file_bytes,
)
from kinledger.sources.formats import FileFormat
from kinledger.sources.storage import escape_folder_name_column, materialize
from kinledger.sources.warehouse import Warehouse

ARCHIVE_FORMAT = FileFormat("parquet", "zstd")

_FILE_KEY = ["file_path", "sha256_hex"]
_GROUP_KEY = ["table_name", "archive_date", "file_type"]
_PARTITION_COLUMNS = ["table_folder", "archive_date"]
_RECORD_SCHEMA = (
    "file_path string, record_no bigint, table_name string, file_type string, end_lsn string, "
    "header array<string>, cells array<string>, table_folder string, archive_date date"
)
_MANIFEST_SCHEMA = (
    "file_path string, sha256_hex string, run string, record_count bigint, text_length bigint, "
    "first_position bigint, last_position bigint"
)


class Archive:
    """Stores records with their header and source file under ``archive/records/<run>``, partitioned by table and date.

    A file counts as archived, and may be deleted, once it is listed in the ``cleanup.archived_files`` manifest. The
    manifest is updated last, after the records have been read back, so output from a failed run is ignored.
    """

    def __init__(self, warehouse: Warehouse):
        self._runs = warehouse.folder("archive.records")
        self._schema = StructType.fromDDL(_RECORD_SCHEMA)
        self.manifest = warehouse.table("cleanup.archived_files", _MANIFEST_SCHEMA)
        self.held = warehouse.table("cleanup.held_files")

    def add(self, entries: DataFrame, stored_files: DataFrame) -> None:
        """Archive the files in ``entries`` that are not yet archived; record those that fail verification as held."""
        pending_df = materialize(
            _with_archive_date(entries).join(
                self.manifest.read(), _FILE_KEY, "left_anti"
            )
        )
        verified_df = materialize(_verify_files(pending_df, stored_files))
        run_dir = self._runs / self._runs.next_number()
        records = _read_verified_records(
            verified_df.filter(col("status") == STATUS_OK), stored_files
        ).select(self._schema.names)
        # Rebalance to write a small daily partition as one file while still splitting a large one across tasks.
        rebalanced_df = records.hint(
            "rebalance", *_PARTITION_COLUMNS
        ).sortWithinPartitions(*_PARTITION_COLUMNS, "file_path", "record_no")
        ARCHIVE_FORMAT.write(rebalanced_df, run_dir, *_PARTITION_COLUMNS)

        read_back_df = verified_df.join(
            _compute_file_stats(ARCHIVE_FORMAT.read(run_dir, self._schema)),
            "file_path",
            "left",
        )
        has_count_mismatch = (col("status") == STATUS_OK) & (
            col("record_count") != col("expected_records")
        )
        status_df = materialize(
            read_back_df.fillna(0, ["record_count", "text_length"]).withColumns(
                {
                    "status": when(has_count_mismatch, "not_read_back").otherwise(
                        col("status")
                    ),
                    "run": lit(run_dir.name),
                }
            )
        )
        is_ok = col("status") == STATUS_OK
        self.held.replace(
            status_df.filter(~is_ok).select(
                "file_path", *_GROUP_KEY, col("status").alias("reason")
            )
        )
        self.manifest.append(
            status_df.filter(is_ok).select(self.manifest.read().columns)
        )

    def records(self) -> DataFrame:
        """Return all archived records. Filtering on ``table_folder`` or ``archive_date`` enables partition pruning."""
        files = self.manifest.read().select("run", "file_path")
        run_dfs = [
            ARCHIVE_FORMAT.read(self._runs / run, self._schema).withColumn(
                "run", lit(run)
            )
            for (run,) in iter_job_parameters(files.select("run").distinct())
        ]
        if not run_dfs:
            return create_literal_df(files.sparkSession, [], self._schema)
        return (
            union_all(run_dfs)
            .join(files, files.columns, "left_semi")
            .select(self._schema.names)
        )

    def summary(self, entries: DataFrame) -> DataFrame:
        """Aggregate archive statistics by table, date and file type for ``entries``, which must have ``size_bytes``."""
        is_archived = col("run").isNotNull()
        groups = (
            _with_archive_date(entries)
            .join(self.manifest.read(), _FILE_KEY, "left")
            .groupBy(_GROUP_KEY)
        )
        return groups.agg(
            count_if(is_archived).alias("archived_files"),
            count_if(~is_archived).alias("held_files"),
            total(when(is_archived, col("size_bytes"))).alias("freed_bytes"),
            total("record_count").alias("record_count"),
            total("text_length").alias("text_length"),
            position_to_lsn(F.min("first_position")).alias("first_lsn"),
            position_to_lsn(F.max("last_position")).alias("last_lsn"),
        )


def _with_archive_date(entries: DataFrame) -> DataFrame:
    return entries.withColumn("archive_date", col("batch_timestamp").cast("date"))


def _verify_files(entries: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Add each file's ``status`` and ``expected_records``. Files already corrupt at registration are ``unreadable``."""
    num_records = record_count(when(is_data_file(), col("file_bytes")))
    file_stats = materialize(
        with_file_bytes(entries.select("file_path"), stored_files).select(
            "file_path",
            checksum().alias("actual_sha256"),
            when(is_data_file(), num_records).otherwise(1).alias("expected_records"),
        )
    )
    status_df = with_integrity_status(entries, file_stats).join(
        file_stats.drop("actual_sha256"), "file_path", "left"
    )
    is_unreadable = (col("status") == STATUS_OK) & col("expected_records").isNull()
    return status_df.withColumn(
        "status", when(is_unreadable, "unreadable").otherwise(col("status"))
    )


def _read_verified_records(entries: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Read records from the files that still match their checksum. A text file is read as one single-field record."""
    metadata_df = entries.select(*_FILE_KEY, *_GROUP_KEY, "end_lsn").withColumn(
        "table_folder", escape_folder_name_column("table_name")
    )

    def read_files(condition: Column) -> DataFrame:
        return with_file_bytes(metadata_df.filter(condition), stored_files).filter(
            checksum() == col("sha256_hex")
        )

    text_record_columns = {
        "record_no": lit(1).cast("bigint"),
        "header": lit(["text"]),
        "cells": array(col("file_bytes").cast("string")),
    }
    text_records = (
        read_files(~is_data_file()).withColumns(text_record_columns).drop("file_bytes")
    )
    return (
        parse_stored_records(read_files(is_data_file()))
        .filter(col("record_no") > 0)
        .unionByName(text_records)
    )


def _compute_file_stats(records: DataFrame) -> DataFrame:
    position = lsn_to_position(
        get("cells", array_position("header", CHANGE_COLUMNS[0]).cast("int") - 1)
    )
    return records.groupBy("file_path").agg(
        count("*").alias("record_count"),
        F.sum(length(array_join("cells", ""))).alias("text_length"),
        F.min(position).alias("first_position"),
        F.max(position).alias("last_position"),
    )
