"""Write export files with Spark's sinks, using the exact file names that consumers expect.

An export contains many tables, each with its own schema. CSV headers are therefore prepended to each file's first
record, and Parquet files have a single ``record`` column that maps column names to strings. Spark formats, sorts,
compresses and hashes the records in a staging folder, then each completed file is moved to its batch folder. File
names and contents depend only on the data, so exports are idempotent.
"""

import hashlib
import posixpath
from collections.abc import Iterator, Sequence
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    lpad,
    map_from_arrays,
    octet_length,
    pmod,
    regexp_extract,
    row_number,
    sha2,
    split,
    when,
    xxhash64,
)

from kinledger.functions.csv_text import csv_record
from kinledger.operators.frames import broadcast_if_small
from kinledger.session import shuffle_partitions
from kinledger.sources.formats import FileFormat
from kinledger.sources.storage import Folder, materialize, percent_decode_path

# Lower bound on the target part size, so splitting a group across tasks does not produce many small files.
FEWEST_ROWS_PER_PART = 2_000

_WRITE_RESULT_SCHEMA = "stem string, file_path string, row_count int, sha256_hex string"


def with_parts(
    rows: DataFrame, group_cols: Sequence[str], unique: str, max_rows: int
) -> DataFrame:
    """Add a ``part`` salt column that spreads large groups across tasks by hashing the ``unique`` column.

    This triggers a count, so call it before formatting the rows.
    """
    target_rows_per_task = rows.count() // (2 * shuffle_partitions(rows.sparkSession))
    rows_per_part = min(max_rows, max(FEWEST_ROWS_PER_PART, target_rows_per_task))
    part_counts_df = (
        rows.groupBy(*group_cols)
        .agg(ceil(count("*") / rows_per_part).alias("_parts"))
        .filter("_parts > 1")
    )
    part = pmod(xxhash64(unique), coalesce("_parts", lit(1)))
    return (
        rows.join(broadcast_if_small(part_counts_df), list(group_cols), "left")
        .withColumn("part", part)
        .drop("_parts")
    )


def encode_record(names: Column, cells: Column, file_format: FileFormat) -> Column:
    """Encode an array of cells as a ``record``: a CSV line, or a name-to-value map for other formats."""
    return (
        csv_record(cells)
        if file_format.format == "csv"
        else map_from_arrays(names, cells)
    )


def write_record_files(
    records_df: DataFrame,
    base_folder: Folder,
    max_rows: int,
    max_bytes: int,
    file_format: FileFormat,
) -> DataFrame:
    """Write ``record`` values, ordered by ``sort_key``, to ``<stem>-<part><suffix>``. CSV files start with ``header``.

    Output rolls over to a new file when either limit is reached. A null record represents an empty table.
    Returns ``stem``, ``file_path``, ``row_count`` and ``sha256_hex`` for each file.
    """
    staging_folder = base_folder / f"staging-{uuid4().hex}"
    partitioned_df = records_df.repartition(
        shuffle_partitions(base_folder.spark), "stem", "part"
    )
    sorted_df = (
        _assign_records_to_files(partitioned_df, max_rows, max_bytes, file_format)
        .sortWithinPartitions("file", "place")
        .drop("place")
    )
    writer = sorted_df.write.format(
        "text" if file_format.format == "csv" else file_format.format
    )
    try:
        writer.options(**file_format.compression_options).partitionBy("file").save(
            staging_folder.path
        )
        partition_value = regexp_extract("path", "file=([^/]*)/[^/]*$", 1)
        file_fields = split(percent_decode_path(partition_value), ",")
        reader = base_folder.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = materialize(
            reader.load(staging_folder.path).select(
                "path",
                file_fields[0].alias("stem"),
                concat(
                    lit(f"{base_folder.absolute_path}/"), file_fields[0], file_fields[1]
                ).alias("file_path"),
                file_fields[2].cast("int").alias("row_count"),
                sha2("content", 256).alias("sha256_hex"),
            )
        )
        renamed_df = files_df.select("path", "file_path").mapInArrow(
            _rename_all, "path string, file_path string"
        )
        renamed_df.write.format("noop").mode("append").save()
    finally:
        staging_folder.remove()
    return files_df.drop("path")


def write_text_files(texts_df: DataFrame, base_folder: Folder) -> DataFrame:
    """Write each small ``text`` to the relative path in ``stem``. Returns the same schema as :func:`write_record_files`."""
    root = base_folder.absolute_path

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            content = row["text"].encode()
            target_uri = f"{root}/{row['stem']}"
            temp_uri = f"{target_uri}.{uuid4().hex}.tmp"
            file_system, path = _prepare_output_path(temp_uri)
            with file_system.open_output_stream(path, compression=None) as stream:
                stream.write(content)
            _rename(temp_uri, target_uri)
            result_columns = [
                [row["stem"]],
                [target_uri],
                pa.array([0], pa.int32()),
                [hashlib.sha256(content).hexdigest()],
            ]
            yield pa.record_batch(
                result_columns, ["stem", "file_path", "row_count", "sha256_hex"]
            )

    return materialize(
        texts_df.select("stem", "text").mapInArrow(
            write_partition, _WRITE_RESULT_SCHEMA
        )
    )


def _assign_records_to_files(
    records_df: DataFrame, max_rows: int, max_bytes: int, file_format: FileFormat
) -> DataFrame:
    """Assign each ``record`` a row index (``place``) and a ``file`` key of the form ``<stem>,<name suffix>,<row count>``."""
    # Sort on the hash first: stems share a prefix, and Spark sorts fastest on a selective leading key.
    part_window = Window.partitionBy("_hash", "stem", "part").orderBy(
        isnull("record"), "sort_key"
    )
    record_bytes = coalesce(octet_length(col("record").cast("string")) + 1, lit(0))
    row_index = col("place")
    indexed_df = records_df.withColumn("_hash", xxhash64("stem", "part")).withColumns(
        {
            "place": row_number().over(part_window) - 1,
            "offset": F.sum(record_bytes).over(
                part_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            - record_bytes,
        }
    )

    def count_rollovers(offset: Column, limit: int) -> Column:
        return call_function("div", offset, lit(limit))

    # Roll over to a new file whenever the row index or byte offset reaches a multiple of its limit.
    numbered_df = indexed_df.filter(isnotnull("record") | (row_index == 0))
    numbered_df = numbered_df.withColumn(
        "number",
        count_rollovers(row_index, max_rows)
        + count_rollovers(col("offset"), max_bytes),
    )
    file_window = Window.partitionBy("_hash", "stem", "part", "number")
    rollover_suffix = when(col("number") > 0, concat(lit("-"), "number")).otherwise("")
    padded_part = lpad("part", greatest(length("part"), lit(5)), "0")
    name_suffix = concat(
        lit("-"), padded_part, rollover_suffix, lit(file_format.suffix)
    )
    record_with_header = concat_ws(
        "\n",
        when(row_index == F.min(row_index).over(file_window), col("header")),
        "record",
    )
    return numbered_df.select(
        concat_ws(",", "stem", name_suffix, count("record").over(file_window)).alias(
            "file"
        ),
        row_index,
        record_with_header.alias("record") if file_format.format == "csv" else "record",
    )


def _prepare_output_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to a PyArrow file system and path for use in a task, creating the parent folder if needed."""
    file_system, path = FileSystem.from_uri(
        quote(uri.replace("s3a://", "s3://", 1), safe=":/@")
    )
    file_system.create_dir(posixpath.dirname(path))
    return file_system, path


def _rename_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            _rename(row["path"], row["file_path"])
        yield batch


def _rename(source_uri: str, target_uri: str) -> None:
    """Move a completed file to its final path, unless a previous task attempt already moved it."""
    (file_system, source), (_, target) = _prepare_output_path(
        source_uri
    ), _prepare_output_path(target_uri)
    if (
        file_system.get_file_info(source).is_file
        or not file_system.get_file_info(target).is_file
    ):
        file_system.move(source, target)
