"""Read export files from DataFrames with ``file_path`` and ``file_bytes`` columns.

Holding the bytes in a column lets a single scan both verify a file's checksum and parse it, and lets one job read
files with different headers. The bytes are never shuffled, and are decompressed and parsed block by block.
"""

import bz2
import csv
import gzip
import io
import zlib
from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.csv as arrow_csv
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, length, lit, pmod, xxhash64
from pyspark.sql.types import LongType, StructType

from kinledger.functions.clock import to_utc_ntz
from kinledger.operators.frames import broadcast_if_small, union_all
from kinledger.sources.storage import Folder, percent_decode_path

# Registry entries are joined to the stored files in chunks small enough to broadcast.
FILES_PER_PORTION = 40_000
RECORDS_PER_BATCH = 5_000
BLOCK_BYTES = 32 * 2**20

# Magic bytes of the supported export formats other than gzip CSV.
_BZIP2, _PARQUET = b"BZh", b"PAR1"

_CORRUPT_FILE_ERRORS = (
    OSError,
    EOFError,
    zlib.error,
    UnicodeDecodeError,
    csv.Error,
    pa.ArrowInvalid,
)


def list_stored_files(
    base: Folder, names: str = "*.{gz,bz2,parquet,txt,tmp}"
) -> DataFrame:
    """List the data and DDL files under an export's base folder, in the ``stored_files`` schema plus ``length``."""
    reader = base.spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=names
    )
    # Take the path from _metadata so that filters on it can prune files without opening them.
    return reader.load(base.path).select(
        percent_decode_path(col("_metadata.file_path")).alias("file_path"),
        to_utc_ntz(col("modificationTime")).alias("modified_at"),
        col("content").alias("file_bytes"),
        "length",
    )


def is_data_file() -> Column:
    """Return whether ``file_path`` is a data file (compressed CSV or Parquet) rather than plain text."""
    return col("file_path").rlike(r"\.(?:csv\.gz|csv\.bz2|parquet)\z")


def stored_size(stored_files: DataFrame) -> Column:
    """Return the file size in bytes, using the listing's ``length`` column if present to avoid reading the file."""
    return (
        col("length")
        if "length" in stored_files.columns
        else length("file_bytes").cast("bigint")
    )


def with_file_bytes(entries: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Inner join entries to the stored files to add ``file_bytes``. ``entries`` is evaluated several times."""
    num_chunks = max(1, ceil(entries.count() / FILES_PER_PORTION))
    path_hash = xxhash64("file_path")

    def join_chunk(chunk_index: int) -> DataFrame:
        chunk_entries = broadcast_if_small(
            entries.filter(pmod(path_hash, lit(num_chunks)) == chunk_index)
        )
        hashes = (
            ", ".join(
                f"{value}L" for (value,) in chunk_entries.select(path_hash).collect()
            )
            or "NULL"
        )
        chunk_files = stored_files.filter(f"xxhash64(file_path) IN ({hashes})").select(
            "file_path", "file_bytes"
        )
        return chunk_files.join(chunk_entries, "file_path")

    return union_all(map(join_chunk, range(num_chunks)))


def parse_stored_records(files: DataFrame, key: str | None = None) -> DataFrame:
    """Parse well-formed data files into one row per record, with ``record_no`` (1-based), ``header`` and ``cells``.

    Columns other than ``file_bytes`` are passed through. An empty field is parsed as null, and ``""`` as an empty
    string. Every file, even one with null bytes, also yields a row 0 with null header and cells. If ``key`` names a
    column that identifies each file, only that column is repeated on the records; the header and the other columns
    appear once, in row 0.
    """
    metadata_df = files.drop("file_bytes")
    record_schema = StructType.fromDDL(
        "record_no bigint, header array<string>, cells array<string>"
    )
    output_schema = StructType(
        metadata_df.schema.toNullable().fields + record_schema.fields
    )
    column_names = output_schema.names
    null_list = pa.nulls(1, pa.list_(pa.string()))

    def repeat_or_null(column_name: str, value: pa.Array, num_rows: int) -> pa.Array:
        return (
            value.take(np.zeros(num_rows, int))
            if key in (None, column_name)
            else pa.nulls(num_rows, value.type)
        )

    def parse_file(file_row: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        metadata_columns = file_row.drop_columns("file_bytes").columns
        next_record_no = 1
        header = null_list
        for header, cells in _iter_record_batches(file_row["file_bytes"][0]):
            repeated_metadata = (
                repeat_or_null(column_names[index], value, len(cells))
                for index, value in enumerate(metadata_columns)
            )
            record_numbers = np.arange(next_record_no, next_record_no + len(cells))
            yield pa.record_batch(
                [
                    *repeated_metadata,
                    record_numbers,
                    repeat_or_null("header", header, len(cells)),
                    cells,
                ],
                column_names,
            )
            next_record_no += len(cells)
        yield pa.record_batch(
            [*metadata_columns, [0], header if key else null_list, null_list],
            column_names,
        )

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, row_count = [], 0
        for parsed in (
            parsed
            for batch in batches
            for row in range(len(batch))
            for parsed in parse_file(batch.slice(row, 1))
        ):
            buffer.append(parsed)
            if (row_count := row_count + len(parsed)) >= RECORDS_PER_BATCH:
                yield pa.concat_batches(buffer)
                buffer, row_count = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    return files.mapInArrow(parse_partition, output_schema)


@arrow_udf(LongType())
def record_count(contents: pa.Array) -> pa.Array:
    """Return each data file's record count, excluding the header, or null if the file is corrupt."""
    return _measure_files(
        contents,
        lambda content: sum(len(cells) for _, cells in _iter_record_batches(content)),
    )


@arrow_udf(LongType())
def unzipped_length(contents: pa.Array) -> pa.Array:
    """Return each CSV file's uncompressed size in bytes, or null if the file is corrupt."""
    return _measure_files(
        contents, lambda content: _open_decompressed(content).seek(0, io.SEEK_END)
    )


def _measure_files(contents: pa.Array, measure: Callable[[pa.Scalar], int]) -> pa.Array:
    def try_measure(content: pa.Scalar) -> int | None:
        try:
            return measure(content) if content.is_valid else None
        except _CORRUPT_FILE_ERRORS:
            return None

    return pa.array([try_measure(content) for content in contents], pa.int64())


def _starts_with(content: pa.Scalar, signature: bytes) -> bool:
    return (
        content.is_valid
        and pa.BufferReader(content.as_buffer()).read(len(signature)) == signature
    )


def _open_decompressed(content: pa.Scalar) -> io.BufferedIOBase:
    return (bz2 if _starts_with(content, _BZIP2) else gzip).open(
        pa.BufferReader(content.as_buffer())
    )


def _iter_record_batches(content: pa.Scalar) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield ``(header, records)`` per batch: the header as a one-element list array, the records as lists of cells."""
    return (
        _iter_parquet_batches(content)
        if _starts_with(content, _PARQUET)
        else _iter_csv_batches(content)
    )


def _iter_parquet_batches(content: pa.Scalar) -> Iterator[tuple[pa.Array, pa.Array]]:
    parquet_file = pq.ParquetFile(pa.BufferReader(content.as_buffer()))
    for batch in parquet_file.iter_batches(
        RECORDS_PER_BATCH, columns=["record"], use_threads=False
    ):
        if len(records := batch["record"].drop_null()):
            header = [name for name, _ in records[0].as_py()]
            yield pa.array([header]), pa.ListArray.from_arrays(
                records.offsets, records.items
            )


def _iter_csv_batches(content: pa.Scalar) -> Iterator[tuple[pa.Array, pa.Array]]:
    header = content.is_valid and next(
        csv.reader(io.TextIOWrapper(_open_decompressed(content), "utf-8", newline="")),
        None,
    )
    if not header:
        return
    positional_names = [str(index) for index in range(len(header))]
    reader = arrow_csv.open_csv(
        pa.input_stream(
            content.as_buffer(), "bz2" if _starts_with(content, _BZIP2) else "gzip"
        ),
        arrow_csv.ReadOptions(
            use_threads=False, block_size=BLOCK_BYTES, column_names=positional_names
        ),
        arrow_csv.ParseOptions(newlines_in_values=True, ignore_empty_lines=False),
        arrow_csv.ConvertOptions(
            column_types=dict.fromkeys(positional_names, pa.string()),
            null_values=[""],
            strings_can_be_null=True,
            quoted_strings_can_be_null=False,
        ),
    )
    for block_index, block in enumerate(reader):
        for start in range(1 if block_index == 0 else 0, len(block), RECORDS_PER_BATCH):
            column_major = pa.concat_arrays(
                block.slice(start, RECORDS_PER_BATCH).columns
            )
            row_major = column_major.take(
                np.arange(len(column_major)).reshape(len(header), -1).T.ravel()
            )
            offsets = np.arange(0, len(row_major) + 1, len(header), dtype=np.int32)
            yield pa.array([header]), pa.ListArray.from_arrays(offsets, row_major)
