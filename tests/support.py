"""Helpers for building test inputs and comparing results."""

import csv
import gzip
import hashlib
import io
import math
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kinledger.plans.definitions import get_sql_definition
from kinledger.sources.inputs import SCHEMAS


@dataclass(frozen=True)
class Inputs:
    """A directory of Parquet input tables."""

    folder: Path

    @property
    def path(self) -> str:
        return str(self.folder)

    def add(self, **tables: Iterable[Sequence]) -> "Inputs":
        """Append rows to each named table as a new Parquet part file."""
        for name, rows in tables.items():
            schema, table_dir = (
                to_arrow_schema(StructType.fromDDL(SCHEMAS[name])),
                self.folder / f"{name}.parquet",
            )
            table_dir.mkdir(parents=True, exist_ok=True)
            table = pa.Table.from_pylist(
                [dict(zip(schema.names, row, strict=True)) for row in rows], schema
            )
            pq.write_table(
                table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
            )
        return self

    def rows(self, name: str) -> list[tuple]:
        """Read a table as a list of named tuples."""
        table = pq.read_table(self.folder / f"{name}.parquet")
        row_type = namedtuple(name, table.column_names)
        return [row_type(**row) for row in table.to_pylist()]

    def query(self, sql: str) -> pa.Table:
        """Run a DuckDB query against the input tables."""
        with duckdb.connect() as connection:
            for table_path in self.folder.glob("*.parquet"):
                file_pattern = (
                    table_path / "*.parquet" if table_path.is_dir() else table_path
                )
                connection.execute(
                    f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'"
                )
            return connection.sql(sql).to_arrow_table()

    def defined(self, name: str) -> pa.Table:
        """Run the named SQL definition and return the result as an Arrow table."""
        return self.query(get_sql_definition(name))

    def expected(self, name: str) -> list[tuple]:
        """Run the named SQL definition and return its rows as tuples."""
        return to_tuples(self.defined(name))


def to_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Convert a DataFrame, Arrow table or iterable of rows to a list of tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = (row.values() for row in rows.to_pylist())
    return [tuple(row) for row in rows]


def assert_same_rows(
    actual: DataFrame | pa.Table | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats to nine significant digits."""

    def sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    def values_match(left: object, right: object) -> bool:
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
            if both_floats
            else left == right
        )

    actual = sorted(to_tuples(actual), key=sort_key)
    expected = sorted(to_tuples(expected), key=sort_key)
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_concurrently[Key, Result](
    jobs: Mapping[Key, Callable[[], Result]],
) -> dict[Key, Future[Result]]:
    """Run small jobs in a thread pool, since they mostly wait on Spark. Each future captures its own job's exception."""
    with ThreadPoolExecutor(6) as pool:
        return {key: pool.submit(job) for key, job in jobs.items()}


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set Spark configs. On exit they are reset to their defaults, not their previous values."""
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def lsn_number(lsn: str) -> int:
    """Parse an LSN string into an integer."""
    high, low = lsn.split("/")
    return int(high, 16) << 32 | int(low, 16)


def lsn_text(number: int) -> str:
    """Format an integer as an LSN string."""
    return f"{number >> 32:X}/{number & 0xFFFFFFFF:X}"


def read_verified_export(entry: Row) -> str:
    """Verify an exported file against its registered checksum and return its text."""
    content = Path(entry.file_path.removeprefix("file:")).read_bytes()
    assert hashlib.sha256(content).hexdigest() == entry.sha256_hex
    return (
        gzip.decompress(content) if entry.file_path.endswith(".gz") else content
    ).decode()


def parse_csv(text: str) -> list[list[str]]:
    """Parse CSV text into a list of records, including the header."""
    return list(csv.reader(io.StringIO(text, newline="")))
