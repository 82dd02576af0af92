"""Folder operations and materialization of intermediate results on the file system shared by all executors."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from urllib.parse import quote
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, replace, url_decode, url_encode

# Small row groups let expensive downstream work be split evenly across tasks, regardless of how the data was written.
SMALL_GROUP_BYTES = 4 * 2**20


class StorageError(RuntimeError):
    """Raised when a storage location required by a job is missing or unusable."""


@dataclass(frozen=True)
class Folder:
    """A folder on any file system accessible to Spark."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The last segment of the path."""
        return self.path.rstrip("/").rsplit("/", 1)[-1]

    @property
    def absolute_path(self) -> str:
        """The fully qualified path, including its scheme, which resolves the same way on every node."""
        file_system, path = self._hadoop()
        return file_system.makeQualified(path).toString()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        file_system, path = (self / pattern)._hadoop()
        depth = pattern.count("/") + 1
        matches = file_system.globStatus(path) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def next_number(self) -> str:
        """Return the next subfolder sequence number as a zero-padded string."""
        existing_numbers = [int(name.split(".")[0]) for name in self.find("[0-9]*")]
        return f"{max(existing_numbers, default=0) + 1:08d}"

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        file_system, path = (self / name)._hadoop()
        stream = file_system.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        file_system, path = (self / name)._hadoop()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders created by the running job."""
        file_system, path = self._hadoop()
        file_system.delete(path, True)

    def require_writable(self, role: str) -> None:
        """Check write access by creating and deleting a probe file. ``role`` identifies the folder in the error."""
        name = f"_probe-{uuid4().hex}"
        try:
            self.write_text(name, "")
        except (Py4JJavaError, PySparkException) as error:
            raise StorageError(
                f"The {role} at {self.path} cannot be reached or written to."
            ) from error
        file_system, probe_path = (self / name)._hadoop()
        file_system.delete(probe_path, False)

    def _hadoop(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may do without the setting."""
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if path is None:
        if not context.master.startswith("local"):
            raise StorageError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="kinledger-"))
        path = context.getCheckpointDir()
    return Folder(spark, path)


def escape_folder_name(name: str) -> str:
    """Escape a data-derived name for use as one path segment, encoding unsafe bytes as ``~`` plus two hex digits."""
    return (
        quote(name, safe="")
        .replace("~", "%7E")
        .replace("..", "%2E%2E")
        .replace("%", "~")
    )


def escape_folder_name_column(name: Column) -> Column:
    """Apply the same escaping as :func:`escape_folder_name` to a column."""
    encoded = url_encode(name)
    for search, replacement in (
        ("+", "%20"),
        ("*", "%2A"),
        ("..", "%2E%2E"),
        ("%", "~"),
    ):
        encoded = replace(encoded, lit(search), lit(replacement))
    return encoded


def percent_decode_path(path: Column) -> Column:
    """Percent-decode a path. Unlike in a query string, ``+`` is treated as a literal."""
    return url_decode(replace(path, lit("+"), lit("%2B")))


_scoped_folders: ContextVar[list[Folder] | None] = ContextVar(
    "scoped_folders", default=None
)


def materialize(
    rows: DataFrame, *partition_by: str, row_group_bytes: int | None = None
) -> DataFrame:
    """Write ``rows`` to the checkpoint folder and read them back, so they are computed only once.

    This truncates the lineage in a way that survives executor loss. Unlike ``checkpoint()``, it writes Parquet,
    so downstream steps get column pruning and the planner has accurate sizes for choosing a join strategy. The files
    are deleted when the application or the enclosing :func:`intermediate_scope` exits. A row group is the smallest
    unit a task can read, so a small ``row_group_bytes`` lets one file be split across several downstream tasks.
    """
    spark = rows.sparkSession
    folder = get_checkpoint_folder(spark) / "intermediate" / uuid4().hex
    options = {"parquet.block.size": row_group_bytes} if row_group_bytes else {}
    rows.write.options(**options).partitionBy(*partition_by).parquet(folder.path)
    scoped_folders = _scoped_folders.get()
    if scoped_folders is None:
        file_system, path = folder._hadoop()
        file_system.deleteOnExit(path)
    else:
        scoped_folders.append(folder)
    return spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def intermediate_scope() -> Iterator[None]:
    """Delete this scope's :func:`materialize` output on exit, so a long-running stream does not fill the disk."""
    created_folders: list[Folder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()
