"""Versioned tables backed by plain Parquet.

Spark's ``overwrite`` deletes before writing, and its ``append`` duplicates rows when a job is retried. To avoid
both problems, each write goes to a new numbered subfolder and is committed by adding a ``_SUCCESS`` marker::

    00000001.full.run               full snapshot
    00000002.more.events-7          rows appended by the write tagged "events-7"
    00000018.merged1-00000002.run   appends from version 2 onward, compacted into one folder

Writes are therefore atomic, readers of earlier versions are unaffected, and tagged writes are idempotent.
A table supports only one writer at a time.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from kinledger.operators.frames import create_literal_df
from kinledger.sources.storage import Folder, StorageError

_FULL, _MORE = "full", "more"

# Folder count that triggers compaction at each of two levels; together they cover about a day of five-minute batches.
# Older rows are never rewritten, so the cost of an append does not grow with the table.
MERGE_AT = 16

_tracked_writes: ContextVar[list[tuple[Folder, str]] | None] = ContextVar(
    "noted_writes", default=None
)


class Table:
    """A table supporting overwrite and append. With a declared schema, it reads as empty before the first write."""

    def __init__(self, folder: Folder, schema: StructType | str | None = None):
        self.folder = folder
        self.schema = schema

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._writes())

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return max((int(commit.split(".")[0]) for commit in self._writes()), default=0)

    def has(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        return self._tagged(tag) is not None

    def read(self, tag: str = "") -> DataFrame:
        """Read the current table, or only the rows committed under ``tag`` if given."""
        return self._scan([self._tagged(tag)] if tag else self._current())

    def create(self, rows: DataFrame) -> DataFrame:
        """Create the table from ``rows`` if it does not exist, and return its contents."""
        return self.read() if self.exists() else self.replace(rows)

    def replace(
        self,
        rows: DataFrame,
        tag: str = "",
        test: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Overwrite the table and return the written rows. Nothing is committed if ``test`` raises on them."""
        return self._write(rows, _FULL, tag, test)

    def append(self, rows: DataFrame, tag: str = "") -> DataFrame:
        """Append ``rows`` and return the written rows."""
        self._merge_appends()
        return self._write(rows, _MORE, tag)

    def append_unseen(self, rows: DataFrame, key: str, tag: str = "") -> DataFrame:
        """Append one row per new ``key`` (see :func:`get_new_rows`) and return the written rows."""
        return self.append(
            get_new_rows(rows, self.read() if self.exists() else None, key), tag
        )

    def amend(self, rows: DataFrame, outdated: DataFrame | None, tag: str = "") -> None:
        """Atomically insert ``rows`` and delete the existing rows that match ``outdated`` on all of its columns."""
        if outdated is None or not self.exists():
            self.append(rows, tag)
        else:
            self.replace(
                rows.unionByName(
                    self.read().join(outdated, outdated.columns, "left_anti")
                ),
                tag,
            )

    def current_folders(self) -> list[Folder]:
        """Return the subfolders that make up the current version. The others are eligible for cleanup."""
        return [self.folder / commit for commit in self._current()]

    def _writes(self) -> list[str]:
        return [marker.split("/")[0] for marker in self.folder.find("*/_SUCCESS")]

    def _current(self) -> list[str]:
        active_commits: list[str] = []
        for commit in self._writes():
            kind, _, start_version = commit.split(".")[1].partition("-")
            # A compaction supersedes commits from its start version onward; a full write has none and supersedes all.
            if kind != _MORE:
                active_commits = [
                    previous for previous in active_commits if previous < start_version
                ]
            active_commits.append(commit)
        return active_commits

    def _tagged(self, tag: str) -> str | None:
        return next(
            (commit for commit in self._writes() if commit.split(".", 2)[2] == tag),
            None,
        )

    def _merge_appends(self) -> None:
        active_commits = self._current()
        for source_kind, target_kind in ((_MORE, "merged1"), ("merged1", "merged2")):
            candidates = [
                commit
                for commit in active_commits
                if commit.split(".")[1].startswith(source_kind)
            ]
            if len(candidates) >= MERGE_AT:
                self._write(
                    self._scan(active_commits[active_commits.index(candidates[0]) :]),
                    f"{target_kind}-{candidates[0].split('.')[0]}",
                    "",
                )
                active_commits = self._current()

    def _write(
        self, rows: DataFrame, kind: str, tag: str, test: Callable | None = None
    ) -> DataFrame:
        existing_commit = self._tagged(tag) if tag else None
        folder = self.folder / (
            existing_commit or f"{self.folder.next_number()}.{kind}.{tag or 'run'}"
        )
        if existing_commit is None:
            rows.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
            ).parquet(folder.path)
        written_df = self.folder.spark.read.schema(rows.schema).parquet(folder.path)
        if existing_commit is None:
            if test:
                test(written_df)
            folder.write_text("_SUCCESS", "")
            if (tracked_writes := _tracked_writes.get()) is not None:
                tracked_writes.append((self.folder, folder.name))
        return written_df

    def _scan(self, names: Sequence[str]) -> DataFrame:
        spark = self.folder.spark
        if not names:
            if self.schema is None:
                raise StorageError(f"There is no table at {self.folder.path}.")
            return create_literal_df(spark, [], self.schema)
        reader = (
            spark.read.option("mergeSchema", True)
            if self.schema is None
            else spark.read.schema(self.schema)
        )
        return reader.parquet(*((self.folder / name).path for name in names))


def get_new_rows(rows: DataFrame, existing_df: DataFrame | None, key: str) -> DataFrame:
    """Deduplicate ``rows`` on ``key`` and drop keys already present in ``existing_df``.

    Only the incoming key range is looked up. For keys that increase over time, Parquet statistics skip most of
    the stored table, so arbitrarily late duplicates are detected without streaming state.
    """
    deduplicated_df = rows.dropDuplicates([key])
    if existing_df is None:
        return deduplicated_df
    return deduplicated_df.join(
        filter_to_key_range(existing_df, rows, key), key, "left_anti"
    ).select(rows.columns)


def filter_to_key_range(existing_df: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Filter ``existing_df`` to the inclusive min/max range of ``key`` in ``rows``."""
    min_key, max_key = rows.agg(F.min(key), F.max(key)).first()
    return existing_df.filter(col(key).between(min_key, max_key))


class StreamWriteTracker:
    """Tracks the table folders written during one stream run and deletes them once they are superseded."""

    def __init__(self) -> None:
        self._noted: list[tuple[Folder, str]] = []

    @contextmanager
    def micro_batch(self) -> Iterator[None]:
        """Delete superseded writes from earlier, already committed micro-batches, then track this batch's writes."""
        active_folders = {
            table_folder: Table(table_folder).current_folders()
            for table_folder in {table_folder for table_folder, _ in self._noted}
        }
        for table_folder, commit in list(self._noted):
            if table_folder / commit not in active_folders[table_folder]:
                (table_folder / commit).remove()
                self._noted.remove((table_folder, commit))
        token = _tracked_writes.set(self._noted)
        try:
            yield
        finally:
            _tracked_writes.reset(token)
