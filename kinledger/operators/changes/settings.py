"""Settings for the CDC export."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import timedelta
from enum import StrEnum

from kinledger.operators.changes.rules import ChangeRule
from kinledger.sources.formats import FileFormat

STREAMING = "streaming"
RELOADING = "reloading"
PENDING_RELOAD = "pending_reload"
GZIP_CSV = FileFormat("csv", "gzip")


class StartupMode(StrEnum):
    """How the exporter chooses between reloading and streaming each table at startup."""

    AUTO = "AUTO"
    FORCE_RELOAD = "FORCE_RELOAD"
    STREAMING_ONLY = "STREAMING_ONLY"


class DeltaPolicy(StrEnum):
    """How to handle changes made to a table during its reload: discard, export, or discard and report."""

    DISCARD = "discard"
    APPLY = "apply"
    VALIDATE = "validate"


@dataclass(frozen=True)
class BatchLimits:
    """Size limits for a batch chunk or file, which rolls over after the change that reaches either limit."""

    rows: int = 1_000_000
    bytes: int = 500 * 2**20

    def __post_init__(self):
        if self.rows < 1 or self.bytes < 1:
            raise ValueError(f"Limits must be positive: {self}")


@dataclass(frozen=True)
class ExportSettings:
    """Configuration of the export's scope, destination and batching.

    Attributes:
        schemas: tables in these schemas are exported if they have a primary key.
        system_schemas: DDL in these schemas is ignored.
        ddl_table: the table where the source database logs its DDL.
        marker_prefix: the prefix of the table comments that mark the start and end of a reload.
        base_path: the output directory; defaults to ``files`` in the warehouse.
        file_format: the data file format, CSV or Parquet. Gzip CSV without a level uses the ``*_gzip_level`` settings.
        replayable: whether to write change files that can be replayed to rebuild tables. If set, an update that
            changes a key also deletes the old key, changes without a readable key are quarantined, and DDL files
            include each command's LSN.
        distinct_snapshot: whether to deduplicate snapshot rows, at the cost of a shuffle.
        rules: per-table filter, drop, mask and rename rules, applied to all of the table's files.
        salt: the secret used to mask values; defaults to one generated for the warehouse.
        retention: how long registry entries are kept.
        registration_grace: how long a file may remain unregistered before it is considered orphaned.
    """

    schemas: tuple[str, ...] = ("public", "analytics")
    system_schemas: tuple[str, ...] = (
        "pg_catalog",
        "information_schema",
        "cdc_registry",
    )
    ddl_table: str = "public.ddl_history"
    marker_prefix: str = "CDC_RELOAD:"
    base_path: str | None = None
    batch_minutes: int = 5
    limits: BatchLimits = BatchLimits()
    file_format: FileFormat = GZIP_CSV
    streaming_gzip_level: int = 6
    reload_gzip_level: int = 9
    delta_policy: DeltaPolicy = DeltaPolicy.DISCARD
    replayable: bool = False
    distinct_snapshot: bool = False
    rules: Mapping[str, ChangeRule] = field(default_factory=dict)
    salt: str | None = field(default=None, repr=False)
    retention: timedelta = timedelta(days=7)
    registration_grace: timedelta = timedelta(hours=1)

    def __post_init__(self):
        if self.file_format.format not in ("csv", "parquet"):
            raise ValueError(
                f"An export is written as CSV or Parquet, not as {self.file_format.name}."
            )

    @property
    def change_format(self) -> FileFormat:
        """The file format for change files."""
        return self._at_gzip_level(self.streaming_gzip_level)

    @property
    def reload_format(self) -> FileFormat:
        """The file format for full exports."""
        return self._at_gzip_level(self.reload_gzip_level)

    def _at_gzip_level(self, level: int) -> FileFormat:
        return (
            replace(GZIP_CSV, level=level)
            if self.file_format == GZIP_CSV
            else self.file_format
        )


DEFAULT_EXPORT_SETTINGS = ExportSettings()
LOSSLESS_EXPORT_SETTINGS = ExportSettings(
    delta_policy=DeltaPolicy.APPLY, replayable=True
)
