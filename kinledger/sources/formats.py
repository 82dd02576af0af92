"""File formats and compression codecs available to consumers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from kinledger.sources.csv_files import READ_OPTIONS, WRITE_OPTIONS
from kinledger.sources.storage import Folder

# The Avro source ships in Spark's own jars; only its short name requires the optional module.
AVRO_SOURCE = "org.apache.spark.sql.avro.AvroFileFormat"

# (format, codec) pairs that stock Spark can write, mapped to their compression level option, if any.
LEVEL_OPTIONS = {
    ("csv", "gzip"): "zlib.compress.level",
    ("csv", "bzip2"): None,
    ("parquet", "zstd"): "parquet.compression.codec.zstd.level",
    ("parquet", "gzip"): None,
    ("parquet", "snappy"): None,
    ("avro", "deflate"): None,
    ("avro", "zstandard"): None,
    ("avro", "snappy"): None,
}
MAX_COMPRESSION_LEVELS = {"gzip": 9, "zstd": 22}

# Hadoop's names for the gzip levels 1 to 9.
_GZIP_LEVELS = (
    "BEST_SPEED",
    "TWO",
    "THREE",
    "FOUR",
    "FIVE",
    "SIX",
    "SEVEN",
    "EIGHT",
    "BEST_COMPRESSION",
)
_CSV_SUFFIXES = {"gzip": ".csv.gz", "bzip2": ".csv.bz2"}


@dataclass(frozen=True)
class FileFormat:
    """A file format, codec and optional compression level. Unsupported combinations are rejected on construction."""

    format: str
    compression: str
    level: int | None = None

    def __post_init__(self):
        if (self.format, self.compression) not in LEVEL_OPTIONS:
            available = ", ".join("_".join(choice) for choice in LEVEL_OPTIONS)
            raise ValueError(
                f"{self.name} is not available; choose one of {available}."
            )
        if self.level is not None and not (
            self._level_option
            and 1 <= self.level <= MAX_COMPRESSION_LEVELS[self.compression]
        ):
            raise ValueError(f"{self.name} has no compression level {self.level}.")

    @property
    def name(self) -> str:
        """The combined format and codec name, e.g. ``csv_gzip``."""
        return f"{self.format}_{self.compression}"

    @property
    def suffix(self) -> str:
        """The file extension."""
        return (
            _CSV_SUFFIXES[self.compression]
            if self.format == "csv"
            else f".{self.format}"
        )

    @property
    def compression_options(self) -> dict[str, str]:
        """The Spark writer options for this codec and compression level."""
        if self.level is None:
            return {"compression": self.compression}
        level = (
            _GZIP_LEVELS[self.level - 1] if self.format == "csv" else str(self.level)
        )
        return {"compression": self.compression, self._level_option: level}

    def write(
        self, df: DataFrame, folder: Folder, *partition_by: str, **options: str
    ) -> None:
        """Write ``df`` to a new folder, partitioned by the ``partition_by`` columns."""
        options |= self.compression_options
        if self.format == "csv":
            options |= WRITE_OPTIONS
        df.write.format(self._source).partitionBy(*partition_by).options(
            **options
        ).save(folder.path)

    def read(self, folder: Folder, schema: StructType) -> DataFrame:
        """Read a folder written by :meth:`write`."""
        reader = folder.spark.read.format(self._source).schema(schema)
        return (
            reader.options(**READ_OPTIONS) if self.format == "csv" else reader
        ).load(folder.path)

    @property
    def _source(self) -> str:
        return AVRO_SOURCE if self.format == "avro" else self.format

    @property
    def _level_option(self) -> str | None:
        return LEVEL_OPTIONS[self.format, self.compression]
