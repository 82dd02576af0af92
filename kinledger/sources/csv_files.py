"""Read and write CSV files with headers using Spark's built-in data source, configured for lossless round trips."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from kinledger.sources.storage import Folder

_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
WRITE_OPTIONS = {
    **_DIALECT,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Null is written as an empty field and an empty string as "". The reader distinguishes them only if
# nullValue is a sentinel that matches neither.
READ_OPTIONS = {**_DIALECT, "multiLine": "true", "nullValue": uuid4().hex}


def write_csv(
    df: DataFrame, folder: Folder, compression: str = "none", null_value: str = ""
) -> None:
    """Write one CSV file with a header per partition to a new folder."""
    df.write.options(**WRITE_OPTIONS).csv(
        folder.path, compression=compression, nullValue=null_value
    )


def read_csv(
    folder: Folder, schema: StructType | str, null_value: str = ""
) -> DataFrame:
    """Read a folder of CSV files written by :func:`write_csv`."""
    reader = folder.spark.read.options(**READ_OPTIONS)
    return reader.csv(
        folder.path, schema, nullValue=null_value or None, pathGlobFilter="*.csv*"
    )
