"""Read delivered text files as numbered lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from kinledger.functions.clock import to_utc_ntz
from kinledger.operators.sequence import with_sequence_columns
from kinledger.sources.storage import Folder, materialize


def numbered_lines(folder: Folder) -> DataFrame:
    """Read a folder of text files into the ``person_csv`` schema. Large files are still split across tasks."""
    lines_df = folder.spark.read.text(folder.path).select(
        col("_metadata.file_name").alias("file_name"),
        to_utc_ntz(col("_metadata.file_modification_time")).alias("delivered_at"),
        col("value").alias("line_text"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place_in_split"),
    )
    numbered_df = with_sequence_columns(
        materialize(lines_df),
        ["file_name"],
        ["split", "place_in_split"],
        totals={"line_no": lit(1)},
    )
    return numbered_df.select("file_name", "line_no", "delivered_at", "line_text")
