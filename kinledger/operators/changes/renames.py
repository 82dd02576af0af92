"""Track column renames using only an export's DDL files, for consumers that have no catalog.

A DDL file shows only that a command occurred at or before the file's end position. A rename is therefore applied to
records up to that position that have the old name but not the new one. No value is ever dropped or overwritten.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    coalesce,
    col,
    collect_list,
    isnull,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from kinledger.functions.lsn import lsn_to_position
from kinledger.operators.changes.schemas import column_changes
from kinledger.operators.frames import broadcast_if_small

RENAME_SCHEMA = (
    "table_name string, end_position bigint, place int, old string, new string"
)


def extract_column_renames(ddl: DataFrame) -> DataFrame:
    """Extract column renames from exported DDL, each with its index (``place``) in the file ending at ``end_position``."""
    renames = (
        column_changes(ddl)
        .filter(col("change.action") == "rename")
        .join(ddl, ["table_name", "position"])
    )
    name_columns = col("change.name").alias("old"), col("change.argument").alias("new")
    return (
        renames.select("table_name", "end_position", "place", *name_columns)
        .filter("old != new")
        .distinct()
    )


def group_renames_by_table(renames: DataFrame) -> DataFrame:
    """Collect each table's renames into a ``renames`` array in log order."""
    sorted_renames = sort_array(
        collect_list(struct("end_position", "place", "old", "new"))
    )
    return renames.groupBy("table_name").agg(sorted_renames.alias("renames"))


def apply_renames_to_records(records: DataFrame, renames: DataFrame) -> DataFrame:
    """Apply all subsequent renames to the ``names`` of each file record."""

    def apply_rename(names: Column, rename: Column) -> Column:
        precedes_rename = (
            lsn_to_position(coalesce("lsn", "end_lsn")) <= rename["end_position"]
        )
        new_names = transform(
            names,
            lambda name: when(name == rename["old"], rename["new"]).otherwise(name),
        )
        return when(
            precedes_rename & ~array_contains(names, rename["new"]), new_names
        ).otherwise(names)

    latest_names = coalesce(aggregate("renames", col("names"), apply_rename), "names")
    with_renames = records.join(
        broadcast_if_small(group_renames_by_table(renames)), "table_name", "left"
    )
    return with_renames.withColumn("names", latest_names).select(records.columns)


def with_renamed_columns(df: DataFrame, renames: Iterable[Row]) -> DataFrame:
    """Apply renames to a loaded table, merging the old and new columns if newer records arrived before the DDL."""
    for end_position, _, old, new in renames:
        if old in df.columns and new in df.columns:
            should_migrate = isnull(new) & coalesce(
                lsn_to_position("_lsn") <= end_position, lit(True)
            )
            updates = {
                new: when(should_migrate, col(old)).otherwise(col(new)),
                old: when(~should_migrate, col(old)),
            }
            df = df.withColumns(updates)
            if df.dropna(subset=old).isEmpty():
                df = df.drop(old)
        else:
            df = df.withColumnRenamed(old, new)
    return df
