"""Helpers for small DataFrames, size-checked broadcasts and query plan tuning."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    inline,
    octet_length,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kinledger.functions.payloads import complete_object, parse_json_elements
from kinledger.functions.structs import build_struct
from kinledger.sources.storage import materialize

SMALL_ROWS = 50_000
SMALL_BYTES = 32 * 2**20


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame of settings or parameters. Using Arrow makes it a local relation that launches no tasks."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def materialise_small_df(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame as a local relation, falling back to storage if it exceeds the size limits."""
    if rows.isLocal():
        return rows
    # Check the size on the executor and return nulls if the rows are too large to send to the driver.
    row_bytes = octet_length(col("row").cast("string"))
    within_limit = (
        F.sum(row_bytes).over(Window.partitionBy(row_bytes > 0)) <= SMALL_BYTES
    )
    first_rows = rows.select(
        struct("*").cast(rows.schema.toNullable()).alias("row")
    ).limit(SMALL_ROWS + 1)
    head = first_rows.select(when(within_limit, col("row"))).toArrow()[0]
    if len(head) > SMALL_ROWS or head.null_count:
        return materialize(rows)
    return rows.sparkSession.createDataFrame(
        pa.Table.from_struct_array(head.combine_chunks()), rows.schema
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialise a join input and broadcast it if it is within the size limits; otherwise allow a shuffle join."""
    rows = materialise_small_df(rows)
    return broadcast(rows) if rows.isLocal() else rows


def iter_job_parameters(rows: DataFrame) -> Iterator[Row]:
    """Iterate over rows of job parameters (e.g. one per table), fetching one partition at a time."""
    return rows.toLocalIterator(prefetchPartitions=True)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the scan has fewer partitions. Use before expensive parsing."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch while writing it to several sinks. Lineage is kept, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters reuse their values instead of re-evaluating them."""
    return rows.select("*", inline(array(build_struct(**columns))))


def with_json_fields(rows: DataFrame, **json_cols: Column) -> DataFrame:
    """Add the equivalent of ``parse_json_fields`` for each JSON column.

    Uses :func:`with_columns_evaluated_once` and avoids lambda expressions, which Spark runs in interpreted mode.
    """
    temp_names = {name: f"_elements_{name}" for name in json_cols}
    parsed = rows.withColumns(
        {
            temp_names[name]: parse_json_elements(column)
            for name, column in json_cols.items()
        }
    )
    parsed = with_columns_evaluated_once(
        parsed, **{name: col(temp_names[name]) for name in json_cols}
    ).drop(*temp_names.values())
    return parsed.withColumns({name: complete_object(col(name)) for name in json_cols})


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all of the columns are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def expand_column_sets(
    rows: DataFrame,
    column_sets: Sequence[Sequence[str]],
    index_col: str,
    *keep_columns: str,
) -> DataFrame:
    """Emit each row once per column set in which it has no nulls, nulling the columns that belong only to other sets.

    ``index_col`` holds the zero-based index of the set. As with ``GROUPING SETS``, this lets one aggregation
    compute several groupings while preserving column types.
    """
    set_indices = [
        when(all_not_null(column_set), i) for i, column_set in enumerate(column_sets)
    ]
    masked_columns = [
        when(
            col(index_col).isin(
                [i for i, cols in enumerate(column_sets) if name in cols]
            ),
            col(name),
        ).alias(name)
        for name in dict.fromkeys(
            name for column_set in column_sets for name in column_set
        )
    ]
    exploded = rows.withColumn(index_col, explode(array(*set_indices))).where(
        col(index_col).isNotNull()
    )
    return exploded.select(index_col, *keep_columns, *masked_columns)
