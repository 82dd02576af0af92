"""Column profiling. Each profile scans its table once and returns one row per column."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField

from kinledger.functions.counting import total

# A HyperLogLog sketch with 2**15 buckets uses at most 32 kB and has a standard error below 0.6%.
SKETCH_BITS = 15


def profile_schema(df: DataFrame, id_column: str) -> DataFrame:
    """Return each column's data type and null count, along with the table's exact distinct ID count."""
    return _profile_columns(
        df,
        lambda field, _: {
            "data_type": lit(field.dataType.simpleString()),
            "distinct_ids": count_distinct(id_column),
        },
    )


def profile_approximate(df: DataFrame) -> DataFrame:
    """Return each column's approximate distinct count and maximum string length. Only sketches are shuffled."""

    def build_metrics(field: StructField, column: Column) -> dict[str, Column]:
        # Hash first to support every data type and to count empty strings, which the sketch would otherwise ignore.
        sketch = hll_sketch_agg(when(column.isNotNull(), xxhash64(column)), SKETCH_BITS)
        max_length = (
            F.max(F.length(column))
            if isinstance(field.dataType, StringType)
            else lit(None).cast("int")
        )
        return {
            "distinct_estimate": hll_sketch_estimate(sketch),
            "max_length": max_length,
        }

    return _profile_columns(df, build_metrics)


def profile_exact(
    df: DataFrame, get_type_name: Callable[[StructField], str]
) -> DataFrame:
    """Return each column's exact distinct count and total string length, as a fingerprint for comparing table copies."""

    def build_metrics(field: StructField, column: Column) -> dict[str, Column]:
        length = (
            total(F.length(column))
            if isinstance(field.dataType, StringType)
            else lit(None).cast("bigint")
        )
        return {
            "data_type": lit(get_type_name(field)),
            "distinct_count": count_distinct(column),
            "text_length": length,
        }

    return _profile_columns(df, build_metrics)


def _profile_columns(
    df: DataFrame, build_metrics: Callable[[StructField, Column], dict[str, Column]]
) -> DataFrame:
    def build_profile(ordinal: int, field: StructField) -> Column:
        column = col(f"`{field.name}`")
        return struct(
            lit(field.name).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            count("*").alias("row_count"),
            count_if(column.isNull()).alias("null_count"),
            *(
                metric.alias(name)
                for name, metric in build_metrics(field, column).items()
            ),
        )

    profiles = array(
        *(
            build_profile(ordinal, field)
            for ordinal, field in enumerate(df.schema.fields, start=1)
        )
    )
    return df.agg(profiles.alias("columns")).select(inline("columns"))
