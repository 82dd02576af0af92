"""Running totals and lag/lead values per key, for skewed data where a key may be too large for one task.

A standard window sorts all rows of a key in one task. This module samples the data to find hot keys and
the range boundaries that split their rows into ordered slices. Windows run per slice, and a second window
over one summary row per slice carries totals and lag/lead values across slice boundaries. Sampling only
affects load balancing, not the result.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
)

from kinledger.operators.frames import with_columns_evaluated_once, broadcast_if_small
from kinledger.operators.keyed import join_lookup
from kinledger.session import shuffle_partitions

SAMPLES_PER_SLICE = 100
MAX_SLICE_ROWS = 5_000_000


def with_sequence_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running total, lag and lead columns, partitioned by ``keys`` and ordered by ``order_by``.

    ``totals`` are running sums that include the current row (sum 1 to get a row number). ``previous`` and
    ``following`` are lag and lead values. ``order_by`` sorts ascending with nulls first and must be unique
    within a key. A few columns of ``df`` are scanned several times, so it should be materialised.
    """
    totals, previous, following = totals or {}, previous or {}, following or {}
    sort_key = struct(*order_by)
    sliced_df = with_slices(df, keys, sort_key)

    slice_summaries_df = (
        sliced_df.filter(col("_slice").isNotNull())
        .groupBy(*keys, "_slice")
        .agg(
            *(F.sum(value).alias(name) for name, value in totals.items()),
            *(max_by(value, sort_key).alias(name) for name, value in previous.items()),
            *(min_by(value, sort_key).alias(name) for name, value in following.items()),
        )
    )
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    carryover_df = slice_summaries_df.select(
        *keys,
        "_slice",
        struct(
            *(
                F.sum(name)
                .over(key_window.rowsBetween(Window.unboundedPreceding, -1))
                .alias(name)
                for name in totals
            ),
            *(lag(name).over(key_window).alias(name) for name in previous),
            *(lead(name).over(key_window).alias(name) for name in following),
        ).alias("_outside"),
    )

    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    carryover = col("_outside")
    columns = {
        name: F.sum(value).over(running_window) + coalesce(carryover[name], lit(0))
        for name, value in totals.items()
    }
    for offset_fn, expressions in ((lag, previous), (lead, following)):
        is_slice_boundary = offset_fn(sort_key).over(slice_window).isNull()
        for name, value in expressions.items():
            columns[name] = when(is_slice_boundary, carryover[name]).otherwise(
                offset_fn(value).over(slice_window)
            )
    joined_df = join_lookup(
        sliced_df, broadcast_if_small(carryover_df), [*keys, "_slice"]
    )
    return joined_df.withColumns(columns).drop("_slice", "_outside")


def with_slices(df: DataFrame, keys: Sequence[str], sort_key: Column) -> DataFrame:
    """Add a ``_slice`` index that increases with ``sort_key`` within a hot key and is null for all other keys."""
    row_count = df.count()
    num_slices = max(
        4 * shuffle_partitions(df.sparkSession), row_count // MAX_SLICE_ROWS
    )
    sample_df = df.select(*keys, sort_key.alias("_place")).sample(
        min(1.0, num_slices * SAMPLES_PER_SLICE / (row_count + 1)), 0
    )
    boundaries_df = (
        sample_df.withColumn(
            "_rank", row_number().over(Window.partitionBy(*keys).orderBy("_place"))
        )
        .filter(col("_rank") % SAMPLES_PER_SLICE == 0)
        .groupBy(*keys)
        .agg(sort_array(collect_list("_place")).alias("_cuts"), lit(0).alias("_found"))
    )
    search_df = join_lookup(df, broadcast_if_small(boundaries_df), keys)
    # Unroll the binary search so that it stays in generated code and never copies the boundary array.
    index = col("_found")
    for bit in reversed(range(num_slices.bit_length())):
        candidate = index + 2**bit
        search_df = search_df.withColumn(
            "_found",
            when(get("_cuts", candidate - 1) <= sort_key, candidate).otherwise(index),
        )
    # Block predicate pushdown: a pushed-down filter would grow exponentially with the number of search steps.
    return with_columns_evaluated_once(search_df.drop("_cuts"), _slice=index).drop(
        "_found"
    )
