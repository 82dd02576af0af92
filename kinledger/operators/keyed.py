"""Skew-resistant deduplication, lookups and aggregations by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct, xxhash64


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the first row per key according to ``order_by`` (nulls first), plus any additional aggregates.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    return _pick_row_per_key(df, keys, order_by, min_by, aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the last row per key according to ``order_by``. See :func:`first_per_key`."""
    return _pick_row_per_key(df, keys, order_by, max_by, aggregates)


def _pick_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable,
    aggregates: Sequence[Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    # This is a sort-based aggregation, which is fastest with a selective leading key. A hash of the keys provides one.
    hash_key = [xxhash64(*keys).alias("_hash")] if len(keys) > 1 else []
    deduplicated = df.groupBy(*hash_key, *keys).agg(
        agg_fn(struct(*value_cols), struct(*order_by)).alias("_row"), *aggregates
    )
    columns = [name if name in keys else f"_row.{name}" for name in df.columns]
    return deduplicated.select(
        *columns, *deduplicated.drop("_hash", "_row", *keys).columns
    )


def join_lookup(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join ``lookup_df`` using null-safe equality. It must have at most one row per key.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which is not
    the case for a plain join to an aggregate on the same keys. The null-safe comparison forces that plan shape.
    """
    key_aliases = {key: f"_key_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_condition, "left"
    ).drop(*key_aliases.values())


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window, this does not force a whole group into one task."""
    return join_lookup(df, df.groupBy(*keys).agg(*aggregates), keys)
