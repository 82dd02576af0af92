"""Arithmetic helpers shared by reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, shiftright


def zero_if_null(count: Column | str) -> Column:
    """Replace null with zero, for counts produced by an outer join."""
    return coalesce(count, lit(0))


def total(values: Column | str) -> Column:
    """Sum the values, returning zero instead of null when there are none."""
    return zero_if_null(F.sum(values))


def count_unordered_pairs(count: Column) -> Column:
    """Count the unordered pairs among ``count`` items, halving the even factor first to avoid intermediate overflow."""
    return shiftright(count, 1) * (count - 1).bitwiseOR(1)
