"""Helpers for building structs, looking up map values and reusing subexpressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    get,
    map_from_arrays,
    map_keys,
    map_values,
    map_zip_with,
    size,
    struct,
    transform,
    when,
)

# Up to this many keys, a linear lookup per key is faster than hashing the map.
MAX_DIRECT_LOOKUP_KEYS = 24


def build_struct(**fields: Column) -> Column:
    """Build a struct with the given field names."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def bind_once(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(expr)``, evaluating ``expr`` once no matter how often it is referenced."""
    return transform(array(expr), body)[0]


def get_map_values(mapping: Column, keys: Column) -> Column:
    """Look up an array of distinct keys in a map, returning null for missing keys.

    Spark map lookups are linear scans, so looking up every column of a wide table would be quadratic. Lookups are
    skipped entirely when the map has exactly these keys in the same order.
    """
    hash_lookup = map_values(
        map_zip_with(
            map_from_arrays(keys, keys), mapping, lambda _key, _left, value: value
        )
    )
    direct_lookup = transform(keys, lambda key: mapping[key])
    return (
        when(size(keys) == 1, array(mapping[get(keys, 0)]))
        .when(map_keys(mapping) == keys, map_values(mapping))
        .when(size(keys) > MAX_DIRECT_LOOKUP_KEYS, F.slice(hash_lookup, 1, size(keys)))
        .otherwise(direct_lookup)
    )
