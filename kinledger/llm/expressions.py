"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat_ws,
    lit,
    make_valid_utf8,
    transform,
    zip_with,
)


def sanitise_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with replacement characters."""
    return coalesce(make_valid_utf8(text), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is referenced repeatedly or inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def interleave(segments: Column, insertions: Column) -> Column:
    """Concatenate alternating elements of two string arrays. ``segments`` has one more element than ``insertions``."""
    return array_join(
        zip_with(segments, insertions, lambda left, right: concat_ws("", left, right)),
        "",
    )
