"""Validation and serialisation of RFC 4180 CSV records."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_join,
    concat,
    concat_ws,
    lit,
    replace,
    transform,
    when,
)

# Matches one quoted or unquoted field. Possessive quantifiers prevent a regex stack overflow on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def has_field_count(line: Column, count: int) -> Column:
    """Check whether a line consists of exactly ``count`` well-formed fields."""
    return line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{count - 1}}}\z")


def csv_record(fields: Column) -> Column:
    """Serialise a string array as CSV without a line terminator. Null is an empty field; an empty string is ``""``."""

    def quote_if_needed(field: Column) -> Column:
        quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        return when(field.rlike(r'\A\z|[",\r\n]'), quoted).otherwise(field)

    # Spark interprets lambdas, which is slow, so apply the per-field transform only to records that need quoting.
    has_special_char = reduce(
        or_, (concat_ws("", fields).contains(char) for char in '",\r\n')
    )
    escaped = when(
        has_special_char | array_contains(fields, ""),
        transform(fields, quote_if_needed),
    ).otherwise(fields)
    return array_join(escaped, ",", "")
