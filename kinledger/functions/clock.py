"""Date and timestamp helpers.

Timestamps are timezone-naive UTC. Unlike ``date_format`` and ``date_trunc``, these helpers never use the
session time zone, so results are consistent across clusters and daylight saving transitions.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    dayofmonth,
    expr,
    lit,
    make_dt_interval,
    month,
    replace,
    rpad,
    substring_index,
    unix_micros,
    year,
)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp, such as a file modification time, to ``timestamp_ntz`` in UTC."""
    return timestamp_ntz_lit(datetime(1970, 1, 1)) + expr(
        "INTERVAL 1 MICROSECOND"
    ) * unix_micros(timestamp)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def window_start(timestamp: Column, minutes: int) -> Column:
    """Return the start of the clock-aligned tumbling window of length ``minutes`` that contains ``timestamp``."""
    origin = timestamp_ntz_lit(datetime.min)
    duration = make_dt_interval(mins=lit(minutes))
    return origin + duration * call_function("div", timestamp - origin, duration)


def format_timestamp_seconds(timestamp: Column, separator: str = "T") -> Column:
    """A time written like ``2025-03-11T10:06:32``."""
    return replace(
        substring_index(timestamp.cast("string"), ".", 1), lit(" "), lit(separator)
    )


def format_timestamp_micros(timestamp: Column) -> Column:
    """A time written like ``2025-03-11T10:06:32.120000``."""
    with_decimal_point = substring_index(
        concat(timestamp.cast("string"), lit(".")), ".", 2
    )
    return replace(rpad(with_decimal_point, 26, "0"), lit(" "), lit("T"))


def format_folder_timestamp(timestamp: Column) -> Column:
    """Format a timestamp for export folder names, e.g. ``2025-03-11T10-05-00``."""
    return replace(format_timestamp_seconds(timestamp), lit(":"), lit("-"))


def age_in_years(birth_date: Column, as_of: Column) -> Column:
    """Return age in whole years at ``as_of``, negative if born later. A 29 February birthday falls after the 28th."""

    def to_yyyymmdd(date: Column) -> Column:
        return year(date).cast("bigint") * 10_000 + month(date) * 100 + dayofmonth(date)

    return ((to_yyyymmdd(as_of) - to_yyyymmdd(birth_date)) / 10_000).cast("int")
