"""Log sequence number (LSN) conversions.

An LSN is an unsigned 64-bit integer formatted as ``HI/LO`` in hex, and that string does not sort numerically. Jobs
use its *position* instead: the value minus 2**63, which preserves ordering and fits in a ``bigint``.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    conv,
    lit,
    lpad,
    shiftleft,
    shiftright,
    substring_index,
)

MIN_POSITION = -(2**63)


def lsn_to_position(lsn: Column | str) -> Column:
    """Convert an LSN string to its position."""
    high, low = (
        conv(substring_index(lsn, "/", side), 16, 10).cast("bigint") for side in (1, -1)
    )
    return shiftleft(high - 2**31, 32).bitwiseOR(low)


def position_to_lsn(position: Column) -> Column:
    """Convert a position to an LSN string in uppercase hex without leading zeros."""
    return concat(
        F.hex(shiftright(position, 32) + 2**31),
        lit("/"),
        F.hex(position.bitwiseAND(2**32 - 1)),
    )


def position_to_unsigned(position: Column) -> Column:
    """Convert a position to the unsigned LSN value."""
    return (position.cast("decimal(20,0)") + lit(Decimal(2**63))).cast("decimal(20,0)")


def format_sortable_lsn(position: Column) -> Column:
    """Format a position as a zero-padded, 16-digit hex LSN for file names."""
    return lpad(F.hex(position.bitwiseXOR(-(2**63))), 16, "0")
