"""Mapping of source database types to Spark types, and cast validation for string values."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, when

from kinledger.functions.structs import bind_once

# Source type names keyed by Spark type. All other types, including numeric, stay strings to preserve exact values.
SOURCE_TYPES = {
    "int": ("smallint", "integer", "int", "int2", "int4", "serial"),
    "bigint": ("bigint", "int8", "bigserial"),
    "double": ("real", "double precision", "float4", "float8"),
    "boolean": ("boolean", "bool"),
    "date": ("date",),
    "timestamp_ntz": ("timestamp",),
}


def spark_type(source_type: str) -> str:
    """Return the Spark type for a source type."""
    return next(
        (
            target_type
            for target_type, aliases in SOURCE_TYPES.items()
            if source_type.lower() in aliases
        ),
        "string",
    )


def fits_type(cell: Column, source_type: Column) -> Column:
    """Check whether a string value is null or can be cast to the Spark equivalent of its source type."""
    return bind_once(
        lower(source_type), lambda type_name: is_castable_to(cell, type_name)
    )


def is_castable_to(cell: Column, type_name: Column) -> Column:
    """Apply the :func:`fits_type` check for a source type name that is already lowercase."""
    is_castable = when(cell.isNull(), True)
    for target_type, aliases in SOURCE_TYPES.items():
        is_castable = is_castable.when(
            type_name.isin(*aliases), cell.try_cast(target_type).isNotNull()
        )
    return is_castable.otherwise(True)
