"""Strict parsing of JSON payloads.

Spark's JSON functions stop after the first value and ignore trailing content. To detect malformed
payloads in a single pass, the text is parsed as the first element of a two-element array
whose second element is a sentinel token that no payload contains.
"""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, get, lit, schema_of_variant, when

from kinledger.functions.structs import bind_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_TOKEN = uuid4().hex


def is_json(payload: Column) -> Column:
    """Check whether the payload is exactly one JSON value. Returns false for null."""
    elements = from_json(
        concat(lit("["), payload, lit(f',"{_END_TOKEN}"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return get(elements, 1).eqNullSafe(_END_TOKEN)


def parse_json_fields(payload: Column, value_type: str = "string") -> Column:
    """Parse a complete JSON object into a map (unquoted string values by default). Returns null for other input."""
    return bind_once(parse_json_elements(payload, value_type), complete_object)


def parse_json_elements(payload: Column, value_type: str = "string") -> Column:
    """Parse the payload and sentinel as an array of maps. This is the expensive step of :func:`parse_json_fields`."""
    wrapped = concat(lit("["), payload, lit(f',{{"{_END_TOKEN}":""}}]'))
    return from_json(wrapped, f"array<map<string,{value_type}>>", _STRICT_JSON_OPTIONS)


def complete_object(elements: Column) -> Column:
    """Return the first element from :func:`parse_json_elements` if the sentinel follows it, otherwise null."""
    return when(get(elements, 1)[_END_TOKEN].isNotNull(), get(elements, 0))


def get_typed_field(payload: Column, field_name: str, data_type: str) -> Column:
    """Return a top-level JSON field if it has the given type (``string`` or ``bigint``), otherwise null."""
    return bind_once(
        from_json(payload, f"`{field_name}` variant", _STRICT_JSON_OPTIONS)[field_name],
        lambda value: when(
            schema_of_variant(value) == data_type.upper(), value.try_cast(data_type)
        ),
    )
