"""User events: constraint validation for the raw events table, and the fact table built from it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    length,
    lit,
    lower,
    size,
    when,
)

from kinledger.functions.payloads import is_json, get_typed_field
from kinledger.operators.frames import with_columns_evaluated_once
from kinledger.operators.keyed import first_per_key, join_lookup, with_group_aggregates
from kinledger.sources.storage import materialize

EVENT_TYPE_LIMIT = 100
EVENT_SCHEMA = (
    "event_id string, event_time timestamp_ntz, user_id bigint, event_type string, props string, "
    "arrival_no bigint, received_at timestamp_ntz"
)

_REQUIRED_COLUMNS = ("event_id", "event_time", "user_id", "event_type")
_UUID_PATTERN = r"\A\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"


def with_violations(feed: DataFrame) -> DataFrame:
    """Add a ``violations`` array listing the row-level constraints that each row violates."""
    conditions = {
        **{f"{name}_null": col(name).isNull() for name in _REQUIRED_COLUMNS},
        "event_id_format": ~col("event_id").rlike(_UUID_PATTERN),
        "event_type_length": length("event_type") > EVENT_TYPE_LIMIT,
        "props_json": col("props").isNotNull() & ~is_json(col("props")),
    }
    violations = array(
        *(when(condition, violation) for violation, condition in conditions.items())
    )
    return with_columns_evaluated_once(feed, violations=array_compact(violations))


def invalid_events(validated: DataFrame) -> DataFrame:
    """Return the rows from :func:`with_violations` that violate at least one constraint."""
    return validated.filter(size("violations") > 0)


def get_valid_events(validated: DataFrame) -> DataFrame:
    """Return valid rows, including duplicates, in the raw events schema with ``event_id`` lowercased."""
    valid = validated.filter(size("violations") == 0).withColumn(
        "event_id", lower("event_id")
    )
    return valid.select(
        "event_id",
        "event_time",
        "user_id",
        "event_type",
        "props",
        "arrival_no",
        "received_at",
    )


def get_accepted_events(feed: DataFrame) -> DataFrame:
    """Validate and deduplicate events, keeping the first valid arrival for each ``event_id``."""
    return first_per_key(
        get_valid_events(with_violations(feed)), ["event_id"], ["arrival_no"]
    )


def find_constraint_violations(feed: DataFrame) -> DataFrame:
    """Return one row per arrival and violated constraint, including ``event_id`` uniqueness."""
    validated = materialize(
        with_violations(feed).select("arrival_no", "event_id", "violations")
    )
    row_violations = invalid_events(validated).select(
        "arrival_no", explode("violations").alias("violation"), "event_id"
    )
    keyed = validated.filter(size("violations") == 0).withColumn(
        "key", lower("event_id")
    )
    duplicates = with_group_aggregates(
        keyed, ["key"], F.min("arrival_no").alias("first_no")
    ).filter("arrival_no > first_no")
    return row_violations.unionByName(
        duplicates.select(
            "arrival_no", lit("event_id_repeated").alias("violation"), "event_id"
        )
    )


def build_event_facts(events: DataFrame, dimension_keys: DataFrame) -> DataFrame:
    """Build fact rows from accepted events, adding the event date, person dimension key and typed ``props`` fields."""
    facts = events.select(
        "event_id",
        col("event_time").cast("date").alias("event_date"),
        "event_time",
        "event_type",
        "user_id",
        get_typed_field(col("props"), "channel", "string").alias("channel"),
        get_typed_field(col("props"), "amount_cents", "bigint").alias("amount_cents"),
    )
    joined = join_lookup(
        facts, dimension_keys.withColumnRenamed("unique_id", "user_id"), ["user_id"]
    )
    return joined.select(
        "event_id",
        "event_date",
        "event_time",
        "event_type",
        "user_id",
        "person_id",
        "channel",
        "amount_cents",
    )
