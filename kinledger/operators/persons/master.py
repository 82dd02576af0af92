"""Master data: one golden record per entity, its activity metrics, and updates for downstream systems."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    min_by,
    sha2,
    struct,
    to_json,
    when,
)

from kinledger.functions.counting import zero_if_null
from kinledger.operators.frames import expand_column_sets
from kinledger.operators.keyed import join_lookup


def build_golden_records(members: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Select each attribute's most frequent non-null value per ``master_id``, breaking ties by smallest value.

    One aggregation counts the values and a second picks the most frequent; ``mode`` would hold all of an
    entity's values in one task.
    """
    marked = members.withColumn("_record", lit(True))
    attribute_values = expand_column_sets(
        marked, [[name] for name in (*attributes, "_record")], "_attribute", "master_id"
    )
    value_counts = attribute_values.groupBy(attribute_values.columns).count()
    most_frequent_values = (
        min_by(name, when(col(name).isNotNull(), struct(-col("count"), name))).alias(
            name
        )
        for name in attributes
    )
    record_count = F.sum(when(col("_record"), col("count")))
    return value_counts.groupBy("master_id").agg(
        *most_frequent_values, record_count.alias("record_count")
    )


def with_activity(
    masters: DataFrame, crosswalk: DataFrame, events: DataFrame
) -> DataFrame:
    """Add event metrics to each master record, aggregated over the source records mapped to it in ``crosswalk``."""
    # Pre-aggregate to one row per user and day so that a very active user does not skew the join.
    daily_activity = events.groupBy(
        col("user_id").alias("unique_id"), col("event_time").cast("date").alias("day")
    ).agg(
        count("*").alias("event_count"),
        F.min("event_time").alias("first_event_time"),
        F.max(struct("event_time", "arrival_no", "event_type")).alias("latest"),
    )
    activity = (
        daily_activity.join(crosswalk, "unique_id")
        .groupBy("master_id")
        .agg(
            F.sum("event_count").alias("event_count"),
            count_distinct("day").alias("active_days"),
            F.min("first_event_time").alias("first_event_time"),
            F.max("latest").alias("latest"),
        )
    )
    return join_lookup(masters, activity, ["master_id"]).select(
        *masters.columns,
        zero_if_null("event_count").alias("event_count"),
        zero_if_null("active_days").alias("active_days"),
        "first_event_time",
        col("latest.event_time").alias("last_event_time"),
        col("latest.event_type").alias("last_event_type"),
    )


def build_api_documents(persons: DataFrame) -> DataFrame:
    """Serialise each master record and its activity to a JSON ``document``, with a hash for change detection."""
    document = to_json(
        struct(
            col("master_id").cast("string").alias("id"),
            struct("first_name", "surname").alias("name"),
            "dob",
            struct("email", "city").alias("contact"),
            struct(
                "event_count",
                "active_days",
                "first_event_time",
                "last_event_time",
                "last_event_type",
            ).alias("activity"),
            "record_count",
        ),
        # Write nulls explicitly so that an update can clear a field.
        {
            "ignoreNullFields": "false",
            "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
        },
    )
    return persons.select("master_id", document.alias("document")).withColumn(
        "document_hash", sha2("document", 256)
    )


def compute_pending_updates(documents: DataFrame, sent: DataFrame) -> DataFrame:
    """Diff ``documents`` against those already ``sent`` and return the create, update and delete operations."""
    sent_hashes = sent.select("master_id", col("document_hash").alias("held_hash"))
    changes = documents.join(sent_hashes, "master_id", "full").filter(
        ~col("document_hash").eqNullSafe(col("held_hash"))
    )
    operation = (
        when(col("held_hash").isNull(), "create")
        .when(col("document").isNull(), "delete")
        .otherwise("update")
    )
    return changes.select(
        "master_id", operation.alias("operation"), "document", "document_hash"
    )
