"""Jobs that build the raw events table, fact table and daily metrics from the landed event feed."""

from pyspark.sql import DataFrame, SparkSession

from kinledger.operators.persons import events
from kinledger.operators.persons.models import build_dimension_keys
from kinledger.plans.persons.models import stage_person_records
from kinledger.sources.inputs import read_input, stream_input
from kinledger.sources.warehouse import Warehouse
from kinledger.streaming.events import DailyMetrics, ingest


def ingest_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the feed into the raw events table, deduplicating by event ID and excluding constraint violations."""
    return ingest(
        stream_input(spark, data_dir, "event_feed"), Warehouse(spark, out_dir)
    )


def event_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all violations in the feed of the raw events table's key, not-null, length and type constraints."""
    return events.find_constraint_violations(read_input(spark, data_dir, "event_feed"))


def person_event_facts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the event fact table, with a foreign key from each event to its user's person dimension row."""
    accepted_df = events.get_accepted_events(read_input(spark, data_dir, "event_feed"))
    facts_df = events.build_event_facts(
        accepted_df, build_dimension_keys(stage_person_records(spark, data_dir))
    )
    return Warehouse(spark, out_dir).publish_table(
        "analytics.fact_person_events", facts_df
    )


def daily_event_aggregates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain event, user and late event counts per day and type, updating earlier days as late events arrive."""
    return DailyMetrics(Warehouse(spark, out_dir)).follow(
        stream_input(spark, data_dir, "event_feed")
    )
