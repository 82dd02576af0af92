"""Stream the event feed into the raw events table and daily metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from kinledger.operators.frames import cached, broadcast_if_small
from kinledger.operators.keyed import first_per_key, last_per_key
from kinledger.operators.persons.events import (
    EVENT_SCHEMA,
    invalid_events,
    get_valid_events,
    with_violations,
)
from kinledger.sources.storage import materialize
from kinledger.sources.warehouse import Warehouse
from kinledger.streaming.runner import MicroBatch, run_stream

_DAILY_KEY = ["event_date", "event_type"]
_DAILY_KEY_SCHEMA = "event_date date, event_type string"


def ingest(feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append valid events to ``raw.events``, quarantine invalid ones, and return the deduplicated valid events."""
    events_table = warehouse.table("raw.events", EVENT_SCHEMA)
    quarantine_table = warehouse.table("quarantine.invalid_events")

    def process_batch(batch: MicroBatch) -> None:
        with cached(with_violations(batch.rows)) as validated:
            quarantine_table.append(invalid_events(validated), batch.tag)
            events_table.append(
                deduplicate_events(get_valid_events(validated)), batch.tag
            )

    run_stream(feed, warehouse, "ingest_events", process_batch)
    return deduplicate_events(events_table.read())


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate by ``event_id``, keeping the earliest arrival."""
    return first_per_key(events, ["event_id"], ["arrival_no"])


class DailyMetrics:
    """Maintains counts of events, exact distinct users and late events per date and event type.

    Spark's state store holds each event's first arrival, so a micro-batch only looks up its own events. An earlier
    arrival may be processed after a later one was counted, so each event is journalled under every date and type
    seen for it, with a null user where it must not be counted. Only the affected groups are re-aggregated.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._bookings = warehouse.table(
            "journal.counted_events",
            f"event_id string, {_DAILY_KEY_SCHEMA}, user_id bigint, is_late boolean, revision bigint",
        )
        self._days = warehouse.table(
            "analytics.daily_events",
            f"{_DAILY_KEY_SCHEMA}, event_count bigint, user_count bigint, late_count bigint, revision bigint",
        )

    def follow(self, feed: DataFrame) -> DataFrame:
        """Update the metrics from the feed and return their latest values."""
        event_date = col("event_time").cast("date")
        daily_key = struct(event_date.alias("event_date"), "event_type")
        is_late = col("received_at").cast("date") > event_date
        arrival = struct(
            "arrival_no", daily_key.alias("day"), "user_id", is_late.alias("is_late")
        )
        events = get_valid_events(with_violations(feed)).groupBy("event_id")
        events = events.agg(
            F.min(arrival).alias("first"), collect_set(daily_key).alias("days")
        )
        run_stream(events, self._warehouse, "daily_events", self._handle)
        return (
            last_per_key(self._days.read(), _DAILY_KEY, ["revision"])
            .filter("event_count > 0")
            .drop("revision")
        )

    def _handle(self, batch: MicroBatch) -> None:
        revision = lit(batch.number).cast("bigint").alias("revision")
        is_counted = col("day") == col("first.day")
        metric_cols = (
            when(is_counted, col("first")[name]).alias(name)
            for name in ("user_id", "is_late")
        )
        # State only advances if the micro-batch is evaluated, so materialize it even on a retry that skips its writes.
        events = materialize(batch.rows).withColumn("day", explode("days"))
        entries = events.select(
            "event_id", "day.*", *metric_cols, revision
        ).sortWithinPartitions(_DAILY_KEY)
        self._days.append(
            self._sum_up(self._bookings.append(entries, batch.tag)).select(
                "*", revision
            ),
            batch.tag,
        )

    def _sum_up(self, new_entries: DataFrame) -> DataFrame:
        date_filter = col("event_date") >= new_entries.agg(F.min("event_date")).scalar()
        affected_entries = (
            self._bookings.read()
            .filter(date_filter)
            .join(
                broadcast_if_small(new_entries.select(_DAILY_KEY).distinct()),
                _DAILY_KEY,
                "left_semi",
            )
        )
        return (
            last_per_key(affected_entries, ["event_id", *_DAILY_KEY], ["revision"])
            .groupBy(_DAILY_KEY)
            .agg(
                count("user_id").alias("event_count"),
                count_distinct("user_id").alias("user_count"),
                count_if("is_late").alias("late_count"),
            )
        )
