"""Jobs that build the dimension, master data and egress tables from resolved entities rather than source labels."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from kinledger.operators.keyed import last_per_key
from kinledger.operators.persons import master, models
from kinledger.operators.persons.events import get_accepted_events
from kinledger.plans.linkage.common import MATCH_THRESHOLD, build_person_clusters
from kinledger.plans.persons.models import DEFAULT_RUN_TIME
from kinledger.sources.inputs import read_input
from kinledger.sources.warehouse import Warehouse

_OUTBOX_SCHEMA = "master_id bigint, operation string, document string, document_hash string, sync_no int"


def dimension_from_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish the person dimension with one row per resolved entity and email, including its source record count."""
    clustered = build_person_clusters(
        spark, data_dir, MATCH_THRESHOLD
    ).clustered_records(MATCH_THRESHOLD)
    staged = models.stage_records(
        clustered.withColumn("cluster_label", col("cluster_id")), run_time
    )
    dimension = models.person_dimension(staged, run_time)
    columns = (
        "person_id",
        "cluster_id",
        "first_name",
        "surname",
        "full_name",
        "dob",
        "city",
        "email",
        "record_count",
    )
    return (
        Warehouse(spark, out_dir)
        .publish_table("analytics.dim_person", dimension)
        .select(*columns)
    )


def master_person_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish one golden record per entity, with values chosen by majority vote, and the record-to-master crosswalk."""
    masters, _ = _publish_masters(Warehouse(spark, out_dir), data_dir)
    return masters


def person_activity_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten master persons and their events into one egress table for reporting and downstream systems."""
    warehouse = Warehouse(spark, out_dir)
    return warehouse.publish_table(
        "egress.person_activity",
        _build_masters_with_activity(warehouse, data_dir).drop("dob"),
    )


def reverse_etl_person_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Queue the operations needed to sync master persons and their activity to operational systems.

    Each person is serialised as a JSON document. Only inserts, updates and deletes are appended to the outbox
    ``egress.person_updates`` and returned, tagged with the run's ``sync_no``. A run with no changes queues nothing.
    """
    warehouse = Warehouse(spark, out_dir)
    outbox = warehouse.table("egress.person_updates", _OUTBOX_SCHEMA)
    queued = outbox.read().select("master_id", "document_hash", "sync_no")
    documents = master.build_api_documents(
        _build_masters_with_activity(warehouse, data_dir)
    )
    updates = master.compute_pending_updates(
        documents, last_per_key(queued, ["master_id"], ["sync_no"])
    )
    next_sync_no = queued.agg(coalesce(F.max("sync_no"), lit(0)) + 1).scalar()
    return outbox.append(updates.withColumn("sync_no", next_sync_no))


def _publish_masters(
    warehouse: Warehouse, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    clustering = build_person_clusters(warehouse.spark, data_dir, MATCH_THRESHOLD)
    record_set = clustering.people
    memberships = clustering.memberships.select(
        "id", col("cluster_id").alias("master_id")
    )
    golden_records = master.build_golden_records(
        record_set.records.join(memberships, "id"), record_set.settings.columns
    )
    return (
        warehouse.publish_table("master_data.persons", golden_records),
        warehouse.publish_table(
            "master_data.person_crosswalk",
            memberships.withColumnRenamed("id", "unique_id"),
        ),
    )


def _build_masters_with_activity(warehouse: Warehouse, data_dir: str) -> DataFrame:
    events = get_accepted_events(read_input(warehouse.spark, data_dir, "event_feed"))
    return master.with_activity(*_publish_masters(warehouse, data_dir), events)
