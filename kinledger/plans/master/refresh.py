"""End-to-end refresh of the person warehouse, from ingestion to the egress table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from kinledger.operators import quality
from kinledger.operators.keyed import join_lookup
from kinledger.operators.linkage.clustering import Clustering
from kinledger.operators.linkage.records import RecordSet
from kinledger.operators.linkage.settings import PERSON_LINKAGE
from kinledger.operators.persons import conforming, master, models
from kinledger.plans.events.jobs import ingest_events
from kinledger.plans.linkage.common import MATCH_THRESHOLD, build_profile_scorer
from kinledger.plans.persons.loading import append_new_persons
from kinledger.plans.persons.models import DEFAULT_RUN_TIME
from kinledger.session import run_concurrently
from kinledger.sources.storage import materialize
from kinledger.sources.warehouse import Warehouse


def refresh_all_layers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    threshold: float = MATCH_THRESHOLD,
) -> DataFrame:
    """Ingest new person records and events, refresh every layer, and return the egress table of master persons.

    Each layer reads the stored output of the previous one: raw, conformed, dimension, master data, egress. Null or
    duplicate ids in a layer raise ``QualityError`` and leave downstream layers unchanged.
    ``person_count`` is the number of dimension rows per master, and ``record_count`` the number of raw records.
    """
    warehouse = Warehouse(spark, out_dir)
    raw_records, events = run_concurrently(
        lambda: append_new_persons(spark, data_dir, warehouse.root.path),
        lambda: materialize(
            ingest_events(spark, data_dir, warehouse.root.path).drop("props")
        ),
    )
    raw_checks = quality.key_checks(
        "raw.person_records", "unique_id"
    ) + quality.key_checks("raw.events", "event_id")
    quality.enforce_checks(
        {"raw.person_records": raw_records, "raw.events": events}, raw_checks
    )

    conformed = conforming.build_conformed_records(
        models.stage_records(raw_records, run_time), run_time.date()
    )
    staged = models.stage_records(
        _publish(warehouse, "staging.conformed_persons", conformed, "unique_id"),
        run_time,
    )
    dimension = models.person_dimension(staged, run_time).drop("record_count")
    dimension = _publish(warehouse, "analytics.dim_person", dimension, "person_id")

    record_set = RecordSet(
        dimension.withColumnRenamed("person_id", PERSON_LINKAGE.id_column),
        PERSON_LINKAGE,
    )
    clustering = Clustering.of(
        record_set, build_profile_scorer(record_set, data_dir), [threshold]
    )
    masters, crosswalk = _publish_master_data(
        warehouse, clustering, models.build_dimension_keys(staged)
    )

    masters_with_activity = master.with_activity(masters, crosswalk, events)
    egress_df = masters_with_activity.select(
        *masters.columns, "event_count", "last_event_time"
    )
    return _publish(warehouse, "egress.master_persons", egress_df, "master_id")


def _publish_master_data(
    warehouse: Warehouse, clustering: Clustering, dimension_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Publish the clustered dimension's masters and crosswalk; ``dimension_keys`` maps records to dimension rows."""
    memberships = clustering.memberships.select(
        "id", col("cluster_id").alias("master_id")
    )
    crosswalk = join_lookup(
        dimension_keys, memberships.withColumnRenamed("id", "person_id"), ["person_id"]
    )
    crosswalk = materialize(crosswalk.select("unique_id", "master_id"))

    golden_records = master.build_golden_records(
        clustering.people.records.join(memberships, "id"), PERSON_LINKAGE.columns
    )
    record_counts = crosswalk.groupBy("master_id").agg(count("*").alias("record_count"))
    masters = golden_records.withColumnRenamed("record_count", "person_count").join(
        record_counts, "master_id"
    )
    return (
        _publish(warehouse, "master_data.persons", masters, "master_id"),
        _publish(warehouse, "master_data.person_crosswalk", crosswalk, "unique_id"),
    )


def _publish(
    warehouse: Warehouse, table_name: str, df: DataFrame, key_column: str
) -> DataFrame:
    """Replace a table only if ``key_column`` is unique and non-null in the written data."""
    checks = quality.key_checks(table_name, key_column)
    return warehouse.publish_table(
        table_name,
        df,
        lambda stored: quality.enforce_checks({table_name: stored}, checks),
    )
