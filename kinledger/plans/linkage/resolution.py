"""End-to-end entity resolution: prior estimation, training, scoring, clustering and reporting."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from kinledger.functions.counting import total
from kinledger.operators.linkage.clustering import Clustering
from kinledger.operators.linkage.evaluation import compute_entity_accuracy
from kinledger.operators.linkage.records import RecordSet
from kinledger.operators.linkage.scoring import Scorer
from kinledger.operators.linkage.settings import PERSON_LINKAGE, LinkSettings
from kinledger.operators.linkage.training import train_model
from kinledger.plans.linkage.common import (
    COMPARED_THRESHOLDS,
    LABEL_COLUMN,
    MATCH_THRESHOLD,
    TRAINED_MODEL_TABLE,
    format_linkage_output,
    load_person_record_set,
    build_profile_scorer,
)
from kinledger.plans.persons.exploration import WORKING_COPY_TABLE
from kinledger.session import map_concurrently, run_concurrently
from kinledger.sources.csv_files import write_csv
from kinledger.sources.inputs import SCHEMAS, read_input
from kinledger.sources.jdbc import JdbcTable
from kinledger.sources.storage import materialize
from kinledger.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def resolve_entities(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: LinkSettings = PERSON_LINKAGE,
    thresholds: tuple[float, ...] = COMPARED_THRESHOLDS,
) -> DataFrame:
    """Train a model on the person records and resolve them into entities at each threshold.

    Reads the warehouse's Parquet working copy of the records, creating it if missing. Writes the model,
    the score waterfall of one likely match, and cluster statistics and a CSV export for each threshold.
    """
    warehouse = Warehouse(spark, out_dir)
    working_copy = warehouse.table(WORKING_COPY_TABLE, SCHEMAS["person_records"])
    records = (
        working_copy.read()
        if working_copy.exists()
        else working_copy.replace(read_input(spark, data_dir, "person_records"))
    )
    record_set = RecordSet(records, settings)
    scorer = _train_scorer(record_set, data_dir)

    value_columns = [f"{name}_{side}" for name in settings.columns for side in "lr"]
    pairs = scorer.score_profiles(record_set.profiles).drop(*value_columns)
    # Low-scoring pairs are only counted, so null out their other columns to save storage.
    needs_details = (col("match_weight") >= 0) | (
        col("match_probability") >= min(thresholds)
    )
    detail_columns = {
        name: when(needs_details, col(name))
        for name in pairs.columns
        if name != "pair_count"
    }
    scored = materialize(pairs.withColumns(detail_columns))
    clustering = Clustering(record_set, scored, thresholds)
    run_concurrently(
        lambda: _report_pairs(scored, scorer, warehouse),
        lambda: _publish(clustering, scorer, warehouse),
    )
    return format_linkage_output(
        clustering.with_sizes().select("threshold", "id", "cluster_id", "cluster_size")
    )


def resolve_entities_in_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float = MATCH_THRESHOLD,
    jdbc_url: str | None = None,
) -> DataFrame:
    """Load person records into a warehouse table, run entity resolution on it, and export the clustered records.

    The table is ``linkage.person_records`` in the warehouse, or ``linkage_persons`` in the database at ``jdbc_url``.
    """
    warehouse = Warehouse(spark, out_dir)
    records = read_input(spark, data_dir, "person_records")
    warehouse.root.require_writable("warehouse")
    if jdbc_url:
        stored = materialize(
            JdbcTable(spark, jdbc_url, "linkage_persons", split_by="unique_id").replace(
                records
            )
        )
    else:
        stored = warehouse.publish_table("linkage.person_records", records)

    record_set = RecordSet(stored, PERSON_LINKAGE)
    scorer = _train_scorer(record_set, data_dir)
    clustering = Clustering.of(record_set, scorer, [threshold])
    _publish(clustering, scorer, warehouse)
    return clustering.clustered_records(threshold)


def cluster_accuracy(
    spark: SparkSession,
    data_dir: str,
    thresholds: tuple[float, ...] = COMPARED_THRESHOLDS,
) -> DataFrame:
    """Evaluate the trained model's clusters against the labels, measuring false merges and false splits."""
    record_set = load_person_record_set(spark, data_dir)
    return format_linkage_output(
        compute_entity_accuracy(
            Clustering.of(record_set, _train_scorer(record_set, data_dir), thresholds),
            LABEL_COLUMN,
        )
    )


def _train_scorer(record_set: RecordSet, data_dir: str) -> Scorer:
    scorer = build_profile_scorer(record_set, data_dir)
    return replace(scorer, model=train_model(record_set, scorer.model))


def _report_pairs(scored: DataFrame, scorer: Scorer, warehouse: Warehouse) -> None:
    """Log the scored pair counts and write the score waterfall of one likely match."""
    is_confident = col("match_probability") > MATCH_THRESHOLD
    pair_count, confident_count = scored.agg(
        total("pair_count"), total(when(is_confident, col("pair_count")))
    ).first()
    logger.info(
        "Kept %d scored pairs, of which %d exceed probability %s",
        pair_count,
        confident_count,
        MATCH_THRESHOLD,
    )
    # Use the right profile's last record id so that a profile paired with itself still yields two distinct records.
    likely_matches = scored.filter("match_weight >= 0").withColumn(
        "id_r", col("last_id_r")
    )
    waterfall = scorer.waterfall(likely_matches.orderBy("id_l", "id_r").limit(1))
    warehouse.table("linkage.example_waterfall").replace(
        format_linkage_output(waterfall)
    )


def _publish(clustering: Clustering, scorer: Scorer, warehouse: Warehouse) -> None:
    """Write the match weights and cluster statistics, and export the clustered records for each threshold."""
    warehouse.table(TRAINED_MODEL_TABLE).replace(scorer.model.to_frame(warehouse.spark))
    statistics = warehouse.table("linkage.cluster_statistics").replace(
        format_linkage_output(clustering.statistics())
    )
    for row in statistics.take(len(clustering.thresholds)):
        logger.info("Clusters: %s", row.asDict())

    def export_clusters(threshold: float) -> None:
        clustered = clustering.clustered_records(threshold).select(
            "cluster_id", *clustering.people.source.columns
        )
        write_csv(clustered, warehouse.new_export(f"clusters_{threshold}"))

    map_concurrently(clustering.thresholds, export_clusters)
