"""Jobs that cluster records into entities using a saved or manually configured model."""

import logging

from pyspark.sql import DataFrame, SparkSession

from kinledger.operators.keyed import first_per_key
from kinledger.operators.linkage.clustering import (
    Clustering,
    compute_membership_changes,
)
from kinledger.operators.linkage.model import MatchModel
from kinledger.operators.linkage.records import RecordSet, clean_records
from kinledger.operators.linkage.scoring import Scorer
from kinledger.operators.linkage.settings import HISTORICAL_LINKAGE, LinkSettings
from kinledger.operators.persons import deliveries
from kinledger.plans.linkage.common import (
    COMPARED_THRESHOLDS,
    MATCH_THRESHOLD,
    format_linkage_output,
    build_person_clusters,
    load_person_record_set,
    build_profile_scorer,
)
from kinledger.sources.inputs import read_input
from kinledger.sources.storage import materialize
from kinledger.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def cluster_scored_pairs(
    spark: SparkSession, data_dir: str, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Cluster person records into the connected components of pairs that meet the match probability threshold."""
    members = build_person_clusters(spark, data_dir, threshold).with_sizes_and_links()
    return format_linkage_output(
        members.select("id", "cluster_id", "cluster_size", "link_count")
    )


def cluster_stats_by_threshold(
    spark: SparkSession,
    data_dir: str,
    thresholds: tuple[float, ...] = COMPARED_THRESHOLDS,
) -> DataFrame:
    """Report the link count, cluster count and largest cluster size at each threshold."""
    return format_linkage_output(
        build_person_clusters(spark, data_dir, *thresholds).statistics()
    )


def update_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float = MATCH_THRESHOLD,
) -> DataFrame:
    """Incrementally add new records to the stored clusters without retraining, merging any clusters they connect.

    The first run clusters ``person_records``; ``old_cluster_id`` is a record's cluster from that run. Each run adds
    only unseen ids, and incremental loads produce the same entities as a single batch.
    """
    warehouse = Warehouse(spark, out_dir)
    record_set = load_person_record_set(spark, data_dir)
    scorer = build_profile_scorer(record_set, data_dir)
    clusters_table = warehouse.table(
        "linkage.clusters", "id bigint, old_cluster_id bigint, cluster_id bigint"
    )

    def read_memberships() -> DataFrame:
        # Clusters only ever merge, so the smallest cluster id stored for a record is its current one.
        return first_per_key(clusters_table.read(), ["id"], ["cluster_id"])

    if not clusters_table.exists():
        initial_memberships = Clustering.of(record_set, scorer, [threshold]).memberships
        clusters_table.replace(
            initial_memberships.selectExpr(
                "id", "cluster_id AS old_cluster_id", "cluster_id"
            )
        )

    added_records_table = warehouse.table(
        "linkage.added_records", record_set.records.schema
    )
    known_records = record_set.records.unionByName(added_records_table.read())
    lines = deliveries.parse_lines(read_input(spark, data_dir, "person_csv"))
    incoming = deliveries.get_earliest_records(deliveries.get_valid_records(lines))
    new_records = materialize(
        clean_records(incoming, record_set.settings).join(
            known_records, "id", "left_anti"
        )
    )
    clusters_table.append(
        compute_membership_changes(
            known_records, read_memberships(), new_records, scorer, threshold
        )
    )
    added_records_table.append(new_records)
    return format_linkage_output(read_memberships())


def dedupe_historical_persons(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: LinkSettings = HISTORICAL_LINKAGE,
    threshold: float = MATCH_THRESHOLD,
    agreement_rate: float = 0.8,
) -> DataFrame:
    """Link historical persons with separate settings, as they have a different schema, string ids and no saved model.

    Exact duplicates are dropped. Ids shared by conflicting rows are ambiguous, so they are excluded and
    written to ``quarantine.ambiguous_historical_ids``.
    """
    records = read_input(spark, data_dir, "historical_persons").distinct()
    id_column = settings.id_column
    quarantine = Warehouse(spark, out_dir).table("quarantine.ambiguous_historical_ids")
    ambiguous_ids = quarantine.replace(
        records.groupBy(id_column).count().filter("count > 1")
    )
    if ambiguous_count := ambiguous_ids.count():
        logger.warning(
            "Left out %d ambiguous ids; they are listed in %s",
            ambiguous_count,
            quarantine.folder.path,
        )

    record_set = RecordSet(
        materialize(records.join(ambiguous_ids, id_column, "left_anti")), settings
    )
    scorer = Scorer.of(
        record_set,
        MatchModel.from_agreement_rate(
            settings, agreement_rate, record_set.census.prior
        ),
    )
    members = Clustering.of(record_set, scorer, [threshold]).with_sizes()
    return format_linkage_output(
        members.select("id", "cluster_id", "cluster_size"), id_column
    )
