"""Cluster records into entities by finding the connected components of scored pairs."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    when,
)

from kinledger.functions.counting import zero_if_null
from kinledger.functions.structs import build_struct
from kinledger.operators.components import connected_components
from kinledger.operators.frames import create_literal_df, union_all
from kinledger.operators.keyed import join_lookup, with_group_aggregates
from kinledger.operators.linkage.blocking import filter_by_shared_block
from kinledger.operators.linkage.records import RecordSet
from kinledger.operators.linkage.scoring import Scorer
from kinledger.sources.storage import materialize


class Clustering:
    """Entity clusters for a record set at one or more match probability thresholds.

    The graph's nodes are profiles. Clusters are nested across thresholds, so core clusters are computed once at
    the highest threshold, and lower thresholds only add their few extra links between those clusters.
    ``scored_pairs`` must be materialised and include every profile pair that meets the lowest threshold.
    """

    def __init__(
        self,
        record_set: RecordSet,
        scored_pairs: DataFrame,
        thresholds: Sequence[float],
    ):
        self.people = record_set
        self.thresholds = [float(threshold) for threshold in thresholds]
        self._scored = scored_pairs
        self._links = self._per_threshold(scored_pairs).filter(
            col("match_probability") >= col("threshold")
        )

    @classmethod
    def of(
        cls, record_set: RecordSet, scorer: Scorer, thresholds: Sequence[float]
    ) -> "Clustering":
        """Score the candidate pairs in ``record_set`` and build a clustering from them."""
        scored_pairs = scorer.score_profiles(record_set.profiles, min(thresholds))
        links = scored_pairs.select(
            "id_l", "id_r", "copies_l", "copies_r", "pair_count", "match_probability"
        )
        return cls(record_set, materialize(links), thresholds)

    @cached_property
    def memberships(self) -> DataFrame:
        """Each record's ``id``, ``profile`` and ``cluster_id`` (the smallest ID in its cluster) per ``threshold``."""
        is_core_link = col("match_probability") >= max(self.thresholds)
        cores = connected_components(
            self._scored.filter(is_core_link).selectExpr(
                "id_l AS source", "id_r AS target"
            )
        )
        members = self.people.members()
        # Records that share a profile are clustered together only if the profile has a link, which may be a self-link.
        if len(set(self.thresholds)) == 1:
            members = self._per_threshold(
                join_lookup(members, cores.toDF("profile", "core"), ["profile"])
            )
            cluster_id = coalesce("core", "id")
        else:
            cores = materialize(cores)
            members = self._per_threshold(
                join_lookup(members, cores.toDF("profile", "core"), ["profile"])
            )
            merged = _merge_components(cores, self._links.filter(~is_core_link))
            members = join_lookup(
                members.withColumn("node", coalesce("core", "profile")),
                merged,
                ["threshold", "node"],
            )
            cluster_id = coalesce("component", "core", "id")
        return materialize(
            members.select("threshold", "id", "profile", cluster_id.alias("cluster_id"))
        )

    def with_sizes(self) -> DataFrame:
        """Return the memberships with a ``cluster_size`` column."""
        return with_group_aggregates(
            self.memberships,
            ["threshold", "cluster_id"],
            count("*").alias("cluster_size"),
        )

    def with_sizes_and_links(self) -> DataFrame:
        """Return the memberships with ``cluster_size`` and ``link_count``, the record's degree in the link graph."""
        is_self_link = col("id_l") == col("id_r")
        endpoints = array(
            build_struct(
                profile=col("id_l"), partners=col("copies_r") - is_self_link.cast("int")
            ),
            build_struct(
                profile=col("id_r"), partners=when(~is_self_link, col("copies_l"))
            ),
        )
        keys = ["threshold", "profile"]
        incident_links = self._links.select("threshold", inline(endpoints))
        degrees = incident_links.groupBy(keys).agg(
            F.sum("partners").alias("link_count")
        )
        return join_lookup(self.with_sizes(), degrees, keys).withColumn(
            "link_count", zero_if_null("link_count")
        )

    def statistics(self) -> DataFrame:
        """Return the link, cluster and multi-record cluster counts and the largest cluster size per ``threshold``."""
        link_counts = self._links.groupBy("threshold").agg(
            F.sum("pair_count").alias("link_count")
        )
        cluster_sizes = self.memberships.groupBy("threshold", "cluster_id").count()
        stats = cluster_sizes.groupBy("threshold").agg(
            count("*").alias("cluster_count"),
            count_if(col("count") > 1).alias("multi_record_clusters"),
            F.max("count").alias("largest_cluster"),
        )
        return (
            self.threshold_rows()
            .join(link_counts, "threshold", "left")
            .join(stats, "threshold", "left")
            .fillna(0)
        )

    def clustered_records(self, threshold: float) -> DataFrame:
        """Return the raw source records with their ``cluster_id`` at one of the configured thresholds."""
        id_column = self.people.settings.id_column
        memberships = self.memberships.filter(col("threshold") == threshold)
        return self.people.source.join(
            memberships.select(col("id").alias(id_column), "cluster_id"), id_column
        )

    def threshold_rows(self) -> DataFrame:
        """Return one row per ``threshold``, for reports that must include every threshold."""
        return create_literal_df(
            self._links.sparkSession,
            [(value,) for value in self.thresholds],
            "threshold double",
        )

    def _per_threshold(self, df: DataFrame) -> DataFrame:
        return df.withColumn("threshold", explode(lit(self.thresholds)))


def compute_membership_changes(
    existing: DataFrame,
    clusters: DataFrame,
    incoming: DataFrame,
    scorer: Scorer,
    threshold: float,
) -> DataFrame:
    """Return the rows to upsert into ``clusters``: incoming records, and existing records whose cluster changes.

    ``existing`` and ``incoming`` are cleaned records, and ``clusters`` maps each existing ``id`` to its ``cluster_id``.
    Only existing records that share a block with an incoming record are compared, and each existing cluster is
    collapsed to a single node, so the cost scales with the size of the incoming batch.
    """
    columns = scorer.settings.columns
    candidates = filter_by_shared_block(
        existing, incoming, scorer.settings.blocking_rules
    ).join(clusters, "id")
    combined = materialize(candidates.unionByName(incoming, allowMissingColumns=True))
    profiles = materialize(
        combined.groupBy(columns).agg(
            F.min("id").alias("id"), bool_or(col("cluster_id").isNull()).alias("is_new")
        )
    )
    scored_pairs = scorer.score_between(profiles.filter("is_new"), profiles, threshold)
    links = materialize(
        scored_pairs.select(col("id_l").alias("source"), col("id_r").alias("target"))
    )

    linked_profiles = profiles.join(
        links.select(explode(array("source", "target")).alias("id")).distinct(), "id"
    )
    members = join_lookup(
        combined, linked_profiles.select(*columns, col("id").alias("target")), columns
    )
    member_edges = members.filter("target IS NOT NULL").select(
        coalesce("cluster_id", "id").alias("source"), "target"
    )
    components = connected_components(
        materialize(union_all([links, member_edges.distinct()]))
    )

    previous = clusters.unionByName(incoming.select("id"), allowMissingColumns=True)
    joined = join_lookup(
        previous.withColumn("node", coalesce("cluster_id", "id")),
        materialize(components),
        ["node"],
    )
    new_cluster_id = coalesce("component", "node")
    return (
        joined.filter(~new_cluster_id.eqNullSafe(col("cluster_id")))
        .withColumn("cluster_id", new_cluster_id)
        .select(clusters.columns)
    )


def _merge_components(cores: DataFrame, links: DataFrame) -> DataFrame:
    """Compute connected components per ``threshold``, with core clusters and unclustered profiles as the nodes."""
    for side in "lr":
        links = links.join(
            cores.toDF(f"id_{side}", f"core_{side}"), f"id_{side}", "left"
        )
    endpoints = (coalesce(f"core_{side}", f"id_{side}") for side in "lr")
    edges = links.select("threshold", *endpoints).toDF("threshold", "source", "target")
    return connected_components(materialize(edges), ["threshold"])
