"""Find the best matching existing record for each record in an incoming batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from kinledger.functions.counting import zero_if_null
from kinledger.operators.keyed import first_per_key, join_lookup, with_group_aggregates
from kinledger.operators.linkage.blocking import filter_by_shared_block
from kinledger.operators.linkage.scoring import Scorer
from kinledger.sources.storage import materialize

WEIGHT_TOLERANCE = 1e-9


def find_best_matches(
    incoming: DataFrame,
    keys: Sequence[str],
    existing: DataFrame,
    scorer: Scorer,
    threshold: float,
) -> DataFrame:
    """Return each incoming record's ``match_count`` and the ``matched_id`` and ``match_weight`` of its best match.

    Both DataFrames contain cleaned records, and ``keys`` uniquely identify an incoming record. An existing record
    with the same ``id`` as the incoming one is excluded. Ties on match weight are broken by the smallest ID.
    """
    keys, columns = list(keys), scorer.settings.columns
    candidates = materialize(
        filter_by_shared_block(existing, incoming, scorer.settings.blocking_rules)
    )
    members = with_group_aggregates(candidates, columns, F.min("id").alias("profile"))
    # Fall back to a profile's second-smallest ID when its smallest is the incoming record's own ID.
    second_id = F.min(when(col("id") != col("profile"), col("id"))).alias("second_id")
    profiles = materialize(
        members.groupBy(columns).agg(
            F.min("id").alias("id"), second_id, count("*").alias("copies")
        )
    )

    probes = join_lookup(
        incoming,
        candidates.select("id", struct(*columns).alias("known_values")),
        ["id"],
    )
    includes_self = col("known_values_l").eqNullSafe(
        struct(*(col(f"{name}_r").alias(name) for name in columns))
    )
    matches = scorer.score_between(probes, profiles, threshold).select(
        *(col(f"{key}_l").alias(key) for key in keys),
        (col("copies_r") - includes_self.cast("int")).alias("others"),
        when(col("id_r") == col("id_l"), col("second_id_r"))
        .otherwise(col("id_r"))
        .alias("matched_id"),
        "match_weight",
    )
    matches_with_stats = with_group_aggregates(
        materialize(matches.filter("others > 0")),
        keys,
        F.sum("others").alias("match_count"),
        F.max("match_weight").alias("highest"),
    )
    top_matches = matches_with_stats.filter(
        col("match_weight") >= col("highest") - WEIGHT_TOLERANCE
    )
    best_matches = first_per_key(top_matches, keys, ["matched_id"])
    return incoming.join(best_matches, keys, "left").select(
        *keys,
        "id",
        zero_if_null("match_count").alias("match_count"),
        "matched_id",
        "match_weight",
    )
