"""Reports on blocking rules, match weights and accuracy. Pair counts are derived from group sizes where possible."""

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate, combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    row_number,
    try_divide,
    when,
)

from kinledger.functions.counting import zero_if_null, count_unordered_pairs, total
from kinledger.operators.frames import create_literal_df, expand_column_sets
from kinledger.operators.linkage.blocking import record_pair_count
from kinledger.operators.linkage.clustering import Clustering
from kinledger.operators.linkage.records import RecordSet, clean_records
from kinledger.operators.linkage.scoring import Scorer
from kinledger.operators.linkage.settings import Rule
from kinledger.sources.storage import materialize


def get_largest_blocks(record_set: RecordSet, top_n: int) -> DataFrame:
    """Return the ``top_n`` largest blocks per rule, with their key ``values`` as an array of strings."""
    rules = record_set.settings.blocking_rules
    expanded = expand_column_sets(record_set.records, rules, "match_key")
    values = array(
        *(array(*(col(name).cast("string") for name in rule)) for rule in rules)
    )[col("match_key")]
    blocks = expanded.groupBy(expanded.columns).count().filter("count > 1")
    block_stats = blocks.select(
        "match_key",
        values.alias("values"),
        col("count").alias("record_count"),
        count_unordered_pairs(col("count")).alias("pair_count"),
    )
    # Spark applies the rank limit within each task first, so only a few rows per task reach the window.
    rank = row_number().over(
        Window.partitionBy("match_key").orderBy(desc("record_count"), "values")
    )
    return block_stats.withColumn("block_rank", rank).filter(col("block_rank") <= top_n)


def evaluate_blocking_rules(record_set: RecordSet, label_col: str) -> DataFrame:
    """Report each blocking rule's cost and the number of true (same-label) pairs it adds over earlier rules.

    New pairs are counted by inclusion-exclusion over the group sizes of rule combinations. The cost therefore
    stays linear in the table size, which matters most for the expensive rules this report is meant to flag.
    """
    groupings, weights = _build_inclusion_exclusion_terms(
        record_set.source.sparkSession, record_set.settings.blocking_rules
    )
    expanded = expand_column_sets(
        clean_records(record_set.source, record_set.settings, label_col),
        groupings,
        "_grouping",
        label_col,
    )
    label_counts = expanded.groupBy(expanded.columns).count()
    blocks = label_counts.groupBy(
        *(name for name in expanded.columns if name != label_col)
    ).agg(
        F.sum("count").alias("size"),
        total(
            when(col(label_col).isNotNull(), count_unordered_pairs(col("count")))
        ).alias("true_pairs"),
    )
    grouping_stats = (
        blocks.filter("size > 1")
        .groupBy("_grouping")
        .agg(
            count("*").alias("block_count"),
            F.max("size").alias("largest_block"),
            F.sum(count_unordered_pairs(col("size"))).alias("pair_count"),
            F.sum("true_pairs").alias("true_pairs"),
        )
    )
    report = (
        weights.join(grouping_stats, "_grouping", "left")
        .groupBy("match_key")
        .agg(
            *(
                total(when(col("is_own"), col(name))).alias(name)
                for name in ("block_count", "largest_block", "pair_count")
            ),
            total(col("sign") * col("pair_count")).alias("new_pairs"),
            total(col("sign") * col("true_pairs")).alias("new_true_pairs"),
            total(col("sign_so_far") * col("true_pairs")).alias("found"),
        )
    )
    recall = try_divide("found", lit(count_true_pairs(record_set.source, label_col)))
    return report.withColumn("cumulative_recall", recall).drop("found")


def _build_inclusion_exclusion_terms(
    spark: SparkSession, rules: Sequence[Rule]
) -> tuple[list[Rule], DataFrame]:
    """Return the grouping sets and their inclusion-exclusion coefficients for counting each rule's new pairs."""
    coefficients = Counter()
    for match_key, rule in enumerate(rules):
        for size in range(match_key + 1):
            for earlier_rules in combinations(rules[:match_key], size):
                coefficients[
                    match_key, tuple(sorted(set(rule).union(*earlier_rules)))
                ] += (-1) ** size

    rule_columns = [tuple(sorted(rule)) for rule in rules]
    groupings = list(
        dict.fromkeys(
            [
                *rule_columns,
                *(columns for (_, columns), coef in coefficients.items() if coef),
            ]
        )
    )
    weights = [
        (
            match_key,
            index,
            columns == rule_columns[match_key],
            coefficients[match_key, columns],
            cumulative_coef,
        )
        for index, columns in enumerate(groupings)
        for match_key, cumulative_coef in enumerate(
            accumulate(coefficients[key, columns] for key in range(len(rules)))
        )
    ]
    schema = "match_key int, _grouping int, is_own boolean, sign int, sign_so_far int"
    return groupings, create_literal_df(spark, weights, schema)


def count_true_pairs(records: DataFrame, label_col: str) -> int:
    """Count the record pairs that share a non-null label."""
    label_counts = records.filter(col(label_col).isNotNull()).groupBy(label_col).count()
    return label_counts.agg(total(count_unordered_pairs(col("count")))).first()[0]


def compute_weight_histogram(scored_profiles: DataFrame) -> DataFrame:
    """Count record pairs per integer match weight bin, with each bin's share and the count at or above it."""
    bins = scored_profiles.groupBy(
        floor("match_weight").cast("int").alias("weight_bin")
    ).agg(F.sum("pair_count").alias("pair_count"))
    # An unpartitioned window is safe: there is at most one row per power of two in a double's range (about 2,000).
    window = Window.orderBy(desc("weight_bin"))
    total_pairs = F.sum("pair_count").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return bins.withColumns(
        {
            "pair_share": col("pair_count") / total_pairs,
            "pairs_at_or_above": F.sum("pair_count").over(window),
        }
    )


def compute_pair_accuracy(
    record_set: RecordSet, scorer: Scorer, label_col: str, thresholds: Sequence[float]
) -> DataFrame:
    """Compute pairwise precision and recall on the labelled records at each ``threshold``."""
    labelled = record_set.members(label_col).filter(col(label_col).isNotNull())
    label_counts = materialize(
        labelled.groupBy(col("profile").alias("id"), label_col).agg(
            count("*").alias("copies")
        )
    )
    profiles = record_set.profiles.drop("copies").join(
        label_counts.groupBy("id").agg(F.sum("copies").alias("copies")), "id"
    )

    max_threshold_met = array_max(
        F.filter(lit(list(thresholds)), lambda x: x <= col("match_probability"))
    )
    scored_pairs = scorer.score_profiles(materialize(profiles), min(thresholds))
    predicted = materialize(
        scored_pairs.select(
            "id_l",
            "id_r",
            max_threshold_met.alias("reached"),
            col("pair_count").alias("predicted"),
        )
    )
    left, right = (
        label_counts.withColumnsRenamed(
            {"id": f"id_{side}", "copies": f"copies_{side}"}
        )
        for side in "lr"
    )
    same_label_pairs = predicted.join(left, "id_l").join(right, ["id_r", label_col])
    true_positives = same_label_pairs.select(
        "reached", record_pair_count().alias("correct")
    )

    aggregates = (
        total("predicted").alias("predicted"),
        total("correct").alias("correct"),
    )
    bins = (
        predicted.unionByName(true_positives, allowMissingColumns=True)
        .groupBy("reached")
        .agg(*aggregates)
    )
    qualifying_bins = bins.withColumn(
        "threshold", explode(lit(list(thresholds)))
    ).filter("threshold <= reached")
    thresholds_df = create_literal_df(
        record_set.source.sparkSession, [(x,) for x in thresholds], "threshold double"
    )
    true_pairs = lit(count_true_pairs(record_set.source, label_col))
    return thresholds_df.join(
        qualifying_bins.groupBy("threshold").agg(*aggregates), "threshold", "left"
    ).select(
        "threshold",
        zero_if_null("correct").alias("true_positives"),
        zero_if_null(col("predicted") - col("correct")).alias("false_positives"),
        (true_pairs - zero_if_null("correct")).alias("false_negatives"),
        try_divide("correct", "predicted").alias("pair_precision"),
        try_divide(zero_if_null("correct"), true_pairs).alias("pair_recall"),
    )


def compute_entity_accuracy(clustering: Clustering, label_col: str) -> DataFrame:
    """Evaluate the clusters of labelled records against their ground-truth labels at each ``threshold``."""
    record_set = clustering.people
    labels = record_set.source.select(
        col(record_set.settings.id_column).alias("id"), label_col
    ).filter(col(label_col).isNotNull())
    contingency = materialize(
        clustering.memberships.join(labels, "id")
        .groupBy("threshold", "cluster_id", label_col)
        .count()
    )

    def compute_marginals(key: str, pairs_alias: str, split_alias: str) -> DataFrame:
        groups = contingency.groupBy("threshold", key).agg(
            F.sum("count").alias("size"), count("*").alias("parts")
        )
        return groups.groupBy("threshold").agg(
            F.sum(count_unordered_pairs(col("size"))).alias(pairs_alias),
            count_if(col("parts") > 1).alias(split_alias),
        )

    true_positives = contingency.groupBy("threshold").agg(
        F.sum(count_unordered_pairs(col("count"))).alias("correct_pairs")
    )
    counts = (
        clustering.threshold_rows()
        .join(
            compute_marginals("cluster_id", "predicted_pairs", "mixed_clusters"),
            "threshold",
            "left",
        )
        .join(
            compute_marginals(label_col, "true_pairs", "split_labels"),
            "threshold",
            "left",
        )
        .join(true_positives, "threshold", "left")
        .fillna(0)
    )
    return counts.select(
        "threshold",
        "predicted_pairs",
        "true_pairs",
        "correct_pairs",
        try_divide("correct_pairs", "predicted_pairs").alias("pair_precision"),
        try_divide("correct_pairs", "true_pairs").alias("pair_recall"),
        "mixed_clusters",
        "split_labels",
    )
