"""Jobs for candidate pair generation, pairwise comparison and blocking rule analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get

from kinledger.operators.linkage import evaluation
from kinledger.operators.linkage.blocking import record_pairs
from kinledger.operators.linkage.comparisons import with_gammas
from kinledger.operators.linkage.settings import PERSON_LINKAGE, LinkSettings
from kinledger.plans.linkage.common import (
    LABEL_COLUMN,
    format_linkage_output,
    load_person_record_set,
)


def block_candidate_pairs(
    spark: SparkSession, data_dir: str, settings: LinkSettings = PERSON_LINKAGE
) -> DataFrame:
    """Generate distinct candidate pairs, each tagged with the first blocking rule that matches it."""
    pairs = record_pairs(
        load_person_record_set(spark, data_dir, settings).records,
        settings.blocking_rules,
    )
    return format_linkage_output(pairs.select("id_l", "id_r", "match_key"))


def compare_candidate_pairs(
    spark: SparkSession, data_dir: str, settings: LinkSettings = PERSON_LINKAGE
) -> DataFrame:
    """Compute each candidate pair's agreement level (gamma) for every comparison; -1 indicates a missing value."""
    pairs = record_pairs(
        load_person_record_set(spark, data_dir, settings).records,
        settings.blocking_rules,
    )
    return format_linkage_output(
        with_gammas(pairs, settings.comparisons).select(
            "id_l", "id_r", *settings.gamma_columns
        )
    )


def blocking_rule_report(
    spark: SparkSession, data_dir: str, settings: LinkSettings = PERSON_LINKAGE
) -> DataFrame:
    """Report each blocking rule's pair count and the labelled matches it adds, without generating the pairs."""
    return evaluation.evaluate_blocking_rules(
        load_person_record_set(spark, data_dir, settings), LABEL_COLUMN
    )


def largest_blocks(
    spark: SparkSession,
    data_dir: str,
    blocks_per_rule: int = 10,
    settings: LinkSettings = PERSON_LINKAGE,
) -> DataFrame:
    """Return each blocking rule's largest blocks, to detect skew and placeholder values before linking."""
    blocks = evaluation.get_largest_blocks(
        load_person_record_set(spark, data_dir, settings), blocks_per_rule
    )
    max_rule_length = max(map(len, settings.blocking_rules))
    value_columns = (
        get("values", index).alias(f"value_{index + 1}")
        for index in range(max_rule_length)
    )
    return blocks.select(
        "match_key", "block_rank", *value_columns, "record_count", "pair_count"
    )
