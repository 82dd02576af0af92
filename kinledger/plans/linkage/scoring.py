"""Jobs that score candidate pairs with a saved model and report on the scores."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from kinledger.operators.linkage import evaluation
from kinledger.operators.linkage.records import clean_records
from kinledger.plans.linkage.common import (
    LABEL_COLUMN,
    MATCH_THRESHOLD,
    format_linkage_output,
    build_person_scorer,
    load_person_record_set,
    build_profile_scorer,
)
from kinledger.sources.inputs import stream_input
from kinledger.sources.warehouse import Warehouse
from kinledger.streaming.arrivals import match_deliveries

logger = logging.getLogger(__name__)

DISPLAY_COLUMNS = ("first_name", "surname", "email")
THRESHOLD_RANGE = tuple(percent / 100 for percent in range(5, 100, 5))


def score_candidate_pairs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score all candidate pairs with term frequency adjustments, and write them with their gammas and frequencies."""
    record_set, scorer = build_person_scorer(spark, data_dir)
    scored = scorer.score_records(record_set.records)
    settings = record_set.settings
    factor_columns = [
        f"factor_{comparison.column}" for comparison in settings.comparisons
    ]
    feature_columns = [
        *settings.gamma_columns,
        *(f"tf_{name}" for name in settings.frequency_columns),
    ]
    output_df = scored.select(
        "id_l",
        "id_r",
        "match_key",
        *factor_columns,
        "match_weight",
        "match_probability",
        *feature_columns,
    )
    return (
        Warehouse(spark, out_dir)
        .table("linkage.scored_pairs")
        .replace(format_linkage_output(output_df))
        .drop(*feature_columns)
    )


def high_confidence_pairs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float = MATCH_THRESHOLD,
) -> DataFrame:
    """List pairs above the match probability threshold, with both records' raw names and emails for manual review."""
    record_set, scorer = build_person_scorer(spark, data_dir)
    # Carry the raw values through the blocking join to avoid two joins back to the source records.
    records = clean_records(
        record_set.source.withColumn("stored", struct(*DISPLAY_COLUMNS)),
        record_set.settings,
        "stored",
    )
    pairs = scorer.score_records(records, threshold).filter(
        col("match_probability") > threshold
    )
    raw_columns = (
        col(f"stored_{side}.{name}").alias(f"{name}_{side}")
        for name in DISPLAY_COLUMNS
        for side in "lr"
    )
    output_df = format_linkage_output(
        pairs.select("id_l", "id_r", "match_probability", *raw_columns)
    )
    stored = (
        Warehouse(spark, out_dir)
        .table("linkage.high_confidence_pairs")
        .replace(output_df)
    )
    logger.info("%d pairs match with a probability above %s", stored.count(), threshold)
    return stored


def score_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the match weight into prior and per-comparison contributions for pairs with a weight of 0 or more."""
    record_set, scorer = build_person_scorer(spark, data_dir)
    return format_linkage_output(
        scorer.waterfall(scorer.score_records(record_set.records, min_probability=0.5))
    )


def match_weight_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of match weights, to show how well the model separates matches from non-matches."""
    record_set = load_person_record_set(spark, data_dir)
    return evaluation.compute_weight_histogram(
        build_profile_scorer(record_set, data_dir).score_profiles(record_set.profiles)
    )


def pair_accuracy_by_threshold(
    spark: SparkSession, data_dir: str, thresholds: tuple[float, ...] = THRESHOLD_RANGE
) -> DataFrame:
    """Compute precision and recall against the labels per threshold; matches missed by blocking are false negatives."""
    record_set = load_person_record_set(spark, data_dir)
    return format_linkage_output(
        evaluation.compute_pair_accuracy(
            record_set,
            build_profile_scorer(record_set, data_dir),
            LABEL_COLUMN,
            thresholds,
        )
    )


def match_arriving_persons(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float = MATCH_THRESHOLD,
) -> DataFrame:
    """Stream incoming person records and find the best match for each among the existing records."""
    record_set, scorer = build_person_scorer(spark, data_dir)
    lines = stream_input(spark, data_dir, "person_csv")
    return match_deliveries(
        lines, record_set.records, scorer, threshold, Warehouse(spark, out_dir)
    )
