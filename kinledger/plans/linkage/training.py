"""Jobs that estimate the linkage model's parameters."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, log2, try_divide, when

from kinledger.operators.frames import create_literal_df
from kinledger.operators.linkage import training
from kinledger.plans.linkage.common import (
    LABEL_COLUMN,
    TRAINED_MODEL_TABLE,
    load_person_record_set,
    load_saved_model,
)
from kinledger.sources.inputs import read_input
from kinledger.sources.warehouse import Warehouse

_LEVEL_KEY = ["comparison", "gamma"]
_SESSION_SCHEMA = "session_no int, comparison string, gamma int, m_prob double, match_share double, rounds int"


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term frequencies for first name, surname and city, used to upweight agreement on rare values."""
    return load_person_record_set(spark, data_dir).term_frequencies()


def estimate_match_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that two random records match, from exact name matches and an assumed recall."""
    return (
        load_person_record_set(spark, data_dir)
        .totals()
        .select("record_count", "rule_pairs", "prior")
    )


def comparison_pattern_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the agreement patterns for each training rule. These counts are the input to model training."""
    return training.count_gamma_patterns(load_person_record_set(spark, data_dir))


def train_em_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate m probabilities without labels by running expectation-maximisation for each training rule."""
    record_set = load_person_record_set(spark, data_dir)
    rows = [
        (session.number, comparison, gamma, m, session.match_share, session.iterations)
        for session in training.train_sessions(
            record_set, load_saved_model(record_set, data_dir)
        )
        for (comparison, gamma), m in session.m.items()
    ]
    return create_literal_df(spark, rows, _SESSION_SCHEMA)


def train_match_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the model, save it as the warehouse's ``link_model``, and report the match weight of every level."""
    record_set = load_person_record_set(spark, data_dir)
    model = training.train_model(record_set, load_saved_model(record_set, data_dir))
    return (
        Warehouse(spark, out_dir)
        .table(TRAINED_MODEL_TABLE)
        .replace(model.to_frame(spark))
    )


def train_m_from_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate m probabilities from all pairs that share a label, to validate the unsupervised model."""
    counts = training.count_levels_within_labels(
        load_person_record_set(spark, data_dir), LABEL_COLUMN
    )
    level_counts = (
        _read_model_levels(spark, data_dir)
        .join(counts, _LEVEL_KEY, "left")
        .fillna(0, ["pair_count"])
    )
    return level_counts.withColumn(
        "m_prob", try_divide("pair_count", _total_pairs_per_comparison())
    )


def estimate_chance_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of each agreement level for two random records, to replace manually set u values.

    The probability of equal values is computed exactly.
    """
    return _estimate_u_by_level(spark, data_dir).drop("u_pairs")


def train_model_from_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate m from the labels and u from all pairs, and save the result as the warehouse's ``link_model``.

    Comparisons with no pairs keep their previous values. Zero probabilities are smoothed with a pseudocount of
    0.5 over the number of pairs measured; non-zero probabilities are left unchanged, however small.
    """

    def smooth_probability(parameter: str) -> Column:
        estimate = col(f"{parameter}_prob")
        return coalesce(
            when(estimate == 0, 0.5 / col(f"{parameter}_pairs")),
            estimate,
            f"old_{parameter}",
        )

    probability_columns = ("m_prob", "u_prob")
    estimated_levels = (
        read_input(spark, data_dir, "link_model")
        .withColumnsRenamed({"m_prob": "old_m", "u_prob": "old_u"})
        .join(
            train_m_from_labels(spark, data_dir).withColumn(
                "m_pairs", _total_pairs_per_comparison()
            ),
            _LEVEL_KEY,
        )
        .join(_estimate_u_by_level(spark, data_dir), _LEVEL_KEY)
        .withColumns(
            {"m_prob": smooth_probability("m"), "u_prob": smooth_probability("u")}
        )
    )
    model = estimated_levels.select(
        *_LEVEL_KEY,
        "level_name",
        *probability_columns,
        log2(col("m_prob") / col("u_prob")).alias("match_weight"),
        estimate_match_prior(spark, data_dir).select("prior").scalar().alias("prior"),
    )
    return Warehouse(spark, out_dir).table(TRAINED_MODEL_TABLE).replace(model)


def _read_model_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "link_model").select(_LEVEL_KEY)


def _total_pairs_per_comparison() -> Column:
    return F.sum("pair_count").over(Window.partitionBy("comparison"))


def _estimate_u_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every model level with its ``u_prob`` and ``u_pairs``, the number of pairs used to estimate it."""
    estimates = training.estimate_u_probabilities(
        load_person_record_set(spark, data_dir)
    )
    rows = [
        (*level, estimate.value, float(estimate.measured_on))
        for level, estimate in estimates.items()
    ]
    estimates_df = create_literal_df(
        spark, rows, "comparison string, gamma int, u_prob double, u_pairs double"
    )
    return _read_model_levels(spark, data_dir).join(estimates_df, _LEVEL_KEY, "left")
