"""Model parameter estimation from unlabelled records, labelled records and random pairs."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from math import comb, prod
from statistics import fmean

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, lit, pmod, posexplode, xxhash64

from kinledger.functions.counting import count_unordered_pairs
from kinledger.operators.frames import expand_column_sets
from kinledger.operators.linkage.blocking import (
    is_canonical_profile_pair,
    profile_pairs,
    record_pair_count,
)
from kinledger.operators.linkage.comparisons import NULL_GAMMA, Comparison, with_gammas
from kinledger.operators.linkage.model import MatchModel
from kinledger.operators.linkage.records import RecordSet, clean_records
from kinledger.operators.tiling import Tiling
from kinledger.sources.storage import materialize

MAX_ITERATIONS = 25
CONVERGENCE_TOLERANCE = 1e-4
MIN_PROBABILITY = 1e-6

# This sample size estimates a proportion p with a standard error below 0.003 * sqrt(p).
RANDOM_PAIRS = 120_000
MIN_RANDOM_GROUP_SIZE = 2


@dataclass(frozen=True)
class TrainingSession:
    """The result of running expectation-maximisation (EM) on the pairs from one training rule."""

    number: int
    m: dict[tuple[str, int], float]
    match_share: float
    iterations: int


@dataclass(frozen=True)
class LevelProportion:
    """The proportion of pairs at a comparison level, and the sample size it was measured on."""

    value: float
    measured_on: int


def count_gamma_patterns(record_set: RecordSet) -> DataFrame:
    """Count record pairs by training rule (``session_no``) and gamma pattern."""
    settings = record_set.settings
    compared = with_gammas(
        profile_pairs(record_set.profiles, settings.training_rules, per_rule=True),
        settings.comparisons,
    )
    patterns = compared.groupBy(
        (col("match_key") + 1).alias("session_no"), *settings.gamma_columns
    )
    return patterns.agg(F.sum("pair_count").alias("pair_count"))


def train_sessions(
    record_set: RecordSet, initial_model: MatchModel
) -> list[TrainingSession]:
    """Run one EM session per training rule that yields pairs, excluding comparisons on the rule's own columns.

    Pairs with the same gammas contribute identically, so Spark compares the pairs once and EM iterates on the
    pattern counts. The number of patterns is bounded by the product of the level counts, regardless of data size.
    """
    if initial_model.prior_odds is None or not record_set.settings.training_rules:
        return []
    patterns = sorted(count_gamma_patterns(record_set).collect())
    sessions = []
    for session_no, rule in enumerate(record_set.settings.training_rules, start=1):
        if session_patterns := [
            pattern for pattern in patterns if pattern.session_no == session_no
        ]:
            trainable = [
                comp
                for comp in record_set.settings.comparisons
                if comp.column not in rule
            ]
            blocked = [
                comp for comp in record_set.settings.comparisons if comp.column in rule
            ]
            odds = initial_model.prior_odds * prod(
                initial_model.chances(comp)[-1].factor for comp in blocked
            )
            sessions.append(
                run_expectation_maximisation(
                    session_no,
                    session_patterns,
                    trainable,
                    initial_model,
                    odds / (1 + odds),
                )
            )
    return sessions


def run_expectation_maximisation(
    session_no: int,
    patterns: Sequence[Row],
    comparisons: Sequence[Comparison],
    initial_model: MatchModel,
    match_share: float,
) -> TrainingSession:
    """Estimate ``m`` and the proportion of matches from pattern counts, with ``u`` held fixed (Winkler, 1988)."""
    levels = [(comp, gamma) for comp in comparisons for gamma in range(comp.top + 1)]
    level_mask = np.array(
        [
            [pattern[comp.gamma_column] == gamma for comp, gamma in levels]
            for pattern in patterns
        ]
    )
    non_null_mask = np.array(
        [
            [pattern[comp.gamma_column] != NULL_GAMMA for comp, _ in levels]
            for pattern in patterns
        ]
    )
    counts = np.array([pattern.pair_count for pattern in patterns], dtype=float)
    m = np.array([initial_model.chances(comp)[gamma].m for comp, gamma in levels])
    non_match_likelihood = np.where(
        level_mask, [initial_model.chances(comp)[gamma].u for comp, gamma in levels], 1
    ).prod(axis=1)

    iterations, max_delta = 0, np.inf
    while iterations < MAX_ITERATIONS and max_delta >= CONVERGENCE_TOLERANCE:
        joint_match_prob = match_share * np.where(level_mask, m, 1).prod(axis=1)
        expected_matches = (
            counts
            * joint_match_prob
            / (joint_match_prob + (1 - match_share) * non_match_likelihood)
        )
        match_totals = expected_matches @ non_null_mask
        new_m = np.divide(
            expected_matches @ level_mask,
            match_totals,
            out=np.zeros_like(m),
            where=match_totals > 0,
        ).clip(MIN_PROBABILITY)
        new_match_share = expected_matches.sum() / counts.sum()
        max_delta = np.abs(new_m - m).max(initial=abs(new_match_share - match_share))
        m, match_share, iterations = new_m, new_match_share, iterations + 1

    m_probs = {
        (comp.column, gamma): float(value)
        for (comp, gamma), value in zip(levels, m, strict=True)
    }
    return TrainingSession(session_no, m_probs, float(match_share), iterations)


def train_model(record_set: RecordSet, initial_model: MatchModel) -> MatchModel:
    """Return ``initial_model`` with each ``m`` replaced by its mean over the sessions that estimated it."""
    estimates = defaultdict(list)
    for session in train_sessions(record_set, initial_model):
        for level, m in session.m.items():
            estimates[level].append(m)
    return initial_model.with_m(
        {level: fmean(values) for level, values in estimates.items()}
    )


def count_levels_within_labels(record_set: RecordSet, label_column: str) -> DataFrame:
    """Return the ``pair_count`` per ``comparison`` and ``gamma`` over all record pairs with the same label."""
    labelled = clean_records(
        record_set.source, record_set.settings, label_column
    ).filter(col(label_column).isNotNull())
    values = _unpivot_comparison_values(
        labelled, record_set.settings.comparisons, label_column
    )
    return _count_levels_within_groups(
        values.withColumnRenamed(label_column, "_group"),
        record_set.settings.comparisons,
    )


def estimate_u_probabilities(
    record_set: RecordSet,
) -> dict[tuple[str, int], LevelProportion]:
    """Estimate the proportion of all record pairs at each comparison level, skipping comparisons with no pairs.

    Exact matches are counted exactly from value counts. Random pairs are only used to distribute the
    remainder across the lower levels.
    """
    comparisons = record_set.settings.comparisons
    values = _unpivot_comparison_values(record_set.records, comparisons).drop("id")
    value_count = col("count").cast("double")
    counts_by_value = values.groupBy(values.columns).count()
    totals = (
        counts_by_value.groupBy("_comparison")
        .agg(F.sum("count"), F.sum(value_count * (value_count - 1) / 2))
        .collect()
    )
    sample_counts = {
        (column, gamma): pair_count
        for column, gamma, pair_count in _count_random_pair_levels(record_set).collect()
    }

    u_probs = {}
    for index, non_null_count, equal_pairs in totals:
        comparison, total_pairs = comparisons[index], comb(non_null_count, 2)
        if total_pairs:
            u_probs[comparison.column, comparison.top] = LevelProportion(
                equal_pairs / total_pairs, total_pairs
            )
            level_counts = [
                sample_counts.get((comparison.column, gamma), 0)
                for gamma in range(comparison.top + 1)
            ]
            for gamma, count in enumerate(level_counts[:-1]):
                prob_given_unequal = (
                    count / sum(level_counts[:-1])
                    if any(level_counts[:-1])
                    else gamma == 0
                )
                u_probs[comparison.column, gamma] = LevelProportion(
                    prob_given_unequal * (1 - equal_pairs / total_pairs),
                    sum(level_counts),
                )
    return u_probs


def _count_random_pair_levels(record_set: RecordSet) -> DataFrame:
    """Return the ``pair_count`` per ``comparison`` and ``gamma`` over a deterministic sample of random pairs.

    Records with a non-null value are hashed by id into small buckets, so every pair is equally likely to be
    sampled. The cost is linear in the table size, and a table with few pairs is evaluated exactly.
    """
    comparisons = record_set.settings.comparisons
    non_null_counts = record_set.records.agg(
        *(F.count(comp.column) for comp in comparisons)
    ).first()
    num_buckets = [
        max(1, min(comb(count, 2) // RANDOM_PAIRS, count // MIN_RANDOM_GROUP_SIZE))
        for count in non_null_counts
    ]
    bucket = pmod(xxhash64("_comparison", "id"), lit(num_buckets)[col("_comparison")])
    values = _unpivot_comparison_values(record_set.records, comparisons)
    return _count_levels_within_groups(values.withColumn("_group", bucket), comparisons)


def _unpivot_comparison_values(
    records: DataFrame, comparisons: Sequence[Comparison], *extra_columns: str
) -> DataFrame:
    return expand_column_sets(
        records,
        [[comp.column] for comp in comparisons],
        "_comparison",
        "id",
        *extra_columns,
    )


def _count_levels_within_groups(
    values: DataFrame, comparisons: Sequence[Comparison]
) -> DataFrame:
    """Count pairs per level by comparing each group's distinct values, weighted by their record counts."""
    keys = ["_group", "_comparison"]
    columns = [comp.column for comp in comparisons]
    distinct_values = materialize(
        values.groupBy(*keys, *columns).agg(
            F.min("id").alias("id"), F.count("*").alias("copies")
        )
    )
    has_fuzzy_levels = col("_comparison").isin(
        [index for index, comp in enumerate(comparisons) if comp.near]
    )

    fuzzy_values = distinct_values.filter(has_fuzzy_levels)
    pairs = with_gammas(
        Tiling.measure(keys, fuzzy_values).join(
            fuzzy_values, fuzzy_values, is_canonical_profile_pair()
        ),
        comparisons,
    )
    # All other comparison columns are null, so the highest gamma belongs to the row's own comparison.
    gamma = array_max(array(*(comp.gamma_column for comp in comparisons)))
    fuzzy_counts = pairs.select(
        "_comparison", gamma.alias("gamma"), record_pair_count().alias("pairs")
    )

    # For exact-match comparisons, both the equal and unequal pair counts follow from the value counts.
    equal_pairs = F.sum(count_unordered_pairs(col("copies")))
    total_pairs = count_unordered_pairs(F.sum("copies"))
    by_gamma = (
        distinct_values.filter(~has_fuzzy_levels)
        .groupBy(keys)
        .agg(array(total_pairs - equal_pairs, equal_pairs).alias("counts"))
    )
    exact_counts = by_gamma.select(
        "_comparison", posexplode("counts").alias("gamma", "pairs")
    )

    comparison = lit(columns)[col("_comparison")].alias("comparison")
    return (
        fuzzy_counts.unionByName(exact_counts)
        .groupBy(comparison, "gamma")
        .agg(F.sum("pairs").alias("pair_count"))
    )
