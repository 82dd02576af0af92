"""Candidate pair generation using blocking rules.

Each record gets one blocking key per rule, so all rules share a single equi-join. A pair that matches several
rules is kept only for the first. This is determined from the pair's own values, so deduplication needs no
shuffle. Large blocks are tiled across many tasks and never truncated.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, posexplode, when, xxhash64

from kinledger.functions.counting import count_unordered_pairs
from kinledger.operators.frames import all_not_null
from kinledger.operators.linkage.settings import Rule
from kinledger.operators.tiling import Tiling
from kinledger.sources.storage import materialize

# The more selective key comes first, because Spark sorts fastest on a prefix of the first key.
_BLOCK_KEY = ["_block", "match_key"]

type Enrich = Callable[[DataFrame], DataFrame]


def record_pairs(
    records: DataFrame, rules: Sequence[Rule], enrich: Enrich | None = None
) -> DataFrame:
    """Return distinct candidate pairs with ``id_l < id_r`` and the index of the first matching rule as ``match_key``.

    ``enrich`` adds columns that are needed only on the left side of a pair.
    """
    return _pairs(
        records,
        None,
        rules,
        (col("id_l") < col("id_r")) & _is_first_matching_rule(rules),
        enrich,
    )


def profile_pairs(
    profiles: DataFrame,
    rules: Sequence[Rule],
    enrich: Enrich | None = None,
    per_rule: bool = False,
) -> DataFrame:
    """Return candidate profile pairs, with the number of record pairs each represents as ``pair_count``.

    If ``per_rule`` is true, a pair is returned once for every rule it matches.
    """
    rule_condition = (
        _matches_assigned_rule(rules) if per_rule else _is_first_matching_rule(rules)
    )
    pairs = _pairs(
        profiles, None, rules, is_canonical_profile_pair() & rule_condition, enrich
    )
    return pairs.withColumn("pair_count", record_pair_count())


def pairs_between(
    left: DataFrame,
    right: DataFrame,
    rules: Sequence[Rule],
    enrich: Enrich | None = None,
) -> DataFrame:
    """Return distinct candidate pairs between ``left`` and ``right``."""
    return _pairs(left, right, rules, _is_first_matching_rule(rules), enrich)


def filter_by_shared_block(
    records: DataFrame, other_records: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return the ``records`` that share a block with any of ``other_records``.

    When ``other_records`` is small, this filters a large table in one scan without shuffling it.
    """
    # Materialise first: Spark cannot split a skewed block in the join if this side comes directly from an aggregation.
    blocks = materialize(
        _explode_blocking_keys(other_records, rules).select(_BLOCK_KEY).distinct()
    )
    candidates = _explode_blocking_keys(records, rules).join(
        blocks, _BLOCK_KEY, "left_semi"
    )
    return candidates.drop(*_BLOCK_KEY).distinct()


def has_large_block(records: DataFrame, rules: Sequence[Rule]) -> bool:
    """Return whether any block is larger than one tile."""
    return (
        Tiling.measure(_BLOCK_KEY, _explode_blocking_keys(records, rules)).large_keys
        > 0
    )


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the index of the first rule that a pair matches, or null if it matches none."""
    return coalesce(
        *(when(_rule_matches(rule), index) for index, rule in enumerate(rules))
    )


def is_canonical_profile_pair() -> Column:
    """Return a predicate that keeps pairs with ``id_l < id_r`` and self-pairs of profiles with multiple records."""
    return (col("id_l") < col("id_r")) | (
        (col("id_l") == col("id_r")) & (col("copies_l") > 1)
    )


def record_pair_count() -> Column:
    """Return the number of record pairs that a profile pair represents."""
    cross_count = col("copies_l") * col("copies_r")
    return when(
        col("id_l") == col("id_r"), count_unordered_pairs(col("copies_l"))
    ).otherwise(cross_count)


def _pairs(
    left: DataFrame,
    right: DataFrame | None,
    rules: Sequence[Rule],
    condition: Column,
    enrich: Enrich | None,
) -> DataFrame:
    left_blocks = _explode_blocking_keys(left, rules)
    right_blocks = None if right is None else _explode_blocking_keys(right, rules)
    return Tiling.measure(_BLOCK_KEY, left_blocks, right_blocks).join(
        _explode_blocking_keys(enrich(left), rules) if enrich else left_blocks,
        left_blocks if right_blocks is None else right_blocks,
        condition,
    )


def _explode_blocking_keys(records: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per record and applicable rule. Hashes may collide, so pairs must also be compared by value."""
    keys = array(*(when(all_not_null(rule), xxhash64(*rule)) for rule in rules))
    return records.select("*", posexplode(keys).alias("match_key", "_block")).filter(
        col("_block").isNotNull()
    )


def _rule_matches(rule: Rule) -> Column:
    return reduce(and_, (col(f"{name}_l") == col(f"{name}_r") for name in rule))


def _is_first_matching_rule(rules: Sequence[Rule]) -> Column:
    return first_matching_rule(rules) == col("match_key")


def _matches_assigned_rule(rules: Sequence[Rule]) -> Column:
    return coalesce(
        *(
            when(col("match_key") == index, _rule_matches(rule))
            for index, rule in enumerate(rules)
        )
    )
