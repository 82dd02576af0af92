"""Match weights: the prior odds times one factor per comparison, on a base-2 logarithmic scale."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import log2, prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, when

from kinledger.functions.structs import build_struct
from kinledger.operators.linkage import blocking
from kinledger.operators.linkage.comparisons import Comparison, with_gammas
from kinledger.operators.linkage.model import MatchModel
from kinledger.operators.linkage.records import RecordSet
from kinledger.operators.linkage.settings import LinkSettings
from kinledger.operators.linkage.tightening import (
    AgreementGain,
    may_have_insufficient_gain,
    build_sufficient_keys,
)
from kinledger.sources.storage import materialize

type PairUp = Callable[..., DataFrame]


@dataclass(frozen=True)
class Scorer:
    """Scores candidate pairs with a fixed model and fixed term frequencies.

    Scored pairs have both sides' values, the gammas, ``tf_<column>`` of shared values, ``factor_<column>``,
    ``match_weight`` and ``match_probability``. They reach the settings' lowest weight and ``min_probability``.
    """

    settings: LinkSettings
    model: MatchModel
    frequencies: DataFrame

    @classmethod
    def of(cls, people: RecordSet, model: MatchModel) -> "Scorer":
        """A scorer with the term frequencies of ``people``."""
        # Once stored, the frequencies are broadcast while they are small and joined with skew handling beyond.
        return cls(people.settings, model, materialize(people.term_frequencies()))

    def score_records(
        self, records: DataFrame, min_probability: float = 0.0
    ) -> DataFrame:
        """The scored pairs among cleaned records."""
        return self._score(blocking.record_pairs, [records], min_probability)

    def score_profiles(
        self, profiles: DataFrame, min_probability: float = 0.0
    ) -> DataFrame:
        """The scored pairs among profiles, each with the ``pair_count`` that it stands for."""
        return self._score(blocking.profile_pairs, [profiles], min_probability)

    def score_between(
        self, left: DataFrame, right: DataFrame, min_probability: float = 0.0
    ) -> DataFrame:
        """The scored pairs of a left and a right row."""
        return self._score(blocking.pairs_between, [left, right], min_probability)

    def waterfall(self, scored: DataFrame) -> DataFrame:
        """One row per pair and step, from the prior through each comparison to the pair's match weight."""
        steps = [
            ("prior", lit(None).cast("int"), lit(log2(self.model.prior_odds or 1)))
        ]
        for each in self.settings.comparisons:
            steps.append(
                (each.column, col(each.gamma_column), F.log2(f"factor_{each.column}"))
            )
        rows, running = [], lit(0.0)
        for number, (name, gamma, contribution) in enumerate(steps):
            running += contribution
            rows.append(
                build_struct(
                    step_no=lit(number),
                    step_name=lit(name),
                    gamma=gamma,
                    contribution=contribution,
                    running_weight=running,
                )
            )
        return scored.select("id_l", "id_r", inline(array(*rows)))

    def _with_frequencies(self, records: DataFrame) -> DataFrame:
        for name in self.settings.frequency_columns:
            terms = self.frequencies.filter(col("column_name") == name)
            terms = terms.select(
                col("term").alias("_term"), col("frequency").alias(f"tf_{name}")
            )
            records = records.join(
                terms, col(name).cast("string") == col("_term"), "left"
            ).drop("_term")
        return records

    def _candidates(
        self, pair_up: PairUp, sides: Sequence[DataFrame], lowest_odds: float
    ) -> DataFrame:
        """The pairs under the blocking rules, less those that tighter blocks show to fall short of ``lowest_odds``."""
        rules = self.settings.blocking_rules
        gains = {}
        odds_without_equality = self.model.prior_odds or 1.0
        for each in self.settings.comparisons:
            *unequal, equal = self.model.chances(each)
            otherwise = max(1.0, *(level.factor for level in unequal))
            least = equal.m if each.term_frequency else equal.factor
            gains[each.column] = AgreementGain(
                self._equal_factor(each) / otherwise, least / otherwise
            )
            odds_without_equality *= otherwise

        needed = lowest_odds / odds_without_equality
        can_tighten = any(
            may_have_insufficient_gain(rule, gains, needed) for rule in rules
        )
        if not (can_tighten and blocking.has_large_block(sides[-1], rules)):
            return pair_up(*sides, rules, self._with_frequencies)
        named = {
            f"_key_{number}": key
            for number, key in enumerate(build_sufficient_keys(rules, gains, needed))
        }
        keyed = (
            materialize(self._with_frequencies(side).withColumns(named))
            for side in sides
        )
        pairs = pair_up(*keyed, [(name,) for name in named]).withColumn(
            "match_key", blocking.first_matching_rule(rules)
        )
        return pairs.dropna(subset="match_key").drop(
            *(f"{name}_{side}" for name in named for side in "lr")
        )

    def _score(
        self, pair_up: PairUp, sides: Sequence[DataFrame], min_probability: float
    ) -> DataFrame:
        comparisons = self.settings.comparisons
        prior_odds = lit(self.model.prior_odds).cast("double")
        # The bounds only save work, so they leave a margin for floating-point error.
        lowest_odds = max(
            2**self.settings.min_weight,
            min_probability / max(1 - min_probability, 1e-9),
        ) * (1 - 1e-6)
        pairs = self._candidates(pair_up, sides, lowest_odds)

        # Pairs that would fall short even if every similarity came out in their favour never go to Python.
        best_odds = prod(
            (self._best_factor(each) for each in comparisons), start=prior_odds
        )
        graded = with_gammas(pairs.filter(best_odds >= lowest_odds), comparisons)

        factors = {
            f"factor_{each.column}": self._factor(
                each,
                col(each.gamma_column),
                [level.factor for level in self.model.chances(each)],
            )
            for each in comparisons
        }
        shared_frequencies = {
            f"tf_{each.column}": when(
                col(each.gamma_column) == each.top, col(f"tf_{each.column}_l")
            )
            for each in comparisons
            if each.term_frequency
        }
        odds = prod(map(col, factors), start=prior_odds)
        scored = graded.withColumns(factors | shared_frequencies).withColumns(
            {"match_weight": F.log2(odds), "match_probability": odds / (1 + odds)}
        )
        return scored.filter(
            (col("match_weight") >= self.settings.min_weight)
            & (col("match_probability") >= min_probability)
        )

    def _best_factor(self, comparison: Comparison) -> Column:
        factors = [level.factor for level in self.model.chances(comparison)]
        for gamma, level in enumerate(reversed(comparison.near), start=1):
            if level.in_python:
                factors[gamma] = max(factors[: gamma + 1])
        return self._factor(comparison, comparison.gamma(upper_bound=True), factors)

    def _factor(
        self, comparison: Comparison, gamma: Column, factors: list[float]
    ) -> Column:
        is_equal = col(f"{comparison.column}_l") == col(f"{comparison.column}_r")
        return when(is_equal, self._equal_factor(comparison, "_l")).otherwise(
            lit([1.0, *factors])[gamma + 1]
        )

    def _equal_factor(self, comparison: Comparison, side: str = "") -> Column:
        """The factor for equal values. Their own frequency, where it counts and is known, takes the place of ``u``."""
        equal = self.model.chances(comparison)[-1]
        if not comparison.term_frequency:
            return lit(equal.factor)
        return equal.m / coalesce(f"tf_{comparison.column}{side}", lit(equal.u))
