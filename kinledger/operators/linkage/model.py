"""Linkage model parameters: a prior, and the m and u probabilities of each comparison level."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from math import log2

from pyspark.sql import DataFrame, SparkSession

from kinledger.operators.frames import create_literal_df
from kinledger.operators.linkage.comparisons import Comparison
from kinledger.operators.linkage.settings import LinkSettings

MODEL_SCHEMA = "comparison string, gamma int, level_name string, m_prob double, u_prob double, match_weight double, prior double"


@dataclass(frozen=True)
class LevelProbabilities:
    """The probability of a comparison level among matches (``m``) and among non-matches (``u``)."""

    name: str
    m: float
    u: float

    @property
    def factor(self) -> float:
        """The Bayes factor by which this level multiplies the match odds."""
        return self.m / self.u


@dataclass(frozen=True)
class MatchModel:
    """Level probabilities keyed by (column, gamma), and the prior probability that two random records match."""

    levels: Mapping[tuple[str, int], LevelProbabilities]
    prior: float | None

    @classmethod
    def from_frame(
        cls, model_df: DataFrame, settings: LinkSettings, prior: float | None
    ) -> "MatchModel":
        """Load a model from a DataFrame with exactly one row per comparison level in ``settings``."""
        expected = sorted(
            (comp.column, gamma)
            for comp in settings.comparisons
            for gamma in range(comp.top + 1)
        )
        rows = model_df.take(len(expected) + 1)
        if sorted((row.comparison, row.gamma) for row in rows) != expected:
            raise ValueError(
                f"The model must have exactly one row for each of these levels: {expected}"
            )
        levels = {
            (row.comparison, row.gamma): LevelProbabilities(
                row.level_name, row.m_prob, row.u_prob
            )
            for row in rows
        }
        return cls(levels, prior)

    @classmethod
    def from_agreement_rate(
        cls, settings: LinkSettings, rate: float, prior: float | None
    ) -> "MatchModel":
        """Build an untrained model for exact-match, term-frequency comparisons, assuming matches agree at ``rate``."""
        levels = (
            LevelProbabilities("else", 1 - rate, 1.0),
            LevelProbabilities("equal", rate, 1.0),
        )
        return cls(
            {
                (comp.column, gamma): levels[gamma]
                for comp in settings.comparisons
                for gamma in (0, 1)
            },
            prior,
        )

    @property
    def prior_odds(self) -> float | None:
        """The prior as odds, or None if it is not strictly between 0 and 1, in which case no pair can be scored."""
        return (
            self.prior / (1 - self.prior)
            if self.prior is not None and 0 < self.prior < 1
            else None
        )

    def chances(self, comparison: Comparison) -> list[LevelProbabilities]:
        """Return the level probabilities of a comparison, ordered by gamma."""
        return [
            self.levels[comparison.column, gamma] for gamma in range(comparison.top + 1)
        ]

    def with_m(self, m_probs: Mapping[tuple[str, int], float]) -> "MatchModel":
        """Return a copy of the model with updated ``m`` probabilities for the given levels."""
        return replace(
            self,
            levels={
                key: replace(old, m=m_probs.get(key, old.m))
                for key, old in self.levels.items()
            },
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialise the model, with each level's match weight, to a DataFrame readable by :meth:`from_frame`."""
        rows = [
            (*key, level.name, level.m, level.u, log2(level.factor), self.prior)
            for key, level in self.levels.items()
        ]
        return create_literal_df(spark, rows, MODEL_SCHEMA)
