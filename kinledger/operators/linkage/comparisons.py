"""Comparison levels and the gamma values (agreement levels) they assign to record pairs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    datediff,
    dayofmonth,
    month,
    when,
    year,
)

from kinledger.operators.frames import with_columns_evaluated_once

NULL_GAMMA = -1
SIMILARITY_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Level:
    """A fuzzy match predicate for two unequal values. ``in_python`` marks predicates that run outside the JVM."""

    holds: Callable[[Column, Column], Column]
    in_python: bool = False

    def on(self, transform: Callable[[Column], Column]) -> "Level":
        """Return a level that applies ``transform`` to both values before comparing them."""
        return Level(
            lambda left, right: self.holds(transform(left), transform(right)),
            self.in_python,
        )


def equal() -> Level:
    """Return an equality level, for comparing part of each value with :meth:`Level.on`."""
    return Level(lambda left, right: left == right)


def similarity_level(
    similarity: Callable[[Column, Column], Column], threshold: float
) -> Level:
    """Return a level that matches strings whose similarity is at least ``threshold``."""
    return Level(
        lambda left, right: similarity(left, right) >= threshold - SIMILARITY_TOLERANCE,
        in_python=True,
    )


def date_diff_level(max_days: int) -> Level:
    """Return a level that matches dates at most ``max_days`` apart."""
    return Level(lambda left, right: F.abs(datediff(left, right)) <= max_days)


def date_typo_level() -> Level:
    """Return a level that matches dates whose ISO strings differ by one substitution or adjacent transposition."""

    def is_typo(left: Column, right: Column) -> Column:
        # A single typo affects only one of year, month and day, which rules out most pairs before string conversion.
        differing_parts = sum(
            (part(left) != part(right)).cast("int")
            for part in (year, month, dayofmonth)
        )
        typo_pattern = r"\A(.*)(?:.(.*) \1.\2|(.)(.)(.*) \1\4\3\5)\z"
        return (differing_parts == 1) & concat_ws(" ", left, right).rlike(typo_pattern)

    return Level(is_typo)


@dataclass(frozen=True)
class Comparison:
    """Comparison levels for one column.

    An exact match gets the highest gamma, followed by the ``near`` levels (strictest first), then 0 for no match.
    With ``term_frequency``, agreement on a rare value weighs more than agreement on a common one.
    """

    column: str
    near: tuple[Level, ...] = ()
    term_frequency: bool = False

    @property
    def top(self) -> int:
        """The gamma value of an exact match."""
        return len(self.near) + 1

    @property
    def gamma_column(self) -> str:
        """The name of this comparison's gamma column in a DataFrame of pairs."""
        return f"gamma_{self.column}"

    def gamma(self, upper_bound: bool = False) -> Column:
        """Build the gamma expression. With ``upper_bound``, Python predicates are skipped and assumed to match."""
        left = col(f"{self.column}_l")
        right = col(f"{self.column}_r")
        gamma_expr = when(left.isNull() | right.isNull(), NULL_GAMMA).when(
            left == right, self.top
        )
        for offset, level in enumerate(self.near, start=1):
            if upper_bound and level.in_python:
                return gamma_expr.otherwise(self.top - offset)
            gamma_expr = gamma_expr.when(level.holds(left, right), self.top - offset)
        return gamma_expr.otherwise(0)


def with_gammas(pairs: DataFrame, comparisons: Sequence[Comparison]) -> DataFrame:
    """Add a gamma column per comparison. All similarities for a pair are computed in one round trip to Python."""
    return with_columns_evaluated_once(
        pairs,
        **{comparison.gamma_column: comparison.gamma() for comparison in comparisons},
    )
