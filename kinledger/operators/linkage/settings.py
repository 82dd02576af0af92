"""Linkage configuration: the id column, blocking rules and comparisons."""

from dataclasses import dataclass

from kinledger.functions.similarity import jaro, jaro_winkler
from kinledger.functions.text import email_user
from kinledger.operators.linkage.comparisons import (
    Comparison,
    equal,
    date_typo_level,
    similarity_level,
    date_diff_level,
)

type Rule = tuple[str, ...]


@dataclass(frozen=True)
class LinkSettings:
    """Configuration for one linkage task. A rule is a tuple of columns that must all be equal and non-null.

    Attributes:
        id_column: unique record identifier, of any orderable type.
        blocking_rules: a pair is a candidate if it satisfies any of these rules.
        comparisons: the column comparisons used to score a pair.
        training_rules: each rule selects the pairs for one expectation-maximisation session.
        prior_rule: a deterministic rule, assumed to have perfect precision and a recall of ``prior_recall``.
        min_weight: scored pairs below this match weight are dropped.
    """

    id_column: str
    blocking_rules: tuple[Rule, ...]
    comparisons: tuple[Comparison, ...]
    training_rules: tuple[Rule, ...] = ()
    prior_rule: Rule = ("first_name", "surname")
    prior_recall: float = 0.7
    min_weight: float = -10.0

    @property
    def columns(self) -> list[str]:
        """All columns referenced by a comparison or a rule."""
        rule_columns = [
            name
            for rule in (*self.blocking_rules, *self.training_rules, self.prior_rule)
            for name in rule
        ]
        return list(
            dict.fromkeys(
                [comparison.column for comparison in self.comparisons] + rule_columns
            )
        )

    @property
    def frequency_columns(self) -> list[str]:
        """The columns that use term frequency adjustment."""
        return [
            comparison.column
            for comparison in self.comparisons
            if comparison.term_frequency
        ]

    @property
    def gamma_columns(self) -> list[str]:
        """The names of the gamma (comparison level) columns in a DataFrame of compared pairs."""
        return [comparison.gamma_column for comparison in self.comparisons]


# The blocking rules, similarity thresholds and date tolerances (a month, a year, ten years) for person records.
PERSON_LINKAGE = LinkSettings(
    id_column="unique_id",
    blocking_rules=(
        ("first_name", "surname"),
        ("surname", "dob"),
        ("email",),
        ("first_name", "city"),
    ),
    comparisons=(
        Comparison(
            "first_name",
            (similarity_level(jaro_winkler, 0.9), similarity_level(jaro_winkler, 0.8)),
            term_frequency=True,
        ),
        Comparison(
            "surname",
            (similarity_level(jaro, 0.9), similarity_level(jaro, 0.7)),
            term_frequency=True,
        ),
        Comparison(
            "dob",
            (
                date_typo_level(),
                date_diff_level(30),
                date_diff_level(365),
                date_diff_level(3652),
            ),
        ),
        Comparison("city", term_frequency=True),
        Comparison(
            "email",
            (
                equal().on(email_user),
                similarity_level(jaro_winkler, 0.88),
                similarity_level(jaro_winkler, 0.88).on(email_user),
            ),
        ),
    ),
    training_rules=(("first_name", "dob"), ("email",)),
)

# Historical records have free-text birth dates and no email, and use exact-match comparisons only.
HISTORICAL_LINKAGE = LinkSettings(
    id_column="unique_id",
    blocking_rules=(("first_name", "surname"), ("surname", "dob"), ("postcode_fake",)),
    comparisons=tuple(
        Comparison(column, term_frequency=True)
        for column in ("first_name", "surname", "dob", "birth_place", "postcode_fake")
    ),
)
