"""Lossless sub-blocking for high-frequency values.

Agreement on a value shared by a third of all records is weak evidence. If a block's values are so weak that
its pairs miss the threshold however *similar* their other values are, then every qualifying pair must be
*equal* in an additional column. The block can then be split recursively into sub-blocks on each additional
column, which avoids generating its quadratic number of pairs. The decision to split depends only on the values
that the block's records share, so blocking keys can be computed independently for each record.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from math import prod

from pyspark.sql import Column
from pyspark.sql.functions import lit, when, xxhash64

from kinledger.operators.frames import all_not_null
from kinledger.operators.linkage.settings import Rule

# Stop splitting blocks once there are this many column combinations.
MOST_KEYS = 32


@dataclass(frozen=True)
class AgreementGain:
    """Odds gain of an exact match over the best other outcome: per record (``own``) and its lower bound (``least``)."""

    own: Column
    least: float


def may_have_insufficient_gain(
    columns: Iterable[str], gains: Mapping[str, AgreementGain], required_gain: float
) -> bool:
    """Return whether an exact match on ``columns`` could gain less than ``required_gain`` for very frequent values."""
    return prod(gains[name].least for name in columns if name in gains) < required_gain


def build_sufficient_keys(
    rules: Sequence[Rule], gains: Mapping[str, AgreementGain], required_gain: float
) -> list[Column]:
    """Build blocking keys such that any pair that satisfies a rule and reaches ``required_gain`` shares a key.

    There is one key per column combination. It is null for records that do not need it.
    """
    combinations = list(dict.fromkeys(map(frozenset, rules)))
    is_sufficient: dict[frozenset[str], Column] = {}
    while len(is_sufficient) < len(combinations):
        columns = combinations[len(is_sufficient)]
        if len(combinations) < MOST_KEYS and may_have_insufficient_gain(
            columns, gains, required_gain
        ):
            record_gains = (gain.own for name, gain in gains.items() if name in columns)
            is_sufficient[columns] = prod(record_gains, start=lit(1.0)) >= required_gain
            combinations += [
                superset
                for name in gains
                if (superset := columns | {name}) not in combinations
            ]
        else:
            is_sufficient[columns] = lit(True)

    def build_key(columns: frozenset[str]) -> Column:
        is_minimal = all_not_null(sorted(columns)) & is_sufficient[columns]
        for subset in (columns - {name} for name in sorted(columns)):
            if subset in is_sufficient:
                is_minimal &= ~is_sufficient[subset]
        return when(is_minimal, xxhash64(*sorted(columns)))

    return [build_key(columns) for columns in combinations]
