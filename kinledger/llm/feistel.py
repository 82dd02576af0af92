"""Keyed permutation of mixed-radix digit arrays, using an alternating Feistel network built as a column expression.

The even and odd positions form the two halves. Each round adds a pseudo-random number, derived with SHA-256 from
the key and the other half, to each digit of one half modulo its radix. The output therefore has the same radices as
the input, distinct inputs never collide, and subtracting in reverse order inverts it (Black and Rogaway, 2002).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    concat_ws,
    conv,
    lit,
    pmod,
    sha2,
    substring,
    transform,
    when,
)

from kinledger.llm.expressions import let

FEISTEL_ROUNDS = 10


def permute(
    digits: Column, radices: Column, key: Column, inverse: bool = False
) -> Column:
    """Apply the permutation for ``key``, or its inverse, to an array of at least two ``digits``."""

    def apply_round(state: Column, round_index: Column) -> Column:
        other_half = F.filter(state, lambda _, index: index % 2 != round_index % 2)
        message = concat_ws(
            "|", key, round_index, radices.cast("string"), other_half.cast("string")
        )

        def shift_digit(seed: Column, digit: Column, index: Column) -> Column:
            shift = conv(substring(sha2(concat(seed, index), 256), 1, 15), 16, 10).cast(
                "long"
            )
            shifted = pmod(digit - shift if inverse else digit + shift, radices[index])
            return when(index % 2 == round_index % 2, shifted).otherwise(digit)

        return let(
            sha2(message, 256),
            lambda seed: transform(state, lambda x, index: shift_digit(seed, x, index)),
        )

    round_indices = sorted(range(FEISTEL_ROUNDS), reverse=inverse)
    return aggregate(lit(round_indices), digits.cast("array<long>"), apply_round)
