"""Format-preserving pseudonyms for personal data, in built-in functions only.

Candidates are found by one regular expression and validated by checksums, ranges or the calendar. A valid value
is permuted, under a secret key, among the valid values of its format. So the text still reads naturally, equal
values get equal pseudonyms in every document without any lookup table or shuffle, and different values stay
different. Whoever has the secret can undo it; a hash of the secret is part of the plan, so guard plans and event
logs as well.
"""

from collections.abc import Callable
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
)

from kinledger.llm.expressions import interleave, let
from kinledger.llm.feistel import permute
from kinledger.llm.personal_formats import PII_FORMATS, PiiFormat

# A value is no part of a longer word or dotted number, though a time may follow a date after a T.
_CANDIDATE_PATTERN = (
    r"(?<![A-Za-z0-9])(?<!\d\.)"
    f"(?:{'|'.join(each.pattern for each in PII_FORMATS)})"
    r"(?:(?![A-Za-z0-9]|\.\d)|(?=T\d))"
)


def pseudonymise(
    docs: DataFrame,
    secret: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    restore: bool = False,
) -> DataFrame:
    """Replace e-mail and IP addresses, dates, and card, bank, social security and phone numbers; or ``restore`` them.

    Returns for every row ``doc_id``, the new ``text``, ``n_replaced`` and the ``replacements`` in order, each with
    its ``kind`` and new ``value``. Whole texts are searched, and one without any valid value is unchanged, be it
    null or empty. Ids pass through as they are, and repeated rows are rewritten alike.
    """
    rewritten = docs.select(
        col(id_column).alias("doc_id"),
        _replace_pii(text_column, secret, restore).alias("new"),
    )
    return rewritten.select(
        "doc_id",
        "new.text",
        size("new.replacements").alias("n_replaced"),
        "new.replacements",
    )


def pseudonymise_text(text: Column | str, secret: str) -> Column:
    """The new text of :func:`pseudonymise` alone."""
    return _replace_pii(text, secret, restore=False)["text"]


def _replace_pii(text: Column | str, secret: str, restore: bool) -> Column:
    if not secret:
        raise ValueError("Pseudonyms need a secret.")
    text = col(text) if isinstance(text, str) else text
    key = lit(sha256(secret.encode()).hexdigest())

    def assembled(replacements: Column) -> Column:
        new_text = interleave(split(text, _CANDIDATE_PATTERN), replacements["value"])
        return struct(
            when(size(replacements) > 0, new_text).otherwise(text).alias("text"),
            F.filter(replacements, lambda each: each["kind"].isNotNull()).alias(
                "replacements"
            ),
        )

    # Every format has a digit or an @, which is far quicker to look for.
    searched = when(text.rlike(r"[\d@]"), text).otherwise("")
    candidates = regexp_extract_all(searched, lit(_CANDIDATE_PATTERN), 0)
    return let(
        transform(candidates, lambda value: _build_replacement(value, key, restore)),
        assembled,
    )


def _build_replacement(value: Column, key: Column, restore: bool) -> Column:
    """A candidate's ``kind`` and new ``value``; no kind and the old value if it is not valid."""
    kinds = [
        when(
            value.rlike(f"^(?:{each.pattern})$"), when(each.is_valid(value), each.kind)
        )
        for each in PII_FORMATS
    ]

    def of_kind(kind: Column) -> Column:
        def by_format(part: Callable[[PiiFormat], Column]) -> Column:
            return coalesce(
                *(when(kind == each.kind, part(each)) for each in PII_FORMATS)
            )

        digits = by_format(lambda each: each.digits(value))
        radices = by_format(lambda each: each.radices(value))
        permuted = let(
            radices, lambda bound: permute(digits, bound, concat(key, kind), restore)
        ).cast("array<int>")
        written = let(
            permuted,
            lambda new_digits: by_format(lambda each: each.written(value, new_digits)),
        )
        return struct(
            kind.alias("kind"),
            when(kind.isNull(), value).otherwise(written).alias("value"),
        )

    return let(coalesce(*kinds), of_kind)
