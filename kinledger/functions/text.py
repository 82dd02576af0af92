"""String cleaning and normalisation for names, places and addresses."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    initcap,
    lit,
    lower,
    pandas_udf,
    split,
    substring_index,
    transform,
    trim,
    when,
)
from pyspark.sql.types import StringType

# Code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# ASCII transliterations of uppercase Latin letters that have no Unicode decomposition.
_ASCII_TRANSLITERATION = str.maketrans(
    {"Æ": "AE", "Ð": "D", "Ø": "O", "Þ": "TH", "Đ": "D", "Ł": "L", "Œ": "OE"}
)


def null_if_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return when(text != "", text)


def empty_if_null(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def strip_white_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` removes only U+0020."""
    return btrim(text, lit(WHITE_SPACE))


def normalise_for_matching(text: Column) -> Column:
    """Normalise text for record linkage: trim spaces, lowercase, and replace empty strings with null."""
    return lower(null_if_empty(trim(text)))


def email_user(email: Column) -> Column:
    """Return the local part before the first ``@`` (the whole string if there is none), or null if it is empty."""
    return null_if_empty(substring_index(email, "@", 1))


@pandas_udf(StringType())
def composed_form(text: pd.Series) -> pd.Series:
    """Normalise text to Unicode NFC so that each accented letter has a single representation."""
    return text.str.normalize("NFC")


@pandas_udf(StringType())
def plain_letters(text: pd.Series) -> pd.Series:
    """Uppercase the text, strip accents and keep only A-Z. Non-Latin scripts produce an empty string."""
    return (
        text.str.upper()
        .str.normalize("NFKD")
        .str.translate(_ASCII_TRANSLITERATION)
        .str.replace("[^A-Z]", "", regex=True)
    )


def capitalise_words(text: Column) -> Column:
    """Capitalise the first letter of each word and the letter after each hyphen or apostrophe."""
    return array_join(
        transform(split(text, "(?<=[-'\N{RIGHT SINGLE QUOTATION MARK}])"), initcap), ""
    )
