"""Cleanse, conform and enrich staged records for the core models. None of these steps causes a shuffle."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_replace,
    soundex,
    substring_index,
    trim,
    upper,
    when,
)

from kinledger.functions.clock import age_in_years
from kinledger.functions.text import (
    capitalise_words,
    composed_form,
    null_if_empty,
    plain_letters,
)
from kinledger.operators.frames import with_columns_evaluated_once

# Placeholders that source systems use for missing values.
PLACEHOLDER_TEXTS = ("-", "?", "n/a", "none", "unknown")
PLACEHOLDER_BIRTH_DATE = date(1900, 1, 1)

# Age band labels, keyed by inclusive lower bound.
AGE_BANDS = {0: "0-17", 18: "18-29", 30: "30-44", 45: "45-64", 65: "65+"}

_NAME_COLUMNS = ("first_name", "surname", "city")
_ATTRIBUTES = ("first_name", "surname", "dob", "city", "email")
_EMAIL_PATTERN = r"\A[^@ ]+@[^@ .]+(?:\.[^@ .]+)++\z"


def build_conformed_records(staged: DataFrame, today: date) -> DataFrame:
    """Cleanse, conform and enrich staged records."""
    return enrich(conform(cleanse(staged, today)), today)


def cleanse(staged: DataFrame, today: date) -> DataFrame:
    """Repair fixable values, set invalid ones to null, and record both in ``quality_issues``."""
    cleaned = with_columns_evaluated_once(
        staged,
        **{
            f"tidy_{name}": _clean_text(col(name)) for name in (*_NAME_COLUMNS, "email")
        },
    )
    email, dob = col("tidy_email"), col("dob")
    repaired_email = when(email.contains("@"), email).otherwise(
        regexp_replace(email, r" at | ?[(\[]at[)\]] ?", "@")
    )
    is_valid_email = repaired_email.rlike(_EMAIL_PATTERN)
    issues = {
        "name_missing": col("tidy_first_name").isNull() | col("tidy_surname").isNull(),
        "dob_placeholder": dob == PLACEHOLDER_BIRTH_DATE,
        "dob_in_future": dob > today,
        "email_mended": is_valid_email & (repaired_email != email),
        "email_invalid": ~is_valid_email,
    }
    return cleaned.withColumns(
        {
            **{name: col(f"tidy_{name}") for name in _NAME_COLUMNS},
            "dob": when(~issues["dob_placeholder"] & ~issues["dob_in_future"], dob),
            "email": when(is_valid_email, repaired_email),
            "quality_issues": concat_ws(
                ",", *(when(condition, issue) for issue, condition in issues.items())
            ),
        }
    ).select(*staged.columns, "quality_issues")


def conform(cleansed: DataFrame) -> DataFrame:
    """Capitalise names and cities, and add a ``city_code`` with case and punctuation normalised."""
    city_code = btrim(
        regexp_replace(upper("city"), r"[^\p{L}\p{M}\p{N}]+", "_"), lit("_")
    )
    capitalised = {name: capitalise_words(col(name)) for name in _NAME_COLUMNS}
    return cleansed.withColumns({**capitalised, "city_code": null_if_empty(city_code)})


def enrich(conformed: DataFrame, today: date) -> DataFrame:
    """Add the derived columns used by reports and blocking rules."""
    age = age_in_years(col("dob"), lit(today))
    return conformed.withColumns(
        {
            "full_name": null_if_empty(concat_ws(" ", "first_name", "surname")),
            "age": age,
            "age_band": coalesce(
                *(
                    when(age >= min_age, band)
                    for min_age, band in reversed(AGE_BANDS.items())
                )
            ),
            "email_domain": substring_index("email", "@", -1),
            "surname_sound": soundex(null_if_empty(plain_letters("surname"))),
            "completeness": sum(
                col(name).isNotNull().cast("int") for name in _ATTRIBUTES
            )
            / len(_ATTRIBUTES),
        }
    )


def _clean_text(text: Column) -> Column:
    trimmed = trim(regexp_replace(text, r"\p{IsWhite_Space}+", " "))
    return composed_form(when(~trimmed.isin("", *PLACEHOLDER_TEXTS), trimmed))
