"""Parsing and validation of delivered person CSV files, provided as one row per line of text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, from_csv, greatest, length, when

from kinledger.functions.csv_text import has_field_count
from kinledger.functions.text import null_if_empty, strip_white_space
from kinledger.operators.frames import with_columns_evaluated_once
from kinledger.operators.keyed import first_per_key

# The raw table's columns in CSV field order, and the maximum length of each text column.
PERSON_COLUMNS = [
    "unique_id",
    "first_name",
    "surname",
    "dob",
    "city",
    "email",
    "cluster_label",
]
TEXT_LIMITS = {"first_name": 100, "surname": 100, "city": 100, "email": 200}

DELIVERY_ORDER = ["delivered_at", "file_name", "line_no"]

_LINE_SCHEMA = ", ".join(f"{name} string" for name in PERSON_COLUMNS)
_RFC_4180_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse non-header, non-empty lines into typed columns. Invalid lines get a ``reason`` and keep their raw text."""
    data_lines = lines.filter((col("line_no") != 1) & (col("line_text") != ""))
    is_well_formed = has_field_count(col("line_text"), len(PERSON_COLUMNS))
    parsed = with_columns_evaluated_once(
        data_lines,
        field=when(
            is_well_formed, from_csv("line_text", _LINE_SCHEMA, _RFC_4180_OPTIONS)
        ),
    )

    fields = col("field")
    typed = parsed.withColumns(
        {
            "unique_id": _parse_integer(fields["unique_id"]),
            "dob": _day(fields["dob"]),
            "cluster_label": _parse_integer(fields["cluster_label"]),
            **{
                name: null_if_empty(strip_white_space(fields[name]))
                for name in TEXT_LIMITS
            },
        }
    )
    reason = (
        when(fields.isNull(), "field_count")
        .when(col("unique_id").isNull(), "unique_id")
        .when((fields["dob"] != "") & col("dob").isNull(), "dob")
        .when(
            (fields["cluster_label"] != "") & col("cluster_label").isNull(), "cluster"
        )
        .when(
            greatest(*(length(name) - limit for name, limit in TEXT_LIMITS.items()))
            > 0,
            "too_long",
        )
    )
    validated = typed.select(
        *DELIVERY_ORDER, "line_text", reason.alias("reason"), *PERSON_COLUMNS
    )
    return validated.withColumn(
        "line_text", when(col("reason").isNotNull(), col("line_text"))
    )


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with the rejection reason."""
    return parsed.filter(col("reason").isNotNull()).select(
        "file_name", "line_no", "reason", "line_text"
    )


def get_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the records that passed validation, with their delivery metadata."""
    return parsed.filter(col("reason").isNull()).select(
        *PERSON_COLUMNS, *DELIVERY_ORDER
    )


def get_rejected_files(parsed: DataFrame) -> DataFrame:
    """Return each file that has invalid lines, with its first invalid line and the invalid line count."""
    return first_per_key(
        bad_lines(parsed), ["file_name"], ["line_no"], count("*").alias("bad_lines")
    )


def get_earliest_records(records: DataFrame) -> DataFrame:
    """Deduplicate by ``unique_id``, keeping the earliest delivered record."""
    return first_per_key(records, ["unique_id"], DELIVERY_ORDER)


def get_new_records(records: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the earliest delivered record for each id not in ``existing``, with its ``source_file``."""
    new_records = get_earliest_records(records).join(
        existing.select("unique_id"), "unique_id", "left_anti"
    )
    return new_records.select(*PERSON_COLUMNS, col("file_name").alias("source_file"))


def _parse_integer(field: Column) -> Column:
    digits = strip_white_space(field)
    return when(digits.rlike(r"\A[+-]?[0-9]{1,18}\z"), digits.try_cast("bigint"))


def _day(field: Column) -> Column:
    return when(
        field.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), field.try_cast("date")
    )
