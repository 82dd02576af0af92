"""Tests comparing column expressions with pure Python reference implementations."""

import json
from datetime import date, datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from kinledger.functions import clock, lsn
from kinledger.functions.counting import count_unordered_pairs
from kinledger.functions.csv_text import csv_record
from kinledger.functions.payloads import is_json, parse_json_fields
from kinledger.functions.similarity import PREFIX_WEIGHT, jaro_winkler_similarities
from kinledger.operators.frames import create_literal_df
from kinledger.operators.persons.deliveries import get_valid_records, parse_lines
from tests import plain_linkage
from tests.support import lsn_text, to_tuples

spark_hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate_columns(spark, values, data_type, *columns):
    """Evaluate ``columns`` on a DataFrame whose column ``x`` contains ``values``."""
    return to_tuples(
        create_literal_df(
            spark, [(value,) for value in values], f"x {data_type}"
        ).select(*columns)
    )


@spark_hypothesis_settings
@given(st.lists(st.integers(0, 2**64 - 1), min_size=20))
def test_lsn_positions_preserve_order_and_round_trip(spark, numbers):
    numbers = sorted([*numbers, 0, 2**32 - 1, 2**32, 2**63 - 1, 2**63, 2**64 - 1])
    position = lsn.lsn_to_position("x")
    exprs = (
        position,
        lsn.position_to_lsn(position),
        lsn.position_to_unsigned(position),
        lsn.format_sortable_lsn(position),
    )
    assert evaluate_columns(spark, map(lsn_text, numbers), "string", *exprs) == [
        (number - 2**63, lsn_text(number), number, f"{number:016X}")
        for number in numbers
    ]


@spark_hypothesis_settings
@given(st.lists(st.datetimes(), min_size=20))
def test_timestamp_truncation_and_formatting_ignore_session_timezone(spark, timestamps):
    timestamps += [
        datetime(2025, 3, 9, 2, 34, 59, 120000),
        datetime(2025, 3, 11, 10, 5),
        datetime(1969, 12, 31, 23, 59),
    ]
    ts_col = col("x")
    exprs = (
        clock.window_start(ts_col, 5),
        clock.format_timestamp_micros(ts_col),
        clock.format_folder_timestamp(ts_col),
    )
    assert evaluate_columns(spark, timestamps, "timestamp_ntz", *exprs) == [
        (
            ts.replace(minute=ts.minute // 5 * 5, second=0, microsecond=0),
            ts.isoformat(timespec="microseconds"),
            ts.isoformat(timespec="seconds").replace(":", "-"),
        )
        for ts in timestamps
    ]


def test_age_counts_completed_years_for_past_and_future_dates(spark):
    expected_ages = {
        date(2000, 2, 28): 26,
        date(2000, 2, 29): 25,
        date(2027, 2, 27): 0,
        date(2028, 2, 29): -2,
        None: None,
    }
    age = clock.age_in_years(col("x"), lit(date(2026, 2, 28)))
    assert (
        dict(evaluate_columns(spark, expected_ages, "date", "x", age)) == expected_ages
    )


def test_pair_count_of_four_billion_does_not_overflow(spark):
    counts = [0, 1, 2, 7, 4_000_000_000, 4_000_000_001]
    assert evaluate_columns(
        spark, counts, "bigint", count_unordered_pairs(col("x"))
    ) == [(n * (n - 1) // 2,) for n in counts]


def test_only_valid_json_is_parsed(spark):
    # Synthetic, deliberately malformed payloads: every prefix of a valid one, and valid ones with trailing characters.
    valid_payload = '{"a":"x\\"}\\u00e9","b":-12,"c":true,"d":null,"e":""}'
    payloads = [valid_payload[:end] for end in range(len(valid_payload) + 1)]
    payloads += [
        valid_payload + suffix for suffix in (" ", "}", "]", ",{}", ',"x"]', "x", ",")
    ]
    payloads += [
        "{}",
        "[]",
        "[{}]",
        "1",
        "1,2",
        '""',
        "null",
        "{'a':1}",
        '{"a":01}',
        '{"a":1,}',
        '{"a":"\t"}',
        "{a:1}",
    ]

    def reference_parse(payload: str) -> tuple:
        try:
            parsed = json.loads(payload)
        except ValueError:
            return False, None
        if not isinstance(parsed, dict):
            return True, None
        return True, [
            (key, value if isinstance(value, str | None) else json.dumps(value))
            for key, value in parsed.items()
        ]

    assert evaluate_columns(
        spark, payloads, "string", is_json(col("x")), parse_json_fields(col("x"))
    ) == list(map(reference_parse, payloads))


@spark_hypothesis_settings
@given(
    st.lists(
        st.tuples(*[st.text('a",\\#\x00\xe9', min_size=1, max_size=5)] * 4),
        min_size=100,
    )
)
def test_csv_fields_with_special_characters_round_trip(spark, people):
    csv_rows = [
        ["1", first_name, surname, None, city, email, ""]
        for first_name, surname, city, email in people
    ]
    schema = "file_name string, line_no bigint, delivered_at date, cells array<string>"
    lines_df = create_literal_df(
        spark, [("f", 2, None, cells) for cells in csv_rows], schema
    )
    records_df = get_valid_records(
        parse_lines(lines_df.withColumn("line_text", csv_record(col("cells"))))
    )
    assert (
        to_tuples(records_df.select("first_name", "surname", "city", "email")) == people
    )


def test_similarities_match_published_values():
    left = pa.array(["martha", "dixon", "dwayne", None])
    right = pa.array(["marhta", "dicksonx", "duane", "a"])
    assert jaro_winkler_similarities(left, right, 0).to_pylist() == pytest.approx(
        [0.944, 0.767, 0.822, None], abs=1e-3
    )
    assert jaro_winkler_similarities(
        left, right, PREFIX_WEIGHT
    ).to_pylist() == pytest.approx([0.961, 0.813, 0.84, None], abs=1e-3)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            *[
                st.text("abc\x00\U0002000b", max_size=12)
                | st.text("abcdefgh", min_size=60)
            ]
            * 2
        )
    )
)
def test_batched_similarities_match_scalar_reference(pairs):
    left, right = (
        pa.array([pair[side] for pair in pairs], pa.string()) for side in (0, 1)
    )
    for weight, reference_fn in (
        (0, plain_linkage.jaro),
        (PREFIX_WEIGHT, plain_linkage.jaro_winkler),
    ):
        expected = [reference_fn(*pair) for pair in pairs]
        assert jaro_winkler_similarities(
            left, right, weight
        ).to_pylist() == pytest.approx(expected, abs=1e-12)
