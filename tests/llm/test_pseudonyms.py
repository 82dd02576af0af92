"""Pseudonyms: valid, linked, one to one and reversible. All personal data and the secret are made up for the test."""

import re
from datetime import date, datetime, timedelta
from ipaddress import ip_address

import pytest
from pyspark.sql.functions import expr, lit

from kinledger.llm import jobs
from kinledger.llm.feistel import permute
from kinledger.llm.pseudonyms import pseudonymise
from tests.llm.corpus import EDGE_CASE_ROWS, documents, get_physical_plan, prose
from tests.support import assert_same_rows, configured, to_tuples

SECRET = "made up for the test"
PII_VALUES = {
    "email": ["Jane.Doe42@mail.example.com", "z\xe9\xdf+tag@example.org"],
    "card": [
        "4111111111111111",
        "5500-0000-0000-0004",
        "3782 822463 10005",
        "1234567812345678",
    ],
    "iban": ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"],
    "ssn": ["123-45-6789", "667-01-0001", "899-99-9999"],
    "ip": ["192.0.2.15", "255.255.255.255"],
    "ipv6": [
        "2001:0db8:85a3:0000:0000:8a2e:0370:7334",
        "2001:db8::8a2e:7",
        "2001:DB8::8A2E:7",
        "fe80::1ff:fe23:4567",
    ],
    "date": [
        *(
            "1984-02-29",
            "29.02.1984",
            "02/29/1984",
            "February 29, 1984",
            "29 February 1984",
            "29-02-1984",
        ),
        "2099/12/31",
    ],
    "day_first_date": ["25/12/1984", "29/02/2000", "13/01/1900", "31/12/2099"],
    "phone": ["+1 (415) 555-0100", "415.555.0100", "+44 20 7946 0958", "+4930901820"],
}
NON_PII_TEXTS = [
    "Version 1.2.3.4.5 of 2024, pi is 3.1415926535897932 and 256.1.1.1 is no address.",
    "2023-02-29, 1500-02-29, 31.04.2020, 13/13/2020 and 1899-12-31 are no days that count.",
    "000-12-3456, 666-12-3456, 1700000000000, DE00 3704 0044 0532 0130 00 and ab4111111111111111 or a@b.",
    "29/02/1900, 31/04/2020, 31-04-2020 and 25/12/2100 are none either, nor 2019::2020 or 2024:10:30:15 an address.",
    "9" * 50_000,
    "a" * 50_000 + " 1",
]


@pytest.fixture(scope="module")
def new(spark) -> dict[str, str]:
    """Map each PII value to its pseudonym."""
    cases = [
        (pii_type, value) for pii_type, values in PII_VALUES.items() for value in values
    ]
    docs_df = documents(
        spark,
        [(n, f"({value}), again:\n{value}.") for n, (_, value) in enumerate(cases)],
    )
    pseudonyms = {}
    for row in pseudonymise(docs_df, SECRET).collect():
        (pii_type, value), pseudonym = cases[row.doc_id], row.replacements[0].value
        assert (
            row.replacements == [(pii_type, pseudonym)] * 2
            and row.text == f"({pseudonym}), again:\n{pseudonym}."
        )
        pseudonyms[value] = pseudonym
    return pseudonyms


def luhn_checksum(number: str) -> int:
    digits = map(int, reversed(re.findall(r"\d", number)))
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(digits)
        )
        % 10
    )


def test_pseudonyms_change_values_and_preserve_format(new):
    def to_format_mask(value: str) -> str:
        return "".join(
            "9" if x.isdigit() else "A" if x.isupper() else "a" if x.islower() else x
            for x in value
        )

    for value, pseudonym in new.items():
        assert pseudonym != value and (
            to_format_mask(pseudonym) == to_format_mask(value) or "February" in value
        )


def test_pseudonyms_are_valid(new):
    assert [luhn_checksum(new[card]) for card in PII_VALUES["card"]] == [
        0,
        0,
        0,
        luhn_checksum("1234567812345678"),
    ]
    for iban in (new[value].replace(" ", "") for value in PII_VALUES["iban"]):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    assert all(
        ip_address(new[address]) for address in PII_VALUES["ip"] + PII_VALUES["ipv6"]
    )
    assert all(
        datetime.strptime(new[value], "%d/%m/%Y").day > 12
        for value in PII_VALUES["day_first_date"]
    )


def test_pseudonyms_are_consistent_across_formats(new):
    formats = ("%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%B %d, %Y", "%d %B %Y", "%d-%m-%Y")
    (parsed_date,) = {
        datetime.strptime(new[value], fmt).date()
        for value, fmt in zip(PII_VALUES["date"], formats)
    }
    assert date(1900, 1, 1) <= parsed_date <= date(2099, 12, 31)
    assert re.findall(r"\d", new["+1 (415) 555-0100"]) == [
        "1",
        *re.findall(r"\d", new["415.555.0100"]),
    ]
    assert new["2001:DB8::8A2E:7"] == new["2001:db8::8a2e:7"].upper()


def test_day_first_and_month_first_dates_do_not_collide(spark):
    days = [date(2000, 1, 1) + timedelta(n) for n in range(366)]
    values = sorted(
        {day.strftime(fmt) for day in days for fmt in ("%d/%m/%Y", "%m/%d/%Y")}
    )
    result = pseudonymise(documents(spark, [(1, ", ".join(values))]), SECRET).first()
    assert result.n_replaced == len(set(result.text.split(", "))) == len(values)


def test_feistel_network_is_an_invertible_keyed_permutation(spark):
    digits = expr("array(id % 3, id div 3 % 10, id div 30)")
    radices = lit([3, 10, 7])
    permuted = [permute(digits, radices, lit(key)) for key in "ab"]
    rows = to_tuples(
        spark.range(210).select(
            digits, *permuted, permute(permuted[0], radices, lit("a"), inverse=True)
        )
    )
    inputs, outputs_a, outputs_b, restored = map(list, zip(*rows, strict=True))
    assert (
        sorted(outputs_a) == sorted(outputs_b) == sorted(inputs) and restored == inputs
    )
    assert sum(len({*map(tuple, row[:3])}) < 3 for row in rows) < 12


def test_texts_without_valid_pii_are_unchanged(spark):
    rows = [*EDGE_CASE_ROWS, *enumerate(NON_PII_TEXTS)]
    assert_same_rows(
        pseudonymise(documents(spark, rows), SECRET), [(*row, 0, []) for row in rows]
    )
    assert pseudonymise(documents(spark, []), SECRET).isEmpty()


def test_long_text_round_trips_with_same_secret(spark):
    values = [value for values in PII_VALUES.values() for value in values] * 20
    text = (
        "; ".join(f"{prose(n, 200)} {value}" for n, value in enumerate(values))
        + " on 2020-05-17T10:00"
    )
    result = pseudonymise(documents(spark, [(1, text)]), SECRET).first()
    assert result.n_replaced == len(values) + 1 and not any(
        value in result.text for value in values
    )
    assert (
        pseudonymise(documents(spark, [(1, result.text)]), SECRET, restore=True)
        .first()
        .text
        == text
    )


def test_job_uses_session_secret_and_avoids_python_udfs_and_shuffles(
    spark, sample, capsys, caplog
):
    with configured(spark, {jobs.SECRET_CONFIG_KEY: SECRET}):
        result_df = jobs.pseudonymise_documents(spark, sample.path)
    assert not caplog.text and not re.search(
        "Python|Arrow|Pandas|Exchange", get_physical_plan(result_df, capsys)
    )
    texts = dict(to_tuples(result_df.select("doc_id", "text")))
    for doc in sample.rows("documents"):
        pii = re.findall(
            r"\S+@\S+|\d{16}|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+", doc.text
        )
        assert (texts[doc.doc_id] == doc.text) == (not pii) and not any(
            x in texts[doc.doc_id] for x in pii
        )
    assert (
        jobs.get_pseudonym_secret(spark) != SECRET and "anyone can undo" in caplog.text
    )
