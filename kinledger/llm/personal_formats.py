"""PII formats: how each type is detected, validated, encoded as digits and formatted back into a string."""

from abc import ABC, abstractmethod
from datetime import date, timedelta
from string import ascii_lowercase, ascii_uppercase, digits as decimal_digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_min,
    array_position,
    array_repeat,
    call_function,
    coalesce,
    concat,
    conv,
    date_add,
    datediff,
    element_at,
    expr,
    floor,
    format_string,
    least,
    length,
    lit,
    overlay,
    pmod,
    regexp_count,
    regexp_extract_all,
    reverse,
    size,
    split,
    substr,
    substring,
    transform,
    try_to_timestamp,
    when,
    zip_with,
)

from kinledger.llm.expressions import interleave, let


class PiiFormat(ABC):
    """Base class for a ``kind`` of PII, detected by ``pattern``, a Java regex without capturing groups."""

    kind: str
    pattern: str

    def is_valid(self, value: Column) -> Column:
        """Return whether a candidate passes the checks that the regex cannot express."""
        return lit(True)

    @abstractmethod
    def digits(self, value: Column) -> Column:
        """Encode the identifying part of a value as an array of integers."""

    def radices(self, value: Column) -> Column:
        """Return the radix (number of possible values) of each digit."""
        return array_repeat(lit(10), size(self.digits(value)))

    @abstractmethod
    def written(self, value: Column, digits: Column) -> Column:
        """Format ``digits`` as a valid value with the same layout as ``value``."""


class AlphabetFormat(PiiFormat):
    """Base class for formats that replace each character within its own alphabet, wherever ``context`` matches."""

    alphabets: tuple[str, ...]
    context: str
    fewest_letters = 1

    def is_valid(self, value: Column) -> Column:
        return size(self._letters(value)) >= self.fewest_letters

    def digits(self, value: Column) -> Column:
        return transform(
            self._letters(value),
            lambda char: F.position(char, self._alphabet(char)) - 1,
        )

    def radices(self, value: Column) -> Column:
        return transform(
            self._letters(value), lambda char: length(self._alphabet(char))
        )

    def written(self, value: Column, digits: Column) -> Column:
        alphabets = transform(self._letters(value), self._alphabet)
        chars = zip_with(
            alphabets,
            digits,
            lambda alphabet, digit: substr(alphabet, digit + 1, lit(1)),
        )
        return interleave(split(value, self._changing()), chars)

    def _changing(self) -> str:
        return f"[{''.join(self.alphabets)}]{self.context}"

    def _letters(self, value: Column) -> Column:
        return regexp_extract_all(value, lit(self._changing()), 0)

    def _alphabet(self, char: Column) -> Column:
        return F.filter(
            lit(list(self.alphabets)), lambda alphabet: alphabet.contains(char)
        )[0]


class Email(AlphabetFormat):
    """Email address. Replaces letters and digits in the local part; preserves non-Latin scripts and the domain."""

    kind = "email"
    pattern = r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}"
    _ACCENTED = "".join(char for char in map(chr, range(0xDF, 0x100)) if char.isalpha())
    alphabets = (decimal_digits, ascii_lowercase, ascii_uppercase, _ACCENTED)
    context = "(?=.*@)"


class Ipv6Address(AlphabetFormat):
    """Global or link-local IPv6 address, full or compressed. Preserves the first group, which identifies the scope."""

    kind = "ipv6"
    _GROUP = r"(?::\p{XDigit}{1,4})"
    pattern = rf"(?:[23]\p{{XDigit}}{{3}}|fe80|FE80)(?:{_GROUP}{{7}}|{_GROUP}{{0,5}}:{_GROUP}{{1,6}})"
    alphabets = (decimal_digits, "abcdef", "ABCDEF")
    context = "(?<=.{5})"
    fewest_letters = 4

    def is_valid(self, value: Column) -> Column:
        # Reject false positives such as two years separated by a double colon.
        return super().is_valid(value) & regexp_count(value, lit(":")).between(3, 7)


class PaymentCard(PiiFormat):
    """Payment card number. Preserves the first digit and, by recomputing the check digit, the Luhn checksum.

    Sixteen-digit numbers are accepted even if they fail the Luhn check, since a mistyped number leaks the real one.
    """

    kind = "card"
    pattern = (
        r"\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
    )

    def is_valid(self, value: Column) -> Column:
        is_issuable = value.rlike("^[2-6]") & (self._luhn(_extract_digits(value)) == 0)
        return is_issuable | (size(_extract_digits(value)) == 16)

    def digits(self, value: Column) -> Column:
        return _extract_digits(substr(value, lit(2), length(value) - 2))

    def written(self, value: Column, digits: Column) -> Column:
        payload = concat(F.slice(_extract_digits(value), 1, 1), digits)
        check_digit = pmod(
            self._luhn(_extract_digits(value)) - self._luhn(array_append(payload, 0)),
            lit(10),
        )
        return _replace_digits(value, array_append(payload, check_digit))

    @staticmethod
    def _luhn(digits: Column) -> Column:
        doubled = lit([sum(divmod(2 * digit, 10)) for digit in range(10)])
        terms = transform(
            reverse(digits),
            lambda n, index: when(index % 2 == 1, doubled[n]).otherwise(n),
        )
        return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10


class Iban(PiiFormat):
    """IBAN. Preserves the country code and letters, and recomputes the check digits."""

    kind = "iban"
    pattern = (
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}| [A-Z\d]{4}(?: \d[A-Z\d]{3}){1,6}(?: \d{1,3})?)"
    )

    def is_valid(self, value: Column) -> Column:
        return (self._check_digits(value) == substring(value, 3, 2)) & (
            size(self.digits(value)) >= 6
        )

    def digits(self, value: Column) -> Column:
        return _extract_digits(substr(value, lit(5)))

    def written(self, value: Column, digits: Column) -> Column:
        with_zero_checksum = _replace_digits(value, concat(lit([0, 0]), digits))
        return let(
            with_zero_checksum, lambda iban: overlay(iban, self._check_digits(iban), 3)
        )

    @staticmethod
    def _check_digits(value: Column) -> Column:
        rotated = concat(substr(value, lit(5)), substring(value, 1, 2), lit("00"))
        numbers = transform(
            regexp_extract_all(rotated, lit(r"\w"), 0),
            lambda x: conv(x, 36, 10).cast("int"),
        )
        remainder = aggregate(
            numbers,
            lit(0),
            lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97,
        )
        return format_string("%02d", 98 - remainder)


class SocialSecurityNumber(PiiFormat):
    """US Social Security number. Pseudonyms remain issuable: no part is zero, and no area is 666 or above 899."""

    kind = "ssn"
    pattern = r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"

    def digits(self, value: Column) -> Column:
        area, group, serial = (
            split(value, "-")[index].cast("int") for index in range(3)
        )
        return array(
            area - 1 - (area > 666).cast("int"), (group - 1) * 9999 + serial - 1
        )

    def radices(self, value: Column) -> Column:
        return lit([898, 99 * 9999])

    def written(self, value: Column, digits: Column) -> Column:
        area = digits[0] + 1 + (digits[0] + 1 >= 666).cast("int")
        return format_string(
            "%03d-%02d-%04d", area, floor(digits[1] / 9999) + 1, digits[1] % 9999 + 1
        )


class Ipv4Address(PiiFormat):
    """IPv4 address. Each octet stays below 256 and keeps its number of digits."""

    kind = "ip"
    pattern = r"(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
    # An n-digit octet lies in the half-open range [_BOUNDS[n - 1], _BOUNDS[n]).
    _BOUNDS = [0, 10, 100, 256]

    def digits(self, value: Column) -> Column:
        return transform(
            split(value, r"\."), lambda octet: octet.cast("int") - self._bound(octet, 0)
        )

    def radices(self, value: Column) -> Column:
        return transform(
            split(value, r"\."),
            lambda octet: self._bound(octet, 1) - self._bound(octet, 0),
        )

    def written(self, value: Column, digits: Column) -> Column:
        octets = zip_with(
            split(value, r"\."),
            digits,
            lambda octet, digit: digit + self._bound(octet, 0),
        )
        return array_join(octets.cast("array<string>"), ".")

    def _bound(self, octet: Column, offset: int) -> Column:
        return element_at(lit(self._BOUNDS), length(octet) + offset)


class Date(PiiFormat):
    """Calendar date from 1900 to 2099. A date maps to the same replacement date regardless of its format."""

    kind = "date"
    _MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
    _LAYOUTS = {
        "yyyy-MM-dd": r"\d{4}-\d\d-\d\d",
        "yyyy/MM/dd": r"\d{4}/\d\d/\d\d",
        "dd.MM.yyyy": r"\d\d\.\d\d\.\d{4}",
        "dd-MM-yyyy": r"\d\d-\d\d-\d{4}",
        "MM/dd/yyyy": r"\d\d/\d\d/\d{4}",
        "MMMM d, yyyy": rf"{_MONTH} [1-9]\d?, \d{{4}}",
        "d MMMM yyyy": rf"[1-9]\d? {_MONTH} \d{{4}}",
    }
    pattern = "|".join(_LAYOUTS.values())
    # The 73,049 days in these two centuries factor exactly into 4,297 * 17.
    _FIRST_DAY, _SPANS, _SPAN_DAYS = date(1900, 1, 1), 4_297, 17

    def is_valid(self, value: Column) -> Column:
        return self._day(value).between(0, self._SPANS * self._SPAN_DAYS - 1)

    def digits(self, value: Column) -> Column:
        return let(
            self._day(value),
            lambda day: array(
                (day / self._SPAN_DAYS).cast("int"), day % self._SPAN_DAYS
            ),
        )

    def radices(self, value: Column) -> Column:
        return lit([self._SPANS, self._SPAN_DAYS])

    def written(self, value: Column, digits: Column) -> Column:
        new_date = date_add(
            lit(self._FIRST_DAY), digits[0] * self._SPAN_DAYS + digits[1]
        )
        return call_function("date_format", new_date, self._layout(value))

    def _layout(self, value: Column) -> Column:
        return coalesce(
            *(
                when(value.rlike(f"^{regex}$"), fmt)
                for fmt, regex in self._LAYOUTS.items()
            )
        )

    def _day(self, value: Column) -> Column:
        # Skip earlier centuries, since parsing a date that exists only in the Julian calendar raises an error.
        in_range_value = when(value.rlike(r"(?:19|20)\d\d"), value)
        return datediff(
            try_to_timestamp(in_range_value, self._layout(value)), lit(self._FIRST_DAY)
        )


class DayFirstDate(PiiFormat):
    """Unambiguous ``dd/MM/yyyy`` date (day above 12). Maps to another date whose day is above 12.

    This avoids collisions with the pseudonyms of month-first dates. A leap day maps to another leap year.
    """

    kind = "day_first_date"
    pattern = r"\d\d/\d\d/\d{4}"
    _COMMON_YEAR = [date(2001, 1, 1) + timedelta(days) for days in range(365)]
    _LATE_DAYS = " ".join(f"{day:%d/%m}" for day in _COMMON_YEAR if day.day > 12)

    def is_valid(self, value: Column) -> Column:
        return array_min(self.digits(value)) >= 0

    def digits(self, value: Column) -> Column:
        parts = substring(value, 1, 5), substring(value, 7, 4).cast("int")
        return array(
            *(
                position.cast("int") - 1
                for position in map(array_position, self._choices(value), parts)
            )
        )

    def radices(self, value: Column) -> Column:
        return array(*map(size, self._choices(value)))

    def written(self, value: Column, digits: Column) -> Column:
        days, years = self._choices(value)
        return format_string("%s/%d", days[digits[0]], years[digits[1]])

    def _choices(self, value: Column) -> tuple[Column, Column]:
        is_leap_day = value.startswith("29/02")
        days = when(is_leap_day, lit(["29/02"])).otherwise(
            split(lit(self._LATE_DAYS), " ")
        )
        return days, when(is_leap_day, expr("sequence(1904, 2096, 4)")).otherwise(
            expr("sequence(1900, 2099)")
        )


class Phone(PiiFormat):
    """Phone number. Replaces up to the last ten digits, so pseudonyms match with and without the country code."""

    kind = "phone"
    pattern = (
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+[1-9]\d{0,2}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){5,11}"
    )

    def is_valid(self, value: Column) -> Column:
        return size(_extract_digits(value)) >= 8

    def digits(self, value: Column) -> Column:
        country_code_length = (
            when(value.startswith("+1"), 1).when(value.startswith("+"), 2).otherwise(0)
        )
        suffix_length = least(
            lit(10), size(_extract_digits(value)) - country_code_length
        )
        return F.slice(_extract_digits(value), -suffix_length, suffix_length)

    def written(self, value: Column, digits: Column) -> Column:
        prefix_digits = F.slice(
            _extract_digits(value), 1, size(_extract_digits(value)) - size(digits)
        )
        return _replace_digits(value, concat(prefix_digits, digits))


PII_FORMATS = (
    Email(),
    Iban(),
    PaymentCard(),
    SocialSecurityNumber(),
    Ipv4Address(),
    Ipv6Address(),
    Date(),
    DayFirstDate(),
    Phone(),
)


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit(r"\d"), 0).cast("array<int>")


def _replace_digits(value: Column, digits: Column) -> Column:
    return interleave(split(value, r"\d"), digits.cast("array<string>"))
