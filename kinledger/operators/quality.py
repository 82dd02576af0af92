"""Declarative data quality checks on columns: not null, unique, and maximum length."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit, lower, struct, to_json

from kinledger.functions.counting import zero_if_null
from kinledger.operators.frames import create_literal_df, union_all

_TEST_COLUMNS = ["subject", "column_name", "test_name"]


class QualityError(RuntimeError):
    """Raised when data fails a quality check that a job depends on."""


@dataclass(frozen=True)
class ColumnCheck:
    """A data quality check on one column of the table named by ``subject``."""

    subject: str
    column: str
    test: Literal["not_null", "unique", "max_length"]
    ignore_case: bool = False
    limit: int | None = None

    def failures(self, df: DataFrame) -> DataFrame:
        """Return failures as ``evidence``: each duplicate value with its ``occurrences``, or each invalid row as JSON."""
        value = lower(self.column) if self.ignore_case else col(self.column)
        if self.test == "unique":
            duplicates_df = (
                df.filter(value.isNotNull())
                .groupBy(value.alias("value"))
                .count()
                .filter("count > 1")
            )
            return duplicates_df.selectExpr(
                "CAST(value AS string) AS evidence", "count AS occurrences"
            )
        if self.test == "not_null":
            invalid_df = df.filter(value.isNull())
        elif self.test == "max_length" and self.limit is not None:
            invalid_df = df.filter(length(value) > self.limit)
        else:
            raise ValueError(
                f"Cannot run {self}: the tests are not_null, unique, and max_length with a limit."
            )
        return invalid_df.select(
            to_json(struct("*")).alias("evidence"),
            lit(1).cast("bigint").alias("occurrences"),
        )


def key_checks(
    subject: str, column: str, ignore_case: bool = False
) -> tuple[ColumnCheck, ...]:
    """Return the not-null and uniqueness checks for a key column."""
    return tuple(
        ColumnCheck(subject, column, test, ignore_case)
        for test in ("not_null", "unique")
    )


def find_failures(
    tables: Mapping[str, DataFrame], checks: Sequence[ColumnCheck]
) -> DataFrame:
    """Return the failing rows and values from all checks."""
    return union_all(
        check.failures(tables[check.subject]).select(
            lit(check.subject).alias("subject"),
            lit(check.column).alias("column_name"),
            lit(check.test).alias("test_name"),
            "*",
        )
        for check in checks
    )


def summarise_failures(
    failures_df: DataFrame, checks: Sequence[ColumnCheck]
) -> DataFrame:
    """Return one row per check with its ``failures`` count and a ``passed`` flag."""
    checks_df = create_literal_df(
        failures_df.sparkSession,
        [(check.subject, check.column, check.test) for check in checks],
        "subject string, column_name string, test_name string",
    )
    counts_df = checks_df.join(
        failures_df.groupBy(_TEST_COLUMNS).count(), _TEST_COLUMNS, "left"
    )
    return counts_df.select(
        *_TEST_COLUMNS,
        zero_if_null("count").alias("failures"),
        col("count").isNull().alias("passed"),
    )


def enforce_checks(
    tables: Mapping[str, DataFrame], checks: Sequence[ColumnCheck]
) -> None:
    """Run the checks and, if any fail, raise a :class:`QualityError` listing every failed check."""
    failed_checks = (
        find_failures(tables, checks).groupBy(_TEST_COLUMNS).count().take(len(checks))
    )
    if failed_checks:
        details = (
            f"{test} on {subject}.{column}: {count}"
            for subject, column, test, count in sorted(failed_checks)
        )
        raise QualityError(f"Failures of {'; '.join(details)}")
