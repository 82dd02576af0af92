"""Jobs that build and test the warehouse models derived from the raw person table."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kinledger.operators import quality
from kinledger.operators.frames import create_literal_df
from kinledger.operators.persons import conforming, models
from kinledger.operators.persons.deliveries import TEXT_LIMITS
from kinledger.operators.quality import ColumnCheck, key_checks
from kinledger.sources.inputs import WAREHOUSE_TABLE_NAMES, locate_input, read_input
from kinledger.sources.warehouse import Warehouse, build_select_query

logger = logging.getLogger(__name__)

# Ages and load timestamps depend on the run time. A scheduler passes its own; the default makes runs reproducible.
DEFAULT_RUN_TIME = datetime(2026, 2, 28, 6)

PERSON_KEY_CHECKS = key_checks("raw_persons", "unique_id") + key_checks(
    "staged_persons", "unique_id"
)
DECLARED_CHECKS = PERSON_KEY_CHECKS + key_checks(
    "raw_events", "event_id", ignore_case=True
)
RAW_PERSON_CONSTRAINTS = key_checks("raw_persons", "unique_id") + tuple(
    ColumnCheck("raw_persons", column, "max_length", limit=limit)
    for column, limit in TEXT_LIMITS.items()
)


def stage_person_records(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Standardise raw person records for downstream models by trimming spaces and lowercasing text."""
    return models.stage_records(read_input(spark, data_dir, "person_records"), run_time)


def conform_and_enrich_persons(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Cleanse staged records, standardise their spelling and add derived fields; one row per record.

    ``quality_issues`` lists what was corrected or dropped; ``completeness`` is the share of attributes still populated.
    To use these records as input to a model or linkage job, list ``<out_dir>/conformed`` first in its ``data_dir``.
    """
    records = conforming.build_conformed_records(
        stage_person_records(spark, data_dir, run_time), run_time.date()
    )
    conformed_warehouse = Warehouse(
        spark, (Warehouse(spark, out_dir).root / "conformed").path
    )
    return conformed_warehouse.table(WAREHOUSE_TABLE_NAMES["person_records"]).replace(
        records
    )


def build_person_dimension(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish the staging view and, if the key checks pass, the dimension: one row per labelled person and email."""
    _, dimension_df = _build_models(Warehouse(spark, out_dir), data_dir, run_time)
    return dimension_df


def daily_person_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Scheduler entry point: build the models if raw data exists, and return row counts per layer with the run status."""
    row_counts = {
        "raw": read_input(spark, data_dir, "person_records").count(),
        "staging": 0,
        "analytics": 0,
    }
    if row_counts["raw"]:
        staged_df, dimension_df = _build_models(
            Warehouse(spark, out_dir), data_dir, run_time
        )
        row_counts.update(staging=staged_df.count(), analytics=dimension_df.count())
        status = "success" if all(row_counts.values()) else "failed"
        if status == "failed":
            logger.error("A built layer is empty: %s", row_counts)
    else:
        logger.warning("The raw person table is empty; nothing was built.")
        status = "no_data"
    rows = [(layer, count, status) for layer, count in row_counts.items()]
    return create_literal_df(
        spark, rows, "layer string, row_count bigint, status string"
    )


def declared_key_tests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    checks: tuple[ColumnCheck, ...] = DECLARED_CHECKS,
) -> DataFrame:
    """Run not-null and uniqueness checks on the person and event ids, and store the failures of each check."""
    tables = {
        "raw_persons": read_input(spark, data_dir, "person_records"),
        "raw_events": read_input(spark, data_dir, "event_feed"),
        "staged_persons": stage_person_records(spark, data_dir),
    }
    failures = (
        Warehouse(spark, out_dir)
        .table("quality.key_failures")
        .replace(quality.find_failures(tables, checks))
    )
    return quality.summarise_failures(failures, checks).drop("column_name")


def person_constraint_tests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check the raw person table's key and length constraints, which a database would enforce but Parquet does not."""
    tables = {"raw_persons": read_input(spark, data_dir, "person_records")}
    failures_table = Warehouse(spark, out_dir).table(
        "quality.person_constraint_failures"
    )
    failures = failures_table.replace(
        quality.find_failures(tables, RAW_PERSON_CONSTRAINTS)
    )
    return quality.summarise_failures(failures, RAW_PERSON_CONSTRAINTS)


def _build_models(
    warehouse: Warehouse, data_dir: str, run_time: datetime
) -> tuple[DataFrame, DataFrame]:
    """Publish and return the staging view and dimension. A failed check leaves the previous dimension in place."""
    raw_df = read_input(warehouse.spark, data_dir, "person_records")
    raw_query = build_select_query(
        locate_input(warehouse.spark, data_dir, "person_records"),
        ", ".join(raw_df.columns),
    )
    staged_df = warehouse.publish_view(
        "staging.person_records", models.build_staging_query(raw_query, run_time)
    )
    dimension_df = models.person_dimension(staged_df, run_time).drop("record_count")

    def validate(candidate_df: DataFrame) -> None:
        tables = {
            "raw_persons": raw_df,
            "staged_persons": staged_df,
            "dimension": candidate_df,
        }
        quality.enforce_checks(
            tables,
            [*PERSON_KEY_CHECKS, ColumnCheck("dimension", "person_id", "unique")],
        )

    return staged_df, warehouse.publish_table(
        "analytics.dim_person", dimension_df, validate
    )
