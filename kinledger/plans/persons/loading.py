"""Jobs that ingest person CSV files into the raw layer."""

import logging

from pyspark.sql import DataFrame, SparkSession

from kinledger.operators.persons import deliveries
from kinledger.operators.persons.history import PersonHistory
from kinledger.sources.inputs import SCHEMAS, WAREHOUSE_TABLE_NAMES, read_input
from kinledger.sources.storage import materialize
from kinledger.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

SAMPLE_ROWS = 5


def load_person_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw person table from the input files, deduplicating to the earliest record per id.

    A file with any invalid line is rejected entirely and listed in ``quarantine.refused_person_files``.
    """
    warehouse = Warehouse(spark, out_dir)
    lines = materialize(_read_parsed_lines(spark, data_dir))
    quarantine_table = warehouse.table("quarantine.refused_person_files")
    rejected_files = quarantine_table.replace(deliveries.get_rejected_files(lines))
    if rejected_count := rejected_files.count():
        logger.warning(
            "Refused %d files with bad lines; they are listed in %s",
            rejected_count,
            quarantine_table.folder.path,
        )

    records = deliveries.get_earliest_records(
        deliveries.get_valid_records(
            lines.join(rejected_files, "file_name", "left_anti")
        )
    )
    loaded_df = warehouse.table(WAREHOUSE_TABLE_NAMES["person_records"]).replace(
        records.select(deliveries.PERSON_COLUMNS)
    )
    logger.info(
        "Loaded %d person records, such as %s",
        loaded_df.count(),
        loaded_df.take(SAMPLE_ROWS),
    )
    return loaded_df


def person_csv_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine each invalid input line with its rejection reason, so that the sender can correct it."""
    quarantine_table = Warehouse(spark, out_dir).table("quarantine.person_lines")
    return quarantine_table.replace(
        deliveries.bad_lines(_read_parsed_lines(spark, data_dir))
    )


def append_new_persons(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append records with new ids to the raw person table, and return the table.

    The table is seeded from ``person_records``. Invalid lines are quarantined; the rest of their file is still loaded.
    """
    warehouse = Warehouse(spark, out_dir)
    lines = materialize(_read_parsed_lines(spark, data_dir))
    raw_table = warehouse.table(
        WAREHOUSE_TABLE_NAMES["person_records"],
        f"{SCHEMAS['person_records']}, source_file string",
    )
    existing_df = raw_table.create(read_input(spark, data_dir, "person_records"))
    warehouse.table("quarantine.person_lines").replace(deliveries.bad_lines(lines))

    records = deliveries.get_valid_records(lines)
    inserted_count = raw_table.append(
        deliveries.get_new_records(records, existing_df)
    ).count()
    logger.info(
        "Inserted %d person records and skipped %d",
        inserted_count,
        records.count() - inserted_count,
    )
    return raw_table.read()


def person_history_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the input records into an SCD Type 2 dimension: one row per record version, with its validity period."""
    return PersonHistory(Warehouse(spark, out_dir)).merge(
        deliveries.get_valid_records(_read_parsed_lines(spark, data_dir))
    )


def _read_parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.parse_lines(read_input(spark, data_dir, "person_csv"))
