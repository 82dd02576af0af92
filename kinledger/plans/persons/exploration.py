"""Exploratory profiling to inform the choice of data quality checks and blocking rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kinledger.operators.frames import union_all
from kinledger.operators.profiling import profile_schema, profile_approximate
from kinledger.sources.csv_files import read_csv, write_csv
from kinledger.sources.inputs import read_input
from kinledger.sources.warehouse import Warehouse

SAMPLE_SIZE = 1_000
WORKING_COPY_TABLE = "working.person_records"
RAW_TABLES = ("person_records", "historical_persons", "event_feed")


def explore_person_datasets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile both person datasets by column, and save working copies of the records and a historical sample."""
    warehouse = Warehouse(spark, out_dir)
    tables = {
        name: read_input(spark, data_dir, name)
        for name in ("person_records", "historical_persons")
    }
    write_csv(tables["person_records"], warehouse.new_export("person_records"))
    warehouse.table(WORKING_COPY_TABLE).replace(tables["person_records"])
    export_historical_sample(spark, data_dir, warehouse.root.path)
    profiles = (
        profile_schema(df, "unique_id").withColumn("dataset", lit(name))
        for name, df in tables.items()
    )
    return union_all(profiles).select(
        "dataset",
        "column_name",
        "ordinal",
        "data_type",
        "row_count",
        "null_count",
        "distinct_ids",
    )


def export_historical_sample(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Write the first ``size`` historical rows, sorted by all columns, to a single CSV file and read them back."""
    persons = read_input(spark, data_dir, "historical_persons")
    folder = Warehouse(spark, out_dir).new_export("historical_sample")
    write_csv(persons.orderBy(persons.columns).limit(size), folder)
    return read_csv(folder, persons.schema)


def approx_column_profile(
    spark: SparkSession, data_dir: str, tables: tuple[str, ...] = RAW_TABLES
) -> DataFrame:
    """Profile very large tables in one scan each: exact null counts and text lengths, approximate distinct counts."""
    return union_all(
        profile_approximate(read_input(spark, data_dir, name))
        .select(lit(name).alias("dataset"), "*")
        .drop("ordinal")
        for name in tables
    )
