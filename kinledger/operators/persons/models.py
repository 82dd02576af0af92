"""The staging model and the person dimension."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit

from kinledger.functions.clock import age_in_years, timestamp_ntz_lit
from kinledger.functions.text import empty_if_null
from kinledger.operators.keyed import first_per_key, with_group_aggregates
from kinledger.operators.persons.deliveries import PERSON_COLUMNS, TEXT_LIMITS

# The dimension has one row per distinct combination of these columns.
DIMENSION_GRAIN = ["cluster_label", "email"]

_HAS_ID = "unique_id IS NOT NULL"


def stage_records(raw_df: DataFrame, run_time: datetime) -> DataFrame:
    """Drop records without an ID, trim and lowercase text columns, and set ``loaded_at`` to the run time."""
    return raw_df.filter(_HAS_ID).selectExpr(*_build_staging_expressions(run_time))


def build_staging_query(raw_query: str, run_time: datetime) -> str:
    """Return view SQL that applies the :func:`stage_records` transformation to ``raw_query``."""
    return f"SELECT {', '.join(_build_staging_expressions(run_time))} FROM ({raw_query}) WHERE {_HAS_ID}"


def _build_staging_expressions(run_time: datetime) -> list[str]:
    expressions = [
        f"lower(trim({name})) AS {name}" if name in TEXT_LIMITS else name
        for name in PERSON_COLUMNS
    ]
    return [*expressions, f"TIMESTAMP_NTZ '{run_time.isoformat()}' AS loaded_at"]


def person_dimension(staged_df: DataFrame, run_time: datetime) -> DataFrame:
    """Deduplicate by cluster and email, keeping the record with the lowest ID and adding the group's record count."""
    deduplicated_df = first_per_key(
        staged_df, DIMENSION_GRAIN, ["unique_id"], count("*").alias("record_count")
    )
    return deduplicated_df.select(
        col("unique_id").alias("person_id"),
        "first_name",
        "surname",
        concat_ws(
            " ", empty_if_null(col("first_name")), empty_if_null(col("surname"))
        ).alias("full_name"),
        "dob",
        age_in_years(col("dob"), lit(run_time.date())).alias("age"),
        "city",
        "email",
        col("cluster_label").alias("cluster_id"),
        "loaded_at",
        timestamp_ntz_lit(run_time).alias("created_at"),
        timestamp_ntz_lit(run_time).alias("updated_at"),
        "record_count",
    )


def build_dimension_keys(staged_df: DataFrame) -> DataFrame:
    """Map each ``unique_id`` to its dimension ``person_id``, including records dropped by deduplication."""
    ids_df = staged_df.select("unique_id", *DIMENSION_GRAIN)
    return with_group_aggregates(
        ids_df, DIMENSION_GRAIN, F.min("unique_id").alias("person_id")
    ).drop(*DIMENSION_GRAIN)
