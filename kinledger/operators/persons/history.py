"""A slowly changing dimension (SCD Type 2) of delivered person records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, lower, struct

from kinledger.operators.keyed import first_per_key
from kinledger.operators.persons.deliveries import PERSON_COLUMNS
from kinledger.operators.sequence import with_sequence_columns
from kinledger.sources.inputs import SCHEMAS
from kinledger.sources.storage import materialize
from kinledger.sources.warehouse import Warehouse

_TRACKED_COLUMNS = PERSON_COLUMNS[1:]


def build_scd2_versions(observations: DataFrame) -> DataFrame:
    """Build SCD2 rows from one observation per id and delivery time, adding a version when a tracked value changes."""
    values = struct(*_TRACKED_COLUMNS)
    keys = ["unique_id"]
    order_by = ["delivered_at"]
    with_previous = with_sequence_columns(
        observations, keys, order_by, previous={"before": values}
    )
    changes = materialize(
        with_previous.filter(~values.eqNullSafe(col("before"))).select(
            *PERSON_COLUMNS, *order_by
        )
    )
    versions = with_sequence_columns(
        changes,
        keys,
        order_by,
        totals={"version_no": lit(1)},
        following={"valid_to": col("delivered_at")},
    )
    return versions.select(
        "unique_id",
        col("version_no").cast("int"),
        *_TRACKED_COLUMNS,
        col("delivered_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


class PersonHistory:
    """The persisted SCD2 person dimension.

    Unchanged records are retained as well, because a late-arriving older delivery can make one of them
    the start of a new version.
    """

    def __init__(self, warehouse: Warehouse):
        self.versions = warehouse.table("analytics.dim_person_history")
        self._observations = warehouse.table(
            "staging.person_observations",
            f"{SCHEMAS['person_records']}, delivered_at timestamp_ntz, file_name string, line_no bigint",
        )

    def merge(self, records: DataFrame) -> DataFrame:
        """Merge delivered records and return the dimension. The merge is idempotent and order-independent."""
        string_columns = [
            name
            for name, data_type in records.select(_TRACKED_COLUMNS).dtypes
            if data_type == "string"
        ]
        is_initial_load = not self._observations.exists()
        lowercased = records.withColumns({name: lower(name) for name in string_columns})
        batch = self._observations.append(_deduplicate_by_delivery_time(lowercased))
        if is_initial_load:
            return self.versions.replace(build_scd2_versions(batch))
        affected_ids = batch.select("unique_id").distinct()
        observations = _deduplicate_by_delivery_time(
            self._observations.read().join(affected_ids, "unique_id", "left_semi")
        )
        self.versions.amend(
            build_scd2_versions(materialize(observations)), outdated=affected_ids
        )
        return self.versions.read()


def _deduplicate_by_delivery_time(records: DataFrame) -> DataFrame:
    return first_per_key(
        records, ["unique_id", "delivered_at"], ["file_name", "line_no"]
    )
