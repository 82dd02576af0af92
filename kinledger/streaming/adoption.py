"""Replicate tables that are created while the change log is streaming."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, when

from kinledger.functions.lsn import position_to_lsn
from kinledger.operators.changes.creations import table_creations
from kinledger.operators.changes.ddl import extract_ddl_events
from kinledger.operators.changes.log import filter_by_tables, deduplicate_changes
from kinledger.operators.changes.replay import (
    ROW_KEY_COLUMNS,
    compute_change_effects,
    with_change_keys,
)
from kinledger.operators.changes.settings import ExportSettings
from kinledger.operators.frames import (
    materialise_small_df,
    broadcast_if_small,
    union_all,
)
from kinledger.operators.keyed import first_per_key, last_per_key
from kinledger.sources.inputs import SCHEMAS, WAREHOUSE_TABLE_NAMES
from kinledger.sources.storage import materialize
from kinledger.sources.warehouse import Warehouse
from kinledger.streaming.runner import MicroBatch, run_stream


class NewTableReplicator:
    """Replicates each table that is created in the change log, has a primary key and is missing from ``catalog_df``.

    Changes that cannot be applied are quarantined in ``quarantine.unadopted_changes`` with a ``reason`` and revalidated
    when a CREATE TABLE event for their table arrives. The event with the lowest log position takes precedence. If it
    arrives after another one, the primary key may differ, so the table is rebuilt from ``read_log``.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        catalog_df: DataFrame,
        settings: ExportSettings,
        read_log: Callable[[], DataFrame],
    ):
        self._warehouse = warehouse
        self._settings = settings
        self._read_log = read_log
        creations_schema = f"{SCHEMAS['source_tables']}, created_lsn string, position bigint, micro_batch bigint"
        self._creations = warehouse.table("journal.table_creations", creations_schema)
        self._keys = warehouse.table(
            "replica.adopted_rows",
            "table_name string, row_key string, row_data string, position bigint",
        )
        self.waiting = warehouse.table(
            "quarantine.unadopted_changes",
            f"{SCHEMAS['change_log']}, position bigint, reason string",
        )
        # Exclude replicated tables, since a previous run may have registered them in the persisted catalog.
        self._known = materialise_small_df(
            catalog_df.join(self._creations.read(), "table_name", "left_anti")
        )

    def follow(self, changes_df: DataFrame) -> None:
        """Apply the change stream to the persisted catalog and the replicated tables."""
        run_stream(changes_df, self._warehouse, "adoption", self._handle)

    def tables(self) -> DataFrame:
        """Return the replicated tables' catalog entries, with ``created_lsn`` and its log position as ``created``."""
        tables_with_pk_df = self._first_creations().filter(size("primary_keys") > 0)
        return materialise_small_df(
            tables_with_pk_df.withColumnRenamed("position", "created").drop(
                "micro_batch", "first_met"
            )
        )

    def rows(self) -> DataFrame:
        """Return the replicated tables' current rows as JSON, with the LSN of each row's latest change as ``last_lsn``."""
        current_df = last_per_key(
            self._keys.read(), ROW_KEY_COLUMNS, ["position"]
        ).filter(col("row_data").isNotNull())
        return current_df.select(
            *ROW_KEY_COLUMNS,
            "row_data",
            position_to_lsn(col("position")).alias("last_lsn"),
        )

    def _first_creations(self) -> DataFrame:
        first_seen_batch = F.min("micro_batch").alias("first_met")
        return first_per_key(
            self._creations.read(), ["table_name"], ["position"], first_seen_batch
        )

    def _uncatalogued(self, df: DataFrame) -> DataFrame:
        filtered_df = df.filter(col("table_name") != self._settings.ddl_table)
        return filtered_df.join(
            broadcast_if_small(self._known.select("table_name")),
            "table_name",
            "left_anti",
        )

    def _handle(self, batch: MicroBatch) -> None:
        creations_df = table_creations(
            self._uncatalogued(extract_ddl_events(batch.rows, self._settings)),
            self._settings,
        )
        batch_creations_df = creations_df.withColumn(
            "micro_batch", lit(batch.number).cast("bigint")
        )
        self._creations.append_unseen(
            materialise_small_df(batch_creations_df), "position", batch.tag
        )
        tables_df = self.tables()
        catalog_df = self._known.unionByName(
            tables_df.drop("created"), allowMissingColumns=True
        )
        self._warehouse.table(WAREHOUSE_TABLE_NAMES["source_tables"]).replace(
            catalog_df, batch.tag
        )

        new_creations_df = materialise_small_df(
            self._first_creations().filter(col("micro_batch") == batch.number)
        )
        created_tables_df = _table_names_or_none(new_creations_df)
        redefined_tables_df = _table_names_or_none(
            new_creations_df.filter(col("first_met") < batch.number)
        )
        candidate_dfs = [self._uncatalogued(batch.rows)]
        if created_tables_df is not None:
            candidate_dfs.append(
                filter_by_tables(self.waiting.read(), created_tables_df)
            )
        if redefined_tables_df is not None:
            candidate_dfs.append(
                filter_by_tables(self._read_log(), redefined_tables_df)
            )
        columns = self.waiting.read().drop("reason").columns
        validated_df = materialize(
            _validate_changes(
                union_all(df.select(columns) for df in candidate_dfs), tables_df
            )
        )

        effects_df = compute_change_effects(
            validated_df.filter(col("reason").isNull())
        ).select(*ROW_KEY_COLUMNS, "row_data", "position")
        self._keys.amend(
            last_per_key(effects_df, ROW_KEY_COLUMNS, ["position"]),
            redefined_tables_df,
            batch.tag,
        )
        # Remove changes from quarantine only after their effects are committed.
        rejected_df = validated_df.filter(col("reason").isNotNull()).select(
            *columns, "reason"
        )
        if created_tables_df is None:
            self.waiting.append_unseen(rejected_df, "position", batch.tag)
        else:
            self.waiting.amend(
                deduplicate_changes(rejected_df), created_tables_df, batch.tag
            )


def _table_names_or_none(tables_df: DataFrame) -> DataFrame | None:
    return None if tables_df.isEmpty() else tables_df.select("table_name")


def _validate_changes(changes_df: DataFrame, tables_df: DataFrame) -> DataFrame:
    """Add row keys to each change, or a rejection ``reason`` if it cannot be applied."""
    unmatched_df = changes_df.join(
        broadcast_if_small(tables_df), "table_name", "left_anti"
    ).withColumn("reason", lit("unknown_table"))
    reason = when(col("position") < col("created"), "before_creation").otherwise(
        col("reason")
    )
    keyed_df = with_change_keys(
        filter_by_tables(changes_df, tables_df, "created"), tables_df
    ).withColumn("reason", reason)
    return keyed_df.drop("created").unionByName(unmatched_df, allowMissingColumns=True)
