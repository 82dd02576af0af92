"""A persisted replica of the exported tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from kinledger.functions.lsn import position_to_lsn
from kinledger.operators.changes.quarantine import QuarantineTable
from kinledger.operators.changes.replay import (
    ROW_KEY_COLUMNS,
    compute_change_effects,
    with_change_keys,
    compute_snapshot_effects,
)
from kinledger.operators.keyed import last_per_key
from kinledger.session import run_concurrently
from kinledger.sources.storage import materialize
from kinledger.sources.warehouse import Warehouse


class Replica:
    """Stores the rows of ``tables`` as JSON strings, keyed by table and primary key.

    Each key resolves to the record with the highest position, and deleted keys are kept as tombstones. Merges
    are therefore idempotent and order-independent, and each merge writes only the affected keys.
    """

    def __init__(self, warehouse: Warehouse, tables: DataFrame):
        self.tables = tables
        self.skipped = QuarantineTable(warehouse, "skipped_changes")
        schema = "table_name string, row_key string, row_data string, position bigint"
        self._keys = warehouse.table("replica.rows", schema)

    def load_snapshot(self, snapshot: DataFrame) -> "Replica":
        """Initialise the replica from a snapshot, unless the replica already exists."""
        self._keys.create(compute_snapshot_effects(snapshot, self.tables))
        return self

    def merge(self, changes: DataFrame, tag: str = "") -> None:
        """Apply changes and quarantine those with an unreadable key. The input is read and parsed only once."""
        keyed_changes = with_change_keys(changes, self.tables)
        skipped_change = when(
            col("reason").isNotNull(), struct(*changes.columns, "reason")
        )
        effects = compute_change_effects(
            keyed_changes.withColumn("skipped", skipped_change), "skipped"
        ).drop("commit_ts", "presumes")
        # Skipped changes have no key, so group them by position to keep deduplication from collapsing them.
        with_skipped_at = effects.withColumn("skipped_at", col("skipped.position"))
        latest_effects = materialize(
            last_per_key(
                with_skipped_at, [*ROW_KEY_COLUMNS, "skipped_at"], ["position"]
            )
        )
        run_concurrently(
            lambda: self.skipped.add(latest_effects.select("skipped.*"), tag),
            lambda: self._keys.append(
                latest_effects.filter("skipped_at IS NULL").select(
                    *ROW_KEY_COLUMNS, "row_data", "position"
                ),
                tag,
            ),
        )

    def compact(self) -> None:
        """Rewrite the replica without superseded rows to speed up reads. Call this between streaming runs."""
        self._keys.replace(self._deciding())

    def keys(self) -> DataFrame:
        """Return the latest state of every key, including tombstones: ``is_deleted``, ``row_data`` and ``last_lsn``."""
        is_deleted = col("row_data").isNull()
        last_lsn = position_to_lsn(col("position"))
        return self._deciding().select(
            *ROW_KEY_COLUMNS,
            is_deleted.alias("is_deleted"),
            "row_data",
            last_lsn.alias("last_lsn")
        )

    def rows(self) -> DataFrame:
        """Return the current rows, excluding tombstones."""
        return self.keys().filter(~col("is_deleted")).drop("is_deleted")

    def _deciding(self) -> DataFrame:
        return last_per_key(self._keys.read(), ROW_KEY_COLUMNS, ["position"])
