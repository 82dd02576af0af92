"""Change streams that do not depend on DDL: change counts, dead-letter routing and replication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from kinledger.operators.changes.log import FOLDER_KEY, filter_by_tables, payload_bytes
from kinledger.operators.changes.quarantine import QuarantineTable
from kinledger.operators.changes.replay import with_change_keys
from kinledger.operators.changes.replica import Replica
from kinledger.operators.frames import ensure_min_partitions, cached, broadcast_if_small
from kinledger.sources.warehouse import Warehouse
from kinledger.streaming.runner import MicroBatch, run_stream


def count_changes(
    changes: DataFrame, tables: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Count changes, payload bytes and late changes per table, batch and change type.

    A change is late if it was committed before its batch began.
    """
    group_cols = [*FOLDER_KEY, "change_type"]
    metric_cols = ["change_count", "payload_bytes", "late_count"]
    change_metrics = changes.select(
        "position",
        *group_cols,
        lit(1).cast("bigint").alias("change_count"),
        payload_bytes().alias("payload_bytes"),
        (col("commit_ts") < col("batch_timestamp")).cast("bigint").alias("late_count"),
    )
    counted_table = warehouse.table("journal.counted_changes", change_metrics.schema)
    subtotals_table = warehouse.table(
        "monitoring.batch_change_counts", change_metrics.drop("position").schema
    )

    def sum_metrics(df: DataFrame) -> DataFrame:
        return df.groupBy(group_cols).agg(
            *(F.sum(name).alias(name) for name in metric_cols)
        )

    def process_batch(batch: MicroBatch) -> None:
        new_changes = counted_table.append_unseen(
            filter_by_tables(batch.rows, tables), "position", batch.tag
        )
        subtotals_table.append(sum_metrics(new_changes), batch.tag)

    run_stream(change_metrics, warehouse, "batch_change_counts", process_batch)
    return sum_metrics(subtotals_table.read())


def route_dead_letters(
    changes: DataFrame, catalog: DataFrame, tables: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Pass the usable changes of ``tables`` on to ``egress.accepted_changes``; keep and return the dead letters."""
    dead_letters = QuarantineTable(warehouse, "dead_letters")
    accepted_table = warehouse.table("egress.accepted_changes", changes.schema)
    known_tables = broadcast_if_small(catalog.select("table_name"))

    def process_batch(batch: MicroBatch) -> None:
        unmatched = batch.rows.join(known_tables, "table_name", "left_anti").withColumn(
            "reason", lit("unknown_table")
        )
        with cached(
            with_change_keys(ensure_min_partitions(batch.rows), tables).select(
                *changes.columns, "reason"
            )
        ) as validated:
            dead_letters.add(validated.unionByName(unmatched), batch.tag)
            accepted_table.append_unseen(
                validated.filter(col("reason").isNull()).drop("reason"),
                "position",
                batch.tag,
            )

    run_stream(changes, warehouse, "dead_letters", process_batch)
    return dead_letters.read()


def replicate(changes: DataFrame, replica: Replica, warehouse: Warehouse) -> None:
    """Merge each micro-batch into the replica."""
    run_stream(
        changes,
        warehouse,
        "replica",
        lambda batch: replica.merge(ensure_min_partitions(batch.rows), batch.tag),
    )
