"""Jobs that process data changes from the change log."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from kinledger.operators.changes import log
from kinledger.operators.changes.pieces import split_into_pieces
from kinledger.operators.changes.quarantine import QuarantineTable
from kinledger.operators.changes.records import build_change_records
from kinledger.operators.changes.rules import ChangeRule, ChangeRuleSet
from kinledger.operators.changes.settings import (
    DEFAULT_EXPORT_SETTINGS,
    BatchLimits,
    ExportSettings,
)
from kinledger.operators.frames import create_literal_df, union_all
from kinledger.plans.changes.source import ChangeSource
from kinledger.sources.storage import materialize
from kinledger.sources.warehouse import Warehouse
from kinledger.streaming.changes import count_changes, route_dead_letters

COMPARED_LIMITS = {"default": BatchLimits(), "small": BatchLimits(rows=40, bytes=4_000)}

# Keep PII and noisy events out of the export.
DEFAULT_RULES = {
    "public.users": ChangeRule(mask=("email",), drop=("name",)),
    "public.customers": ChangeRule(mask=("email",), drop=("name",)),
    "public.payments": ChangeRule(rename={"total_cents": "amount_cents"}),
    "analytics.events": ChangeRule(where="fields.kind IS DISTINCT FROM 'scroll'"),
    "analytics.page_views": ChangeRule(change_types=("Insert",)),
}


def audit_table_scope(
    spark: SparkSession,
    data_dir: str,
    settings: ExportSettings = DEFAULT_EXPORT_SETTINGS,
) -> DataFrame:
    """Report which tables are exported and why the others are excluded, with the change count for each."""
    source = ChangeSource(spark, data_dir, settings)
    return log.audit_scope(source.log, source.read("source_tables"), settings)


def format_change_records(
    spark: SparkSession,
    data_dir: str,
    settings: ExportSettings = DEFAULT_EXPORT_SETTINGS,
) -> DataFrame:
    """Format each parseable change as a CSV record for its change file, using the schema in effect at its LSN."""
    source = ChangeSource(spark, data_dir, settings)
    records_df = build_change_records(
        log.deduplicate_changes(source.changes), source.versions
    ).filter(~col("is_damaged"))
    return records_df.select(
        "lsn", "table_name", "batch_timestamp", "header", "csv_record"
    )


def batch_change_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ExportSettings = DEFAULT_EXPORT_SETTINGS,
) -> DataFrame:
    """Count deduplicated inserts, updates and deletes in the change stream, per table and batch."""
    source = ChangeSource(spark, data_dir, settings)
    return count_changes(source.stream(), source.tables, Warehouse(spark, out_dir))


def split_batches_by_size(
    spark: SparkSession,
    data_dir: str,
    limits: Mapping[str, BatchLimits] = COMPARED_LIMITS,
    settings: ExportSettings = DEFAULT_EXPORT_SETTINGS,
) -> DataFrame:
    """Report where batches are split under each named set of row and byte limits, and which limit caused the split."""
    changes_df = ChangeSource(spark, data_dir, settings).changes.withColumn(
        "payload_bytes", log.payload_bytes()
    )
    sizes_df = materialize(
        log.deduplicate_changes(
            changes_df.select("batch_timestamp", "position", "payload_bytes")
        )
    )
    return union_all(
        split_into_pieces(sizes_df, limit).select(lit(name).alias("setting"), "*")
        for name, limit in limits.items()
    )


def dead_letter_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ExportSettings = DEFAULT_EXPORT_SETTINGS,
) -> DataFrame:
    """Dead-letter changes with an unknown table or no parseable key, retaining them without failing the stream."""
    source = ChangeSource(spark, data_dir, settings)
    return route_dead_letters(
        source.stream(),
        source.read("source_tables"),
        source.tables,
        Warehouse(spark, out_dir),
    )


def apply_change_rules(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Mapping[str, ChangeRule] = DEFAULT_RULES,
    salt: str | None = None,
    settings: ExportSettings = DEFAULT_EXPORT_SETTINGS,
) -> DataFrame:
    """Apply per-table rules to filter changes and drop, mask or rename fields, then write the exportable changes.

    Rules still apply after a column is renamed. If ``salt`` is omitted, masking uses the warehouse's secret salt.
    Malformed changes from tables that have a rule are quarantined in ``quarantine.withheld_changes``. Names in the
    rules that match nothing are written to ``monitoring.unmatched_rule_names``.
    """
    source = ChangeSource(spark, data_dir, settings)
    store = source.store(out_dir)
    warehouse = store.warehouse
    rule_set = ChangeRuleSet(
        rules, source.tables, source.versions, salt or store.salt()
    )
    unmatched_df = create_literal_df(
        spark, [(name,) for name in sorted(rule_set.unmatched)], "name string"
    )
    warehouse.table("monitoring.unmatched_rule_names").replace(unmatched_df)
    transformed_df = rule_set.on_changes(source.changes)
    QuarantineTable(warehouse, "withheld_changes").add(
        transformed_df.withColumn("reason", when(col("is_withheld"), "bad_json"))
    )
    valid_df = log.deduplicate_changes(
        transformed_df.filter(~col("is_withheld"))
    ).select(source.read("change_log").columns)
    return warehouse.table("egress.ruled_changes").replace(valid_df)


def replication_lag_percentiles(
    spark: SparkSession,
    data_dir: str,
    settings: ExportSettings = DEFAULT_EXPORT_SETTINGS,
) -> DataFrame:
    """Report approximate percentiles of commit-to-receipt lag in seconds, and the latest log position, per batch."""
    return log.compute_batch_lag(ChangeSource(spark, data_dir, settings).log)
