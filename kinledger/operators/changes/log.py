"""Change log helpers: positions, batching, deduplication and table scope."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    lit,
    octet_length,
    percentile_approx,
    size,
    when,
)

from kinledger.functions.clock import (
    format_folder_timestamp,
    seconds_between,
    window_start,
)
from kinledger.functions.counting import zero_if_null
from kinledger.functions.lsn import position_to_unsigned, lsn_to_position
from kinledger.operators.changes.settings import ExportSettings
from kinledger.operators.frames import materialise_small_df, broadcast_if_small
from kinledger.sources.storage import escape_folder_name_column

# Output is partitioned into one folder per table and batch.
FOLDER_KEY = ["table_name", "batch_timestamp"]


def with_position_and_batch(log: DataFrame, settings: ExportSettings) -> DataFrame:
    """Add each change's ``position`` and ``batch_timestamp``, the start of the window in which it was received."""
    batch_timestamp = window_start(col("received_at"), settings.batch_minutes)
    return log.withColumns(
        {"position": lsn_to_position("lsn"), "batch_timestamp": batch_timestamp}
    )


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Drop redelivered rows. Filter and prune columns first: this shuffles, though it deduplicates map-side too."""
    return changes.dropDuplicates(["position"])


def payload_bytes() -> Column:
    """Return the size of a change: the combined UTF-8 byte length of its new and old row."""
    return octet_length("row_data").cast("bigint") + zero_if_null(
        octet_length("old_data")
    )


def folder_label(timestamp_col: str = "batch_timestamp") -> Column:
    """A folder as reports name it: ``public.users/2025-03-11T10-05-00``."""
    return concat_ws("/", "table_name", format_folder_timestamp(col(timestamp_col)))


def folder_path(*file_name: Column) -> Column:
    """Return the path of a batch folder, or a file in it, relative to the base path and with the table name escaped."""
    return concat_ws(
        "/",
        escape_folder_name_column(col("table_name")),
        format_folder_timestamp(col("batch_timestamp")),
        *file_name,
    )


def scope_status(settings: ExportSettings) -> Column:
    """Return a table's exclusion reason, or ``in_scope``, from its catalog columns (null for an unknown table)."""
    return (
        when(col("table_name") == settings.ddl_table, "ddl_history")
        .when(col("schema_name").isNull(), "unknown_table")
        .when(~col("schema_name").isin(*settings.schemas), "other_schema")
        .when(size("primary_keys") == 0, "no_primary_key")
        .otherwise("in_scope")
    )


def get_tables_in_scope(catalog: DataFrame, settings: ExportSettings) -> DataFrame:
    """Return the catalog rows of the tables to export."""
    return materialise_small_df(catalog.filter(scope_status(settings) == "in_scope"))


def filter_by_tables(df: DataFrame, tables: DataFrame, *columns: str) -> DataFrame:
    """Keep the rows that belong to one of ``tables``, adding the given ``columns`` from ``tables``."""
    return df.join(
        broadcast_if_small(tables).select("table_name", *columns), "table_name"
    )


def join_effective_spans(df: DataFrame, spans: DataFrame) -> DataFrame:
    """Range-join each row to the span of its table that contains its ``position``.

    A table's spans are ``(after, until]`` intervals that cover the log without gaps. A null bound is unbounded, and
    a row with a null position matches the first span. Spans are few enough to broadcast, so ``df`` is not shuffled.
    """
    position = col("position")
    after = col("after")
    until = col("until")
    is_in_span = (after.isNull() | (after < position)) & coalesce(
        position <= until, lit(True)
    )
    spans = broadcast_if_small(spans).withColumnRenamed("table_name", "_table")
    return df.join(spans, (col("table_name") == col("_table")) & is_in_span).drop(
        "_table", "until"
    )


def audit_scope(
    changes: DataFrame, catalog: DataFrame, settings: ExportSettings
) -> DataFrame:
    """Return the scope status (``verdict``) and ``change_count`` of every table in the catalog or the log."""
    counts = changes.groupBy("table_name").agg(
        count_distinct("position").alias("change_count")
    )
    return catalog.join(counts, "table_name", "full").select(
        "table_name",
        scope_status(settings).alias("verdict"),
        zero_if_null("change_count").alias("change_count"),
    )


def compute_batch_lag(changes: DataFrame) -> DataFrame:
    """Compute each batch's commit-to-receipt lag statistics, in seconds, and its highest log position.

    Percentiles are approximated with mergeable sketches.
    """
    lag = seconds_between(col("commit_ts"), col("received_at")).cast("double")
    percentiles = percentile_approx("lag", [0.5, 0.95, 0.99], accuracy=2_000)
    return (
        deduplicate_changes(
            changes.select("position", "batch_timestamp", lag.alias("lag"))
        )
        .groupBy("batch_timestamp")
        .agg(
            count("*").alias("change_count"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(("p50_lag", "p95_lag", "p99_lag"))
            ),
            F.max("lag").alias("max_lag"),
            position_to_unsigned(F.max("position")).alias("log_position"),
        )
    )
