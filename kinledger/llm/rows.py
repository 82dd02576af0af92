"""Helpers for keying, sampling and filtering documents that avoid shuffling their text."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    broadcast,
    col,
    isnull,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from kinledger.functions.counting import total
from kinledger.sources.storage import materialize

# Measured on rows cast to strings, which is about twice the in-memory size of IDs and hashes.
BROADCAST_BYTES = 64 * 2**20


def document_key_columns(id_column: str, text_column: str) -> list[Column]:
    """Return the composite key (``doc_id``, ``text_hash``), which identifies a row even with a null or duplicate ID."""
    return [col(id_column).alias("doc_id"), xxhash64(text_column).alias("text_hash")]


def document_join_condition(
    docs: DataFrame, keys: DataFrame, id_column: str, text_column: str
) -> Column:
    """Build the null-safe condition that joins documents to rows containing their :func:`document_key_columns`."""
    return docs[id_column].eqNullSafe(keys["doc_id"]) & (
        xxhash64(docs[text_column]) == keys["text_hash"]
    )


def dedup_sort_key() -> Column:
    """Return a sort key whose minimum selects the row to retain per group: lowest ID, nulls last, then text hash."""
    return struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")


def materialise_join_keys(keys: DataFrame) -> DataFrame:
    """Materialise the narrow side of a join and broadcast it if it fits ``BROADCAST_BYTES``; otherwise it is shuffled."""
    observation = Observation()
    keys = materialize(
        keys.observe(
            observation, total(octet_length(struct("*").cast("string"))).alias("bytes")
        )
    )
    return broadcast(keys) if observation.get["bytes"] <= BROADCAST_BYTES else keys


def bounded_sample(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` training rows by lowest key hash, independently of partitioning."""
    key_hash = pmod(xxhash64(lit("sample"), key), lit(2**53)) / 2**53
    # Prefilter so that each task does not send its own `max_rows` rows to the global limit.
    return (
        rows.filter(key_hash < (1.1 * max_rows + 100) / max(rows.count(), 1))
        .orderBy(key_hash, key)
        .limit(max_rows)
    )


def filter_retained_documents(
    docs: DataFrame, keep_flags: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return the retained documents with all their columns, deduplicated by ID and text.

    ``keep_flags`` contains the :func:`document_key_columns` and a boolean ``stays`` column for every row. Only the
    keys of dropped or duplicate rows are joined to the documents.
    """
    key_counts = keep_flags.groupBy("doc_id", "text_hash", "stays").count()
    affected_keys = materialise_join_keys(
        key_counts.filter(~col("stays") | (col("count") > 1)).drop("count")
    )
    unique_docs = docs.join(
        affected_keys,
        document_join_condition(docs, affected_keys, id_column, text_column),
        "anti",
    )
    duplicate_keys = affected_keys.filter("stays")
    if duplicate_keys.isEmpty():
        return unique_docs
    duplicate_docs = docs.join(
        duplicate_keys,
        document_join_condition(docs, duplicate_keys, id_column, text_column),
        "semi",
    )
    return unique_docs.union(duplicate_docs.dropDuplicates([id_column, text_column]))
