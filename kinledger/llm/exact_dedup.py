"""Exact deduplication by tree-merging sorted runs of digests, using only built-in functions.

Texts are read once and never shuffled. Each input partition maps to a merge bucket (``lane``) whose digests form
sorted runs, one per range of the digest space. The runs are then merged along a binomial tree: in each round,
lanes whose ids differ only in the next base-``FAN_IN`` digit merge into the lowest of them. Each range has its
own tree and the number of ranges grows with the row count, so no root holds more than a few thousand
entries. A text takes one entry in a run regardless of how many duplicates it has.

At every level, two entries are merged only if they match on SHA-256 digest, text length and a second,
independent hash. The merged entry retains the smallest id.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    conv,
    count,
    flatten,
    get,
    inline,
    lit,
    lower,
    octet_length,
    regexp_replace,
    sequence,
    sha2,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    unhex,
    xxhash64,
    zip_with,
)

from kinledger.llm.expressions import let, sanitise_text
from kinledger.llm.rows import (
    document_key_columns,
    dedup_sort_key,
    filter_retained_documents,
)
from kinledger.session import shuffle_partitions
from kinledger.sources.storage import materialize

# Partitions map to lanes modulo LANES, which limits the tree to three merge rounds.
LANES, FAN_IN = 64, 4
MAX_RUN_ENTRIES = 2_000

# Matches any run of ASCII whitespace except a single space, which is already normalised.
_IRREGULAR_SPACE_PATTERN = r"\s{2,}|[\t-\r]"


def group_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group texts that are identical after collapsing each run of ASCII whitespace to a single space.

    For every row, returns ``doc_id``, ``keep_id`` (the group's smallest id), ``group_size``, ``kept`` (whether the
    two ids match) and ``text_sha256`` of the normalised text. Null text is treated as an empty string. Duplicate
    rows are each counted and get the same result. ``keep_id`` is null only if every id in the group is null.
    Empty input produces empty output.
    """
    return _assign_duplicate_groups(docs, id_column, text_column).select(
        "doc_id",
        col("first.doc_id").alias("keep_id"),
        col("copies").alias("group_size"),
        col("doc_id").eqNullSafe(col("first.doc_id")).alias("kept"),
        lower(F.hex("content.digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Keep one unchanged row per :func:`group_exact_duplicates` group, even if several share the smallest id."""
    keep_flags = _assign_duplicate_groups(docs, id_column, text_column).withColumn(
        "stays", dedup_sort_key() == col("first")
    )
    return filter_retained_documents(docs, keep_flags, id_column, text_column)


def tree_merge_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Reduce materialized fingerprints to one row per ``content``, with its ``first`` row and count (``copies``)."""
    num_rows, max_lane = fingerprints.agg(count("*"), F.max("lane")).first()
    num_ranges = max(
        4 * shuffle_partitions(fingerprints.sparkSession),
        ceil(num_rows / MAX_RUN_ENTRIES),
    )
    digest_prefix = conv(F.hex(substring("content.digest", 1, 4)), 16, 10).cast("long")

    entries = fingerprints.groupBy("lane", "content").agg(
        F.min(dedup_sort_key()).alias("first"), count("*").alias("copies")
    )
    runs = entries.groupBy(
        shiftright(digest_prefix * num_ranges, 32).alias("range"), "lane"
    ).agg(sort_array(collect_list(struct("content", "first", "copies"))).alias("run"))
    stride = 1
    while stride <= (max_lane or 0):
        stride *= FAN_IN
        target_lane = col("lane") - col("lane") % stride
        # sort_array uses a natural merge sort, so it detects the concatenated sorted runs and merges them.
        merged = sort_array(flatten(collect_list("run")))
        runs = (
            runs.withColumn("lane", target_lane)
            .groupBy("range", "lane")
            .agg(let(merged, _deduplicate_run).alias("run"))
        )
    return runs.select(inline("run"))


def _assign_duplicate_groups(
    docs: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    normalised = regexp_replace(
        sanitise_text(text_column), _IRREGULAR_SPACE_PATTERN, " "
    )
    content_key = struct(
        unhex(sha2("normalised", 256)).alias("digest"),
        octet_length("normalised").alias("length"),
        xxhash64("normalised").alias("witness"),
    )
    texts = docs.select(
        *document_key_columns(id_column, text_column), normalised.alias("normalised")
    )
    lane = spark_partition_id() % LANES
    fingerprints = materialize(
        texts.select(
            "doc_id", "text_hash", content_key.alias("content"), lane.alias("lane")
        )
    )
    return fingerprints.join(tree_merge_fingerprints(fingerprints), "content")


def _deduplicate_run(run: Column) -> Column:
    """Merge adjacent entries with equal content into the first, which has the smallest id, and sum their counts."""
    size = F.size(run)

    def merge_group(start: Column, next_start: Column) -> Column:
        indices = sequence(start, coalesce(next_start, size) - 1)
        group_size = aggregate(
            indices, lit(0).cast("long"), lambda acc, i: acc + run[i]["copies"]
        )
        return run[start].withField("copies", group_size)

    def is_group_start(index: Column) -> Column:
        return ~run[index]["content"].eqNullSafe(get(run, index - 1)["content"])

    group_starts = F.filter(sequence(lit(0), size - 1), is_group_start)
    return let(
        group_starts,
        lambda starts: zip_with(starts, F.slice(starts, 2, size), merge_group),
    )
