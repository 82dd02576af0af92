"""Near-duplicate detection using b-bit MinHash.

A single pass computes LSH band keys and a packed signature for each text. Documents with identical shingle sets
collapse into one node, and nodes that share an LSH bucket are candidates. Bit counts on the signatures estimate
each pair's similarity; likely matches are verified on the full sets of 64-bit shingle hashes.

A skewed bucket may hold much of the corpus, so its pairs are never materialized. Bucket size is not capped either:

1. Each node is compared with one pivot: the other node that is most often the smallest in its buckets. This takes
   linear time and connects large clusters of near-duplicates.
2. Only buckets that still span multiple components are searched exhaustively, in tiles of bounded size, skipping
   pairs within the largest component. Each tile reports which blocks each node must be compared with. Shingle sets
   are shuffled once per block pair, and verification returns only the edges needed to connect the matches.
"""

from collections.abc import Iterator
from functools import partial, reduce
from math import ceil
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    flatten,
    greatest,
    least,
    lit,
    max_by,
    mode,
    monotonically_increasing_id,
    nullif,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from kinledger.llm.kernels.minhash import MinHash
from kinledger.llm.kernels.text import Ragged, apply_text_udf
from kinledger.llm.rows import (
    document_key_columns,
    materialise_join_keys,
    dedup_sort_key,
    document_join_condition,
    filter_retained_documents,
)
from kinledger.operators.components import label_components
from kinledger.sources.storage import materialize

# A tile holds the signatures of two chunks of a bucket; a verification group holds the shingle sets of two blocks.
CHUNK_NODES = 1_000
BLOCK_NODES, BLOCK_SHINGLES = 500, 500_000
# Number of edges followed to label components after step 1. A lower value only shifts more work to step 2.
HOPS = 4

_SCREENED_SCHEMA = (
    "node long, component long, block long, other_chunk long, met array<long>"
)


def group_near_duplicates(
    docs: DataFrame,
    settings: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents into connected components by shingle set similarity.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id) and
    ``kept`` (whether the two ids are equal). Words are split on ASCII whitespace, and only A-Z is lowercased.
    Null texts and texts without words have no shingles and match nothing; long texts are not truncated. Duplicate
    rows get identical results. ``component_id`` is null only if all ids in the group are null. Empty input returns
    no rows.
    """
    component = col("first.doc_id")
    return _assign_duplicate_groups(docs, settings, id_column, text_column).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one unchanged row per :func:`group_near_duplicates` group, even if several share the smallest id."""
    flagged = _assign_duplicate_groups(
        docs, settings, id_column, text_column
    ).withColumn("stays", dedup_sort_key() == col("first"))
    return filter_retained_documents(docs, flagged, id_column, text_column)


def estimate_jaccard_similarity(
    left: Column, right: Column, settings: MinHash
) -> Column:
    """Estimate collision-corrected Jaccard similarity by counting differing fields in two packed signatures."""

    def count_differing_fields(word_index: int) -> Column:
        diff_bits = left[word_index].bitwiseXOR(right[word_index])
        for step in range(settings.bits.bit_length() - 1):
            diff_bits = diff_bits.bitwiseOR(shiftrightunsigned(diff_bits, 2**step))
        return bit_count(
            diff_bits
            if settings.bits == 1
            else diff_bits.bitwiseAND(settings.field_mask)
        )

    return settings.estimate(
        reduce(
            add,
            map(
                count_differing_fields,
                range(ceil(settings.minima * settings.bits / 64)),
            ),
        )
    )


def sketch(text: Column | str, settings: MinHash) -> Column:
    """Compute a text's ``n_shingles``, shingle ``set_digest``, LSH band keys (``buckets``) and ``signature``."""

    def sketch_batch(texts: Ragged) -> pa.Array:
        shingle_sets = settings.shingle_sets(texts)
        buckets, signatures = settings.sketch(shingle_sets)
        columns = {
            "n_shingles": shingle_sets.lengths,
            "set_digest": [
                xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
            ],
            "buckets": Ragged.of_matrix(buckets).to_lists(),
            "signature": Ragged.of_matrix(signatures).to_lists(),
        }
        return pa.record_batch(columns).to_struct_array()

    schema = (
        "n_shingles long, set_digest binary, buckets array<long>, signature array<long>"
    )
    return apply_text_udf(sketch_batch, schema, text)


def _assign_duplicate_groups(
    docs: DataFrame, settings: MinHash, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's document key, ``n_shingles`` and its component's representative (``first``)."""
    sketched = docs.select(
        *document_key_columns(id_column, text_column),
        sketch(text_column, settings).alias("sketch"),
    )
    rows = materialize(sketched.select("doc_id", "text_hash", "sketch.*"))
    sketch_aggs = (
        first(name).alias(name) for name in ("n_shingles", "buckets", "signature")
    )
    distinct_sets = (
        rows.filter(col("n_shingles") > 0)
        .groupBy("set_digest")
        .agg(F.min(dedup_sort_key()).alias("first"), *sketch_aggs)
    )
    nodes = materialize(distinct_sets.withColumn("node", monotonically_increasing_id()))

    members = _find_bucket_collisions(nodes)
    candidates = _with_shingles(
        _candidates(members, nodes), docs, settings, id_column, text_column
    )
    pivot_edges = materialise_join_keys(_find_pivot_edges(candidates, settings))
    cross_edges = materialize(
        _find_cross_component_edges(members, candidates, pivot_edges, settings)
    )
    labels = materialise_join_keys(
        label_components(pivot_edges.union(cross_edges).toDF("source", "target"))
    )

    labelled = nodes.select("node", "set_digest", "first").join(labels, "node", "left")
    representatives = materialise_join_keys(
        labelled.dropna(subset="label")
        .groupBy("label")
        .agg(F.min("first").alias("leader"))
    )
    assigned = rows.join(
        labelled.join(representatives, "label", "left"), "set_digest", "left"
    )
    return assigned.withColumn("first", coalesce("leader", "first", dedup_sort_key()))


def _find_bucket_collisions(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` of every ``bucket`` with multiple nodes, with the bucket's smallest node as ``pivot``."""
    banded = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_stats = banded.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("size")
    )
    return materialize(
        banded.join(
            materialise_join_keys(bucket_stats.filter(col("size") > 1).drop("size")),
            "bucket",
        )
    )


def _candidates(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return nodes that share a bucket, with their most frequent (``target``) and smallest (``anchor``) pivots."""
    target = mode(nullif("pivot", "node"), deterministic=True).alias("target")
    pivots = members.groupBy("node").agg(target, F.min("pivot").alias("anchor"))
    node_columns = ("first.doc_id", "first.text_hash", "n_shingles", "signature")
    return pivots.join(nodes, "node").select(*pivots.columns, *node_columns)


def _with_shingles(
    candidates: DataFrame,
    docs: DataFrame,
    settings: MinHash,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Add ``shingles`` to the candidates. Rereading their texts is cheaper than storing every shingle set."""
    lookup = materialise_join_keys(candidates)
    candidate_docs = docs.join(
        lookup, document_join_condition(docs, lookup, id_column, text_column)
    )
    shingles = apply_text_udf(
        lambda texts: settings.shingle_sets(texts).to_lists(),
        "array<long>",
        docs[text_column],
    )
    shingle_sets = materialize(
        candidate_docs.select(lookup["*"], shingles.alias("shingles"))
    )
    has_duplicates = shingle_sets.count() > lookup.count()
    return (
        materialize(shingle_sets.dropDuplicates(["node"]))
        if has_duplicates
        else shingle_sets
    )


def _find_pivot_edges(candidates: DataFrame, settings: MinHash) -> DataFrame:
    """Return the edges from ``node`` to ``target`` that meet both the estimated and exact Jaccard thresholds."""
    targets = candidates.select("node", "signature", "shingles").toDF(
        "target", "target_signature", "target_shingles"
    )
    may_match = (
        estimate_jaccard_similarity(col("signature"), col("target_signature"), settings)
        >= settings.least_estimate
    )
    intersection_size = size(array_intersect("shingles", "target_shingles")).cast(
        "long"
    )
    total_size = size("shingles").cast("long") + size("target_shingles")
    is_similar = (
        100 + settings.threshold_pct
    ) * intersection_size >= settings.threshold_pct * total_size
    return (
        candidates.join(targets, "target")
        .filter(may_match & is_similar)
        .select("node", "target")
    )


def _assign_components_and_blocks(candidates: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each candidate a ``component`` from the edges and a ``block``, a bounded subset of its anchor group."""
    num_blocks = F.ceil(
        greatest(count("*") / BLOCK_NODES, F.sum("n_shingles") / BLOCK_SHINGLES)
    )
    skewed_anchors = materialise_join_keys(
        candidates.groupBy("anchor")
        .agg(num_blocks.alias("blocks"))
        .filter(col("blocks") > 1)
    )
    block = xxhash64("anchor", pmod(xxhash64("node"), col("blocks"))).alias("block")
    nodes = candidates.join(skewed_anchors, "anchor", "left").select(
        "node", expr("node AS component"), block, "signature"
    )
    for _ in range(HOPS):
        joined = nodes.join(edges.toDF("component", "onward"), "component", "left")
        nodes = joined.withColumn("component", coalesce("onward", "component")).select(
            nodes.columns
        )
    return materialise_join_keys(nodes)


def _find_cross_component_edges(
    members: DataFrame, candidates: DataFrame, edges: DataFrame, settings: MinHash
) -> DataFrame:
    """Find spanning edges for all verified matches between the components formed by the initial ``edges``."""
    tiles = _build_candidate_tiles(
        members, _assign_components_and_blocks(candidates, edges)
    )
    screened = tiles.mapInArrow(partial(_screen_candidates, settings), _SCREENED_SCHEMA)
    # Deduplicate the blocks: similar nodes share many buckets, which mostly report the same ones.
    other_block = explode(array_distinct(flatten(collect_list("met")))).alias(
        "other_block"
    )
    pair_key = xxhash64(
        least("block", "other_block"), greatest("block", "other_block")
    ).alias("meeting")
    node_blocks = (
        screened.repartition("node")
        .groupBy(screened.drop("met").columns)
        .agg(other_block)
    )
    shingle_sets = candidates.select("node", "signature", "shingles")
    pair_members = (
        node_blocks.select("node", "component", pair_key)
        .distinct()
        .join(shingle_sets, "node")
    )

    def verify_block_pair(nodes: pa.Table) -> pa.Table:
        signatures = Ragged.of_lists(nodes["signature"]).values.reshape(len(nodes), -1)
        shingles = Ragged.of_lists(nodes["shingles"])
        components = nodes["component"].to_numpy()
        edges = np.array(
            settings.spanning_links(shingles, signatures, components), np.int64
        ).reshape(-1, 2)
        return pa.table(
            {
                "node": nodes["node"].take(edges[:, 0]),
                "target": nodes["node"].take(edges[:, 1]),
            }
        )

    return pair_members.groupBy("meeting").applyInArrow(
        verify_block_pair, "node long, target long"
    )


def _build_candidate_tiles(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build one row per ``tile``, pairing a chunk of a bucket's query nodes with a chunk of all its nodes.

    Query nodes are those outside the bucket's largest component. Buckets without any are already connected.
    """
    component_sizes = members.join(nodes, "node").groupBy("bucket", "component").count()
    bucket_size = F.sum("count")
    max_component_size = F.max("count")
    buckets = component_sizes.groupBy("bucket").agg(
        max_by("component", "count").alias("largest"),
        F.ceil((bucket_size - max_component_size) / CHUNK_NODES).alias(
            "seeking_chunks"
        ),
        F.ceil(bucket_size / CHUNK_NODES).alias("sought_chunks"),
    )
    unresolved = members.join(
        materialise_join_keys(buckets.filter(col("seeking_chunks") > 0)), "bucket"
    ).join(nodes, "node")

    is_query = col("seeks")
    query_flags = when(
        col("component") != col("largest"), lit([True, False])
    ).otherwise(lit([False]))
    num_chunks = when(is_query, col("seeking_chunks")).otherwise(col("sought_chunks"))
    num_other_chunks = col("seeking_chunks") + col("sought_chunks") - num_chunks
    chunk = pmod(col("block"), num_chunks)
    other_chunk = col("other_chunk")
    replicated = unresolved.withColumn("seeks", explode(query_flags))
    replicated = replicated.withColumn(
        "other_chunk", explode(sequence(lit(0), num_other_chunks - 1))
    )
    tiles = replicated.groupBy(
        "bucket",
        when(is_query, array(chunk, other_chunk)).otherwise(array(other_chunk, chunk)),
    )
    return tiles.agg(
        collect_list(struct("seeks", "other_chunk", *nodes.columns)).alias("tile")
    ).select("tile")


def _screen_candidates(
    settings: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each tile's nodes that have likely matches in other components, with the matching blocks in ``met``."""
    for batch in batches:
        nodes = pa.RecordBatch.from_struct_array(batch["tile"].flatten())
        is_query, component, block = (
            np.asarray(nodes[name]) for name in ("seeks", "component", "block")
        )
        signatures = Ragged.of_lists(nodes["signature"]).values.reshape(len(nodes), -1)
        blocks_by_row = {}
        for tile in Ragged.of_lengths(
            np.arange(len(nodes)), batch["tile"].value_lengths().to_numpy()
        ):
            queries = tile[is_query[tile]]
            targets = tile[~is_query[tile]]
            match_mask = np.zeros((len(queries), len(targets)), bool)
            for row, query in zip(match_mask, queries):
                row[:] = settings.plausible(signatures[query], signatures[targets])
            match_mask &= component[queries, None] != component[targets]
            if match_mask.any():
                blocks_by_row |= _find_matching_blocks(
                    queries, block[targets], match_mask
                ) | _find_matching_blocks(targets, block[queries], match_mask.T)
        if blocks_by_row:
            matched_nodes = nodes.select(
                ["node", "component", "block", "other_chunk"]
            ).take(list(blocks_by_row))
            yield matched_nodes.append_column(
                "met", pa.array(blocks_by_row.values(), pa.list_(pa.int64()))
            )


def _find_matching_blocks(
    rows: np.ndarray, column_blocks: np.ndarray, match_mask: np.ndarray
) -> dict[int, np.ndarray]:
    """Map each row to the blocks of its true columns in ``match_mask``, omitting rows with no matches."""
    order = np.argsort(column_blocks)
    blocks, block_starts = np.unique(column_blocks[order], return_index=True)
    block_mask = np.logical_or.reduceat(match_mask[:, order], block_starts, axis=1)
    return {
        row: blocks[hits] for row, hits in zip(rows.tolist(), block_mask) if hits.any()
    }
