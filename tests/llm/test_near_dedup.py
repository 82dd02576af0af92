"""Test near-duplicate detection against a brute-force pairwise comparison of shingle sets."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col

from kinledger.llm import near_dedup, rows
from kinledger.llm.definitions import NEAR_DUPLICATES_SQL
from kinledger.llm.jobs import find_near_duplicates
from kinledger.llm.kernels.minhash import MinHash
from tests.llm.corpus import EDGE_CASE_ROWS, as_chunk, documents, prose, min_non_null_id
from tests.plain_linkage import find_connected_components
from tests.support import assert_same_rows, to_tuples


def shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words = text.split()
    for index in Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_numbered_text(first: int, last: int, prefix: str) -> str:
    return " ".join(f"{prefix}{n}" for n in range(first, last + 1))


LONG_TEXT = prose(3, 60_000)
TEXTS = [
    # A dense cluster, and a sparse one in which only some pairs meet the similarity threshold.
    *(apply_random_edits(prose(1, 200), seed, 1) for seed in range(60)),
    *(apply_random_edits(prose(2, 100), seed, 1 + seed % 9) for seed in range(80)),
    # A transitive chain whose first and last texts share no shingles.
    *(make_numbered_text(start, start + 100, "c") for start in range(0, 200, 10)),
    # With two-word shingles, one pair is exactly at the threshold and the other is just below it.
    *(
        make_numbered_text(0, last, prefix)
        for prefix, last in (("a", 100), ("a", 80), ("b", 100), ("b", 79))
    ),
    *(
        LONG_TEXT,
        apply_random_edits(LONG_TEXT, 0, 50),
        LONG_TEXT[: len(LONG_TEXT) // 2] + prose(4, 30_000),
    ),
    *("Word", "word\n", "\xc9", "\xe9", "two words", "words two", "for two texts"),
]
ROWS = [
    *zip(Random(0).sample(range(500), len(TEXTS)), TEXTS, strict=True),
    *EDGE_CASE_ROWS,
]


def expected(width: int) -> tuple[list[tuple], dict[int, int]]:
    sets = [shingles(text, width) for _, text in ROWS]
    pairs = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(sets)), 2)
    )
    edges = [
        (a, b)
        for a, b, shared in pairs
        if shared and 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared)
    ]
    labels = find_connected_components(set(range(len(sets))), edges)
    min_ids = {
        label: min_non_null_id(ROWS[i][0] for i in labels if labels[i] == label)
        for label in labels.values()
    }
    assignments = [(ROWS[i][0], len(sets[i]), min_ids[labels[i]]) for i in labels]
    return [
        (*assignment, assignment[0] == assignment[2]) for assignment in assignments
    ], min_ids


def test_components_match_brute_force(spark):
    assert_same_rows(
        near_dedup.group_near_duplicates(
            documents(spark, ROWS), MinHash(shingle_words=2)
        ),
        expected(2)[0],
    )


def test_small_tiles_and_shuffle_joins_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "CHUNK_NODES", 7)
    monkeypatch.setattr(near_dedup, "BLOCK_NODES", 9)
    monkeypatch.setattr(rows, "BROADCAST_BYTES", 0)
    assert_same_rows(
        near_dedup.group_near_duplicates(documents(spark, ROWS)), expected(5)[0]
    )


def test_keeps_one_unmodified_row_per_group(spark):
    docs_df = documents(spark, ROWS)
    deduped_df = near_dedup.drop_near_duplicates(docs_df)
    deduped_rows = to_tuples(deduped_df.select("doc_id", "text"))
    assert deduped_df.columns == docs_df.columns and set(deduped_rows) <= set(ROWS)
    assert_same_rows(
        [row[:1] for row in deduped_rows],
        [(min_id,) for min_id in expected(5)[1].values()],
    )


def test_empty_input(spark):
    assert near_dedup.group_near_duplicates(documents(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, sample):
    assert_same_rows(
        find_near_duplicates(spark, sample.path), sample.query(NEAR_DUPLICATES_SQL)
    )


@hypothesis_settings(deadline=None)
@given(
    st.lists(st.text("abAB \n\xa0", max_size=30), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts, width):
    hashed = [
        hashes.tolist() for hashes in MinHash(width).shingle_sets(as_chunk(texts))
    ]
    raw = [shingles(text, width) for text in texts]
    assert list(map(len, hashed)) == list(map(len, raw))
    assert [len(set(a) & set(b)) for a, b in combinations(hashed, 2)] == [
        len(a & b) for a, b in combinations(raw, 2)
    ]


def test_band_collision_rate_matches_independent_permutations():
    minhash = MinHash(shingle_words=1)
    num_pairs = 2_000
    texts = [
        make_numbered_text(first, first + 89, f"p{pair}w")
        for pair in range(num_pairs)
        for first in (0, 10)
    ]
    buckets, _ = minhash.sketch(minhash.shingle_sets(as_chunk(texts)))
    collisions = (buckets[::2] == buckets[1::2]).sum(axis=1)
    probability = 0.8**minhash.band_rows
    assert collisions.mean() == pytest.approx(minhash.bands * probability, rel=0.03)
    assert collisions.var() == pytest.approx(
        minhash.bands * probability * (1 - probability), rel=0.15
    )


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_jaccard_estimate_corrects_for_random_collisions(spark, bits):
    minhash = MinHash(shingle_words=1, bits=bits)
    pairs = [
        (shift, *(make_numbered_text(s, s + 59, f"p{n}w") for s in (0, shift)))
        for n in range(100)
        for shift in (0, 20, 60)
    ]
    left, right = (near_dedup.sketch(name, minhash)["signature"] for name in "ab")
    signatures_df = documents(
        spark, pairs, "shift int, a string, b string"
    ).withColumns({"a": left, "b": right})
    means_df = signatures_df.groupBy("shift").agg(
        avg(near_dedup.estimate_jaccard_similarity(col("a"), col("b"), minhash))
    )
    assert dict(to_tuples(means_df)) == pytest.approx(
        {0: 1.0, 20: 0.5, 60: 0.0}, abs=0.02
    )


def test_dense_cluster_yields_spanning_tree_instead_of_all_pairs():
    minhash = MinHash()
    sets = minhash.shingle_sets(as_chunk(TEXTS[:60]))
    assert (
        len(minhash.spanning_links(sets, minhash.sketch(sets)[1], np.arange(60))) == 59
    )
