"""Test multi-index nearest-neighbour search against brute-force search."""

from collections import defaultdict

import numpy as np
import pytest

from kinledger.llm import neighbours
from kinledger.llm.jobs import find_nearest_embeddings
from kinledger.llm.kernels.multi_index import Codebooks
from kinledger.llm.neighbours import MultiIndex
from tests.llm.corpus import documents
from tests.support import assert_same_rows, to_tuples

SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(result, vectors: dict[int, np.ndarray], k: int) -> float:
    """Return the mean recall@k, asserting that every returned neighbour has the correct rank and score."""
    retrieved, recalls = defaultdict(list), []
    for query_id, rank, vec_id, score in sorted(to_tuples(result)):
        assert rank == len(retrieved[query_id]) + 1 and score == pytest.approx(
            vectors[query_id] @ vectors[vec_id], abs=1e-12
        )
        retrieved[query_id].append((-score, vec_id))
    for query_id in (i for i in vectors if i % 20 == 0):
        ground_truth = sorted(
            (-(vectors[query_id] * vector).sum(), i)
            for i, vector in vectors.items()
            if i != query_id
        )
        assert (
            retrieved[query_id] == sorted(retrieved[query_id])
            and len(retrieved[query_id]) == k
        )
        recalls.append(
            len({i for _, i in ground_truth[:k]} & {i for _, i in retrieved[query_id]})
            / k
        )
    return np.mean(recalls)


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.normal(size=(30, 15))[rng.integers(30, size=count)] + rng.normal(
        0, 0.2, (count, 15)
    )


def test_traversal_visits_all_cells_by_ascending_distance():
    codebooks = Codebooks.fit(make_clustered_vectors(500), 7)
    query = make_clustered_vectors(1)[0]
    distances = -np.add.outer(
        codebooks.left @ query[:8], codebooks.right @ query[8:]
    ).ravel()
    assert list(codebooks.traverse(query)) == np.argsort(distances).tolist()


def test_clustered_vectors_reach_target_recall_with_small_scan_fraction():
    assert (
        Codebooks.fit(make_clustered_vectors(5_000), 24).share_for_recall(
            make_clustered_vectors(5_000), 10, 0.97
        )
        < 0.2
    )


def test_recall_with_many_shards_skewed_data_and_partial_sample(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ENTRIES", 300)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 40)
    matrix = make_clustered_vectors(3_000)
    matrix[::3] = matrix[0]
    vectors_df = documents(spark, enumerate(matrix.tolist()), SCHEMA)
    index = MultiIndex.build(vectors_df, sample_vectors=1_000)
    assert len(index.sample) == 1_000 and index.cell_sizes.sum() == 3_000
    assert (
        compute_recall(
            index.search(vectors_df.filter("vec_id % 20 = 0"), 10),
            dict(enumerate(matrix)),
            10,
        )
        >= 0.9
    )


def test_job_meets_recall_target(spark, sample):
    vectors = {row.vec_id: np.array(row.embedding) for row in sample.rows("embeddings")}
    assert (
        compute_recall(find_nearest_embeddings(spark, sample.path), vectors, 20) >= 0.9
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [-float("inf"), 1],
        [1, 2, 3],
    ]
    valid_rows = [
        (0, [1, 0]),
        (3, [2, 1]),
        (2, [2, 5]),
        (2, [2, 5]),
        (1, [-1, 0]),
        (1, [7, 7]),
    ]
    vectors_df = documents(
        spark,
        [*valid_rows, (None, [9, 9]), *enumerate(invalid_vectors, start=10)],
        SCHEMA,
    )
    result = MultiIndex.build(vectors_df).search(
        vectors_df.filter("vec_id NOT IN (1, 2, 3)"), 20
    )
    assert_same_rows(result, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)])


def test_empty_index_and_no_queries(spark):
    empty_df = documents(spark, [], SCHEMA)
    single_row_df = documents(spark, [(1, [1.0])], SCHEMA)
    assert MultiIndex.build(empty_df).search(single_row_df, 5).isEmpty()
    assert MultiIndex.build(single_row_df).search(empty_df, 5).isEmpty()
