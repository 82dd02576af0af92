"""Tests for the quality classifier's gradients, attention weights and accuracy on held-out documents."""

from zlib import crc32

import numpy as np
import pytest

from kinledger.llm.jobs import classify_quality
from kinledger.llm.kernels.attention import GatedAttention
from kinledger.llm.kernels.passages import PASSAGE_BYTES, extract_passage_features
from kinledger.llm.kernels.text import Ragged
from kinledger.llm.quality import drop_low_quality, score_quality, train_quality_model
from tests.llm.corpus import EDGE_CASE_ROWS, as_chunk, documents, junk, prose
from tests.support import Inputs, assert_same_rows, to_tuples

LABEL_SCHEMA = "doc_id long, quality int"


def make_synthetic_text(n: int) -> str:
    """Generate prose that contains one junk passage if ``n`` is even."""
    return f"{prose(n, 20 * (n % 17))} {(prose if n % 2 else junk)(-n, 80)} {prose(n + 1000, 20 * (n % 13))}"


@pytest.fixture(scope="module")
def model(spark) -> GatedAttention:
    docs_df = documents(
        spark, [*((n, make_synthetic_text(n)) for n in range(200)), *EDGE_CASE_ROWS]
    )
    edge_cases = [
        (None, 1),
        (900, 0),
        (903, 0),
        (903, 1),
        (904, 1),
        (901, None),
        (902, 7),
        (12345, 0),
    ]
    return train_quality_model(
        docs_df,
        documents(
            spark, [*((n, n % 2) for n in range(200)), *edge_cases], LABEL_SCHEMA
        ),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    bags = Ragged.of_lengths(rng.normal(size=(9, 5)), [1, 3, 5])
    labels = np.array([1, 0, 1])
    model = GatedAttention.fit(Ragged.of_lengths(bags.values[:0], []), labels[:0])
    model.weights["c"] += rng.normal(size=len(model.weights["c"]))

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - model.judge(bags)[0])).mean()

    for name, gradient in model.gradients(bags, labels).items():
        perturbation = rng.normal(0, 1e-7, gradient.shape)
        baseline_loss = compute_loss()
        model.weights[name] += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_drops_unseen_documents_with_one_junk_passage(spark, model):
    docs_df = documents(spark, [(n, make_synthetic_text(n)) for n in range(200, 300)])
    filtered_df = drop_low_quality(docs_df, model, 0.5)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.select("doc_id"), [(n,) for n in range(201, 300, 2)])


def test_attention_peaks_on_trailing_junk_passage(spark, model):
    (row,) = score_quality(
        documents(spark, [(1, f"{prose(1, 1_500)} {junk(2, 60)}")]), model
    ).collect()
    assert (
        row.score < 0.5
        and row.key_passage == row.n_passages - 1
        and row.key_attention > 5 / row.n_passages
    )


@pytest.mark.parametrize(
    ("bounds", "drawn"),
    [
        ({}, 5),
        ({"most_documents": 4}, 4),
        ({"most_passages": 200}, 2),
        ({"most_passages": 50}, 1),
    ],
)
def test_training_keeps_all_passages_of_sampled_documents(
    spark, monkeypatch, bounds, drawn
):
    texts = [prose(n, 10_000)[: 100 * PASSAGE_BYTES] for n in range(5)]
    label_by_bag = {
        bag.astype(np.float16).tobytes(): n % 2
        for n, bag in enumerate(extract_passage_features(as_chunk(texts)))
    }
    monkeypatch.setattr(GatedAttention, "fit", lambda bags, labels: (bags, labels))
    labels_df = documents(spark, [(n, n % 2) for n in range(5)], LABEL_SCHEMA)
    bags, labels = train_quality_model(
        documents(spark, enumerate(texts)), labels_df, **bounds
    )
    assert list(bags.lengths) == [100] * drawn
    assert [label_by_bag[bag.tobytes()] for bag in bags] == list(labels)


def test_weighting_a_bag_is_equivalent_to_duplicating_it(model):
    texts = [make_synthetic_text(1), make_synthetic_text(2)]
    weighted_grads = model.gradients(
        extract_passage_features(as_chunk(texts)), np.array([0, 1]), np.array([2, 1])
    )
    bag_grads = [
        model.gradients(extract_passage_features(as_chunk([text])), np.array([n]))
        for n, text in enumerate(texts)
    ]
    for name, gradient in weighted_grads.items():
        assert gradient == pytest.approx(
            (2 * bag_grads[0][name] + bag_grads[1][name]) / 3
        )


def test_scores_every_edge_case_row(spark, model):
    rows = [*EDGE_CASE_ROWS, (1, prose(1, 400_000))]
    scores = to_tuples(
        score_quality(documents(spark, rows), model).select("doc_id", "score")
    )
    assert [doc_id for doc_id, _ in scores] == [doc_id for doc_id, _ in rows]
    assert all(0 <= score <= 1 for _, score in scores)
    assert scores[0][1] == pytest.approx(scores[1][1]) and scores[-1][1] > 0.5


def test_handles_empty_labels_or_documents(spark):
    empty_df = documents(spark, [])
    docs_df = documents(spark, EDGE_CASE_ROWS)
    model = train_quality_model(docs_df, documents(spark, [], LABEL_SCHEMA))
    assert set(to_tuples(score_quality(docs_df, model).select("score"))) == {(0.5,)}
    assert score_quality(
        empty_df,
        train_quality_model(empty_df, documents(spark, [(1, 1)], LABEL_SCHEMA)),
    ).isEmpty()


def test_job_is_accurate_on_held_out_split(spark, sample):
    inputs = Inputs(sample.folder.with_name("sf0.01"))
    predictions = {
        row.doc_id: row for row in classify_quality(spark, inputs.path).collect()
    }
    assert all(
        row.held_out == (crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    for quality in (0, 1):
        rows = [
            predictions[label.doc_id]
            for label in inputs.rows("labels")
            if label.quality == quality
        ]
        assert (
            np.mean([row.predicted == quality for row in rows if row.held_out]) >= 0.9
        )
