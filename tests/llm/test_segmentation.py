"""Tests for segmentation sampling against exhaustive enumeration, and for decoding against `sentencepiece`."""

import struct
from collections import Counter
from math import exp

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from kinledger.llm import jobs
from kinledger.llm.kernels.lattice import Lattice
from kinledger.llm.kernels.pieces import PieceVocabulary
from kinledger.llm.segmentation import decode_piece_ids, sample_segmentations
from kinledger.operators.frames import create_literal_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import assert_same_rows, to_tuples

ALPHA, DRAWS = 0.1, 4_000


@pytest.fixture(scope="module")
def path() -> str:
    return jobs.resolve_tokenizer_path(jobs.SENTENCEPIECE_FILE)


@pytest.fixture(scope="module")
def library(path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def pieces(path) -> PieceVocabulary:
    return PieceVocabulary(path)


def draw_segmentations(pieces: PieceVocabulary, texts: list[str], k: int) -> list[list]:
    return Lattice(pieces, pieces.normalise(pa.array(texts)), ALPHA).sample(
        k, np.arange(len(texts))
    )


def enumerate_segmentations(
    library: SentencePieceProcessor, pieces: PieceVocabulary, text: str
) -> dict[tuple, float]:
    def segment(suffix: str) -> list[tuple]:
        splits = (
            (library.piece_to_id(suffix[:end]), suffix[end:])
            for end in range(1, len(suffix) + 1)
        )
        segmentations = [
            (head, *ids)
            for head, tail in splits
            if head != library.unk_id()
            for ids in segment(tail)
        ]
        return segmentations if suffix else [()]

    weights = {
        ids: exp(ALPHA * pieces.scores[list(ids)].sum())
        for ids in segment(library.normalize(text))
    }
    total = sum(weights.values())
    return {ids: weight / total for ids, weight in weights.items()}


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialise a unigram model by hand, encoding each piece as a protobuf message with its text, score and type."""

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        message = (
            bytes([0x0A, len(text.encode())])
            + text.encode()
            + struct.pack("<Bf", 0x15, score)
        )
        return bytes([0x0A, len(message) + 2]) + message + bytes([0x18, piece_type])

    normal, unknown = 1, 2
    return encode_piece("<unk>", 0, unknown) + b"".join(
        encode_piece(*entry, normal) for entry in scores.items()
    )


def test_unigram_model_preserves_scores_and_marks_unknown_characters(tmp_path):
    scores = {
        "\u2581": -2.5,
        "a": -1.5,
        "b": -1.75,
        "\u2581a": -2.25,
        "ab": -2.0,
        "ba": -3.125,
        "\u2581ab": -3.5,
    }
    (path := tmp_path / "unigram.model").write_bytes(build_unigram_model(scores))
    library = SentencePieceProcessor(model_file=str(path))
    pieces = PieceVocabulary(str(path))
    assert pieces.scores[1:].tolist() == list(scores.values())

    in_vocab_samples, oov_samples = draw_segmentations(
        pieces, ["abab  ba", "a\u4e2db"], 100
    )
    probs = {tuple(seg.ids): exp(seg.log_probability) for seg in in_vocab_samples}
    assert probs == pytest.approx(enumerate_segmentations(library, pieces, "abab  ba"))
    assert set(probs) == set(
        map(tuple, library.nbest_encode("abab  ba", nbest_size=100))
    )
    assert list(max(probs, key=probs.get)) == library.encode("abab  ba")
    assert max(
        oov_samples, key=lambda seg: seg.log_probability
    ).ids.tolist() == library.encode("a\u4e2db")


def test_returns_each_segmentation_once_when_k_exceeds_total(library, pieces):
    probs = enumerate_segmentations(library, pieces, "the cat")
    (samples,) = draw_segmentations(pieces, ["the cat"], len(probs) + 5)
    assert len(samples) == len(probs) > 20
    assert {
        tuple(seg.ids): exp(seg.log_probability) for seg in samples
    } == pytest.approx(probs)
    assert {seg.log_inclusion for seg in samples} == {0}


def test_samples_without_replacement_with_unbiased_inclusion_scores(library, pieces):
    probs = enumerate_segmentations(library, pieces, "to be")
    draws = draw_segmentations(pieces, ["to be"] * DRAWS, 3)
    first_counts, second_counts = (
        Counter(tuple(samples[rank].ids) for samples in draws) for rank in (0, 1)
    )
    estimates = Counter()
    for seg in (seg for samples in draws for seg in samples):
        estimates[tuple(seg.ids)] += (
            exp(seg.log_probability - seg.log_inclusion) / DRAWS
        )
    for ids, prob in probs.items():
        second_prob = sum(
            first_prob * prob / (1 - first_prob)
            for key, first_prob in probs.items()
            if key != ids
        )
        assert first_counts[ids] / DRAWS == pytest.approx(prob, abs=0.025)
        assert second_counts[ids] / DRAWS == pytest.approx(second_prob, abs=0.025)
        assert estimates[ids] == pytest.approx(prob, abs=0.02)


@settings(deadline=None)
@given(
    st.lists(
        st.text(st.sampled_from("ab the\n\u2581") | st.characters(codec="utf-8")),
        min_size=1,
        max_size=3,
    )
)
def test_decoded_samples_match_sentencepiece_round_trip(library, pieces, texts):
    for text, samples in zip(texts, draw_segmentations(pieces, texts, 4), strict=True):
        ids = [seg.ids.tolist() for seg in samples]
        assert len(set(map(tuple, ids))) == len(ids)
        decoded = pieces.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist()
        assert {*decoded, *map(library.decode, ids)} == {
            library.decode(library.encode(text))
        }


def test_sampling_is_seeded_per_row_and_independent_of_partitioning(
    spark, path, library
):
    rows = [
        *EDGE_CASE_ROWS,
        (1, prose(1, 300_000)),
        (2, "ab" * 2_000),
        (3, prose(3, 200)),
        (4, prose(3, 200)),
    ]
    docs_df = documents(spark, rows)
    result = to_tuples(sample_segmentations(docs_df.coalesce(1), path, 3, ALPHA))
    # Empty text has one segmentation. The whitespace-only text has two: its first space can merge with the dummy prefix.
    counts = [
        (doc_id, text or "", 1 if not text else 2 if text.isspace() else 3)
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, n + 1, text, True)
        for doc_id, text, count in counts
        for n in range(count)
    ]
    assert_same_rows(
        [(doc_id, n, library.decode(ids), ok) for doc_id, n, ids, _, _, ok in result],
        expected,
    )
    assert_same_rows(
        sample_segmentations(docs_df.repartition(5), path, 3, ALPHA), result
    )
    assert len({tuple(row[2]) for row in result if row[0] in (3, 4)}) == 6


def test_decodes_special_null_and_invalid_ids(spark, path, library):
    ids = [1, *library.encode("caf\xe9 \U0001d518"), 2]
    ids_df = create_literal_df(
        spark,
        [(ids,), ([],), (None,), ([None, -1, 10**6],), ([258],)],
        "ids array<int>",
    )
    texts = [
        text for (text,) in to_tuples(ids_df.select(decode_piece_ids("ids", path)))
    ]
    assert texts == [
        "caf\xe9 \U0001d518",
        "",
        None,
        library.decode([0, 0, 0]).removeprefix(" "),
        "\ufffd",
    ]


def test_handles_empty_input(spark, path):
    assert sample_segmentations(documents(spark, []), path, 2, ALPHA).isEmpty()


def test_job_round_trips_every_document(spark, sample):
    result_df = jobs.sample_piece_encodings(spark, sample.path).select(
        "doc_id", "sample", "round_trips"
    )
    assert_same_rows(
        result_df,
        [(doc.doc_id, n, True) for doc in sample.rows("documents") for n in (1, 2)],
    )
