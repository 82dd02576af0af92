"""Tests for token counting and sequence packing, using the `tokenizers` library as the reference."""

from collections import Counter, defaultdict
from itertools import pairwise, product
from random import Random
from string import ascii_letters
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kinledger.llm import jobs
from kinledger.llm.kernels.byte_pairs import LONG_WORD_THRESHOLD, BytePairs
from kinledger.llm.kernels.curve import hilbert_index
from kinledger.llm.packing import assemble_sequences, pack_in_hilbert_order
from kinledger.llm.token_counts import compute_token_counts
from tests.llm.corpus import EDGE_CASE_ROWS, as_chunk, documents, prose
from tests.support import assert_same_rows, to_tuples

FRAGMENTS = (
    *"'sa7! \n\xa0\u3000\x1c",
    "'ll",
    "'re",
    "aaa",
    "  ",
    "<|endoftext|>",
    "<|",
)
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=12
).map("".join)
ROWS = [
    *EDGE_CASE_ROWS,
    (1, prose(1, 30_000)),
    (2, "a" * 20_001),
    *((n, prose(n % 7, 40)) for n in range(10, 400)),
]


@pytest.fixture(scope="module")
def path() -> str:
    return jobs.resolve_tokenizer_path(jobs.BYTE_PAIR_FILE)


@pytest.fixture(scope="module")
def vocabulary(path) -> BytePairs:
    return BytePairs.load(path)


@pytest.fixture(scope="module")
def encode(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=500)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_counts_and_ids_match_reference_tokenizer(vocabulary, encode, texts):
    expected = list(map(encode, texts))
    assert vocabulary.count(as_chunk(texts)).tolist() == list(map(len, expected))
    assert [ids.tolist() for ids in vocabulary.encode(as_chunk(texts))] == expected


@pytest.mark.parametrize(
    "alphabet", [ascii_letters, "ACGT", "01", "=-", " ", "\u4e2d\u6587\u7684"]
)
def test_long_unbroken_runs_match_reference_tokenizer(vocabulary, encode, alphabet):
    runs = (
        "".join(Random(length).choices(alphabet, k=length))
        for length in (LONG_WORD_THRESHOLD - 1, LONG_WORD_THRESHOLD, 30_000)
    )
    texts = [f"before {run} after" for run in runs]
    expected = list(map(encode, texts))
    assert vocabulary.count(as_chunk(texts)).tolist() == list(map(len, expected))
    assert [ids.tolist() for ids in vocabulary.encode(as_chunk(texts))] == expected


def test_counts_bytes_and_tokens_for_every_row(spark, path, encode):
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text))) for doc_id, text in ROWS
    ]
    assert_same_rows(compute_token_counts(documents(spark, ROWS), path), expected)


def test_token_count_job_flags_long_documents(spark, sample, encode):
    counts = [
        (doc.doc_id, len(doc.text.encode()), len(encode(doc.text)))
        for doc in sample.rows("documents")
    ]
    assert_same_rows(
        jobs.count_document_tokens(spark, sample.path),
        [(*row, row[2] > 1024) for row in counts],
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        BytePairs.load(jobs.resolve_tokenizer_path("word_bpe_49k.json"))


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    points = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(points, bits)
    assert sorted(index) == list(range(len(points)))
    assert (np.abs(np.diff(points[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("separator", [1, 70_000])
def test_packed_pieces_are_contiguous_and_reconstruct_documents(
    spark, path, encode, separator
):
    pieces = (
        pack_in_hilbert_order(documents(spark, ROWS), path, 128, separator)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    global_offset, reconstructed = 0, []
    for piece in pieces:
        ids = tuple(np.frombuffer(piece.ids, "<u4").tolist())
        assert (piece.sequence_id, piece.offset) == divmod(global_offset, 128)
        assert 0 < piece.length == len(ids) <= 128 - piece.offset
        doc_id, doc_tokens, prefix_ids = (
            reconstructed.pop() if piece.start else (piece.doc_id, piece.doc_tokens, ())
        )
        assert (piece.doc_id, piece.doc_tokens, piece.start) == (
            doc_id,
            doc_tokens,
            len(prefix_ids),
        )
        reconstructed.append((doc_id, doc_tokens, prefix_ids + ids))
        global_offset += piece.length
    expected = [(doc_id, (*encode(text), separator)) for doc_id, text in ROWS]
    assert Counter(reconstructed) == Counter(
        (doc_id, len(ids), ids) for doc_id, ids in expected
    )
    assert all(a.curve_key <= b.curve_key for a, b in pairwise(pieces))


def test_packing_is_independent_of_partitioning(spark, path):
    docs_df = documents(spark, ROWS)
    assert_same_rows(
        *(
            pack_in_hilbert_order(docs_df.repartition(count), path, 128, 1)
            for count in (1, 7)
        )
    )


def test_packing_clusters_documents_by_topic(spark, path):
    topics = [
        " ".join(f"{word}{topic}" for word in prose(topic, 12).split())
        for topic in ("x", "ology", "9", "ING")
    ]
    rows = [(n, f"{topics[n % 4] * 20} {prose(n, 3)}") for n in range(200)]
    pieces_df = (
        pack_in_hilbert_order(documents(spark, rows), path, 2048, 1)
        .filter("start = 0")
        .orderBy("sequence_id", "offset")
    )
    assert (
        np.mean(
            [a.doc_id % 4 == b.doc_id % 4 for a, b in pairwise(pieces_df.collect())]
        )
        > 0.8
    )


def test_only_the_last_sequence_is_padded(spark, path, encode):
    pieces_df = pack_in_hilbert_order(
        documents(spark, [(1, "one two three four five")]), path, 4, 1
    )
    sequences = sorted(to_tuples(assemble_sequences(pieces_df, 4, padding_id=9)))
    assert [lengths for _, _, lengths in sequences] == [[4], [2]]
    ids = np.frombuffer(b"".join(ids for _, ids, _ in sequences), "<u4")
    assert ids.tolist() == [*encode("one two three four five"), 1, 9, 9]


def test_packing_job_reports_checksum_for_every_piece(spark, sample, encode):
    ids_by_doc = {
        doc.doc_id: np.array([*encode(doc.text), 1], "<u4")
        for doc in sample.rows("documents")
    }
    packed_token_counts = defaultdict(int)
    for piece in jobs.pack_documents(spark, sample.path).collect():
        assert piece.ids_crc32 == crc32(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        packed_token_counts[piece.doc_id] += piece.length
    assert packed_token_counts == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    }


def test_handles_empty_input(spark, path):
    assert compute_token_counts(documents(spark, []), path).isEmpty()
    assert pack_in_hilbert_order(documents(spark, []), path, 128, 1).isEmpty()
