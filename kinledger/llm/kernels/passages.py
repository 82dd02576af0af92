"""Fixed passage-level features from which the quality model learns its encoding."""

import string

import numpy as np
import pandas as pd

from kinledger.llm.kernels.text import Ragged, hash_words, mix64

PASSAGE_BYTES = 512
WORD_BUCKETS = 64

# Bytes grouped by character class; the remaining ASCII symbols and control characters form one more class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n\r",
    b".,;:?'\"()-",
    bytes(range(128, 256)),
)
_BYTE_TO_CLASS = bytes(
    next((n for n, members in enumerate(_BYTE_CLASSES) if byte in members), 7)
    for byte in range(256)
)

NUM_FEATURES = 8 * 8 + WORD_BUCKETS + 3


def extract_passage_features(texts: Ragged) -> Ragged:
    """Split each text into evenly sized passages and return ``NUM_FEATURES`` features per passage.

    The features are the relative frequencies of byte-class bigrams and hashed word buckets, the fractions of words
    seen earlier in the passage and of word trigrams seen earlier in the text, and the passage length.
    An empty text counts as one passage.
    """
    counts = np.maximum(-(-texts.lengths // PASSAGE_BYTES), 1)
    passages = Ragged.of_lengths(np.arange(counts.sum()), counts)
    rows = passages.owners()
    starts = (
        texts.offsets[rows]
        + (passages.values - passages.offsets[rows])
        * texts.lengths[rows]
        // counts[rows]
    )
    passage_texts = Ragged(texts.values, np.append(starts, len(texts.values)))

    classes = np.frombuffer(texts.values.tobytes().translate(_BYTE_TO_CLASS), np.uint8)
    prev_classes = np.append(np.uint8(0), classes)
    prev_classes[texts.offsets] = _BYTE_TO_CLASS[ord("\n")]

    words, word_starts = hash_words(texts)
    passage_word_offsets = np.searchsorted(word_starts, passage_texts.offsets)
    text_word_keys = words.values + words.owners().astype(np.uint64)
    passage_word_keys = words.values + Ragged(
        words.values, passage_word_offsets
    ).owners().astype(np.uint64)
    padded_keys = np.append(text_word_keys, np.zeros(2, np.uint64))
    trigram_keys = mix64(mix64(text_word_keys) + padded_keys[1:-1]) + padded_keys[2:]

    features = (
        _relative_frequencies(
            Ragged(8 * prev_classes[:-1] + classes, passage_texts.offsets), 8 * 8
        ),
        _relative_frequencies(
            Ragged(
                (words.values % WORD_BUCKETS).astype(np.uint8), passage_word_offsets
            ),
            WORD_BUCKETS,
        ),
        _relative_frequencies(
            Ragged(_is_duplicate(passage_word_keys), passage_word_offsets), 2
        )[:, 1:],
        _relative_frequencies(
            Ragged(_is_duplicate(trigram_keys), passage_word_offsets), 2
        )[:, 1:],
        passage_texts.lengths[:, None] / PASSAGE_BYTES,
    )
    return Ragged(np.sqrt(np.hstack(features, dtype=np.float32)), passages.offsets)


def _relative_frequencies(rows: Ragged, num_bins: int) -> np.ndarray:
    counts = np.bincount(
        rows.owners() * num_bins + rows.values, minlength=len(rows) * num_bins
    ).reshape(-1, num_bins)
    return counts / np.maximum(rows.lengths, 1)[:, None]


def _is_duplicate(values: np.ndarray) -> np.ndarray:
    return pd.Series(values).duplicated().to_numpy()
