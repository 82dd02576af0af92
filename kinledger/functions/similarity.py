"""Jaro and Jaro-Winkler similarity over code points, for which Spark has no built-in functions.

Matching is vectorised with NumPy across each Arrow batch: the loop runs over character positions, not rows.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType

# Winkler prefix boost: weight per common-prefix character, maximum prefix length, and the Jaro score to exceed.
PREFIX_WEIGHT = 0.1
MAX_PREFIX_LENGTH = 4
BOOST_THRESHOLD = 0.7

_LEFT_PADDING, _RIGHT_PADDING, _TAKEN = -1, -2, -3


@arrow_udf(DoubleType())
def jaro(left: pa.Array, right: pa.Array) -> pa.Array:
    """Return the Jaro similarity of two string columns, or null if either is null."""
    return jaro_winkler_similarities(left, right, prefix_weight=0.0)


@arrow_udf(DoubleType())
def jaro_winkler(left: pa.Array, right: pa.Array) -> pa.Array:
    """Return the Jaro-Winkler similarity of two string columns, or null if either is null."""
    return jaro_winkler_similarities(left, right, prefix_weight=PREFIX_WEIGHT)


def jaro_winkler_similarities(
    left: pa.Array, right: pa.Array, prefix_weight: float
) -> pa.Array:
    """Compute the similarity of each string pair, skipping the computation for equal strings."""
    is_equal = pc.equal(left, right)
    scores = np.ones(len(left))
    unequal_rows = np.flatnonzero(
        ~is_equal.fill_null(True).to_numpy(zero_copy_only=False)
    )
    max_lengths = (
        pc.max_element_wise(pc.utf8_length(left), pc.utf8_length(right))
        .take(unequal_rows)
        .to_numpy()
    )
    # Bucket pairs by length so that one long string does not widen the matrices for the whole batch.
    length_buckets = np.ceil(2 * np.log2(max_lengths))
    for bucket in np.unique(length_buckets):
        rows = unequal_rows[length_buckets == bucket]
        scores[rows] = _score(left.take(rows), right.take(rows), prefix_weight)
    return pa.array(scores, mask=is_equal.is_null().to_numpy(zero_copy_only=False))


def _score(
    left_texts: pa.Array, right_texts: pa.Array, prefix_weight: float
) -> np.ndarray:
    left_length = pc.utf8_length(left_texts).to_numpy()
    right_length = pc.utf8_length(right_texts).to_numpy()
    max_lengths = np.maximum(left_length, right_length)
    left = _to_code_point_matrix(
        left_texts, left_length, max_lengths.max(), _LEFT_PADDING
    )
    right = _to_code_point_matrix(
        right_texts, right_length, max_lengths.max(), _RIGHT_PADDING
    )

    left_matched, right_matched = _match_characters(
        left, right, reach=np.maximum(max_lengths // 2 - 1, 0)
    )
    matches = left_matched.sum(axis=1)
    out_of_order = np.repeat(np.arange(len(left)), matches)[
        left[left_matched] != right[right_matched]
    ]
    transpositions = np.bincount(out_of_order, minlength=len(left)) // 2
    score = (
        matches / np.maximum(left_length, 1)
        + matches / np.maximum(right_length, 1)
        + (matches - transpositions) / np.maximum(matches, 1)
    ) / 3

    prefix_length = np.cumprod(
        left[:, :MAX_PREFIX_LENGTH] == right[:, :MAX_PREFIX_LENGTH], axis=1
    ).sum(axis=1)
    # The epsilon prevents floating-point error from triggering the boost for a score of exactly 0.7.
    return np.where(
        score > BOOST_THRESHOLD + 1e-9,
        score + prefix_length * prefix_weight * (1 - score),
        score,
    )


def _to_code_point_matrix(
    texts: pa.Array, lengths: np.ndarray, width: int, padding: int
) -> np.ndarray:
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(texts)], texts), pa.scalar("", texts.type)
    )[0].as_py()
    matrix = np.full((len(texts), width), padding, dtype=np.int32)
    matrix[np.arange(width) < lengths[:, None]] = np.frombuffer(
        joined.encode("utf-32-le"), dtype="<i4"
    )
    return matrix


def _match_characters(
    left: np.ndarray, right: np.ndarray, reach: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Match each left character to the first equal, unmatched right character within its row's window (``reach``)."""
    rows = np.arange(left.shape[0])
    positions = np.arange(left.shape[1], dtype=reach.dtype)
    max_distance = int(reach.max())
    unmatched = right.copy()
    left_matched = np.zeros(left.shape, dtype=bool)
    for pos in range(left.shape[1]):
        window = slice(max(pos - max_distance, 0), pos + max_distance + 1)
        candidates = (unmatched[:, window] == left[:, pos, None]) & (
            np.abs(positions[window] - pos) <= reach[:, None]
        )
        first_match = candidates.argmax(axis=1)
        has_match = candidates[rows, first_match]
        unmatched[rows[has_match], window.start + first_match[has_match]] = _TAKEN
        left_matched[:, pos] = has_match
    return left_matched, unmatched == _TAKEN
