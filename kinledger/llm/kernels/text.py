"""Utilities for storing a chunk of texts as one byte array, for vectorised operations on its characters or words."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from kinledger.llm.expressions import sanitise_text

# Limit memory use: kernels need tens of bytes per byte of text and a few kilobytes per row.
CHUNK_BYTES, CHUNK_ROWS = 2**21, 2_000


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Split ``values`` into consecutive rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> "Ragged":
        """Create a zero-copy view of the bytes in a string or binary array, which must not contain nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Create a ragged array from an Arrow list column, which must not contain nulls."""
        return cls.of_lengths(
            pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()
        )

    @classmethod
    def of_matrix(cls, matrix: np.ndarray) -> "Ragged":
        """Create a ragged array from the rows of a matrix."""
        return cls(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self[row] for row in range(len(self)))

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self) -> np.ndarray:
        """Return the sum of each row of integers."""
        return np.diff(
            np.concatenate([[0], np.cumsum(self.values, dtype=np.int64)])[self.offsets]
        )

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select the rows at ``indices``, in that order."""
        selected = pa.LargeListArray.from_arrays(self.offsets, self.values).take(
            indices
        )
        return Ragged(selected.values.to_numpy(), selected.offsets.to_numpy())

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the rows, returning the distinct rows as byte strings and each row's index into them."""
        encoded = self.to_binary().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def chunks(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of at most ``CHUNK_BYTES`` and ``CHUNK_ROWS``. An oversized text gets its own slice."""
    offsets, start = Ragged.of_bytes(texts).offsets, 0
    while start < len(texts):
        byte_limit_stop = (
            np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, "right") - 1
        )
        stop = int(np.clip(byte_limit_stop, start + 1, start + CHUNK_ROWS))
        yield slice(start, stop)
        start = stop


def apply_text_udf(
    kernel: Callable[[Ragged], pa.Array], return_type: str, text_col: Column | str
) -> Column:
    """Apply ``kernel`` as an Arrow UDF to a text column's UTF-8 bytes, chunk by chunk. Nulls are treated as empty."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunks(texts):
                yield kernel(Ragged.of_bytes(texts[chunk]))

    # Kernels are deterministic, but marking the UDF nondeterministic stops the optimizer duplicating it into a filter.
    return arrow_udf(process_batches, return_type).asNondeterministic()(
        sanitise_text(text_col)
    )


def map_chunks(
    df: DataFrame,
    sizing_col: str,
    kernel: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType,
) -> DataFrame:
    """Apply ``kernel`` to each chunk of ``df``, measuring chunk size by the bytes in ``sizing_col``."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch[sizing_col]):
                yield kernel(batch[chunk])

    return df.mapInArrow(process_batches, schema)


def hash_words(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Split texts on ASCII whitespace, lowercase A-Z, and return the words' 64-bit hashes and start offsets."""
    data = texts.values
    in_word = (data != 32) & ((data < 9) | (data > 13))
    continues_word = np.concatenate([[False], in_word]) & np.concatenate(
        [in_word, [False]]
    )
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])

    word_bytes = np.frombuffer(data[in_word].tobytes().lower(), np.uint8)
    words, codes = Ragged.of_lengths(word_bytes, ends - starts + 1).distinct()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(words),
    )
    return Ragged(hashes[codes], np.searchsorted(starts, texts.offsets)), starts


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
