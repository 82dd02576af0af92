"""SentencePiece encoding, using Gumbel top-k sampling without replacement, and decoding.

Training on several segmentations of a text makes a model robust to how words are split (subword regularisation;
Kudo, 2018). The samples for a row are distinct. To get unbiased estimates over all segmentations, weight each
sample by ``exp(log_probability - log_inclusion)``. Neither encoding nor decoding requires a shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64
from pyspark.sql.types import StructType

from kinledger.llm.expressions import sanitise_text
from kinledger.llm.kernels.lattice import Lattice
from kinledger.llm.kernels.pieces import PieceVocabulary
from kinledger.llm.kernels.text import Ragged, map_chunks

_SAMPLE_SCHEMA = "sample int, ids array<int>, log_probability double, log_inclusion double, round_trips boolean"


def sample_segmentations(
    docs: DataFrame,
    model_path: str,
    num_samples: int,
    alpha: float,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Sample ``num_samples`` distinct segmentations of each full text, in proportion to probability ** ``alpha``.

    Returns ``doc_id``, ``sample`` (one-based, in sampling order), ``ids``, ``log_probability``, ``log_inclusion``
    and ``round_trips`` (whether the IDs decode to the original text, which holds unless the model normalises it).
    A text with too few segmentations returns all of them, each with inclusion probability 1. Null and empty texts
    have only the empty segmentation. The noise is seeded by ``seed`` and the row's ID (null is treated like any
    other ID), so samples are deterministic across retries, partitionings and duplicate rows. Empty input produces
    empty output.
    """
    if num_samples < 1 or alpha < 0:
        raise ValueError(
            "At least one sample is needed, and alpha must not be negative."
        )
    vocabulary = PieceVocabulary(model_path)

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        lattice = Lattice(vocabulary, vocabulary.normalise(batch["text"]), alpha)
        samples_by_row = lattice.sample(
            num_samples, batch["seed"].to_numpy().view(np.uint64)
        )
        samples = [sample for row_samples in samples_by_row for sample in row_samples]
        batch = batch.take(
            np.repeat(
                np.arange(len(batch)),
                [len(row_samples) for row_samples in samples_by_row],
            )
        )
        ids = Ragged.of_lengths(
            np.concatenate([s.ids for s in samples]), [len(s.ids) for s in samples]
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "sample": pa.array(
                    [
                        i + 1
                        for row_samples in samples_by_row
                        for i in range(len(row_samples))
                    ],
                    pa.int32(),
                ),
                "ids": ids.to_lists(),
                "log_probability": [s.log_probability for s in samples],
                "log_inclusion": [s.log_inclusion for s in samples],
                "round_trips": pc.equal(
                    vocabulary.decode(ids.to_lists()), batch["text"]
                ),
            }
        )

    seeded_df = docs.select(
        col(id_column).alias("doc_id"),
        xxhash64(lit(seed), col(id_column).cast("string")).alias("seed"),
        sanitise_text(text_column).alias("text"),
    )
    return map_chunks(
        seeded_df,
        "text",
        encode,
        StructType([seeded_df.schema["doc_id"], *StructType.fromDDL(_SAMPLE_SCHEMA)]),
    )


def decode_piece_ids(ids: Column | str, model_path: str) -> Column:
    """Decode piece IDs to text. A null array returns null; null and unknown IDs decode as the unknown piece."""
    vocabulary = PieceVocabulary(model_path)

    def decode(id_lists: pa.Array) -> pa.Array:
        return vocabulary.decode(id_lists)

    return arrow_udf(decode, "string")(ids)
