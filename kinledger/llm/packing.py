"""Pack documents into training sequences, ordered along a space-filling curve.

A single pass tokenizes each document and computes its Hilbert curve key. Documents are then range-partitioned and
sorted by that key, concatenated, and split at every multiple of the sequence length. Similar documents therefore
share sequences, and only the last sequence needs padding. Range boundaries come from a sample, can split a hot key
shared by many duplicates, and do not affect the result. Token ids are shuffled once.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
)

from kinledger.llm.kernels.byte_pairs import BytePairs
from kinledger.llm.kernels.curve import compute_hilbert_keys
from kinledger.llm.kernels.text import Ragged, apply_text_udf, map_chunks
from kinledger.llm.rows import document_key_columns
from kinledger.operators.sequence import with_sequence_columns
from kinledger.sources.storage import materialize


def pack_in_hilbert_order(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_length: int,
    separator_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``separator_id``, and split the tokens into pieces at sequence boundaries.

    Returns one row per piece with ``doc_id``, ``start`` in the document, ``length``, ``ids`` (little-endian uint32),
    ``doc_tokens``, ``sequence_id`` (0-based, in curve order), ``offset`` in the sequence and ``curve_key``.
    Null or empty text yields only the separator, and long text spans as many sequences as needed. Every row is
    packed, including duplicates and rows with a null id. Key ties are broken by id. Empty input returns no rows.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must have room for a token.")
    tokenizer = BytePairs.load(tokenizer_path)
    token_dtype = np.dtype(
        "<u2" if max(tokenizer.size - 1, separator_id) < 2**16 else "<u4"
    )

    def tokenize(texts: Ragged) -> pa.Array:
        tokens = tokenizer.encode(texts)
        with_separators = np.insert(
            tokens.values.astype(token_dtype), tokens.offsets[1:], separator_id
        )
        ids = Ragged.of_lengths(with_separators, tokens.lengths + 1)
        columns = {
            "curve_key": compute_hilbert_keys(tokens),
            "doc_tokens": ids.lengths,
            "ids": ids.to_binary(),
        }
        return pa.record_batch(columns).to_struct_array()

    tokens = apply_text_udf(
        tokenize, "curve_key long, doc_tokens long, ids binary", text_column
    )
    tokenized = docs.select(
        *document_key_columns(id_column, text_column), tokens.alias("tokens")
    ).select(
        lit(0).alias("curve"),
        "doc_id",
        "text_hash",
        monotonically_increasing_id().alias("row"),
        "tokens.*",
    )
    sort_keys = ["curve_key", "doc_id", "text_hash", "row"]
    with_offsets = with_sequence_columns(
        materialize(tokenized), ["curve"], sort_keys, totals={"end": col("doc_tokens")}
    )
    return _split_at_sequence_boundaries(with_offsets, sequence_length, token_dtype)


def assemble_sequences(
    pieces: DataFrame, sequence_length: int, padding_id: int
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with ``ids`` padded to length and ``piece_lengths``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(
        concatenated, 4 * sequence_length, lit(padding_id.to_bytes(4, "little"))
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id", padded.alias("ids"), col("pieces.length").alias("piece_lengths")
    )


def _split_at_sequence_boundaries(
    docs: DataFrame, sequence_length: int, token_dtype: np.dtype
) -> DataFrame:
    doc_start = col("end") - col("doc_tokens")
    doc_end = col("end")
    sequence_ids = sequence(
        *(
            call_function("div", offset, lit(sequence_length))
            for offset in (doc_start, doc_end - 1)
        )
    )
    sequence_start = col("sequence_id") * sequence_length
    piece_start = greatest(doc_start, sequence_start)
    start = piece_start - doc_start
    length = least(doc_end, sequence_start + sequence_length) - piece_start
    ids = substring(
        "ids",
        (start * token_dtype.itemsize + 1).cast("int"),
        (length * token_dtype.itemsize).cast("int"),
    )
    pieces = docs.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        ids.alias("ids"),
        "doc_tokens",
        "sequence_id",
        (piece_start - sequence_start).alias("offset"),
        "curve_key",
    )
    return _upcast_token_ids(pieces, token_dtype)


def _upcast_token_ids(pieces: DataFrame, token_dtype: np.dtype) -> DataFrame:
    """Upcast token ids to uint32 for output. They are stored as uint16 when they fit, to halve the shuffle size."""

    def upcast_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        id_bytes = Ragged.of_bytes(batch["ids"])
        uint32_ids = Ragged(
            id_bytes.values.view(token_dtype).astype("<u4"),
            id_bytes.offsets // token_dtype.itemsize,
        )
        return batch.set_column(
            batch.schema.get_field_index("ids"), "ids", uint32_ids.to_binary()
        )

    return map_chunks(pieces, "ids", upcast_batch, pieces.schema)
