"""Token counting for byte-pair encoding (BPE), merging with a heap and a linked list.

A word's token count is its byte count minus the number of merges, so no token IDs are produced. Counting requires
no shuffle.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from kinledger.llm.expressions import sanitise_text
from kinledger.llm.kernels.byte_pairs import BytePairs
from kinledger.llm.kernels.text import apply_text_udf


def compute_token_counts(
    docs: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, matching `tokenizers` with a byte-level tokenizer file.

    No tokens are added and texts are never truncated; a special token in the text counts as one token. Null and
    empty texts have zero bytes and tokens. IDs pass through unchanged, and rows are not deduplicated.
    """
    vocabulary = BytePairs.load(tokenizer_path)
    return docs.select(
        col(id_column).alias("doc_id"),
        octet_length(sanitise_text(text_column)).cast("long").alias("n_bytes"),
        apply_text_udf(
            lambda texts: pa.array(vocabulary.count(texts)), "long", text_column
        ).alias("n_tokens"),
    )
