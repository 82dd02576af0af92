"""Document quality classifier using attention-based multiple-instance learning.

Each passage of a text is encoded, the encodings are pooled with gated attention, and the result is scored.
The encoder and attention are trained on document-level labels only. Scoring requires no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, octet_length, xxhash64

from kinledger.llm.kernels.attention import GatedAttention
from kinledger.llm.kernels.passages import NUM_FEATURES, extract_passage_features
from kinledger.llm.kernels.text import Ragged, apply_text_udf
from kinledger.llm.rows import bounded_sample
from kinledger.sources.storage import materialize

# Both limits apply to the whole sample. This many passages take up to 131 MB as text and 67 MB as features.
TRAINING_DOCUMENTS = 8_000
TRAINING_PASSAGES = 256_000


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    most_documents: int = TRAINING_DOCUMENTS,
    most_passages: int = TRAINING_PASSAGES,
) -> GatedAttention:
    """Train the classifier on documents that ``labels`` marks as good (1) or bad (0), using only text as input.

    Whole documents are sampled by ID hash, up to ``most_documents`` documents or ``most_passages`` passages in
    total. The document that reaches the passage limit is not truncated.
    Null IDs and labels other than 0 or 1 (including null) are ignored. For duplicate IDs, the labels are averaged
    and a single text is used. If there are no labels, the model scores every document 0.5.
    """

    def encode_bags(texts: Ragged) -> pa.Array:
        return pa.array(
            [
                bag.astype(np.float16).tobytes()
                for bag in extract_passage_features(texts)
            ],
            pa.binary(),
        )

    raw_labels = labels.select(
        col(id_column).alias("doc_id"), col(label_column).cast("double").alias("label")
    )
    targets = (
        raw_labels.dropna()
        .filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    sampled_targets = broadcast(bounded_sample(targets, "doc_id", most_documents))
    texts = docs.select(
        col(id_column).alias("doc_id"), col(text_column).alias("text")
    ).join(sampled_targets, "doc_id")
    encoded_df = texts.select(
        "doc_id", "label", apply_text_udf(encode_bags, "binary", "text").alias("bag")
    )
    deduplicated_df = materialize(
        encoded_df.groupBy("doc_id", "label").agg(F.max("bag").alias("bag"))
    )

    bag_sizes = deduplicated_df.select(
        "doc_id", (octet_length("bag") / (2 * NUM_FEATURES)).alias("passages")
    )
    prior_passages = F.sum("passages").over(
        Window.orderBy(xxhash64("doc_id"), "doc_id")
    ) - col("passages")
    train_ids = (
        bag_sizes.withColumn("earlier", prior_passages)
        .filter(col("earlier") < most_passages)
        .select("doc_id")
    )
    sample = (
        deduplicated_df.join(broadcast(train_ids), "doc_id", "left_semi")
        .toArrow()
        .sort_by("doc_id")
    )

    packed = Ragged.of_bytes(sample["bag"].combine_chunks())
    bags = Ragged(
        packed.values.view(np.float16).reshape(-1, NUM_FEATURES),
        packed.offsets // (2 * NUM_FEATURES),
    )
    return GatedAttention.fit(bags, sample["label"].to_numpy())


def score_quality(
    docs: DataFrame,
    model: GatedAttention,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score each document using all of its passages, without truncation.

    Returns ``doc_id``, ``score`` (the probability of label 1), ``n_passages``, ``key_passage`` (the zero-based index
    of the passage with the highest attention weight, the first on a tie) and ``key_attention`` (that weight).
    A null or empty text counts as one empty passage. IDs pass through unchanged, and rows are not deduplicated.
    """
    scored_df = docs.select(
        col(id_column).alias("doc_id"),
        _predict_quality(model, text_column).alias("judgement"),
    )
    return scored_df.select("doc_id", "judgement.*")


def drop_low_quality(
    docs: DataFrame, model: GatedAttention, threshold: float, text_column: str = "text"
) -> DataFrame:
    """Return the rows whose :func:`score_quality` score is at least ``threshold``, unchanged."""
    return docs.filter(_predict_quality(model, text_column)["score"] >= threshold)


def _predict_quality(model: GatedAttention, text_column: str) -> Column:
    def predict_batch(texts: Ragged) -> pa.Array:
        scores, attention = model.judge(extract_passage_features(texts))
        key_passages = np.array([weights.argmax() for weights in attention])
        columns = {
            "score": scores,
            "n_passages": attention.lengths,
            "key_passage": key_passages,
            "key_attention": attention.values[attention.offsets[:-1] + key_passages],
        }
        return pa.record_batch(columns).to_struct_array()

    return apply_text_udf(
        predict_batch,
        "score double, n_passages long, key_passage long, key_attention double",
        text_column,
    )
