"""Corpus jobs. Each applies one operator, with production settings, to a full table in the data directory."""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from kinledger.llm.exact_dedup import group_exact_duplicates
from kinledger.llm.kernels.attention import GatedAttention
from kinledger.llm.kernels.minhash import MinHash
from kinledger.llm.near_dedup import group_near_duplicates
from kinledger.llm.neighbours import MultiIndex
from kinledger.llm.packing import pack_in_hilbert_order
from kinledger.llm.pseudonyms import pseudonymise
from kinledger.llm.quality import score_quality, train_quality_model
from kinledger.llm.segmentation import sample_segmentations
from kinledger.llm.token_counts import compute_token_counts
from kinledger.operators.frames import ensure_min_partitions
from kinledger.sources.inputs import read_input

BYTE_PAIR_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"
QUALITY_THRESHOLD = 0.3
SEQUENCE_LENGTH, SEPARATOR_ID = 2048, 1
SECRET_CONFIG_KEY = "spark.kinledger.pseudonymSecret"

logger = logging.getLogger(__name__)


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by whitespace-normalised text and flag the one to keep in each group."""
    return group_exact_duplicates(read_input(spark, data_dir, "documents"))


def find_near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 2, threshold_pct: int = 80
) -> DataFrame:
    """Group near-duplicate documents by word shingle similarity and flag the one to keep in each group."""
    return group_near_duplicates(
        read_input(spark, data_dir, "documents"), MinHash(shingle_words, threshold_pct)
    )


def find_nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding whose id is a multiple of ``query_every``."""
    embeddings = read_input(spark, data_dir, "embeddings")
    return MultiIndex.build(embeddings).search(
        embeddings.filter(col("vec_id") % query_every == 0), k
    )


def classify_quality(
    spark: SparkSession, data_dir: str, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Train a quality model, holding out a fifth of the labels for evaluation, and score every document."""
    docs = read_input(spark, data_dir, "documents")
    scores = score_quality(
        ensure_min_partitions(docs), fit_quality_model(docs, data_dir)
    )
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        predicted,
        *scores.columns[2:],
    )


def sample_piece_encodings(
    spark: SparkSession,
    data_dir: str,
    samples: int = 2,
    alpha: float = 0.5,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Sample several encodings per document for subword regularisation, and check that each decodes."""
    docs = ensure_min_partitions(read_input(spark, data_dir, "documents"))
    return sample_segmentations(
        docs, resolve_tokenizer_path(SENTENCEPIECE_FILE, tokenizer_dir), samples, alpha
    )


def pseudonymise_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in every document with pseudonyms keyed by the session's secret."""
    return pseudonymise(
        read_input(spark, data_dir, "documents"), get_pseudonym_secret(spark)
    )


def count_document_tokens(
    spark: SparkSession,
    data_dir: str,
    limit: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length limit."""
    docs = ensure_min_partitions(read_input(spark, data_dir, "documents"))
    counts = compute_token_counts(
        docs, resolve_tokenizer_path(BYTE_PAIR_FILE, tokenizer_dir)
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    sequence_length: int = SEQUENCE_LENGTH,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack all documents into sequences by similarity, and return each segment with a checksum of its token ids."""
    docs = ensure_min_partitions(read_input(spark, data_dir, "documents"))
    segments = pack_in_hilbert_order(
        docs,
        resolve_tokenizer_path(BYTE_PAIR_FILE, tokenizer_dir),
        sequence_length,
        SEPARATOR_ID,
    )
    return segments.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def fit_quality_model(docs: DataFrame, data_dir: str) -> GatedAttention:
    """Train the quality model on the documents' labels in ``data_dir``, excluding the one-fifth holdout set."""
    return train_quality_model(
        docs, read_input(docs.sparkSession, data_dir, "labels").filter(~_is_holdout())
    )


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Read the pseudonym secret from the session config. If unset, warn and return a public, test-only default."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        logger.warning(
            "%s is not set, so anyone can undo these pseudonyms. Do not release them.",
            SECRET_CONFIG_KEY,
        )
    return secret or "for trials only"


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` env var."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Pass tokenizer_dir, or set TOKENIZER_DIR, to the folder that holds {name}."
        )
    return os.path.join(directory, name)


def _is_holdout() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
