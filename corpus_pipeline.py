"""Pipeline from raw documents to packed training sequences: filter, deduplicate, pseudonymise, pack.

Each stage consumes the full output of the previous one, and all but the last preserve the input columns,
including any extra ones. Null and empty texts are scored like any other and, if retained, count as duplicates of
each other. Duplicate rows are reduced to one, null ids sort last, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from kinledger.llm import jobs
from kinledger.llm.exact_dedup import drop_exact_duplicates
from kinledger.llm.near_dedup import drop_near_duplicates
from kinledger.llm.packing import pack_in_hilbert_order
from kinledger.llm.pseudonyms import pseudonymise_text
from kinledger.llm.quality import drop_low_quality
from kinledger.sources.inputs import read_input
from kinledger.sources.storage import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labels in ``sf_dir`` and drop low-quality documents."""
    return drop_low_quality(
        docs, jobs.fit_quality_model(docs, sf_dir), jobs.QUALITY_THRESHOLD
    )


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the document with the smallest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (five-word shingle similarity >= 0.8), keeping the smallest id per connected component."""
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms and, if present, recompute ``n_chars`` from the new text."""
    pseudonymised = docs.withColumn(
        "text", pseudonymise_text("text", jobs.get_pseudonym_secret(spark))
    )
    return (
        pseudonymised.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else pseudonymised
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning each sequence segment with its token ids and their CRC32."""
    tokenizer_path = jobs.resolve_tokenizer_path(jobs.BYTE_PAIR_FILE)
    segments = pack_in_hilbert_order(
        docs, tokenizer_path, jobs.SEQUENCE_LENGTH, jobs.SEPARATOR_ID
    )
    return segments.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each as Parquet so executor loss is cheap."""
    docs = read_input(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
