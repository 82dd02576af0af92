"""Small test corpora and helpers. All prose is synthetic, generated from random syllables."""

from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kinledger.llm.kernels.text import Ragged
from kinledger.operators.frames import create_literal_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "content",
    "count",
    "first",
    "ids",
    "label",
    "node",
    "row",
    "score",
    "stays",
    "text_hash",
    "a.b",
)

# Covers null and empty texts, null and duplicate IDs, a duplicate row, and all whitespace types and UTF-8 widths.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\x0b\x0c\r "),
    (None, "a text without an id"),
    (None, None),
    (903, "twice the same row"),
    (903, "twice the same row"),
    (904, "one id"),
    (904, "for two texts"),
    (-905, "Caf\xe9\xa0\u4e2d\u6587 \U0001f600\x00 it's<|endoftext|>  x\u2028"),
]

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sha",
    "vo",
    "del",
    "ni",
    "por",
    "es",
    "qua",
)


def prose(seed: int, words: int) -> str:
    """Generate sentences of synthetic words."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        + rng.choice(["", "", "", "", "", ",", "."])
        for _ in range(words)
    )


def junk(seed: int, words: int) -> str:
    """Generate deliberately low-quality text by uppercasing each word and appending exclamation marks."""
    return " ".join(f"{word.upper()}!!" for word in prose(seed, words).split())


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame of the rows, with extra columns whose names collide with the operators' internal columns."""
    return create_literal_df(spark, rows, schema).select(
        "*", *(lit("other").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def as_chunk(texts: Sequence[str]) -> Ragged:
    """Convert texts to the ragged byte array that kernels receive within a task."""
    return Ragged.of_bytes(pa.array(texts, pa.string()))


def min_non_null_id(ids: Iterable[int | None]) -> int | None:
    """Return the smallest non-null ID, or None if there is none."""
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def get_physical_plan(df: DataFrame, capsys) -> str:
    """Return the DataFrame's physical plan as a string."""
    df.explain()
    return capsys.readouterr().out
