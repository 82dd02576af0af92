"""Shared input loading and output formatting for the linkage jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, rint

from kinledger.operators.linkage.clustering import Clustering
from kinledger.operators.linkage.model import MatchModel
from kinledger.operators.linkage.records import RecordSet
from kinledger.operators.linkage.scoring import Scorer
from kinledger.operators.linkage.settings import PERSON_LINKAGE, LinkSettings
from kinledger.session import run_concurrently
from kinledger.sources.inputs import WAREHOUSE_TABLE_NAMES, read_input

LABEL_COLUMN = "cluster_label"
MATCH_THRESHOLD = 0.9
COMPARED_THRESHOLDS = (0.95, 0.9, 0.8)
TRAINED_MODEL_TABLE = WAREHOUSE_TABLE_NAMES["link_model"]


def load_person_record_set(
    spark: SparkSession, data_dir: str, settings: LinkSettings = PERSON_LINKAGE
) -> RecordSet:
    """Load the raw person records as a ``RecordSet`` for linkage."""
    return RecordSet(read_input(spark, data_dir, "person_records"), settings)


def load_saved_model(record_set: RecordSet, data_dir: str) -> MatchModel:
    """Load the ``link_model`` input, manually configured or trained, using the prior from ``record_set``."""
    levels = read_input(record_set.source.sparkSession, data_dir, "link_model")
    return MatchModel.from_frame(levels, record_set.settings, record_set.census.prior)


def build_person_scorer(spark: SparkSession, data_dir: str) -> tuple[RecordSet, Scorer]:
    """Return the raw person records and a scorer built from the saved model."""
    record_set = load_person_record_set(spark, data_dir)
    return record_set, Scorer.of(record_set, load_saved_model(record_set, data_dir))


def build_profile_scorer(record_set: RecordSet, data_dir: str) -> Scorer:
    """Build a scorer from the saved model for profile-based jobs, materializing the profiles concurrently."""
    scorer, _ = run_concurrently(
        lambda: Scorer.of(record_set, load_saved_model(record_set, data_dir)),
        lambda: record_set.profiles,
    )
    return scorer


def build_person_clusters(
    spark: SparkSession, data_dir: str, *thresholds: float
) -> Clustering:
    """Cluster the raw person records into entities using the saved model."""
    record_set = load_person_record_set(spark, data_dir)
    return Clustering.of(
        record_set, build_profile_scorer(record_set, data_dir), thresholds
    )


def format_linkage_output(
    df: DataFrame, id_column: str = PERSON_LINKAGE.id_column
) -> DataFrame:
    """Rename the id columns to use ``id_column`` and convert the threshold, if present, to an integer percentage."""
    if "threshold" in df.columns:
        df = df.withColumn("threshold", rint(col("threshold") * 100).cast("int"))
    id_renames = {f"id{side}": f"{id_column}{side}" for side in ("", "_l", "_r")}
    return df.withColumnsRenamed({**id_renames, "threshold": "threshold_pct"})
