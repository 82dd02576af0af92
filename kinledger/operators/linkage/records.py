"""Input records for linkage and their dataset-level statistics."""

from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, map_from_arrays, try_divide, when

from kinledger.functions.counting import count_unordered_pairs, total
from kinledger.functions.text import normalise_for_matching
from kinledger.operators.frames import all_not_null, create_literal_df
from kinledger.operators.keyed import join_lookup
from kinledger.operators.linkage.settings import LinkSettings
from kinledger.sources.storage import materialize

FREQUENCY_SCHEMA = (
    "column_name string, term string, record_count bigint, frequency double"
)


def clean_records(
    records: DataFrame, settings: LinkSettings, *extra_columns: str
) -> DataFrame:
    """Select the ``id``, the linkage columns with text normalised for matching, and any ``extra_columns``."""
    dtypes = dict(records.dtypes)
    values = (
        (
            normalise_for_matching(col(name)).alias(name)
            if dtypes[name] == "string"
            else name
        )
        for name in settings.columns
    )
    return records.select(col(settings.id_column).alias("id"), *values, *extra_columns)


class RecordSet:
    """Records and their link settings. Profiles and summary statistics are computed lazily and cached."""

    def __init__(self, source: DataFrame, settings: LinkSettings):
        self.source = source
        self.settings = settings
        self.records = clean_records(source, settings)

    @cached_property
    def profiles(self) -> DataFrame:
        """Records deduplicated by value, with their count (``copies``), min id (``id``) and max id (``last_id``).

        Exact duplicates give identical comparison results, so jobs that need not list every pair use profiles.
        A million duplicates of one record then cost one comparison instead of half a trillion.
        """
        aggregates = (
            F.min("id").alias("id"),
            F.max("id").alias("last_id"),
            count("*").alias("copies"),
        )
        return materialize(self.records.groupBy(self.settings.columns).agg(*aggregates))

    def members(self, *extra_columns: str) -> DataFrame:
        """Map each record ``id`` to its ``profile`` id, including any ``extra_columns`` from the source."""
        profiles = self.profiles.select(
            *self.settings.columns, col("id").alias("profile")
        )
        records = clean_records(self.source, self.settings, *extra_columns)
        return join_lookup(records, profiles, self.settings.columns).select(
            "id", "profile", *extra_columns
        )

    def totals(self) -> DataFrame:
        """Return one row with ``record_count``, ``rule_pairs``, ``prior`` and ``filled_<column>`` non-null counts.

        ``rule_pairs`` counts the pairs that satisfy the prior rule. ``prior`` is the probability that two random
        records match, or null with fewer than two records. All values are derived from per-group counts.
        """
        rule = self.settings.prior_rule
        tf_columns = self.settings.frequency_columns
        group_counts = self.records.groupBy(*rule).agg(
            count("*").alias("_size"),
            *(count(name).alias(f"filled_{name}") for name in tf_columns),
        )
        totals = group_counts.agg(
            total("_size").alias("record_count"),
            total(when(all_not_null(rule), count_unordered_pairs(col("_size")))).alias(
                "rule_pairs"
            ),
            *(total(f"filled_{name}").alias(f"filled_{name}") for name in tf_columns),
        )
        total_pairs = col("record_count") / 2 * (col("record_count") - 1)
        return totals.withColumn(
            "prior",
            try_divide(col("rule_pairs") / self.settings.prior_recall, total_pairs),
        )

    @cached_property
    def census(self) -> Row:
        """The summary statistics from :meth:`totals`, collected to the driver."""
        return self.totals().first()

    def term_frequencies(self) -> DataFrame:
        """Compute each value's relative frequency among the non-null values of each term-frequency column."""
        columns = self.settings.frequency_columns
        if not columns:
            return create_literal_df(self.source.sparkSession, [], FREQUENCY_SCHEMA)
        string_values = self.records.select(
            *(col(name).cast("string") for name in columns)
        )
        terms = string_values.unpivot([], columns, "column_name", "term").filter(
            col("term").isNotNull()
        )
        non_null_counts = map_from_arrays(
            lit(columns), lit([self.census[f"filled_{name}"] for name in columns])
        )
        term_counts = terms.groupBy("column_name", "term").agg(
            count("*").alias("record_count")
        )
        return term_counts.withColumn(
            "frequency", col("record_count") / non_null_counts[col("column_name")]
        )
