"""JDBC access to relational warehouse tables. The JDBC driver jar must be on Spark's classpath."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from kinledger.sources.storage import StorageError

ROWS_PER_ROUND_TRIP = 10_000


@dataclass(frozen=True)
class JdbcTable:
    """A database table read over parallel ``connections``, range-partitioned on the ``split_by`` column."""

    spark: SparkSession
    url: str = field(repr=False)
    name: str
    split_by: str
    connections: int = 16

    def read(self) -> DataFrame:
        """Read the full table."""
        with self._reached():
            quoted_column = f'"{self.split_by}"'
            bounds_query = f"SELECT min({quoted_column}) AS lowest, max({quoted_column}) AS highest FROM {self.name}"
            lower_bound, upper_bound = (
                self.spark.read.format("jdbc")
                .load(url=self.url, query=bounds_query)
                .first()
            )
            return self.spark.read.format("jdbc").load(
                url=self.url,
                dbtable=self.name,
                fetchsize=ROWS_PER_ROUND_TRIP,
                partitionColumn=self.split_by,
                lowerBound=lower_bound or 0,
                upperBound=upper_bound or 0,
                numPartitions=self.connections,
            )

    def replace(self, df: DataFrame) -> DataFrame:
        """Truncate the table and load ``df``, preserving grants and indexes, then read the table back."""
        with self._reached():
            writer = (
                df.write.format("jdbc")
                .mode("overwrite")
                .options(truncate=True, batchsize=ROWS_PER_ROUND_TRIP)
            )
            writer.save(url=self.url, dbtable=self.name, numPartitions=self.connections)
        return self.read()

    @contextmanager
    def _reached(self) -> Iterator[None]:
        try:
            yield
        except (Py4JJavaError, PySparkException) as error:
            raise StorageError(
                f"The warehouse table {self.name} cannot be reached or written to."
            ) from error
