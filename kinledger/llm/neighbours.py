"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

Codebooks are fitted on a bounded sample, and every vector is indexed. Cells are concatenated and split into
equal-sized shards, so a large cell spans multiple shards. Each query traverses the cells once and is routed only to
the shards holding its probed cells, where entries are reranked using the original vectors. The number of entries
probed is calibrated against brute-force search on the sample: the better the vectors cluster, the fewer are needed.
"""

from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    exists,
    explode,
    expr,
    forall,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from kinledger.llm.kernels.multi_index import Codebooks, rerank
from kinledger.llm.kernels.text import Ragged
from kinledger.llm.rows import bounded_sample, materialise_join_keys
from kinledger.session import shuffle_partitions
from kinledger.sources.storage import materialize

MAX_SAMPLE_VECTORS = 20_000
# Codebooks grow with the data up to MOST_CENTROIDS, which caps the cell size array at about a million elements.
CELL_ENTRIES, MOST_CENTROIDS = 32, 1_024
# A unit of work is one shard and one block of the queries that probe it.
SHARD_ENTRIES, BLOCK_QUERIES = 16_384, 1_024


@dataclass(frozen=True)
class MultiIndex:
    """An index of materialized ``entries`` (``id``, ``vector``, ``cell``) with cell sizes, codebooks and sample."""

    entries: DataFrame
    cell_sizes: np.ndarray
    codebooks: Codebooks
    sample: np.ndarray

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        sample_vectors: int = MAX_SAMPLE_VECTORS,
    ) -> "MultiIndex":
        """Index all rows, fitting the codebooks on at most ``sample_vectors`` of them.

        A row is skipped if its id or vector is null, or if the vector is all zeros, has a null or non-finite
        component, or does not have the most common dimension. Duplicate ids keep the smallest vector.
        """
        valid_vectors = _filter_valid_vectors(rows, id_column, vector_column)
        dimension_counts = valid_vectors.groupBy(size("vector").alias("length")).count()
        dimension, count = dimension_counts.orderBy(
            desc("count"), "length"
        ).first() or (1, 0)
        vectors = _deduplicate_vectors(valid_vectors, dimension)
        sample_table = bounded_sample(vectors, "id", sample_vectors).toArrow()
        sample = (
            _to_matrix(sample_table["vector"]) if count else np.zeros((1, dimension))
        )
        codebooks = Codebooks.fit(
            sample, min(ceil(sqrt((count + 1) / CELL_ENTRIES)), MOST_CENTROIDS)
        )

        @arrow_udf("long")
        def assign_cell(batch: pa.Array) -> pa.Array:
            return pa.array(codebooks.cells(_to_matrix(batch)))

        entries = materialize(vectors.withColumn("cell", assign_cell("vector")))
        cell_counts = entries.groupBy("cell").count().toArrow()
        cell_sizes = np.zeros(codebooks.size, np.int64)
        cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        return cls(entries, cell_sizes, codebooks, sample)

    def search(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.97,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Find up to ``k`` nearest neighbours per query, probing enough entries for the target ``recall``.

        Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the inner product in double precision.
        Ties are broken by ascending id, and the entry with the query's own id is excluded. Queries are filtered and
        deduplicated as in :meth:`build`. Returns no rows if there are no queries or the index is empty.
        """
        probe_fraction = self.codebooks.share_for_recall(self.sample, k, recall)
        num_candidates = max(ceil(probe_fraction * self.cell_sizes.sum()), k + 1)
        valid_queries = _deduplicate_vectors(
            _filter_valid_vectors(queries, id_column, vector_column),
            self.sample.shape[1],
        )
        probes = materialize(self._probes(valid_queries, num_candidates))
        neighbours = self._best_of_shards(probes, k + 1).filter(
            col("query_id") != col("vec_id")
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return neighbours.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)

    def _probes(self, queries: DataFrame, num_candidates: int) -> DataFrame:
        """Return one row per query and target ``shard``, with the ``cells`` to probe in that shard."""
        codebooks = self.codebooks
        sizes = self.cell_sizes
        ends = np.cumsum(self.cell_sizes)
        first_shards = (ends - sizes) // SHARD_ENTRIES
        last_shards = (ends - 1) // SHARD_ENTRIES

        def route_queries(batches):
            cell_sizes = sizes.tolist()
            first_shard_ids = first_shards.tolist()
            last_shard_ids = last_shards.tolist()
            for batch in batches:
                for row, query in enumerate(_to_matrix(batch["vector"])):
                    cells_by_shard: dict[int, list[int]] = {}
                    for cell in codebooks.probes(query, cell_sizes, num_candidates):
                        for shard in range(
                            first_shard_ids[cell], last_shard_ids[cell] + 1
                        ):
                            cells_by_shard.setdefault(shard, []).append(cell)
                    routed = batch.take([row] * len(cells_by_shard)).append_column(
                        "shard", list(cells_by_shard)
                    )
                    yield routed.append_column(
                        "cells", pa.array(cells_by_shard.values(), pa.list_(pa.int32()))
                    )

        num_partitions = shuffle_partitions(queries.sparkSession)
        partitioned = queries.filter(lit(bool(sizes.any()))).repartition(
            num_partitions, "id"
        )
        return partitioned.mapInArrow(
            route_queries, f"{queries.schema.toDDL()}, shard long, cells array<int>"
        )

    def _best_of_shards(self, probes: DataFrame, k: int) -> DataFrame:
        sizes = self.cell_sizes
        starts = np.cumsum(self.cell_sizes) - self.cell_sizes

        @arrow_udf("long")
        def assign_shard(cells: pa.Array, hashes: pa.Array) -> pa.Array:
            cells = cells.to_numpy()
            return pa.array(
                (starts[cells] + hashes.to_numpy() % sizes[cells]) // SHARD_ENTRIES
            )

        def find_top_k(queries: pa.Table, entries: pa.Table) -> pa.Table:
            query_rows = []
            entry_rows = [np.zeros(0, int)]
            scores = [np.zeros(0)]
            if len(queries) and len(entries):
                entries = entries.sort_by([("cell", "ascending"), ("id", "ascending")])
                query_args = _to_matrix(queries["vector"]), Ragged.of_lists(
                    queries["cells"]
                )
                query_rows, entry_rows, scores = zip(
                    *rerank(
                        *query_args,
                        _to_matrix(entries["vector"]),
                        entries["cell"].to_numpy(),
                        k,
                    )
                )
                query_rows = np.repeat(query_rows, list(map(len, entry_rows)))
            ids = queries["id"].take(np.asarray(query_rows, int)), entries["id"].take(
                np.concatenate(entry_rows)
            )
            return pa.table(
                [*ids, np.concatenate(scores)], ["query_id", "vec_id", "score"]
            )

        block_counts = materialise_join_keys(
            probes.groupBy("shard").agg(
                F.ceil(F.count("*") / BLOCK_QUERIES).alias("blocks")
            )
        )
        queries_df = probes.join(block_counts, "shard").withColumn(
            "block", pmod(xxhash64("id"), col("blocks"))
        )
        entries_df = self.entries.withColumn(
            "shard", assign_shard.asNondeterministic()("cell", xxhash64("id"))
        )
        entries_df = entries_df.join(block_counts, "shard").withColumn(
            "block", explode(expr("sequence(0, blocks - 1)"))
        )
        id_types = (
            df.schema["id"].dataType.simpleString() for df in (probes, self.entries)
        )
        queries_df, entries_df = (df.drop("blocks") for df in (queries_df, entries_df))
        cogrouped = queries_df.groupBy("shard", "block").cogroup(
            entries_df.groupBy("shard", "block")
        )
        return cogrouped.applyInArrow(
            find_top_k, "query_id {}, vec_id {}, score double".format(*id_types)
        )


def _filter_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    is_finite = forall("vector", lambda component: F.abs(component) < float("inf"))
    is_nonzero = exists("vector", lambda component: component != 0)
    vectors = rows.select(
        col(id_column).alias("id"), col(vector_column).alias("vector")
    )
    return vectors.filter(col("id").isNotNull() & is_finite & is_nonzero)


def _deduplicate_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    return (
        vectors.filter(size("vector") == dimension)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return Ragged.of_lists(vectors).values.astype(np.float64).reshape(len(vectors), -1)
