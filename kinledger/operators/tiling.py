"""Many-to-many joins that distribute their output evenly, regardless of key skew.

Adaptive query execution only considers a join's input size. A key with 50,000 rows on each side is a small
input but produces billions of output rows, so such keys are salted into tiles: each side is hashed into
chunks, and every pair of left and right chunks becomes a separate join key. For the same reason, the
number of tasks is based on the output size.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from kinledger.functions.counting import total
from kinledger.operators.frames import (
    with_columns_evaluated_once,
    materialise_small_df,
    broadcast_if_small,
)

TILE_ROWS = 500

# Target range of input plus output rows per task. Fewer rows don't justify the overhead; more need extra tasks.
LEAST_WORK, MOST_WORK = 25_000, 2_000_000
MAX_TASKS = 200_000


@dataclass(frozen=True)
class Tiling:
    """Plan for a salted join on ``keys``: the number of hot keys, their ``chunks`` per side, and the task count."""

    keys: list[str]
    large_keys: int
    chunks: DataFrame
    tasks: int

    @classmethod
    def measure(
        cls, keys: Sequence[str], left_df: DataFrame, right_df: DataFrame | None = None
    ) -> "Tiling":
        """Build a plan from the row counts per join key. Keys must not be null. Omit ``right_df`` for a self-join."""
        keys_df = left_df.select(
            *keys, lit(True).alias("on_l"), lit(right_df is None).alias("on_r")
        )
        if right_df is not None:
            keys_df = keys_df.union(right_df.select(*keys, lit(False), lit(True)))
        counts_df = keys_df.groupBy(*keys).agg(
            *(count_if(f"on_{side}").alias(f"rows_{side}") for side in "lr")
        )

        # Aggregate all keys that fit in a single tile under a null key.
        is_hot_key = greatest("rows_l", "rows_r") > TILE_ROWS
        summary_df = materialise_small_df(
            counts_df.groupBy(
                *(when(is_hot_key, col(key)).alias(key) for key in keys)
            ).agg(
                *(
                    F.ceil(F.max(f"rows_{side}") / TILE_ROWS).alias(f"_chunks_{side}")
                    for side in "lr"
                ),
                F.sum((col("rows_l") + 1.0) * (col("rows_r") + 1.0) - 1).alias("work"),
            )
        )
        total_rows, num_hot_keys = summary_df.agg(total("work"), count(keys[0])).first()
        parallelism = left_df.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(
            1,
            min(ceil(total_rows / LEAST_WORK), parallelism),
            min(ceil(total_rows / MOST_WORK), MAX_TASKS),
        )
        return cls(
            list(keys),
            num_hot_keys,
            broadcast_if_small(summary_df).dropna(subset=list(keys)).drop("work"),
            num_tasks,
        )

    def join(
        self, left_df: DataFrame, right_df: DataFrame, condition: Column
    ) -> DataFrame:
        """Inner join on the keys and ``condition``, suffixing non-key columns with ``_l`` and ``_r``."""
        salted_keys = [*self.keys, "_chunk_l", "_chunk_r"]

        def salt_and_repartition(
            df: DataFrame, this_side: str, other_side: str
        ) -> DataFrame:
            value_columns = [name for name in df.columns if name not in self.keys]
            num_chunks, num_other_chunks = (
                greatest(f"_chunks_{side}", lit(1)) for side in (this_side, other_side)
            )
            salt_column = {
                f"_chunk_{this_side}": pmod(xxhash64(*value_columns), num_chunks)
            }
            # Keep the hash apart from the renames, or Spark's constraint propagation is exponential in the column count.
            salted_df = with_columns_evaluated_once(
                df.join(self.chunks, self.keys, "left"), **salt_column
            ).select(
                *self.keys,
                *salt_column,
                explode(sequence(lit(0), num_other_chunks - 1)).alias(
                    f"_chunk_{other_side}"
                ),
                *(col(name).alias(f"{name}_{this_side}") for name in value_columns),
            )
            return salted_df.repartition(self.tasks, *salted_keys)

        joined_df = salt_and_repartition(left_df, "l", "r").join(
            salt_and_repartition(right_df, "r", "l").hint("merge"), salted_keys
        )
        return joined_df.filter(condition).drop("_chunk_l", "_chunk_r")
