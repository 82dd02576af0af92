"""Test correctness and load balancing of the generic operators under data skew (one key holds a third of the rows)."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from kinledger.operators import frames, tiling
from kinledger.operators.components import connected_components
from kinledger.operators.frames import create_literal_df
from kinledger.operators.keyed import with_group_aggregates
from kinledger.operators.linkage.blocking import filter_by_shared_block
from kinledger.operators.sequence import with_sequence_columns, with_slices
from kinledger.sources.storage import materialize
from tests.plain_linkage import find_connected_components
from tests.support import assert_same_rows, configured

ROW_COUNT = 9_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with a third of its rows on one hot key, a third on null, and the rest in small groups."""
    key_expr = "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN NULL ELSE id % 500 END AS key"
    return materialize(
        spark.range(ROW_COUNT).selectExpr(
            "id", key_expr, "IF(id % 7 = 0, NULL, hash(id)) AS value"
        )
    )


def get_final_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out


def test_sequence_columns_match_native_window_functions(skewed):
    window = Window.partitionBy("key").orderBy("value", "id")
    value = col("value")
    window_exprs = [row_number(), F.sum("id"), lag(value), lead(value)]
    sequenced_df = with_sequence_columns(
        skewed,
        ["key"],
        ["value", "id"],
        totals={"number": lit(1), "sum": col("id")},
        previous={"before": value},
        following={"after": value},
    )
    assert_same_rows(
        sequenced_df, skewed.select("*", *(expr.over(window) for expr in window_exprs))
    )


def test_only_hot_keys_are_sliced(skewed):
    slice_counts = (
        with_slices(skewed, ["key"], struct("id"))
        .groupBy("key", "_slice")
        .count()
        .collect()
    )
    assert max(row["count"] for row in slice_counts) < ROW_COUNT / 10
    assert {row.key for row in slice_counts if row["_slice"] is not None} == {-1, None}


def test_tiled_join_returns_all_pairs_and_distributes_hot_key(spark, monkeypatch):
    monkeypatch.setattr(tiling, "TILE_ROWS", 10)
    monkeypatch.setattr(tiling, "LEAST_WORK", 100)
    left_df, right_df = (
        spark.range(count).selectExpr("IF(id % 3 = 0, 0, id) AS key", "id")
        for count in (300, 200)
    )
    joined_df = tiling.Tiling.measure(["key"], left_df, right_df).join(
        left_df, right_df, col("id_l") != col("id_r")
    )
    assert_same_rows(
        joined_df,
        [(0, a, b) for a in range(0, 300, 3) for b in range(0, 200, 3) if a != b],
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.45 * sum(partition_sizes)


@pytest.fixture
def one_hot_key(spark):
    """Yield a DataFrame with a third of its rows on one key, with auto-broadcast off and low AQE skew thresholds."""
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with configured(spark, skew_join_conf):
        yield spark.range(0, 60_000, numPartitions=8).selectExpr(
            "IF(id % 3 = 0, 0, id) key", "md5(string(id)) text"
        )


def test_group_aggregates_use_aqe_skew_join(one_hot_key, capsys):
    assert "skew=true" in get_final_plan(
        with_group_aggregates(one_hot_key, ["key"], F.count("*").alias("size")), capsys
    )


def test_block_filter_uses_skew_join_when_input_is_too_large_to_broadcast(
    one_hot_key, capsys
):
    assert "skew=true" in get_final_plan(
        filter_by_shared_block(one_hot_key, one_hot_key, [("key",)]), capsys
    )


def test_byte_size_is_checked_before_collecting_wide_rows(spark, monkeypatch):
    monkeypatch.setattr(frames, "SMALL_BYTES", 1_000)
    narrow_df, wide_df = (
        frames.materialise_small_df(
            spark.range(10).selectExpr(f"repeat('x', {width}) text")
        )
        for width in (50, 200)
    )
    assert (
        narrow_df.isLocal()
        and not wide_df.isLocal()
        and narrow_df.count() == wide_df.count() == 10
    )


def test_job_parameters_have_no_row_limit(spark):
    assert (
        sum(1 for _ in frames.iter_job_parameters(spark.range(frames.SMALL_ROWS + 5)))
        == frames.SMALL_ROWS + 5
    )


def test_large_join_side_is_not_broadcast_or_truncated(
    spark, skewed, monkeypatch, capsys
):
    monkeypatch.setattr(frames, "SMALL_ROWS", 100)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for count, expect_broadcast in ((100, True), (101, False), (5_000, False)):
            joined_df = skewed.join(frames.broadcast_if_small(spark.range(count)), "id")
            assert (
                "BroadcastHashJoin" in get_final_plan(joined_df, capsys)
            ) == expect_broadcast
            assert joined_df.count() == count


@pytest.mark.parametrize("finish_below", [0, 100, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, finish_below):
    rng = Random(1)
    graphs = {
        "chain": [(n, n + 1) for n in range(400)],
        "hub": [(300, n) for n in range(600)],
        "random": [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
        + [(999, 999)],
    }
    edges = [(name, *edge) for name, graph in graphs.items() for edge in graph]
    edges_df = create_literal_df(spark, edges, "graph string, source int, target int")
    assert_same_rows(
        connected_components(edges_df, ["graph"], finish_below),
        [
            (name, *assignment)
            for name, graph in graphs.items()
            for assignment in find_connected_components(
                {node for edge in graph for node in edge}, graph
            ).items()
        ],
    )
