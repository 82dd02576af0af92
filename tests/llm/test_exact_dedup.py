"""Test exact deduplication against a reference that groups directly by normalised text."""

import re
from collections import defaultdict
from hashlib import sha256

import pytest

from kinledger.llm.definitions import EXACT_DUPLICATES_SQL
from kinledger.llm.exact_dedup import (
    drop_exact_duplicates,
    group_exact_duplicates,
    tree_merge_fingerprints,
)
from kinledger.llm.jobs import find_exact_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    get_physical_plan,
    prose,
    min_non_null_id,
)
from tests.support import assert_same_rows, configured, to_tuples

LONG_TEXT = prose(0, 100_000)
ROWS = [
    *EDGE_CASE_ROWS,
    *((n, "hot" + " \t\n"[n % 3] * (1 + n % 2) + "text") for n in range(100, 400)),
    *((n, prose(n % 20, 10)) for n in range(10, 60)),
    *enumerate(
        [
            LONG_TEXT,
            LONG_TEXT.replace(" ", "\n"),
            LONG_TEXT + "!",
            " hot text",
            "Hot text",
            "hot\xa0text",
        ]
    ),
    (None, "hot text"),
    (7, "a tie"),
    (7, "a  tie"),
]


def expected_groups() -> dict[str, list]:
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return ids_by_text


@pytest.mark.parametrize("partitions", [1, 5, 70])
def test_groups_are_independent_of_merge_tree_depth(spark, partitions):
    expected = [
        (
            doc_id,
            min_non_null_id(ids),
            len(ids),
            doc_id == min_non_null_id(ids),
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in expected_groups().items()
        for doc_id in ids
    ]
    assert_same_rows(
        group_exact_duplicates(documents(spark, ROWS).repartition(partitions)), expected
    )


def test_keeps_one_unmodified_row_per_group(spark):
    docs_df = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    deduped_rows = to_tuples(deduped_df.select("doc_id", "text"))
    assert deduped_df.columns == docs_df.columns and set(deduped_rows) <= set(ROWS)
    assert_same_rows(
        [row[:1] for row in deduped_rows],
        [(min_non_null_id(ids),) for ids in expected_groups().values()],
    )


def test_colliding_digests_merge_only_when_witnesses_match(spark):
    content_expr = "named_struct('digest', X'0102030405', 'length', 1, 'witness', id % 2) AS content"
    fingerprints_df = spark.range(40).selectExpr(
        "id AS doc_id", "id AS text_hash", content_expr, "int(id % 7) AS lane"
    )
    assert_same_rows(
        tree_merge_fingerprints(fingerprints_df).select("first.doc_id", "copies"),
        [(0, 20), (1, 20)],
    )


def test_skewed_group_is_split_across_tasks(spark, capsys):
    docs_df = spark.range(0, 30_000, numPartitions=4).selectExpr(
        "id AS doc_id", "string(IF(id % 3 = 0, 0, id)) AS text"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with configured(spark, skew_join_conf):
        result = group_exact_duplicates(docs_df)
        assert (
            sum(
                (row.keep_id, row.group_size) == (0, 10_000) for row in result.collect()
            )
            == 10_000
        )
        assert "skew=true" in get_physical_plan(result, capsys)


def test_empty_input(spark):
    assert group_exact_duplicates(documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()


def test_job_matches_reference_sql_without_python_udfs(spark, sample, capsys):
    result = find_exact_duplicates(spark, sample.path)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result, capsys))
    assert_same_rows(result, sample.query(EXACT_DUPLICATES_SQL))
