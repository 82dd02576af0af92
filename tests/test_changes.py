"""Tests for batch splitting, replication lag and change rules. All changes, including malformed ones, are synthetic."""

import hashlib
import json
from collections import defaultdict
from datetime import timedelta
from math import ceil, floor
from random import Random

import pytest

from kinledger.operators.changes import pieces
from kinledger.operators.changes.rules import ChangeRule
from kinledger.operators.changes.settings import BatchLimits
from kinledger.operators.frames import create_literal_df
from kinledger.plans.changes import data as jobs
from kinledger.sources.storage import materialize
from tests.odd_inputs import BASE_TIME, make_catalog_row, make_ddl_event, lsn
from tests.support import Inputs, assert_same_rows, lsn_number, lsn_text, to_tuples


def compute_chunks_sequentially(sizes: list[int], limits: BatchLimits) -> list[tuple]:
    chunks, start = [], 0
    for end in range(1, len(sizes) + 1):
        count, size = end - start, sum(sizes[start:end])
        closed_by = (
            "rows"
            if count == limits.rows
            else "bytes" if size >= limits.bytes else "time"
        )
        if closed_by != "time" or end == len(sizes):
            chunks.append(
                (
                    len(chunks) + 1,
                    count,
                    size,
                    lsn_text(start + 2**63),
                    lsn_text(end - 1 + 2**63),
                    closed_by,
                )
            )
            start = end
    return chunks


@pytest.mark.parametrize(
    "limits",
    [
        BatchLimits(5, 100),
        BatchLimits(1, 50),
        BatchLimits(7, 10**9),
        BatchLimits(60, 1),
    ],
    ids=str,
)
def test_distributed_batch_split_matches_sequential_reference(
    spark, monkeypatch, limits
):
    # Use tiny chunks and a small group size to force a multi-level tree.
    monkeypatch.setattr(pieces, "FEWEST_CHUNK_ROWS", 1)
    monkeypatch.setattr(pieces, "WIDEST_GROUP", 6)
    rng = Random(1)
    batches = {
        BASE_TIME
        + timedelta(minutes=count): [
            rng.choice([0, 1, 20, 25, 30, 150]) for _ in range(count)
        ]
        for count in (1, 5, 20, 21, 120, 907)
    }
    rows = [
        (batch, position, size)
        for batch, sizes in batches.items()
        for position, size in enumerate(sizes)
    ]
    changes_df = materialize(
        create_literal_df(
            spark,
            rows,
            "batch_timestamp timestamp_ntz, position long, payload_bytes long",
        )
    )
    expected = [
        (batch, *chunk)
        for batch, sizes in batches.items()
        for chunk in compute_chunks_sequentially(sizes, limits)
    ]
    assert_same_rows(pieces.split_into_pieces(changes_df, limits), expected)


@pytest.mark.parametrize("data_set", ["odd", "sf0.1"])
def test_lag_percentiles_are_within_rank_tolerance(spark, odd, sample, data_set):
    data = odd if data_set == "odd" else Inputs(sample.folder.parent / data_set)
    lags_by_batch = defaultdict(dict)
    for change in data.rows("change_log"):
        batch = BASE_TIME + (change.received_at - BASE_TIME) // timedelta(
            minutes=5
        ) * timedelta(minutes=5)
        lags_by_batch[batch][lsn_number(change.lsn)] = (
            change.received_at - change.commit_ts
        ).total_seconds()

    report = to_tuples(jobs.replication_lag_percentiles(spark, data.path))
    assert len(report) == len(lags_by_batch)
    for batch, count, *percentiles, max_lag, position in report:
        lags = sorted(lags_by_batch[batch].values())
        assert (count, max_lag, position) == (
            len(lags),
            lags[-1],
            max(lags_by_batch[batch]),
        )
        for quantile, lag in zip((0.5, 0.95, 0.99), percentiles, strict=True):
            assert (
                lag
                in lags[
                    max(floor((quantile - 0.005) * count) - 1, 0) : ceil(
                        (quantile + 0.005) * count
                    )
                ]
            )


def test_rules_filter_and_transform_changes_and_quarantine_malformed_rows(
    spark, inputs, warehouse
):
    row = '{"id":1,"name":"Ann","email":"a@b.example","n":-7,"ok":true,"total":null}'
    changes = [
        ("public.users", "Update", row, '{"id":1,"email":null}'),
        ("public.users", "Update", '{"id":2,"ok":false}', None),
        ("public.users", "Insert", row, None),
        ("public.users", "Delete", '{"id":1}', None),
        ("public.users", "Update", row[:-1], None),
        ("public.other", "Insert", row[:-1], None),
    ]
    log = [
        (lsn(step), table, op, BASE_TIME, BASE_TIME, new, old)
        for step, (table, op, new, old) in enumerate(changes)
    ]
    tables = [
        make_catalog_row(name, ["id"], id="bigint")
        for name in ("public.users", "public.other")
    ]
    inputs.add(change_log=log * 2, source_tables=tables)
    rule = ChangeRule(
        ("Update", "Delete"),
        "fields.ok = 'true'",
        drop=("name",),
        mask=("email",),
        rename={"n": "m"},
    )

    result_df = jobs.apply_change_rules(
        spark, inputs.path, warehouse.root.path, {"public.users": rule}, salt="pepper"
    )
    masked_email = hashlib.sha256(b"peppera@b.example").hexdigest()
    assert_same_rows(
        result_df.select("lsn", "row_data", "old_data"),
        [
            (
                lsn(0),
                f'{{"id":1,"email":"{masked_email}","m":-7,"ok":true,"total":null}}',
                '{"id":1,"email":null}',
            ),
            (lsn(3), '{"id":1}', None),
            (lsn(5), row[:-1], None),
        ],
    )
    assert to_tuples(
        warehouse.table("quarantine.withheld_changes").read().select("lsn")
    ) == [(lsn(4),)]
    with pytest.raises(ValueError, match="key columns"):
        jobs.apply_change_rules(
            spark, inputs.path, rules={"public.users": ChangeRule(drop=("id",))}
        )


def test_rules_mask_renamed_column_with_secret_salt_and_report_unmatched_names(
    spark, inputs, warehouse
):
    events = [
        ("public.users", '{"id":1,"email":"c@d.example"}'),
        (
            "public.ddl_history",
            make_ddl_event(
                "public.users", "ALTER TABLE users RENAME COLUMN email TO mail"
            ),
        ),
        ("public.users", '{"id":2,"mail":"c@d.example"}'),
        ("public.users", '{"id":3,"mail":"none"}'),
    ]
    inputs.add(
        change_log=[
            (lsn(step), table, "Insert", BASE_TIME, BASE_TIME, row, None)
            for step, (table, row) in enumerate(events)
        ],
        source_tables=[
            make_catalog_row("public.users", ["id"], id="bigint", email="text")
        ],
    )
    rule = ChangeRule(where="fields.email != 'none'", mask=("email", "fone"))
    rules = {"public.users": rule, "public.uzers": rule}
    result_dfs = [
        jobs.apply_change_rules(spark, inputs.path, warehouse.root.path, rules)
        for _ in range(2)
    ]
    before, after = (
        json.loads(row.row_data) for row in result_dfs[0].orderBy("row_data").collect()
    )
    assert (
        before["email"]
        == after["mail"]
        not in ("c@d.example", hashlib.sha256(b"c@d.example").hexdigest())
    )
    assert_same_rows(*result_dfs)
    unmatched_df = warehouse.table("monitoring.unmatched_rule_names").read()
    assert_same_rows(unmatched_df, [("public.users.fone",), ("public.uzers",)])


def test_default_rules_redact_names_and_emails(spark, sample):
    result_df = jobs.apply_change_rules(spark, sample.path).filter(
        "table_name IN ('public.users', 'public.customers')"
    )
    row_images = [
        json.loads(text)
        for row in result_df.collect()
        for text in (row.row_data, row.old_data)
        if text
    ]
    assert row_images and not any(
        "name" in image or "@" in (image.get("email") or "") for image in row_images
    )
