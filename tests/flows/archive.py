"""Scenarios verifying that each record of every intact expired file is archived exactly once."""

import gzip
import hashlib
from collections import defaultdict

from kinledger.operators.changes.archive import Archive
from kinledger.plans.registry.maintenance import archive_expired_files
from tests.flows.stage import ScenarioEnvironment
from tests.odd_inputs import BASE_TIME
from tests.support import Inputs, assert_same_rows, lsn_number, parse_csv


def equals_the_files_read_by_hand(stage: ScenarioEnvironment, data: Inputs) -> None:
    entries = {entry.file_path: entry for entry in sorted(data.rows("file_log"))}
    contents = {file.file_path: file.file_bytes for file in data.rows("stored_files")}
    groups, records = defaultdict(list), {}
    for path in (
        path
        for path, reason, _ in data.expected("plan_file_cleanup")
        if reason == "expired"
    ):
        entry = entries[path]
        groups[entry.table_name, entry.batch_timestamp.date(), entry.file_type].append(
            path
        )
        if hashlib.sha256(contents[path]).hexdigest() == entry.sha256_hex:
            records[path] = _parse_records(path, contents[path])

    def summarize(paths: list[str]) -> tuple:
        valid_paths = [path for path in paths if path in records]
        rows = [record for path in valid_paths for record in records[path]]
        lsns = sorted(
            (record["_lsn"] for record in rows if "_lsn" in record), key=lsn_number
        ) or [None]
        size = sum(len(contents[path]) for path in valid_paths)
        length = sum(len("".join(row.values())) for row in rows)
        return (
            len(valid_paths),
            len(paths) - len(valid_paths),
            size,
            len(rows),
            length,
            lsns[0],
            lsns[-1],
        )

    assert records
    for _ in range(2):
        assert_same_rows(
            stage.run(archive_expired_files, data),
            [key + summarize(paths) for key, paths in groups.items()],
        )
    archived = (
        Archive(stage.warehouse)
        .records()
        .select("file_path", "record_no", "header", "cells")
        .collect()
    )
    assert_same_rows(
        [
            (path, n, dict(zip(header, (cell or "" for cell in row), strict=True)))
            for path, n, header, row in archived
        ],
        [
            (path, n, record)
            for path, rows in records.items()
            for n, record in enumerate(rows, start=1)
        ],
    )
    held_files = [
        (path,) for paths in groups.values() for path in paths if path not in records
    ]
    assert_same_rows(stage.stored("cleanup.held_files", "file_path"), held_files)
    assert_same_rows(
        stage.stored("cleanup.archived_files", "file_path"),
        [(path,) for path in records],
    )


def takes_every_kind_of_file(stage: ScenarioEnvironment, data: Inputs) -> None:
    expired = [
        entry._replace(created_at=BASE_TIME.replace(day=1))
        for entry in data.rows("file_log")
    ]
    equals_the_files_read_by_hand(
        stage,
        stage.inputs.add(file_log=expired, stored_files=data.rows("stored_files")),
    )
    assert set(stage.stored("cleanup.held_files")["reason"].to_pylist()) == {
        "corrupt",
        "no_checksum",
    }


def _parse_records(path: str, content: bytes) -> list[dict[str, str]]:
    if not path.endswith(".csv.gz"):
        return [{"text": content.decode()}]
    header, *records = parse_csv(gzip.decompress(content).decode())
    return [dict(zip(header, record, strict=True)) for record in records]
