"""Tests for parsing primary keys and columns from synthetic ``CREATE TABLE`` statements."""

import pytest

from kinledger.operators.changes.creations import parse_table_layout


@pytest.mark.parametrize(
    ("listed", "keys", "names"),
    [
        (
            "(Id BIGINT not null Primary\n Key, total numeric(10, 2))",
            ["id"],
            ["id", "total"],
        ),
        (
            '(PRIMARY KEY(b,"A, ""x"""), "A, ""x""" int, B int) WITH (fillfactor=7)',
            ["b", 'A, "x"'],
            ['A, "x"', "b"],
        ),
        (
            "(a int, CONSTRAINT pk PRIMARY KEY (a) INCLUDE (b), b int, CHECK (a IN (1, 2)))",
            ["a"],
            ["a", "b"],
        ),
        (
            "(a text DEFAULT 'primary key, )', -- primary key (a)\n b int /* , c int */)",
            [],
            ["a", "b"],
        ),
        (
            '("primary" key, exclude boolean, EXCLUDE USING gist (a WITH =), UNIQUE (a))',
            [],
            ["primary", "exclude"],
        ),
        ("(id int PRIMARY KEY, cut te", [], []),
        ("AS SELECT 1", [], []),
    ],
)
def test_parses_primary_keys_and_column_names(listed, keys, names):
    layout = parse_table_layout(f"CREATE TABLE public.t {listed}")
    assert (
        layout["primary_keys"],
        [column["column_name"] for column in layout["column_defs"]],
    ) == (keys, names)


def test_parses_column_definitions():
    columns_ddl = "id int PRIMARY KEY, tag Character Varying (20) DEFAULT 'It''s' NOT NULL UNIQUE, x double precision"
    assert [
        tuple(column.values())
        for column in parse_table_layout(f"CREATE TABLE t ({columns_ddl})")[
            "column_defs"
        ]
    ] == [
        ("id", "int", None, False, False, None),
        ("tag", "character varying", 20, False, True, "'It''s'"),
        ("x", "double precision", None, True, False, None),
    ]
