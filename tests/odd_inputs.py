"""Small input tables that cover many edge cases.

All persons, addresses, events, commands and malformed payloads are synthetic test data.
"""

import gzip
import hashlib
import json
from datetime import date, datetime, timedelta
from random import Random

from tests.support import lsn_text

BASE_TIME = datetime(2025, 3, 11, 10)

FIRST_NAMES = [
    "Martha",
    " MARHTA ",
    "marta",
    "Dwayne",
    "duane",
    "Zo\xeb",
    "Zoe\N{COMBINING DIAERESIS}",
    "",
    None,
]
SURNAMES = [
    "Dixon",
    "dicksonx",
    "DIXON  ",
    "dixno",
    "O'Neil",
    "\U0002000bwang",
    "\U000200a2wang",
    "\tLee",
    " ",
    None,
]
BIRTH_DATES = [
    *(date(1980, 1, day) for day in (12, 13, 21)),
    *(date(1980, 1, 12) + timedelta(days) for days in (30, 31, 365, 367, 3652, 3654)),
    date(2000, 2, 29),
    date(2028, 2, 29),
    date(1900, 1, 1),
    None,
]
CITIES = ["Ayr", "AYR ", "Upper Ayr, West", "Ayr\xa0", "", None]
EMAILS = [
    "m.dixon@a.example",
    "M.DIXON@a.example ",
    "m.dixon@letterbox.test",
    "m.dixno@a.example",
    "m.dixons@zz.invalid",
    "m.dixon at a.example",
    "m.dixon",
    "@a.example",
    "@letterbox.test",
    "",
    None,
]

VALID_LINES = [
    "1,Martha,Dixon,1980-01-12,Ayr,m.dixon@a.example,7",
    '"900","  Mar""tha\xa0","Dixon","1980-01-12","Upper Ayr, West","m.dixon@a.example",""',
    " +0900\t,other,,,,,-3",
    '901,"""",back\\slash,0001-01-01,#hash,"\\""", 12 ',
    f"902,{'x' * 100}\xa0,,9999-12-31,,,",
    "-5,martha,dixon,1980-01-12,ayr,m.dixon@a.example,",
    "903,Quill,Pardoe,1955-05-05,Newtown,q@p.example,",
    "904,Quill,Pardoe,1955-05-05,Newtown,q@p.example,",
    "905,Given1,Family1,1931-01-01,Town2,person2@b.example,",
    "300,Given0,Family0,1930-01-01,Town0,person0@b.example,",
    "",
]
INVALID_LINES = [
    "1,too,few",
    "1,a,b,,c,d,,",
    '1,a"b,c,,d,e,',
    '1,"a"b,c,,d,e,',
    '1,"open,c,,d,e,',
    " ",
    ",a,b,,c,d,",
    "1234567890123456789,a,b,,c,d,",
    "1.0,a,b,,c,d,",
    "\N{ARABIC-INDIC DIGIT ONE},a,b,,c,d,",
    "1,a,b,2023-02-29,c,d,",
    "1,a,b,0000-01-01,c,d,",
    "1,a,b,2023-2-1,c,d,",
    "1,a,b, ,c,d,",
    "1,a,b,,c,d, ",
    f"1,{'x' * 101},b,,c,d,",
    f"1,a,b,,c,{'x' * 201},",
]

PROPS = [
    '{"channel":"web","amount_cents":12}',
    '{"channel":7,"amount_cents":"12"}',
    '{"amount_cents":1.5,"page":{"channel":"inner"}}',
    ' {"channel":"","amount_cents":-3}\n',
    '[{"channel":"web"}]',
    "null",
    "17",
    None,
    "",
    '{"channel":"web"} trailing',
    "{'channel':'web'}",
    '{"channel":"we',
]

TEXTS = [
    "plain",
    "",
    None,
    'a,"b"',
    "line\nbreak\r\n",
    "back\\slash",
    " padded ",
    "\xe9\U0001f600",
    "a|b",
]
COLUMN_DDL_COMMANDS = [
    "ALTER TABLE public.items ADD COLUMN Extra integer;",
    "alter  table public.items\n rename column note to remark",
    "ALTER TABLE public.items ADD COLUMN remark text",
    "ALTER TABLE public.items RENAME COLUMN extra TO id",
    "ALTER TABLE public.items ADD COLUMN wide varchar(20)",
    "ALTER TABLE public.items DROP COLUMN extra ;",
    "ALTER TABLE public.items DROP COLUMN absent",
    "ALTER TABLE public.items ADD COLUMN extra text",
    "ALTER TABLE public.items ALTER COLUMN amount TYPE BIGINT",
    "ALTER TABLE public.items ADD COLUMN a text, ADD COLUMN b text",
    "ALTER TABLE public.items ADD COLUMN note text",
]
MARKERS = [
    ("public.items", "EXPORT_END", "a"),
    ("public.items", "EXPORT_START", "a"),
    ("public.pairs", "EXPORT_END", "old"),
    ("public.items", "EXPORT_START", "a"),
    ("public.pairs", "EXPORT_END", "a"),
    ("public.items", "EXPORT_START", "b"),
    ("public.items", "EXPORT_END", "a"),
    ("public.items", "EXPORT_END", "b"),
    ("public.items", "EXPORT_END", "b"),
    ("analytics.odd name", "EXPORT_START", "c"),
    ("analytics.odd name", "EXPORT_END", "c"),
    ("public.empty", "EXPORT_START", "d"),
    ("other.items", "EXPORT_START", "e"),
    ("public.items", "EXPORT_PAUSE", "f"),
    ("public.items", "EXPORT_START", 7),
    ("public.pairs", "EXPORT_START", "g"),
]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Return the rows of every input table except the model, keyed by table name."""
    return {
        "person_records": _person_records(),
        "person_csv": _person_csv(),
        "historical_persons": _historical_persons(),
        "event_feed": _event_feed(),
        "source_tables": _source_tables(),
        "source_rows": _source_rows(),
        "change_log": _change_log(),
        **_registry(),
    }


def lsn(step: int) -> str:
    """Return the LSN for a step. The log crosses from FFF/... to 1000/..., where lexicographic ordering is wrong."""
    return lsn_text((0x1000 << 32) + (step - 200) * 0x111)


def make_catalog_row(
    name: str, key_columns: list[str], /, size: int | None = None, **column_types: str
) -> tuple:
    """Build a ``source_tables`` row."""
    columns = [
        {
            "column_name": column,
            "data_type": data_type,
            "is_nullable": column not in key_columns,
            "is_unique": None,
        }
        for column, data_type in column_types.items()
    ]
    indexes = [
        {
            "index_name": "ix: #1",
            "column_names": list(column_types)[:2],
            "is_unique": True,
        }
    ]
    return (name, *name.split("."), size, key_columns, columns, indexes)


def _person_records() -> list[tuple]:
    rng = Random(1)
    pools = (FIRST_NAMES, SURNAMES, BIRTH_DATES, CITIES, EMAILS, [1, 2, 3, None])
    duplicates = [
        (n, "Martha", "Dixon", BIRTH_DATES[0], "Ayr", EMAILS[0], n % 2 or None)
        for n in range(1, 6)
    ]
    random_rows = [(2**40 + n, *map(rng.choice, pools)) for n in range(70)]
    sparse_duplicates = [(n, "Martha", None, None, "Ayr", None, 9) for n in (20, 21)]
    null_rows = [(n, None, None, None, None, None, None) for n in (30, 31)]
    unrelated_rows = [
        (
            300 + n,
            f"Given{n}",
            f"Family{n}",
            date(1930 + n, 1, 1),
            f"Town{n}",
            f"person{n}@b.example",
            100 + n,
        )
        for n in range(60)
    ]
    return duplicates + random_rows + sparse_duplicates + null_rows + unrelated_rows


def _person_csv() -> list[tuple]:
    files = {
        ("b.csv", 1): VALID_LINES,
        ("a.csv", 1): ["900,first,by file name,,,,"],
        ("bad.csv", 2): [
            *INVALID_LINES,
            "950,only,in a refused file,,,,",
            "900,FIRST ,by file name,,,,",
        ],
        ("changed.csv", 3): [
            "900,second,by file name,,,,",
            "2,Martha,Dixon,1980-01-12,Ayr,m.dixon@a.example,",
        ],
        ("back.csv", 4): ["900,first,by file name,,,,"],
        ("header.csv", 5): [],
    }
    header = "unique_id,first_name,surname,dob,city,email,cluster"
    return [
        (name, line_number, datetime(2025, 3, day), line)
        for (name, day), lines in files.items()
        for line_number, line in enumerate([header, *lines], start=1)
    ]


def _historical_persons() -> list[tuple]:
    rng = Random(2)
    pools = (
        TEXTS,
        FIRST_NAMES,
        SURNAMES,
        ["1887", "c. 1887", None],
        CITIES,
        ["P1", "p1 ", "P2", "P3", None],
        TEXTS,
    )
    random_rows = [(f"H{n}", *map(rng.choice, pools)) for n in range(40)]
    duplicates = [
        (
            f"T{n}",
            None,
            f"a{n // 2}",
            f"b{n // 2}",
            None,
            f"c{n // 4}",
            f"Q{n // 3}",
            None,
        )
        for n in range(60)
    ]
    return [*random_rows, *duplicates, random_rows[0], ("H1", *random_rows[2][1:])]


def _event_feed() -> list[tuple]:
    rng = Random(3)
    ids = [f"{n:08x}-aaaa-4bbb-8ccc-dddddddddddd" for n in range(40)]
    ids += [
        *(event_id.upper() for event_id in ids[:20]),
        ids[0][:-1],
        f"{ids[1]}\n",
        f" {ids[2]}",
        "",
        None,
    ]
    # The first timestamp does not exist in New York: it falls in the DST spring-forward gap.
    times = [
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 3, 9, 23, 59, 59, 999999),
        datetime(2025, 3, 10),
        BASE_TIME,
    ]
    pools = (times, ids, times * 4 + [None], [1, 2, 5, 30, 31, 300, 999] * 2 + [None])
    event_types = ["view", "View", "", "x" * 100] * 3 + ["x" * 101, None]
    return [
        (n * 7 % 151, *map(rng.choice, (*pools, event_types, PROPS)))
        for n in range(151)
    ]


def _source_tables() -> list[tuple]:
    columns = {"id": "bigint", "note": "text", "amount": "integer", "flag": "boolean"}
    return [
        make_catalog_row("public.items", ["id"], 10, **columns),
        make_catalog_row("public.pairs", ["flag", "id"], 10, **columns),
        make_catalog_row("analytics.odd name", ["note"], None, **columns),
        make_catalog_row("public.empty", ["id"], 0, id="bigint"),
        make_catalog_row("public.keyless", [], 5, **columns),
        make_catalog_row("other.items", ["id"], 5, **columns),
        make_catalog_row("public.ddl_history", ["id"], 0, id="bigint"),
    ]


def _row(rng: Random, **overrides: object) -> str:
    values = {name: rng.choice(TEXTS) for name in ("note", "remark")}
    values |= {
        "id": rng.randrange(25),
        "amount": rng.choice([1, -2, None]),
        "flag": rng.random() < 0.5,
    }
    return json.dumps(
        values | {"extra": 4} | overrides, ensure_ascii=rng.random() < 0.5
    )


def _source_rows() -> list[tuple]:
    rng = Random(4)
    tables = ("public.items", "public.pairs", "other.items")
    rows = [(table, _row(rng, id=n)) for table in tables for n in range(15, 35)]
    return [*rows, *rows[:3], ("analytics.odd name", '{"note":""}')]


def make_ddl_event(
    table: str | None, command: str | None, object_type: str = "table", **fields: object
) -> str:
    """Build a DDL history row as a JSON string."""
    event = {
        "event_time": "2025-03-11T10:06:32",
        "object_type": object_type,
        "object_identity": table,
    }
    return json.dumps(event | {"command_tag": "DDL", "ddl_command": command} | fields)


def _change_log() -> list[tuple]:
    rng = Random(5)
    ddl = {
        step * 33 + 10: make_ddl_event("public.items", command)
        for step, command in enumerate(COLUMN_DDL_COMMANDS)
    }
    for step, (table, action, export_id) in enumerate(MARKERS):
        payload = {
            "action": action,
            "export_id": export_id,
            "rows_exported": [3, 0, "3", None][step % 4],
        }
        ddl[step * 21 + 14] = make_ddl_event(
            table,
            f"COMMENT ON TABLE x IS\n'CDC_RELOAD: {json.dumps(payload, indent=1)}';",
        )
    edge_case_events = [
        make_ddl_event(
            "public.ix",
            "create index ix on public.pairs(id) -- ON other.items",
            "index",
        ),
        make_ddl_event("public.ix", 'CREATE INDEX ix ON "quoted" (id)', "index"),
        make_ddl_event(
            "public.pairs.note",
            None,
            "table column",
            event_time="soon",
            command_tag=None,
        ),
        make_ddl_event(
            "public.items",
            "ALTER TABLE public.items DROP COLUMN id",
            schema_name="pg_catalog",
        ),
        make_ddl_event(
            "public.items", "GRANT SELECT ON public.items TO someone", "TABLE"
        ),
        make_ddl_event(
            "public.items",
            """COMMENT ON TABLE x IS 'CDC_RELOAD: {"action":"EXPORT_START","export_id":"cut"'""",
        ),
        make_ddl_event(
            None,
            """COMMENT ON TABLE x IS 'CDC_RELOAD: {"action":"EXPORT_START","export_id":"nowhere"}'""",
        ),
        '{"object_type":"table"',
    ]
    ddl |= {step * 3 + 6: event for step, event in enumerate(edge_case_events)}

    tables = ["public.items"] * 6 + ["public.pairs"] * 3 + ["analytics.odd name"] * 2
    tables += ["public.keyless", "other.items", "public.Items"]
    malformed_payloads = [
        '{"id":1,"note":"cut',
        '{"id":1} {"id":2}',
        '[{"id":1}]',
        '{"id":null,"flag":true}',
        "{}",
        "",
    ]
    log = []
    for step in range(400):
        received_at = BASE_TIME + timedelta(
            seconds=step * 3 + rng.choice([0, 0.25, 200])
        )
        times = (
            received_at - timedelta(seconds=rng.choice([0, 0.12, 400, -5])),
            received_at,
        )
        if step in ddl:
            log.append(
                (lsn(step), "public.ddl_history", "Insert", *times, ddl[step], None)
            )
        else:
            row = rng.choice(malformed_payloads) if rng.random() < 0.1 else _row(rng)
            old_row = rng.choice([None, None, row, _row(rng), malformed_payloads[0]])
            change_type = rng.choice(["Insert", "Update", "Update", "Delete"])
            log.append(
                (lsn(step), rng.choice(tables), change_type, *times, row, old_row)
            )
    log += rng.sample(log, 40)
    rng.shuffle(log)
    return log


def _registry() -> dict[str, list[tuple]]:
    file_log, stored_files = [], {}

    def add_file(
        table: str,
        name: str,
        end_lsn: str,
        text: str,
        row_count: int,
        age_days: float | None = 0.1,
        **faults,
    ) -> None:
        file_type = name.split("-")[0].split(".")[0]
        batch_ts = BASE_TIME - timedelta(minutes=5 * (len(file_log) % 3))
        path = f"/data/{table}/{name}"
        content = (
            gzip.compress(text.encode(), mtime=0)
            if name.endswith(".gz")
            else text.encode()
        )
        checksum = faults.get("checksum", hashlib.sha256(content).hexdigest())
        created_at = (
            None
            if age_days is None
            else datetime(2025, 3, 11, 12) - timedelta(days=age_days)
        )
        file_log.append(
            (
                len(file_log),
                table,
                batch_ts,
                path,
                file_type,
                end_lsn,
                row_count,
                None,
                created_at,
                checksum,
            )
        )
        if not faults.get("missing"):
            stored_files[path] = (path, BASE_TIME, content[: faults.get("cut")])

    def to_cdc_csv(*records: tuple[str, str, str]) -> str:
        lines = (
            f"{row_lsn},{change_type},2025-03-11T09:00:00.5,{values}\n"
            for row_lsn, change_type, values in records
        )
        return "_lsn,_op,_commit_ts,id,note,amount,flag\n" + "".join(lines)

    snapshot_csv = 'id,note,amount,flag\n1,"two\nlines, ""quoted""",1,t\n2,"",,f\n3,back\\slash,3,\n4, padded ,x,t\n'
    add_file(
        "public.items",
        "full_reload-0.csv.gz",
        "700/0",
        snapshot_csv.replace("4,", "40,"),
        4,
        age_days=8,
    )
    add_file(
        "public.items", "full_reload-1.csv.gz", "900/0", snapshot_csv, 4, age_days=7
    )
    add_file(
        "public.items",
        "streaming-0.csv.gz",
        "800/0",
        to_cdc_csv(("7FF/1", "Insert", "9,early,,")),
        1,
        age_days=7.5,
    )
    add_file(
        "public.items",
        "streaming-1.csv.gz",
        "A00/0",
        to_cdc_csv(("9FF/1", "Delete", "3,,,")),
        5,
        age_days=None,
    )
    add_file(
        "public.items",
        "streaming-2.csv.gz",
        "A00/0",
        to_cdc_csv(("9FF/2", "Update", "2,tied,,")),
        1,
    )
    add_file(
        "public.items",
        "streaming-3.csv.gz",
        "1/0",
        to_cdc_csv(("9FF/2", "Update", "2,wins,,")),
        9,
        age_days=9,
    )
    add_file(
        "public.items",
        "streaming-3.csv.gz",
        lsn(50),
        to_cdc_csv(("9FF/2", "Update", "2,wins,,")),
        1,
    )
    add_file(
        "public.items",
        "streaming-4.csv.gz",
        "A00/0",
        to_cdc_csv(("9FF/3", "Delete", "1,,,")),
        1,
        cut=30,
    )
    add_file(
        "public.items",
        "streaming-5.csv.gz",
        "A00/0",
        to_cdc_csv(("9FF/4", "Delete", "1,,,")),
        1,
        checksum=None,
    )
    add_file("public.items", "streaming-6.csv.gz", "A00/0", to_cdc_csv(), 0)
    add_file("public.items", "ddl.txt", "A00/0", "-- ddl.txt\n", 0)
    add_file("public.items", "ddl-1.txt", lsn(20), "", 0, missing=True)
    composite_key_csv = to_cdc_csv(
        ("A/1", "Insert", "1,,,t"), ("B/1", "Insert", "1,,,")
    )
    add_file("public.pairs", "streaming-0.csv.gz", "B00/0", composite_key_csv, 2)
    add_file("public.pairs", "full_reload-0.csv.gz", "C00/0", snapshot_csv, 4, cut=10)
    add_file("public.gone", "full_reload-0.csv.gz", "D00/0", snapshot_csv, 4)
    add_file(
        "public.lost", "full_reload-0.csv.gz", "E00/0", snapshot_csv, 4, missing=True
    )
    orphan_files = [
        ("/data/a.tmp", BASE_TIME, b"x"),
        ("/data/b.csv.gz", BASE_TIME, b""),
        ("/data/new.tmp", BASE_TIME.replace(hour=11), b""),
    ]
    return {
        "file_log": file_log,
        "stored_files": [*stored_files.values(), *orphan_files],
        "table_state": [
            ("public.items", "streaming", "FFF/0", None, None, None),
            (
                "public.pairs",
                "reloading",
                "FFFFFFFF/FFFFFFFF",
                "old",
                "C00/0",
                BASE_TIME,
            ),
            ("public.gone", "reloading", None, None, None, BASE_TIME),
        ],
        "reload_operations": [
            ("first", "public.items", "700/0", "700/0", "completed", BASE_TIME),
            ("second", "public.items", "900/0", "C00/0", "completed", BASE_TIME),
            ("old", "public.pairs", "C00/0", None, "active", BASE_TIME),
            ("whole", "public.gone", "D00/0", None, "active", None),
            (
                "lost",
                "public.lost",
                "E00/0",
                None,
                "active",
                datetime(2025, 3, 11, 12, 0, 0, 500),
            ),
            ("tied", "public.lost", "E00/0", None, "completed", BASE_TIME),
            ("unwritten", "public.lost", "1/0", None, "active", BASE_TIME),
        ],
    }
