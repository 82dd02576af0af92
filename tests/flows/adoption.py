"""Tables created in the log are replicated regardless of the arrival order of changes and CREATE TABLE events."""

from kinledger.plans.changes.data import audit_table_scope
from kinledger.plans.replica.from_log import adopt_new_tables
from tests.flows.stage import ScenarioEnvironment, command
from tests.odd_inputs import make_catalog_row, lsn
from tests.support import assert_same_rows

NEW, KNOWN = "public.lists", "public.items"


def counts_changes_that_come_ahead_of_the_creation(stage: ScenarioEnvironment) -> None:
    stage.inputs.add(source_tables=[make_catalog_row(KNOWN, ["id"], id="bigint")])
    other_tables = dict(enumerate((KNOWN, "public.keyless", "other.lists"), start=20))
    stage.log(
        {
            1: (NEW, "Insert", '{"id":9,"Part":"early"}'),
            3: (NEW, "Insert", '{"id":1,"Part":"a"}'),
            4: (NEW, "Insert", '{"id":2,"Part":"a"}'),
            5: (NEW, "Insert", '{"id":3}'),
            **{
                step + 10: (table, "Insert", '{"id":1}')
                for step, table in other_tables.items()
            },
        }
    )
    assert stage.run(adopt_new_tables) == []
    stage.log(
        {
            2: _create_table_event(
                NEW,
                'ID bigint,\n "Part" varchar(3),\n Constraint pk Primary Key ("Part", id)',
            ),
            3: (NEW, "Insert", '{"id":1,"Part":"a"}'),
            6: (NEW, "Update", '{"id":2,"Part":"b"}', '{"id":2,"Part":"a"}'),
            **{
                step: _create_table_event(
                    table, "id int" if "less" in table else "id int PRIMARY KEY"
                )
                for step, table in other_tables.items()
            },
        }
    )
    assert_same_rows(
        stage.run(adopt_new_tables),
        [
            (NEW, "a|1", '{"id":1,"Part":"a"}', lsn(3), lsn(2)),
            (NEW, "b|2", '{"id":2,"Part":"b"}', lsn(6), lsn(2)),
        ],
    )
    assert_same_rows(stage.stored(f"adopted.{NEW}"), [(1, "a"), (2, "b")])
    assert_same_rows(
        stage.stored("quarantine.unadopted_changes", "lsn", "reason"),
        [
            (lsn(1), "before_creation"),
            (lsn(5), "missing_key"),
            (lsn(31), "unknown_table"),
            (lsn(32), "unknown_table"),
        ],
    )
    audit = audit_table_scope(
        stage.spark, f"{stage.warehouse.root.path},{stage.inputs.path}"
    )
    assert_same_rows(
        audit.filter("verdict = 'in_scope'").select("table_name"), [(KNOWN,), (NEW,)]
    )


def follows_an_earlier_creation_that_comes_late(stage: ScenarioEnvironment) -> None:
    stage.inputs.add(source_tables=[])
    first_row = '{"a":1,"b":7}'
    second_row = '{"a":2,"b":7}'
    stage.log(
        {
            2: _create_table_event(NEW, "a int PRIMARY KEY, b int"),
            3: (NEW, "Insert", first_row),
            4: (NEW, "Insert", second_row),
        }
    )
    stage.crash(adopt_new_tables, "quarantine.unadopted_changes")
    assert sorted(row[1] for row in stage.run(adopt_new_tables)) == ["1", "2"]
    stage.log({1: _create_table_event(NEW, "a int, b int PRIMARY KEY")})
    assert stage.run(adopt_new_tables) == [(NEW, "7", second_row, lsn(4), lsn(1))]


def _create_table_event(table: str, column_defs: str) -> tuple:
    return command(
        table, f"CREATE TABLE {table} ({column_defs});", command_tag="CREATE TABLE"
    )
