"""Tests for the persisted outputs and rerun behaviour of the person jobs. All person records are synthetic."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest

from kinledger.operators.quality import QualityError
from kinledger.plans.master.jobs import reverse_etl_person_updates
from kinledger.plans.persons import exploration, loading, models
from tests.support import Inputs, assert_same_rows, configured, parse_csv, to_tuples


def test_load_reports_rejected_files_and_is_idempotent(spark, odd, warehouse):
    for _ in range(2):
        loading.load_person_csv(spark, odd.path, warehouse.root.path)
    assert_same_rows(
        warehouse.table("raw.person_records").read(), odd.expected("load_person_csv")
    )
    rejected_files_df = warehouse.table("quarantine.refused_person_files").read()
    assert to_tuples(
        rejected_files_df.select("file_name", "line_no", "reason", "bad_lines")
    ) == [("bad.csv", 2, "field_count", 17)]


def test_append_is_idempotent(spark, odd, warehouse, caplog):
    caplog.set_level("INFO", "kinledger")
    for _ in range(2):
        persons_df = loading.append_new_persons(spark, odd.path, warehouse.root.path)
    assert_same_rows(persons_df, odd.expected("append_new_persons"))
    assert caplog.messages[-1].startswith("Inserted 0 person records")


def test_history_handles_late_and_duplicate_deliveries(spark, odd, warehouse, tmp_path):
    batches = [
        ("back.csv", "a.csv"),
        ("changed.csv", "bad.csv", "b.csv"),
        ("changed.csv",),
    ]
    for batch_id, file_names in enumerate(batches):
        lines = [
            line for line in odd.rows("person_csv") if line.file_name in file_names
        ]
        batch_inputs = Inputs(tmp_path / str(batch_id)).add(person_csv=lines)
        history_df = loading.person_history_dimension(
            spark, batch_inputs.path, warehouse.root.path
        )
    assert_same_rows(history_df, odd.expected("person_history_dimension"))


def test_models_are_published_and_preserved_when_quality_check_fails(
    spark, inputs, warehouse
):
    record = (1, " Ann ", None, date(2000, 2, 29), "x" * 101, "A@b.example", 5)
    run_time = datetime(2030, 3, 1)
    models.daily_person_run(
        spark, inputs.add(person_records=[record]).path, warehouse.root.path, run_time
    )
    staging_view, dimension_table = map(
        warehouse.catalog_name, ("staging.person_records", "analytics.dim_person")
    )
    assert spark.catalog.getTable(staging_view).tableType == "VIEW"
    assert to_tuples(spark.table(staging_view).select("email", "loaded_at")) == [
        ("a@b.example", run_time)
    ]

    with pytest.raises(QualityError, match="unique on raw_persons.unique_id: 1"):
        models.build_person_dimension(
            spark, inputs.add(person_records=[record]).path, warehouse.root.path
        )
    assert to_tuples(spark.table(dimension_table).select("full_name", "age")) == [
        ("ann ", 30)
    ]
    failed_checks_df = (
        models.person_constraint_tests(spark, inputs.path)
        .filter("NOT passed")
        .select("column_name", "failures")
    )
    assert_same_rows(failed_checks_df, [("unique_id", 1), ("city", 2)])


def test_conform_cleans_values_nulls_invalid_ones_and_derives_columns(spark, inputs):
    raw_name = "\tZOE\N{COMBINING DIAERESIS}  ann\xa0"
    inputs.add(
        person_records=[
            (
                1,
                raw_name,
                "lee",
                date(1996, 2, 28),
                "upper ayr, west",
                "Z at b.example",
                1,
            ),
            (2, "N/A", " ", date(1900, 1, 1), None, "nobody", None),
            (3, None, "Lee", date(2100, 1, 1), "", None, None),
        ]
    )
    conformed_df = models.conform_and_enrich_persons(spark, inputs.path)
    assert_same_rows(
        conformed_df.select(
            "full_name",
            "age_band",
            "city_code",
            "email_domain",
            "completeness",
            "quality_issues",
        ),
        [
            (
                "Zo\xeb Ann Lee",
                "30-44",
                "UPPER_AYR_WEST",
                "b.example",
                1.0,
                "email_mended",
            ),
            (None, None, None, None, 0.0, "name_missing,dob_placeholder,email_invalid"),
            ("Lee", None, None, None, 0.2, "name_missing,dob_in_future"),
        ],
    )


def test_conformed_names_are_capitalised_soundex_encoded_and_usable_by_models(
    spark, inputs, warehouse
):
    surnames = ["o'neil", "ANNE-MARIE", "\xe9douard", "\xf8stby", "\u738b", None]
    inputs.add(
        person_records=[
            (n, "n/a", surname, None, None, None, n)
            for n, surname in enumerate(surnames)
        ]
    )
    soundex_codes = {
        "O'Neil": "O540",
        "Anne-Marie": "A556",
        "\xc9douard": "E363",
        "\xd8stby": "O231",
        "\u738b": None,
    }
    conformed_df = models.conform_and_enrich_persons(
        spark, inputs.path, warehouse.root.path
    )
    assert_same_rows(
        conformed_df.select("surname", "surname_sound"),
        [*soundex_codes.items(), (None, None)],
    )
    dimension_df = models.build_person_dimension(
        spark, f"{warehouse.root.path}/conformed,{inputs.path}"
    )
    assert to_tuples(dimension_df.select("first_name")) == [(None,)] * len(surnames)


def test_exploration_writes_working_copies(spark, odd, warehouse):
    exploration.explore_person_datasets(spark, odd.path, warehouse.root.path)
    assert_same_rows(
        warehouse.table(exploration.WORKING_COPY_TABLE).read(),
        odd.rows("person_records"),
    )
    (sample_file,) = Path(warehouse.root.path).glob("exports/historical_sample/*/*.csv")
    ids = [record[0] for record in parse_csv(sample_file.read_text(newline=""))]
    assert ids == [
        "unique_id",
        *sorted(row.unique_id for row in odd.rows("historical_persons")),
    ]


@pytest.mark.parametrize("data_set", ["odd", "sf0.1"])
def test_approximate_profile_is_within_tolerance(spark, odd, sample, data_set):
    data = odd if data_set == "odd" else Inputs(sample.folder.parent / data_set)
    tables = {name: data.rows(name) for name in exploration.RAW_TABLES}
    profile = exploration.approx_column_profile(spark, data.path).collect()
    assert len(profile) == 22
    for row in profile:
        values = [getattr(record, row.column_name) for record in tables[row.dataset]]
        distinct_values = set(values) - {None}
        assert (row.row_count, row.null_count) == (len(values), values.count(None))
        assert row.distinct_estimate == pytest.approx(len(distinct_values), rel=0.03)
        assert row.max_length == max(
            (len(value) for value in distinct_values if isinstance(value, str)),
            default=None,
        )


def test_reverse_etl_queues_only_changed_records(spark, odd, inputs, warehouse):
    first_sync_rows = reverse_etl_person_updates(
        spark, odd.path, warehouse.root.path
    ).collect()
    documents = [(row.operation, json.loads(row.document)) for row in first_sync_rows]
    assert_same_rows(
        [
            (
                operation,
                int(document["id"]),
                document["contact"]["email"],
                *list(document["activity"].values())[:2],
            )
            for operation, document in documents
        ],
        [
            ("create", row[0], row[4], *row[6:8])
            for row in odd.expected("person_activity_extract")
        ],
    )

    records = {record.unique_id: record for record in odd.rows("person_records")}
    records[310] = records[310]._replace(city="Elsewhere")
    records[311] = records[311]._replace(unique_id=799)
    inputs.add(
        person_records=records.values(),
        event_feed=odd.rows("event_feed"),
        link_model=odd.rows("link_model"),
    )
    second_sync_df = reverse_etl_person_updates(spark, inputs.path, warehouse.root.path)
    assert_same_rows(
        second_sync_df.select("master_id", "operation", "sync_no"),
        [(310, "update", 2), (311, "delete", 2), (799, "create", 2)],
    )


def test_loads_csv_files_and_builds_models_from_warehouse(spark, tmp_path, warehouse):
    lines = [
        "unique_id,first_name,surname,dob,city,email,cluster",
        *(f"{n},A,B,,,,{n % 50}" for n in range(400)),
    ]
    (tmp_path / "deliveries").mkdir()
    (tmp_path / "deliveries" / "good.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "deliveries" / "bad.csv").write_text(
        "\n".join([*lines, "", "too,few", *lines[1:]])
    )

    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        rejects_df = loading.person_csv_rejects(spark, str(tmp_path))
    assert to_tuples(rejects_df) == [("bad.csv", 403, "field_count", "too,few")]
    loading.load_person_csv(spark, str(tmp_path), warehouse.root.path)
    summary_df = models.daily_person_run(
        spark, warehouse.root.path, warehouse.root.path
    )
    assert to_tuples(summary_df.select("layer", "row_count")) == [
        ("raw", 400),
        ("staging", 400),
        ("analytics", 50),
    ]
