"""Tests that jobs match their SQL definitions on sample and edge-case inputs, and that all jobs handle empty inputs."""

from concurrent.futures import Future
from functools import partial

import pyarrow as pa
import pytest

from kinledger.plans import get_all_jobs
from kinledger.plans.definitions import has_definition, get_sql_definition
from kinledger.sources.inputs import SCHEMAS
from tests.support import Inputs, assert_same_rows, run_concurrently

JOBS = get_all_jobs()
JOBS_WITH_DEFINITION = [name for name in JOBS if has_definition(name)]
# export_typed_tables is excluded because it reads none of the declared input tables.
JOBS_WITHOUT_DEFINITION = [
    name
    for name in JOBS
    if name not in JOBS_WITH_DEFINITION and name != "export_typed_tables"
]


@pytest.fixture(scope="module")
def data_sets(sample, odd, tmp_path_factory) -> dict[str, Inputs]:
    tables = dict.fromkeys(SCHEMAS, ()) | {"link_model": sample.rows("link_model")}
    return {
        "sample": sample,
        "odd": odd,
        "empty": Inputs(tmp_path_factory.mktemp("empty")).add(**tables),
    }


@pytest.fixture(scope="module")
def results(request, spark, data_sets) -> dict[tuple[str, str], Future]:
    """Run the jobs for this module's selected test cases concurrently and return futures keyed by (job, data set)."""

    def run_job(name: str, data_set: str) -> pa.Table:
        return JOBS[name](spark, data_sets[data_set].path).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    return run_concurrently(
        {(case["name"], case["data_set"]): partial(run_job, **case) for case in cases}
    )


@pytest.mark.parametrize("data_set", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_DEFINITION)
def test_job_matches_sql_definition(name, data_set, data_sets, results):
    actual = results[name, data_set].result()
    expected = data_sets[data_set].query(get_sql_definition(name))
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_same_rows(actual, expected)
    assert data_set == "empty" or len(actual) > 0


@pytest.mark.parametrize("data_set", ["empty"])
@pytest.mark.parametrize("name", JOBS_WITHOUT_DEFINITION)
def test_job_without_definition_runs_on_empty_tables(name, data_set, results):
    expected_row_counts = {
        "approx_column_profile": 22,
        "cluster_accuracy": 3,
        "estimate_chance_agreement": 21,
        "train_match_model": 21,
        "train_model_from_labels": 21,
    }
    assert len(results[name, data_set].result()) == expected_row_counts.get(name, 0)
