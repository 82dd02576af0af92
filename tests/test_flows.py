"""End-to-end tests for the multi-step jobs, using the scenarios in ``tests.flows``."""

from concurrent.futures import Future
from functools import partial

import pytest

from kinledger.operators.changes.settings import GZIP_CSV
from kinledger.sources.formats import FileFormat
from tests.flows import adoption, archive, mirror, refresh, restart, rules
from tests.flows.stage import ScenarioEnvironment
from tests.support import run_concurrently

# Scenario name -> (scenario function, dataset name if required, additional arguments).
SCENARIOS = {
    "mirror over several runs": (mirror.applies_each_file_once_and_in_order,),
    "mirror of odd inputs": (mirror.equals_the_migrated_replica, "odd", 2),
    "mirror": (mirror.equals_the_migrated_replica, "sample", 1),
    "rules": (rules.equals_the_rules_applied_by_hand, "sample", GZIP_CSV),
    "rules on odd inputs as Parquet": (
        rules.equals_the_rules_applied_by_hand,
        "odd",
        FileFormat("parquet", "zstd"),
    ),
    "rules after a stop": (rules.accounts_for_every_change_after_a_stop,),
    "restart": (restart.equals_recovery_and_resume, "sample"),
    "restart of odd inputs": (restart.equals_recovery_and_resume, "odd"),
    "restart that is stopped": (restart.survives_a_stop_during_recovery,),
    "refresh": (refresh.equals_its_layers_in_turn, "sample", 1),
    "refresh of odd inputs, twice": (refresh.equals_its_layers_in_turn, "odd", 2),
    "refresh that fails a test": (refresh.stops_at_a_repeated_id, "sample"),
    "adoption": (adoption.counts_changes_that_come_ahead_of_the_creation,),
    "adoption overturned": (adoption.follows_an_earlier_creation_that_comes_late,),
    "archive": (archive.equals_the_files_read_by_hand, "sample"),
    "archive of odd inputs": (archive.takes_every_kind_of_file, "odd"),
}


@pytest.fixture(scope="module")
def outcomes(request, spark, sample, odd, tmp_path_factory) -> dict[str, Future]:
    """Run the selected scenarios concurrently and return their futures by name."""

    def prepare_scenario(scenario, *args) -> partial:
        resolved_args = ({"sample": sample, "odd": odd}.get(arg, arg) for arg in args)
        return partial(
            scenario,
            ScenarioEnvironment(spark, tmp_path_factory.mktemp("flow")),
            *resolved_args
        )

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    return run_concurrently(
        {name: prepare_scenario(*SCENARIOS[name]) for name in names}
    )


@pytest.mark.parametrize("name", SCENARIOS)
def test_scenario(name, outcomes):
    outcomes[name].result()
