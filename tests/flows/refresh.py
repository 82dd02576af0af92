"""Scenarios verifying that a full refresh matches running each layer's reference definition in sequence."""

from collections import Counter, defaultdict

import pytest

from kinledger.operators.persons.deliveries import PERSON_COLUMNS
from kinledger.operators.quality import QualityError
from kinledger.plans.master.refresh import refresh_all_layers
from kinledger.plans.persons.models import conform_and_enrich_persons
from tests.flows.stage import ScenarioEnvironment
from tests.support import Inputs, assert_same_rows, to_tuples


def equals_its_layers_in_turn(
    stage: ScenarioEnvironment, data: Inputs, runs: int
) -> None:
    raw = Inputs(stage.folder / "raw").add(
        person_records=[row[:7] for row in data.expected("append_new_persons")]
    )
    records = to_tuples(
        conform_and_enrich_persons(stage.spark, raw.path).select(PERSON_COLUMNS)
    )
    dimension_rows = (
        Inputs(stage.folder / "conformed")
        .add(person_records=records)
        .expected("build_person_dimension")
    )
    persons = [(*row[:3], row[4], *row[6:9]) for row in dimension_rows]
    dimension = Inputs(stage.folder / "dimension").add(
        person_records=persons, link_model=data.rows("link_model")
    )

    clusters = {
        person_id: cluster_id
        for person_id, cluster_id, *_ in dimension.expected("cluster_scored_pairs")
    }
    cluster_by_grain = {person[5:]: clusters[person[0]] for person in persons}
    crosswalk = {record[0]: cluster_by_grain[record[5:]] for record in records}
    cluster_sizes = Counter(crosswalk.values())
    event_times = defaultdict(list)
    for event in data.defined("ingest_events").to_pylist():
        event_times[crosswalk.get(event["user_id"])].append(event["event_time"])
    expected = [
        (
            master,
            *values,
            cluster_sizes[master],
            len(event_times[master]),
            max(event_times[master], default=None),
        )
        for master, *values in dimension.expected("master_person_records")
    ]
    for _ in range(runs):
        assert_same_rows(stage.run(refresh_all_layers, data), expected)
    assert_same_rows(stage.stored("master_data.person_crosswalk"), crosswalk.items())


def stops_at_a_repeated_id(stage: ScenarioEnvironment, data: Inputs) -> None:
    duplicates = data.rows("person_records")[:1] * 2
    stage.inputs.add(
        person_records=duplicates,
        person_csv=[],
        event_feed=[],
        link_model=data.rows("link_model"),
    )
    with pytest.raises(QualityError, match="unique on raw.person_records"):
        stage.run(refresh_all_layers)
    assert not stage.warehouse.root.find("{staging,analytics,master_data,egress}")
