"""Test training, entity resolution and incremental matching against a brute-force reference. All data is synthetic."""

import csv
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date
from itertools import combinations
from math import comb, log2, sqrt
from pathlib import Path
from types import SimpleNamespace

import pytest

from kinledger.operators import tiling
from kinledger.operators.frames import create_literal_df
from kinledger.operators.linkage import tightening
from kinledger.operators.linkage.model import MatchModel
from kinledger.operators.linkage.settings import PERSON_LINKAGE
from kinledger.plans.definitions import get_sql_definition
from kinledger.plans.linkage import clustering, resolution, scoring, training
from kinledger.plans.linkage.common import build_person_scorer
from kinledger.sources.inputs import SCHEMAS
from kinledger.sources.storage import StorageError
from tests.plain_linkage import (
    COLUMNS,
    BLOCKING_RULES,
    TRAINING_RULES,
    PlainLinker,
    matches_on_rule,
    clean_record,
    gamma,
)
from tests.support import Inputs, assert_same_rows, to_tuples


def build_reference_linker(data: Inputs) -> PlainLinker:
    return PlainLinker(data.rows("person_records"), data.rows("link_model"))


def query_definition_records(
    data: Inputs, name: str, condition: str
) -> list[SimpleNamespace]:
    rows = data.query(
        f"FROM ({get_sql_definition(name)}) WHERE {condition}"
    ).to_pylist()
    return [SimpleNamespace(**row) for row in rows]


def test_em_training_sessions_match_reference(spark, data):
    linker = build_reference_linker(data)
    expected = []
    for session_no, rule in TRAINING_RULES.items():
        m_probs, match_rate, iterations = linker.session(rule)
        expected += [
            (session_no, *level, m, match_rate, iterations)
            for level, m in m_probs.items()
        ]
    assert_same_rows(training.train_em_sessions(spark, data.path), expected)


def test_trained_model_is_saved_for_later_scoring(spark, odd, warehouse):
    linker = build_reference_linker(odd).trained()
    model_df = training.train_match_model(spark, odd.path, warehouse.root.path).drop(
        "level_name"
    )
    assert_same_rows(
        model_df,
        [
            (*level, m, linker.u[level], log2(m / linker.u[level]), linker.prior)
            for level, m in linker.m.items()
        ],
    )

    scored_df = scoring.score_candidate_pairs(
        spark, f"{warehouse.root.path},{odd.path}"
    )
    weights = [
        (*sorted((a["id"], b["id"])), linker.weight(a, b))
        for a, b in combinations(linker.people, 2)
    ]
    assert_same_rows(
        scored_df.select("unique_id_l", "unique_id_r", "match_weight"),
        [w for w in weights if w[2] >= -10],
    )


def test_model_with_missing_comparison_level_is_rejected(spark, sample):
    incomplete_df = create_literal_df(
        spark, sample.rows("link_model")[1:], SCHEMAS["link_model"]
    )
    with pytest.raises(ValueError, match="exactly one row"):
        MatchModel.from_frame(incomplete_df, PERSON_LINKAGE, prior=0.1)


def test_entity_resolution_matches_reference_and_writes_outputs(spark, data, warehouse):
    linker = build_reference_linker(data).trained()
    expected = []
    for threshold_pct in (95, 90, 80):
        clusters = linker.clusters(threshold_pct / 100)
        sizes = Counter(clusters.values())
        expected += [
            (threshold_pct, record_id, cluster_id, sizes[cluster_id])
            for record_id, cluster_id in clusters.items()
        ]
    assert_same_rows(
        resolution.resolve_entities(spark, data.path, warehouse.root.path), expected
    )

    files = Path(warehouse.folder("exports.clusters_0.8").path).glob("*/*.csv")
    exported_rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert {
        int(row["unique_id"]): int(row["cluster_id"]) for row in exported_rows
    } == clusters
    assert list(exported_rows[0]) == [
        "cluster_id",
        "unique_id",
        *COLUMNS,
        "cluster_label",
    ]
    expected_counts = {
        "linkage.example_waterfall": 6,
        "linkage.match_model": 21,
        "linkage.cluster_statistics": 3,
    }
    assert {
        name: warehouse.table(name).read().count() for name in expected_counts
    } == expected_counts


def test_warehouse_resolution_preserves_stored_values(spark, odd, warehouse, tmp_path):
    clusters = build_reference_linker(odd).trained().clusters(0.9)
    records = odd.rows("person_records")
    resolved_df = resolution.resolve_entities_in_warehouse(
        spark, odd.path, warehouse.root.path
    )
    assert_same_rows(
        resolved_df, [(*record, clusters[record.unique_id]) for record in records]
    )
    assert_same_rows(
        spark.table(warehouse.catalog_name("linkage.person_records")), records
    )

    (tmp_path / "file").touch()
    with pytest.raises(StorageError, match="warehouse"):
        resolution.resolve_entities_in_warehouse(
            spark, odd.path, str(tmp_path / "file" / "below")
        )


def test_cluster_accuracy(spark, data):
    linker = build_reference_linker(data).trained()
    expected = []
    labels = {
        record_id: label
        for record_id, *_, label in data.rows("person_records")
        if label is not None
    }
    for threshold_pct in (95, 90, 80):
        clusters = linker.clusters(threshold_pct / 100)
        predicted_pairs = {
            (a, b) for a, b in combinations(labels, 2) if clusters[a] == clusters[b]
        }
        true_pairs = {
            (a, b) for a, b in combinations(labels, 2) if labels[a] == labels[b]
        }
        true_positives = len(predicted_pairs & true_pairs)
        metrics = (
            threshold_pct,
            len(predicted_pairs),
            len(true_pairs),
            true_positives,
            true_positives / len(predicted_pairs),
            true_positives / len(true_pairs),
        )
        mixed_clusters = {clusters[a] for a, _ in predicted_pairs - true_pairs}
        split_entities = {labels[a] for a, _ in true_pairs - predicted_pairs}
        expected.append((*metrics, len(mixed_clusters), len(split_entities)))
    assert_same_rows(resolution.cluster_accuracy(spark, data.path), expected)


def compute_exact_probabilities(data: Inputs) -> dict[tuple[str, int], float]:
    people = build_reference_linker(data).people
    u_probs = defaultdict(float)
    for column in COLUMNS:
        value_counts = Counter(
            person[column] for person in people if person[column] is not None
        )
        weighted_pairs = [
            (a, b, value_counts[a] * value_counts[b])
            for a, b in combinations(value_counts, 2)
        ]
        for a, b, pair_count in weighted_pairs + [
            (a, a, comb(count, 2)) for a, count in value_counts.items()
        ]:
            u_probs[column, gamma(column, a, b)] += pair_count / comb(
                value_counts.total(), 2
            )
    return u_probs


def test_u_probabilities_are_exact_for_small_inputs(spark, odd):
    u_probs = compute_exact_probabilities(odd)
    expected = [
        (level.comparison, level.gamma, u_probs[level[:2]])
        for level in odd.rows("link_model")
    ]
    assert_same_rows(training.estimate_chance_agreement(spark, odd.path), expected)


def test_u_estimates_are_within_tolerance_and_deterministic_for_large_inputs(
    spark, sample, inputs
):
    records = sample.rows("person_records")
    duplicated_records = [
        (record_id, *record[1:])
        for record_id, record in enumerate(records * 4 + records[:1] * 600)
    ]
    inputs.add(person_records=duplicated_records, link_model=sample.rows("link_model"))
    u_probs = compute_exact_probabilities(inputs)
    estimates = to_tuples(training.estimate_chance_agreement(spark, inputs.path))
    for comparison, level, estimate in estimates:
        assert abs(estimate - u_probs[comparison, level]) <= 1e-4 + 0.02 * sqrt(
            u_probs[comparison, level]
        )
        is_exact_match = level == max(
            other_level for column, other_level, _ in estimates if column == comparison
        )
        assert not is_exact_match or estimate == pytest.approx(
            u_probs[comparison, level], rel=1e-9
        )
    assert_same_rows(training.estimate_chance_agreement(spark, inputs.path), estimates)


def test_u_probability_below_one_in_a_million_is_not_clamped(spark, sample, inputs):
    records = [
        (n, None, None, None, f"town {max(n, 1)}", None, n // 2) for n in range(3_000)
    ]
    inputs.add(person_records=records, link_model=sample.rows("link_model"))
    city_match_df = training.train_model_from_labels(spark, inputs.path).filter(
        "comparison = 'city' AND gamma = 1"
    )
    assert city_match_df.first().u_prob == 1 / comb(3_000, 2) < 1e-6


def test_model_from_labels_combines_m_and_u_estimates(spark, odd):
    u_probs = compute_exact_probabilities(odd)
    prior = build_reference_linker(odd).prior
    m_estimates = odd.expected("train_m_from_labels")
    people = build_reference_linker(odd).people
    probs_by_level = {}
    for column, level, _, m in m_estimates:
        m_pairs = sum(row[2] for row in m_estimates if row[0] == column)
        u_pairs = comb(sum(person[column] is not None for person in people), 2)
        probs_by_level[column, level] = (
            m or 0.5 / m_pairs,
            u_probs[column, level] or 0.5 / u_pairs,
        )
    model_df = training.train_model_from_labels(spark, odd.path).drop("level_name")
    assert_same_rows(
        model_df,
        [
            (*level, m, u, log2(m / u), prior)
            for level, (m, u) in probs_by_level.items()
        ],
    )


def test_incoming_records_get_best_match_across_restarts(
    spark, data, inputs, warehouse
):
    linker = build_reference_linker(data)
    expected = []
    for line in query_definition_records(data, "delivered_lines", "reason IS NULL"):
        weights = {
            candidate["id"]: linker.weight(clean_record(line), candidate)
            for candidate in linker.people
        }
        matches = {
            record_id: weight
            for record_id, weight in weights.items()
            if weight >= log2(9) and record_id != line.unique_id
        }
        best_id = min(
            (
                record_id
                for record_id in matches
                if matches[record_id] >= max(matches.values()) - 1e-9
            ),
            default=None,
        )
        expected.append(
            (
                line.file_name,
                line.line_no,
                line.unique_id,
                len(matches),
                best_id,
                matches.get(best_id),
            )
        )

    inputs.add(
        person_records=data.rows("person_records"), link_model=data.rows("link_model")
    )
    for offset in (0, 1):
        inputs.add(person_csv=data.rows("person_csv")[offset::2])
        matched_df = scoring.match_arriving_persons(
            spark, inputs.path, warehouse.root.path
        )
    assert_same_rows(matched_df, expected)
    assert_same_rows(
        warehouse.table("quarantine.arriving_person_lines").read(),
        data.expected("person_csv_rejects"),
    )


def test_incremental_clustering_matches_full_recompute(spark, data, inputs, warehouse):
    linker = build_reference_linker(data)
    new_records = [
        clean_record(record)
        for record in query_definition_records(
            data, "append_new_persons", "source_file IS NOT NULL"
        )
    ]
    old_clusters = linker.clusters(0.9)
    new_clusters = linker.clusters(0.9, new_records)

    inputs.add(
        person_records=data.rows("person_records"), link_model=data.rows("link_model")
    )
    lines = sorted(
        data.rows("person_csv"),
        key=lambda line: (line.delivered_at, line.file_name, line.line_no),
    )
    for batch in (lines[: len(lines) // 4], lines[len(lines) // 4 :]):
        updated_df = clustering.update_clusters(
            spark, inputs.add(person_csv=batch).path, warehouse.root.path
        )
    assert_same_rows(
        updated_df,
        [
            (record_id, old_clusters.get(record_id), cluster_id)
            for record_id, cluster_id in new_clusters.items()
        ],
    )


def test_new_record_matching_two_clusters_merges_them(spark, odd, inputs):
    name_fields = ("Una", "Vale", date(1971, 2, 3), None, None, None)
    email_fields = (None, None, None, "Wick", "u@v.example", None)
    records = [
        *odd.rows("person_records"),
        (701, *name_fields),
        (702, *name_fields),
        (703, *email_fields),
        (704, *email_fields),
    ]
    bridge_record = (
        "f.csv",
        2,
        odd.rows("person_csv")[0].delivered_at,
        "705,Una,Vale,1971-02-03,Wick,u@v.example,",
    )
    inputs.add(
        person_records=records,
        person_csv=[bridge_record],
        link_model=odd.rows("link_model"),
    )
    assert_same_rows(
        clustering.update_clusters(spark, inputs.path).filter(
            "unique_id BETWEEN 701 AND 705"
        ),
        [
            (701, 701, 701),
            (702, 701, 701),
            (703, 703, 701),
            (704, 703, 701),
            (705, None, 701),
        ],
    )


def test_tiling_preserves_candidate_pairs(spark, odd, monkeypatch):
    monkeypatch.setattr(tiling, "TILE_ROWS", 3)
    assert_same_rows(
        scoring.score_candidate_pairs(spark, odd.path),
        odd.expected("score_candidate_pairs"),
    )


@pytest.mark.parametrize(
    ("prior", "probability", "most_keys"),
    [(1e-13, 0.001, 32), (1e-10, 0.5, 32), (1e-13, 0.01, 5)],
)
def test_tightened_blocking_preserves_pairs_above_threshold(
    spark, sample, monkeypatch, prior, probability, most_keys
):
    # These priors correspond to tables of ten billion or more records, where name and city matches are weak evidence.
    monkeypatch.setattr(tightening, "MOST_KEYS", most_keys)
    monkeypatch.setattr(tiling, "TILE_ROWS", 3)
    linker, (people, scorer) = build_reference_linker(sample), build_person_scorer(
        spark, sample.path
    )
    linker.prior, expected = prior, []
    for a, b in combinations(linker.people, 2):
        if (weight := linker.weight(a, b)) >= log2(probability / (1 - probability)):
            expected.append(
                (
                    *sorted((a["id"], b["id"])),
                    [matches_on_rule(a, b, rule) for rule in BLOCKING_RULES].index(
                        True
                    ),
                    weight,
                )
            )

    scored_df = replace(scorer, model=replace(scorer.model, prior=prior)).score_records(
        people.records, probability
    )
    assert (
        expected and "tf_city_r" in scored_df.columns
    ), "only tightened blocks need frequencies on both sides"
    assert_same_rows(
        scored_df.select("id_l", "id_r", "match_key", "match_weight"), expected
    )


def test_tightening_splits_large_low_selectivity_blocks(spark, inputs, monkeypatch):
    def make_person(index: int) -> tuple:
        entity_id = index // 2
        has_common_name = index < 6_000
        names = (
            ("ann", "lee") if has_common_name else (f"f{entity_id}", f"s{entity_id}")
        )
        return (
            f"H{index:05d}",
            None,
            *names,
            f"d{entity_id}",
            f"b{index}",
            "same" if has_common_name else None,
            None,
        )

    tilings = []
    original_measure = tiling.Tiling.measure
    monkeypatch.setattr(
        tiling.Tiling,
        "measure",
        lambda *args: tilings.append(original_measure(*args)) or tilings[-1],
    )
    inputs.add(historical_persons=map(make_person, range(18_000)))
    clusters_df = clustering.dedupe_historical_persons(spark, inputs.path)
    assert_same_rows(
        clusters_df, [(f"H{n:05d}", f"H{n - n % 2:05d}", 2) for n in range(18_000)]
    )
    assert [result.large_keys for result in tilings] == [
        2,
        0,
    ], "two large blocks before tightening, and none after"


def test_exact_duplicates_are_clustered_without_generating_pairs(spark, sample, inputs):
    duplicate_count = 60_000
    records = [
        (n, "Ann", "Lee", date(1990, 1, 2), "Ayr", "ann@a.example", 1)
        for n in range(duplicate_count)
    ]
    records += [
        (n, f"f{n}", f"s{n}", None, None, None, None)
        for n in range(duplicate_count, 3 * duplicate_count)
    ]
    inputs.add(person_records=records, link_model=sample.rows("link_model"))
    stats_df = clustering.cluster_stats_by_threshold(spark, inputs.path, (0.9,))
    assert to_tuples(stats_df) == [
        (90, comb(duplicate_count, 2), 2 * duplicate_count + 1, 1, duplicate_count)
    ]
