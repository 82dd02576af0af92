"""Brute-force pairwise record linkage, used as a reference implementation for the Spark jobs."""

from collections import Counter, defaultdict
from itertools import combinations
from math import comb, log2, prod
from os.path import commonprefix
from statistics import fmean

COLUMNS = ("first_name", "surname", "dob", "city", "email")
BLOCKING_RULES = (
    ("first_name", "surname"),
    ("surname", "dob"),
    ("email",),
    ("first_name", "city"),
)
TRAINING_RULES = {1: ("first_name", "dob"), 2: ("email",)}
MAX_GAMMA = {"first_name": 3, "surname": 3, "dob": 5, "city": 1, "email": 4}


def jaro(left: str, right: str) -> float:
    if left == right:
        return 1.0
    window = max(max(len(left), len(right)) // 2 - 1, 0)
    used_indices = set()
    matched = []
    for i, character in enumerate(left):
        for j in range(max(0, i - window), min(len(right), i + window + 1)):
            if j not in used_indices and right[j] == character:
                used_indices.add(j)
                matched.append(character)
                break
    if not matched:
        return 0.0
    count = len(matched)
    transpositions = (
        sum(a != right[j] for a, j in zip(matched, sorted(used_indices), strict=True))
        // 2
    )
    return (
        count / len(left) + count / len(right) + (count - transpositions) / count
    ) / 3


def jaro_winkler(left: str, right: str) -> float:
    score = jaro(left, right)
    return (
        score + len(commonprefix([left[:4], right[:4]])) * 0.1 * (1 - score)
        if score > 0.7 + 1e-9
        else score
    )


def gamma(column: str, left, right) -> int:
    if left is None or right is None:
        return -1
    conditions = [left == right]
    if column == "first_name":
        conditions += [
            jaro_winkler(left, right) >= threshold - 1e-9 for threshold in (0.9, 0.8)
        ]
    elif column == "surname":
        conditions += [
            jaro(left, right) >= threshold - 1e-9 for threshold in (0.9, 0.7)
        ]
    elif column == "dob":
        a, b = left.isoformat(), right.isoformat()
        transpositions = [a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(9)]
        conditions += [sum(map(str.__ne__, a, b)) == 1 or b in transpositions]
        conditions += [abs((left - right).days) <= days for days in (30, 365, 3652)]
    elif column == "email":
        usernames = [address.split("@")[0] for address in (left, right)]
        conditions += [
            all(usernames) and usernames[0] == usernames[1],
            jaro_winkler(left, right) >= 0.88 - 1e-9,
        ]
        conditions += [all(usernames) and jaro_winkler(*usernames) >= 0.88 - 1e-9]
    return MAX_GAMMA[column] - [*conditions, True].index(True)


def clean_record(record) -> dict:
    values = {column: getattr(record, column) for column in COLUMNS}
    normalized = {
        column: value.strip(" ").lower() or None
        for column, value in values.items()
        if isinstance(value, str)
    }
    return {"id": record.unique_id} | values | normalized


def matches_on_rule(left: dict, right: dict, rule: tuple[str, ...]) -> bool:
    return all(
        left[column] is not None and left[column] == right[column] for column in rule
    )


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


class PlainLinker:
    """Reference Fellegi-Sunter linker holding the prior, term frequencies and m/u probabilities for a set of records."""

    def __init__(self, records, model):
        self.people = [clean_record(record) for record in records]
        self.m = {(level.comparison, level.gamma): level.m_prob for level in model}
        self.u = {(level.comparison, level.gamma): level.u_prob for level in model}
        self.terms = {
            column: Counter(
                person[column] for person in self.people if person[column] is not None
            )
            for column in ("first_name", "surname", "city")
        }
        name_match_count = sum(
            matches_on_rule(a, b, BLOCKING_RULES[0])
            for a, b in combinations(self.people, 2)
        )
        self.prior = name_match_count / 0.7 / comb(len(self.people), 2)

    def weight(self, left: dict, right: dict) -> float:
        if not any(matches_on_rule(left, right, rule) for rule in BLOCKING_RULES):
            return float("-inf")
        odds = self.prior / (1 - self.prior)
        for column in COLUMNS:
            level = (column, gamma(column, left[column], right[column]))
            term_counts = self.terms.get(column, Counter())
            if level[1] == MAX_GAMMA[column] and term_counts[left[column]]:
                odds *= self.m[level] / (
                    term_counts[left[column]] / term_counts.total()
                )
            elif level[1] >= 0:
                odds *= self.m[level] / self.u[level]
        return log2(odds)

    def clusters(self, threshold: float, new_people=()) -> dict:
        people = [*self.people, *new_people]
        min_weight = log2(threshold / (1 - threshold))
        edges = [
            (a["id"], b["id"])
            for a, b in combinations(people, 2)
            if self.weight(a, b) >= min_weight
        ]
        return find_connected_components([person["id"] for person in people], edges)

    def session(self, rule: tuple[str, ...]) -> tuple[dict, float, int]:
        comparison_vectors = [
            [
                (column, gamma(column, a[column], b[column]))
                for column in COLUMNS
                if column not in rule
            ]
            for a, b in combinations(self.people, 2)
            if matches_on_rule(a, b, rule)
        ]
        non_null_vectors = [
            [level for level in levels if level[1] >= 0]
            for levels in comparison_vectors
        ]
        odds = (
            self.prior
            / (1 - self.prior)
            * prod(
                self.m[name, MAX_GAMMA[name]] / self.u[name, MAX_GAMMA[name]]
                for name in rule
            )
        )
        match_rate, m = odds / (1 + odds), {
            level: value for level, value in self.m.items() if level[0] not in rule
        }
        for iteration in range(1, 26):
            level_totals, column_totals, posteriors = Counter(), Counter(), []
            for levels in non_null_vectors:
                joint_prob = match_rate * prod(m[level] for level in levels)
                posteriors.append(
                    joint_prob
                    / (
                        joint_prob
                        + (1 - match_rate) * prod(self.u[level] for level in levels)
                    )
                )
                for level in levels:
                    level_totals[level] += posteriors[-1]
                    column_totals[level[0]] += posteriors[-1]
            new_m = {
                level: max(level_totals[level] / (column_totals[level[0]] or 1), 1e-6)
                for level in m
            }
            max_delta = max(
                abs(fmean(posteriors) - match_rate),
                *(abs(new_m[level] - m[level]) for level in m),
            )
            m, match_rate = new_m, fmean(posteriors)
            if max_delta < 1e-4:
                return m, match_rate, iteration
        return m, match_rate, 25

    def trained(self) -> "PlainLinker":
        estimates = defaultdict(list)
        for rule in TRAINING_RULES.values():
            for level, value in self.session(rule)[0].items():
                estimates[level].append(value)
        self.m |= {level: fmean(values) for level, values in estimates.items()}
        return self
