"""Licence scans against a plain TF-IDF cosine and a walk up the directories. The files are made up for the test."""

import re
from collections import Counter
from itertools import pairwise
from math import hypot, log
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import lit

from kinledger.llm.license_templates import PROPRIETARY, TEMPLATES
from kinledger.llm.licenses import scan_licenses
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import assert_same_rows

SCHEMA = "doc_id long, path string, text string"
LICENSE_TEXTS = dict(TEMPLATES)
APACHE_HEADER = "# Copyright 2020 Someone. All rights reserved.\n#\n# " + LICENSE_TEXTS[
    "Apache-2.0"
].replace("; ", ";\n# ")
REWORDED_LGPL_NOTICE = "The Widget library is licenced under the GNU Lesser General Public Licence version 2.1"

# Maps each path to its text, expected licence, origin and, if not the file itself, the declaring path.
FILES = {
    "one/LICENSE": (
        f"Copyright (c) Someone\n\n{LICENSE_TEXTS['MIT']}",
        "MIT",
        "license_file",
    ),
    "one/a.py": ("print(1)", "MIT", "inherited", "one/LICENSE"),
    "one/deep/er//./b.py": (None, "MIT", "inherited", "one/LICENSE"),
    "one/deep/LICENSE.md": (
        "Ask us about a license for your dog.",
        "MIT",
        "inherited",
        "one/LICENSE",
    ),
    "one/own.py": (f"{APACHE_HEADER}\nimport this", "Apache-2.0", "header"),
    "one/vendor/COPYING": (
        LICENSE_TEXTS["BSD-3-Clause"].replace(". ", ".\n\n"),
        "BSD-3-Clause",
        "license_file",
    ),
    "one/vendor/x/c.c": ("", "BSD-3-Clause", "inherited", "one/vendor/COPYING"),
    "one/vendored/d.c": ("int d;", "MIT", "inherited", "one/LICENSE"),
    "two/long.txt": (
        f"{prose(1, 100_000)}\nLicensed under CC BY-NC 4.0.",
        "CC-BY-NC-4.0",
        "header",
    ),
    "two/license.py": ("// SPDX-License-Identifier: GPL-2.0", "GPL-2.0", "header"),
    "two/closed.txt": ("Some text. All rights reserved.", PROPRIETARY, "header"),
    "two/reworded.txt": (REWORDED_LGPL_NOTICE, "LGPL-2.1", "header"),
    "two/plain.txt": (
        "Drivers need a license and permission to park.",
        None,
        None,
        None,
    ),
    "tie/LICENSE-B": (LICENSE_TEXTS["ISC"], "ISC", "license_file"),
    "tie/LICENSE-A": (LICENSE_TEXTS["ISC"], "ISC", "license_file"),
    "tie/e.c": ("int e;", "ISC", "inherited", "tie/LICENSE-A"),
}


@pytest.fixture(scope="module")
def scanned(spark) -> list:
    files = [(1, path, text) for path, (text, *_) in FILES.items()] * 2
    return scan_licenses(
        documents(
            spark, [*files, *((n, None, text) for n, text in EDGE_CASE_ROWS)], SCHEMA
        )
    ).collect()


def test_uses_file_notice_then_falls_back_to_nearest_ancestor(scanned):
    expected = [
        (1, path, *outcome, path)[:5] for path, (_, *outcome) in FILES.items()
    ] * 2
    actual = [
        (row.doc_id, row.path, row.license, row.origin, row.declared_in)
        for row in scanned
    ]
    assert_same_rows(
        actual,
        [
            *expected,
            *((doc_id, None, None, None, None) for doc_id, _ in EDGE_CASE_ROWS),
        ],
    )


def test_similarity_equals_max_tf_idf_cosine(scanned):
    def count_terms(text: str) -> Counter:
        words = re.findall(
            r"[a-z]+|\d+(?:\.\d+)?", text.lower().replace("licence", "license")
        )
        return Counter([*words, *map(" ".join, pairwise(words))])

    doc_freq = Counter(
        term
        for _, term in {
            (name, term) for name, text in TEMPLATES for term in count_terms(text)
        }
    )

    def vectorize(text: str) -> dict[str, float]:
        idf = {
            term: 1 + log(len(LICENSE_TEXTS) / doc_freq.get(term, len(LICENSE_TEXTS)))
            for term in count_terms(text)
        }
        weights = {
            term: (1 + log(count)) * idf[term]
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / hypot(*weights.values()) for term, weight in weights.items()
        }

    notice_vector = vectorize(REWORDED_LGPL_NOTICE)
    max_similarity = max(
        sum(
            notice_vector.get(term, 0) * weight
            for term, weight in vectorize(text).items()
        )
        for _, text in TEMPLATES
    )
    assert next(
        row.similarity for row in scanned if row.path == "two/reworded.txt"
    ) == pytest.approx(max_similarity)


def test_root_license_applies_to_all_non_null_paths(spark):
    files = [
        (1, "LICENSE", "Use freely."),
        (2, "a/b.txt", "b"),
        (3, "", "c"),
        (4, None, "d"),
    ]
    result = scan_licenses(
        documents(spark, files, SCHEMA), templates=[("Own", "use freely")]
    )
    assert_same_rows(
        result.select("doc_id", "license"),
        [(1, "Own"), (2, "Own"), (3, "Own"), (4, None)],
    )


def test_detects_every_template_in_header_line(spark):
    files = [
        (n, f"{n}.py", f"# {text}\n{prose(n, 300)}")
        for n, (_, text) in enumerate(TEMPLATES)
    ]
    result = scan_licenses(documents(spark, files, SCHEMA)).select(
        "doc_id", "license", "similarity"
    )
    assert_same_rows(result, [(n, name, 1.0) for n, (name, _) in enumerate(TEMPLATES)])


def test_full_cc0_text_overrides_parent_license(spark):
    legal_code = Path(__file__).with_name("cc0_legal_code.txt").read_text()
    files = [
        (1, "a/LICENSE", LICENSE_TEXTS["MIT"]),
        (2, "a/data/LICENSE", legal_code),
        (3, "a/data/b.csv", "x,y"),
    ]
    result = scan_licenses(documents(spark, files, SCHEMA)).select(
        "doc_id", "license", "origin"
    )
    assert_same_rows(
        result,
        [
            (1, "MIT", "license_file"),
            (2, "CC0-1.0", "license_file"),
            (3, "CC0-1.0", "inherited"),
        ],
    )


def test_multi_paragraph_header_is_matched_as_one_passage(spark):
    def make_source(license_text: str, separator: str) -> str:
        clauses = re.split(r" (?=\d\. )", license_text)
        disclaimer = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS".'
        return separator.join(
            [
                "# Copyright 2020 Someone. All rights reserved.",
                *clauses,
                disclaimer,
                prose(1, 2_000),
            ]
        )

    bsd2 = LICENSE_TEXTS["BSD-2-Clause"]
    bsd3 = LICENSE_TEXTS["BSD-3-Clause"]
    custom_bsd3 = bsd3.replace(
        "the copyright holder", "the Example Institute for Widget and Gadget Research"
    )
    texts = [
        make_source(bsd3, "\n#\n# "),
        make_source(bsd2, "\n#\n# "),
        make_source(bsd3, "\n *" * 500),
        make_source(custom_bsd3, "\n\n"),
    ]
    files = [
        (n, f"{n}.py", text)
        for n, text in enumerate([*texts, bsd3.replace(" ", "\n\n")])
    ]
    actual = sorted(scan_licenses(documents(spark, files, SCHEMA)).collect())
    assert [row.license for row in actual] == [
        "BSD-3-Clause",
        "BSD-2-Clause",
        *["BSD-3-Clause"] * 3,
    ]
    assert [row.similarity == 1 for row in actual] == [True, True, True, False, True]


@pytest.mark.parametrize(
    ("templates", "least"),
    [(TEMPLATES, 0.7), ([("Own", "Use it freely at home")], 0.3)],
)
def test_passage_prefilter_drops_no_matches(spark, monkeypatch, templates, least):
    rng = Random(0)
    # Deliberately corrupt the licence texts by dropping random words.
    template_words = (text.split() for _, text in rng.choices(templates, k=500))
    texts = [
        " ".join(word for word in words if rng.random() < 0.6)
        for words in template_words
    ]
    files_df = documents(
        spark, [(n, f"{n}.txt", text) for n, text in enumerate(texts)], SCHEMA
    )
    actual = scan_licenses(files_df, templates, least).collect()
    monkeypatch.setattr("kinledger.llm.licenses._may_match", lambda *_: lit(True))
    assert sorted(actual) == sorted(scan_licenses(files_df, templates, least).collect())
    assert {row.origin for row in actual} == {"header", None}


def test_empty_input(spark):
    assert scan_licenses(documents(spark, [], SCHEMA)).isEmpty()
