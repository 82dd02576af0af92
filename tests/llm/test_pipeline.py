"""The pipeline's stages in turn, on a corpus with planted cases. The card number is made up for the test."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from kinledger.llm import jobs
from kinledger.operators.frames import create_literal_df
from kinledger.sources.storage import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, documents, junk, prose
from tests.support import to_tuples

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CARD_NUMBER = "4111111111111111"
CLEAN_DOCS = {n: prose(n, 100 + 5 * n) for n in range(40)}
JUNK_DOCS = {n: junk(n, 150) for n in range(40, 60)}
INJECTED_DOCS = {
    100: CLEAN_DOCS[1].replace(" ", "\n", 1),
    101: CLEAN_DOCS[39] + " lomi",
    102: f"{prose(102, 300)} {CARD_NUMBER}",
    103: prose(103, 50_000),
}


def collect_stage_results(
    spark, folder, rows, stages=corpus_pipeline.STAGES
) -> dict[str, list]:
    labels = [(doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in CLEAN_DOCS | JUNK_DOCS]
    create_literal_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    docs_df = documents(
        spark,
        [
            (doc_id, text, None, None, text and len(text) or None)
            for doc_id, text in rows
        ],
        SCHEMA,
    )
    input_dtypes, results = docs_df.dtypes, {}
    for name, stage in stages:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, str(folder)))
        results[name] = docs_df.collect()
    return results


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[str, list]:
    rows = [
        *(CLEAN_DOCS | JUNK_DOCS | INJECTED_DOCS).items(),
        (5, CLEAN_DOCS[5]),
        (None, CLEAN_DOCS[6]),
        *EDGE_CASE_ROWS,
    ]
    return collect_stage_results(spark, tmp_path_factory.mktemp("corpus"), rows)


def test_each_stage_drops_targeted_documents_and_keeps_clean_ones(results):
    ids = {
        name: sorted(row.doc_id for row in rows if row.doc_id in range(200))
        for name, rows in results.items()
    }
    assert ids["quality"] == sorted([*CLEAN_DOCS, 5, *INJECTED_DOCS])
    assert ids["exact_dedup"] == [*CLEAN_DOCS, 101, 102, 103]
    assert ids["near_dedup"] == ids["pii"] == [*CLEAN_DOCS, 102, 103]


def test_packing_uses_pseudonymised_text(results):
    texts = {row.doc_id: row.text for row in results["pii"]}
    assert CARD_NUMBER not in texts[102] and all(
        texts[doc_id] == text for doc_id, text in CLEAN_DOCS.items()
    )
    segments = sorted(
        (segment.start, segment.ids)
        for segment in results["packing"]
        if segment.doc_id == 102
    )
    token_ids = np.frombuffer(
        b"".join(token_bytes for _, token_bytes in segments), "<u4"
    ).tolist()
    assert (
        Tokenizer.from_file(jobs.resolve_tokenizer_path(jobs.BYTE_PAIR_FILE)).decode(
            token_ids[:-1]
        )
        == texts[102]
    )


def test_stages_after_quality_filter_handle_edge_case_rows(spark, tmp_path):
    results = collect_stage_results(
        spark, tmp_path, EDGE_CASE_ROWS, corpus_pipeline.STAGES[1:]
    )
    for rows in results.values():
        assert sorted((row.doc_id for row in rows), key=str) == [
            -905,
            900,
            902,
            903,
            904,
            904,
            None,
        ]


def test_empty_input(spark, tmp_path):
    documents(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    create_literal_df(spark, [], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert to_tuples(corpus_pipeline.run(spark, str(tmp_path))) == []
