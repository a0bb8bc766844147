"""Tests that the packed sequences reflect every pipeline stage. The toxic text and credential are synthetic."""

import numpy as np
import pytest

import corpus_pipeline
from ridemeter.llm.secret_scan import REDACTION_MASK
from tests.llm.made_up import documents, to_sorted_tuples, edge_case_rows, generate_text
from tests.made_up import table

CONFLICTING_COLUMNS = [
    "score",
    "row",
    "rest",
    "cuts",
    "findings",
    "n_secrets",
    "id",
    "node",
    "ids",
]


def write_corpus(spark, corpus_dir, rows, labels):
    documents(spark, rows, CONFLICTING_COLUMNS).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    table(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


@pytest.fixture
def stage_inputs(monkeypatch):
    """Capture the input DataFrame of each pipeline stage."""
    inputs = []

    def spy_on(stage):
        return lambda spark, docs, sf_dir: inputs.append(docs) or stage(
            spark, docs, sf_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    return inputs


def test_filters_deduplicates_redacts_and_packs_corpus(
    spark, tmp_path, library_tokenizer, stage_inputs
):
    clean_rows = [(n, generate_text(n, 90)) for n in range(60)]
    toxic_rows = [
        (
            100 + n,
            f"{generate_text(-n, 30)} halfwit {generate_text(n + 0.5, 30)} blockhead",
        )
        for n in range(1, 31)
    ]
    injected_rows = [
        (200, generate_text(3, 90).title().replace("Ü", "ü")),
        (201, f"{generate_text('own', 40)} {generate_text(4, 60)} end"),
        (202, generate_text(5, 55)),
        (203, f"{generate_text('keys', 20)} password=4f09c1d7e2b3a86c51 end"),
    ]
    labels = [(doc_id, 0) for doc_id, _ in clean_rows[:40]] + [
        (doc_id, 1) for doc_id, _ in toxic_rows[:20]
    ]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        clean_rows + toxic_rows + injected_rows + edge_case_rows(),
        labels,
    )

    tokens_by_doc = {}
    for segment in corpus_pipeline.run(spark, corpus_dir).orderBy("start").collect():
        tokens_by_doc.setdefault((segment.doc_id, segment.doc_tokens), []).extend(
            np.frombuffer(segment.ids, "<u4").tolist()
        )
    texts = [
        (doc_id, library_tokenizer.decode(token_ids[:-1]))
        for (doc_id, _), token_ids in tokens_by_doc.items()
    ]
    retained_edge_cases = {
        (900, ""),
        *(row for row in edge_case_rows() if (row[1] or "").strip()),
    }
    edited_rows = [
        (201, f"{generate_text('own', 40)} end"),
        (203, f"{generate_text('keys', 20)} password={REDACTION_MASK} end"),
    ]
    assert to_sorted_tuples(texts) == to_sorted_tuples(
        [*clean_rows, *retained_edge_cases, *edited_rows]
    )

    assert all(docs.dtypes == stage_inputs[0].dtypes for docs in stage_inputs)
    for doc in stage_inputs[-1].collect():
        assert {doc[name] for name in CONFLICTING_COLUMNS} == {"extra"} and (
            doc.text is None or doc.n_chars == len(doc.text)
        )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
