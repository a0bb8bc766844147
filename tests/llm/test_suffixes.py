"""Tests that sparse suffix array deduplication removes the same words as a brute-force n-gram lookup."""

import random

import pytest

from ridemeter.llm.jobs import documents_without_repeats, read_table
from ridemeter.llm.suffixes import remove_duplicate_passages
from ridemeter.session import overriding
from tests.llm.made_up import (
    documents,
    to_sorted_tuples,
    edge_case_rows,
    generate_text,
    words,
)


def reference_removal(rows, min_words):
    """Yield each document's ID, remaining words and number of removed words."""
    seen = set()
    for doc_id, text in sorted(rows):
        tokens = text.encode().split()
        ngrams = [
            b" ".join(tokens[i : i + min_words])
            for i in range(len(tokens) - min_words + 1)
        ]
        removed_positions = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(min_words)
        }
        seen.update(ngrams)
        yield doc_id, [
            word for i, word in enumerate(tokens) if i not in removed_positions
        ], len(removed_positions)


def collect_removal_results(result_df):
    return sorted(
        (row.doc_id, row.text.encode().split(), row.removed_words)
        for row in result_df.collect()
    )


@pytest.mark.parametrize(
    "min_words, seed_words, block_rows", [(12, 4, 1000), (12, 7, 5), (9, 1, 40)]
)
def test_matches_reference_with_small_vocabulary(
    spark, min_words, seed_words, block_rows
):
    rng = random.Random(seed_words)
    rows = [
        (doc_id, " ".join(rng.choices("aab", k=rng.randrange(60))))
        for doc_id in range(-20, 100)
    ]
    result_df = remove_duplicate_passages(
        documents(spark, rows), min_words, seed_words, block_rows
    )
    assert collect_removal_results(result_df) == list(
        reference_removal(rows, min_words)
    )


def test_deduplicates_overlapping_excerpts_of_common_passage(spark):
    rng = random.Random(5)
    passage = words("passage", 130)
    excerpts = [
        " ".join(passage[rng.randrange(45) : rng.randrange(80, 131)])
        for _ in range(150)
    ]
    rows = [
        (
            n,
            f"{generate_text(n, rng.randrange(70))} {excerpt}\n{generate_text(-n - 1, rng.randrange(70))}",
        )
        for n, excerpt in enumerate(excerpts)
    ]
    assert collect_removal_results(
        remove_duplicate_passages(documents(spark, rows), block_rows=10)
    ) == list(reference_removal(rows, 50))


def test_removes_duplicates_of_50_words_but_not_49(spark):
    passage = generate_text("passage", 50)
    texts = [
        f"{passage} x {passage}",
        f"A\t{passage.replace(' ', '\n')}  B ",
        f"C {passage}\n",
        passage,
        f"D {generate_text('passage', 49)}",
    ]
    result_df = (
        remove_duplicate_passages(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .select("text", "cuts")
    )
    assert result_df.collect() == [
        (texts[0], []),
        ("A\tB ", [(1, 51)]),
        ("C", [(1, 51)]),
        ("", [(0, 50)]),
        (texts[4], []),
    ]


def test_handles_edge_case_rows(spark):
    duplicate_rows = [
        (950, generate_text("long", 70_000)),
        (None, generate_text("twice", 80)),
        *[(951, f"É {generate_text('other', 80)}")] * 2,
    ]
    docs_df = documents(
        spark,
        edge_case_rows() + duplicate_rows,
        ["cuts", "removed_words", "id", "row", "spans", "result"],
    )
    expected = [(*row, 0) for row in edge_case_rows()] + [
        (950, "", 70_000),
        (None, "", 80),
        *[(951, "É", 80)] * 2,
    ]
    result_df = remove_duplicate_passages(docs_df).select(
        "doc_id", "text", "removed_words", "id", "row"
    )
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        (*row, "extra", "extra") for row in expected
    )
    assert remove_duplicate_passages(docs_df.limit(0)).collect() == []


def test_job_deduplicates_sample_and_shuffles_text_once(spark, sample_dir, capsys):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result_df = documents_without_repeats(spark, sample_dir)
        assert collect_removal_results(result_df) == list(reference_removal(rows, 50))
    result_df.explain()
    assert "ReusedExchange" in capsys.readouterr().out
