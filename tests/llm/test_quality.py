"""Tests for document quality metrics and host filtering by shrinkage estimates of failure rates."""

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count_if

from ridemeter.llm.jobs import quality_verdicts, read_table
from ridemeter.llm.quality import (
    METRICS,
    fit_beta_prior,
    extract_domain,
    judge_quality,
    measure,
)
from tests.llm.made_up import documents, to_sorted_tuples, edge_case_rows, generate_text
from tests.made_up import table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXT_FRAGMENTS = [
    "a ",
    "a ",
    "B ",
    "a\n",
    "\n",
    "\r",
    "\v",
    "é",
    "🚕",
    "\xa0",
    "\x1c",
    "|",
]


def reference_metrics(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    repeated_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    symbol_count, uppercase_count = (
        len(re.findall(pattern, text)) for pattern in ("[#*$%&|<>]", "[A-Z]")
    )
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        repeated_lines,
        len(repeated_positions),
        uppercase_count,
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40))
def test_metrics_match_reference(fragments):
    assert measure("".join(fragments).encode()) == reference_metrics("".join(fragments))


def test_thresholds_are_inclusive(spark):
    texts = [
        generate_text(1, 49),
        generate_text(1, 50),
        "x " * 25 + generate_text(1, 25),
        "x " * 26 + generate_text(1, 25),
        generate_text(1, 50) + "#" * 26,
    ]
    docs_df = documents(spark, enumerate(texts))
    quality_df = judge_quality(docs_df).orderBy("doc_id").select("base_failed", "kept")
    assert quality_df.collect() == [
        (True, False),
        (False, True),
        (False, True),
        (True, False),
        (False, False),
    ]


def test_rejects_large_failing_host_but_keeps_host_with_few_documents(
    spark, either_route
):
    def make_host_rows(host, num_good, num_bad):
        return [
            (0, generate_text(i, 60) if i < num_good else "too short", host)
            for i in range(num_good + num_bad)
        ]

    typical_rows = [
        row for i in range(25) for row in make_host_rows(f"site{i}.example", 18, 2)
    ]
    spam_rows = make_host_rows("https://www.Spam.example/a?b", 5, 20) + make_host_rows(
        "spam.example:80", 5, 20
    )
    quality_df = judge_quality(
        documents(
            spark,
            typical_rows
            + spam_rows
            + make_host_rows("tiny.example", 1, 2)
            + make_host_rows(None, 3, 40),
        )
    )
    kept_by_host = dict(quality_df.groupBy("host").agg(count_if("kept")).collect())
    typical_counts = {f"site{i}.example": 18 for i in range(25)}
    assert kept_by_host == typical_counts | {
        "spam.example": 0,
        "tiny.example": 1,
        "": 3,
    }


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 60, 5000)
    failures = rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))
    hosts_df = table(
        spark,
        "host_docs long, host_failures long",
        zip(doc_counts.tolist(), failures.tolist()),
    )
    assert fit_beta_prior(hosts_df) == pytest.approx((0.2, 10), rel=0.15)


def test_extracts_normalized_domains(spark):
    cases = {
        "HTTP://me@M.News.example:8/x": "news.example",
        "m.example": "m.example",
        " src7": "src7",
        None: "",
    }
    urls_df = table(spark, "address string", [(url,) for url in cases])
    assert (
        dict(urls_df.select("address", extract_domain(col("address"))).collect())
        == cases
    )


def test_handles_edge_case_rows(spark):
    docs_df = documents(
        spark, edge_case_rows(), ["host", "kept", "n_words", "measures"]
    )
    expected = [
        (doc_id, *reference_metrics(text or ""), len(text or "") > 99)
        for doc_id, text in edge_case_rows()
    ]
    assert to_sorted_tuples(
        judge_quality(docs_df).select("doc_id", *METRICS, "kept").collect()
    ) == to_sorted_tuples(expected)
    assert judge_quality(docs_df.limit(0)).collect() == []


def test_job_matches_reference_metrics_and_quality_labels_on_sample(spark, sample_dir):
    quality_df = quality_verdicts(spark, sample_dir)
    expected = [
        (doc.doc_id, *reference_metrics(doc.text))
        for doc in read_table(spark, sample_dir, "documents").collect()
    ]
    assert to_sorted_tuples(
        quality_df.select("doc_id", *METRICS).collect()
    ) == to_sorted_tuples(expected)
    labeled_df = quality_df.filter("NOT base_failed").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    assert labeled_df.selectExpr("avg(int(int(kept) = quality))").first()[0] > 0.97
