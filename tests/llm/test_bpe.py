"""Tests that BPE encoding and decoding match the tokenizers library."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from ridemeter.llm import bpe
from ridemeter.llm.jobs import read_table, token_round_trip
from tests.llm.made_up import documents, to_sorted_tuples, edge_case_rows
from tests.made_up import table

EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "\t",
    "'",
    "s",
    "ll",
    "re",
    "a",
    "=",
    "1",
    "é",
    "\x85",
    "\u3000",
    "\x1c",
    "<|endoftext|>",
    "<|end",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=14
).map("".join)


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


@settings(deadline=None, database=None, max_examples=150)
@given(texts=st.lists(TEXTS, min_size=1, max_size=12))
def test_encode_matches_library_tokenizer(vocabulary, library_tokenizer, texts):
    array = pa.array([text.encode() for text in texts])
    encoded = pa.chunked_array(bpe.encode_texts(vocabulary, [array[:5], array[5:]]))
    assert encoded.to_pylist() == [
        pack_token_ids(library_tokenizer.encode(text).ids) for text in texts
    ]


@settings(deadline=None, database=None)
@given(ids=st.lists(st.integers(94, 255) | st.integers(0, 50_300), max_size=8))
def test_decode_matches_library_tokenizer(vocabulary, library_tokenizer, ids):
    expected = library_tokenizer.decode(ids, skip_special_tokens=False)
    assert bpe.decode_ids(vocabulary, pa.array([pack_token_ids(ids)])).to_pylist() == [
        expected
    ]


def encode_then_decode(docs):
    return bpe.decode(bpe.encode(docs), into="decoded")


@pytest.mark.parametrize("round_trip", [bpe.round_trip, encode_then_decode])
def test_round_trips_edge_case_rows(spark, library_tokenizer, round_trip):
    rows = [*edge_case_rows(), (1, "a" * 50_001 + "=" * 999 + " " * 77 + "ab" * 9000)]
    result = round_trip(documents(spark, rows, ["ids", "decoded", "note"]))
    expected = [
        (
            doc_id,
            pack_token_ids(library_tokenizer.encode(text or "").ids),
            text or "",
            "extra",
        )
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(
        result.select("doc_id", "ids", "decoded", "note").collect()
    ) == to_sorted_tuples(expected)


def test_handles_invalid_utf8_null_ids_and_empty_input(spark):
    # These bytes are deliberately invalid UTF-8.
    invalid_df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    assert (
        bpe.decode(bpe.encode(invalid_df)).first().text == "a\N{REPLACEMENT CHARACTER}b"
    )
    assert bpe.decode(table(spark, "ids binary", [(None,)])).first().text == ""
    assert bpe.decode(bpe.encode(documents(spark, []))).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_round_trip_job_hashes_all_sample_documents(
    spark, sample_dir, library_tokenizer
):
    docs = read_table(spark, sample_dir, "documents").collect()
    expected = table(
        spark,
        "doc_id long, ids binary, text string",
        [
            (
                doc.doc_id,
                pack_token_ids(library_tokenizer.encode(doc.text).ids),
                doc.text,
            )
            for doc in docs
        ],
    ).selectExpr("doc_id", "length(ids) div 4", "sha2(ids, 256)", "sha2(text, 256)")
    assert to_sorted_tuples(
        token_round_trip(spark, sample_dir).collect()
    ) == to_sorted_tuples(expected.collect())
