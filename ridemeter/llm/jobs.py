"""Jobs that each run one operator over a full table in the corpus directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad, sha2

from ridemeter.llm import bpe
from ridemeter.llm.chat import format_chats
from ridemeter.llm.embeddings import cluster_embeddings
from ridemeter.llm.html_text import extract_main_text
from ridemeter.llm.packing import pack_by_retrieval
from ridemeter.llm.quality import judge_quality
from ridemeter.llm.secret_examples import generate_synthetic_findings
from ridemeter.llm.secret_scan import fit_secret_forest, scan_secrets
from ridemeter.llm.simhash import simhash_groups
from ridemeter.llm.suffixes import remove_duplicate_passages
from ridemeter.llm.toxicity import fit_toxicity, score_toxicity

# Documents with a toxicity score at or above this threshold are rejected.
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    articles_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return articles_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning SHA-256 digests of its token ids and decoded text."""
    return bpe.round_trip(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (length("ids") / bpe.TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate count and cluster of every embedding."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SimHash fingerprint and near-duplicate group of every document."""
    groups_df = simhash_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def chat_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation as segments of training text with loss flags."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 50 or more words that already appear in an earlier document."""
    return remove_duplicate_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document against the quality rules and its source's reputation."""
    return judge_quality(read_table(spark, data_dir, "documents"))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels for model evaluation."""
    docs_df = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs_df, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs_df, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for credentials, returning its findings and redacted text."""
    forest = fit_secret_forest(generate_synthetic_findings(spark))
    scanned_df = scan_secrets(read_table(spark, data_dir, "documents"), forest)
    return scanned_df.select("doc_id", "n_secrets", "findings", "text")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences, returning each chunk's position and token id checksum."""
    chunks_df = pack_by_retrieval(read_table(spark, data_dir, "documents"))
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
