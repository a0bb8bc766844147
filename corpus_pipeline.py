"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus table directory. All stages
except the last preserve their input columns, including any extra ones. Null handling is documented on
each operator, and empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    size,
    struct,
)

from ridemeter.llm.jobs import TOXICITY_THRESHOLD, read_table
from ridemeter.llm.packing import pack_by_retrieval
from ridemeter.llm.secret_examples import generate_synthetic_findings
from ridemeter.llm.secret_scan import fit_secret_forest, scan_secrets
from ridemeter.llm.simhash import drop_near_duplicates
from ridemeter.llm.suffixes import remove_duplicate_passages
from ridemeter.llm.toxicity import fit_toxicity, score_toxicity
from ridemeter.session import build_session, new_work_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _pack_passthrough_columns(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``input_cols`` and ``text``, nesting other columns in ``rest`` so operators can't overwrite them."""
    return docs.select(
        *input_cols, "text", struct("*").withField("text", lit("")).alias("rest")
    )


def _unpack_with_updated_text(edited_df: DataFrame) -> DataFrame:
    """Restore the columns nested in ``rest``, updating ``text`` and ``n_chars``."""
    row = (
        col("rest")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("long"))
    )
    return edited_df.select(row.alias("row")).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fitted on the labelled documents in ``sf_dir``. Keep empty texts."""
    model = fit_toxicity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    scored_df = score_toxicity(docs.select("text", struct("*").alias("row")), model)
    is_empty = coalesce(octet_length("text"), lit(0)) == 0
    return scored_df.filter((col("score") < TOXICITY_THRESHOLD) | is_empty).select(
        "row.*"
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of near-duplicates. All empty texts form one group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in earlier documents, and drop documents that become empty as a result."""
    deduped_df = remove_duplicate_passages(_pack_passthrough_columns(docs, "doc_id"))
    return _unpack_with_updated_text(
        deduped_df.filter((size("cuts") == 0) | (col("text") != ""))
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in every document."""
    return _unpack_with_updated_text(
        scan_secrets(
            _pack_passthrough_columns(docs, "source"),
            fit_secret_forest(generate_synthetic_findings(spark)),
        )
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per chunk with its token IDs and their checksum."""
    return pack_by_retrieval(docs).withColumn("ids_crc32", crc32("ids"))


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared work directory."""
    work_dir = new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{work_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{work_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--tables",
        required=True,
        help="a folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the pieces of the sequences"
    )
    options = parser.parse_args()
    run(build_session(), options.tables).write.parquet(options.output)
