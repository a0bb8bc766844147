"""Document-level quality rules and host-level quality filtering.

If most of a host's documents fail the rules, its remaining documents are rejected too. Failure rates are
noisy for hosts with few documents, so each rate is shrunk towards a beta prior fitted across all hosts.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count
from string import ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count_if,
    least,
    lit,
    lower,
    regexp_extract,
    trim,
    var_pop,
)

from ridemeter.llm.batches import iter_binary_values
from ridemeter.llm.columns import utf8
from ridemeter.llm.workers import configure_workers
from ridemeter.operators.joins import join_summaries
from ridemeter.session import materialize

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
METRICS = (*BASE_METRICS, "n_capitals")
SYMBOLS = b"#*$%&|<>"
CAPITALS = ascii_uppercase.encode()
# Bytes excluded when counting word characters: ASCII whitespace and UTF-8 continuation bytes.
IGNORED_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
# Minimum and maximum prior strength, as a pseudo-count of documents.
PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.25
    max_capital_share: float = 0.6
    max_dup_lines_per_word: float = 0.1
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        n_words = col("n_words")
        return (n_words < self.min_words) | (
            100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        )

    def failed(self) -> Column:
        too_many_symbols = col("n_symbols") > self.max_symbols_per_word * col("n_words")
        too_many_dup_lines = col("n_dup_lines") > self.max_dup_lines_per_word * col(
            "n_words"
        )
        too_many_capitals = col("n_capitals") > self.max_capital_share * col(
            "word_chars"
        )
        return (
            self.base_failed()
            | too_many_symbols
            | too_many_dup_lines
            | too_many_capitals
        )


def _count_repeated_trigram_words(words: list[bytes]) -> int:
    """Count the words covered by a trigram that occurs more than once."""
    word_ids = np.fromiter(map({}.setdefault, words, count()), np.int64, len(words))
    bigrams = word_ids[:-2] * len(word_ids) + word_ids[1:-1]
    if len(word_ids) ** 3 >= 2**63:
        bigrams = np.unique(bigrams, return_inverse=True)[1]
    trigrams = bigrams * len(word_ids) + word_ids[2:]
    order = trigrams.argsort()
    duplicates = (trigrams[order[1:]] == trigrams[order[:-1]]).nonzero()[0]
    covered = np.zeros(len(word_ids), bool)
    covered[
        np.concatenate([order[duplicates], order[duplicates + 1]])[:, None] + (0, 1, 2)
    ] = True
    return np.count_nonzero(covered)


def measure(text: bytes) -> tuple[int, ...]:
    """Compute the ``METRICS`` of a UTF-8 text. Words are split on ASCII whitespace."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_chars = len(text.translate(None, IGNORED_BYTES))
    symbols, capitals = (
        len(text) - len(text.translate(None, charset))
        for charset in (SYMBOLS, CAPITALS)
    )
    return (
        len(words),
        word_chars,
        symbols,
        len(lines) - len(set(lines)),
        _count_repeated_trigram_words(words),
        capitals,
    )


def extract_domain(url: Column) -> Column:
    """Extract the lowercase host from a URL or hostname, dropping a leading "www." or "m."; empty for null."""
    host_pattern = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:(?:www|m)\.(?=[^/?#:]*\.))?([^/?#:]*)"
    return regexp_extract(
        lower(trim(coalesce(url.cast("string"), lit("")))), host_pattern, 1
    )


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to host failure rates by the method of moments, and return its mean and strength.

    Binomial sampling variance is first subtracted from the variance of the observed rates.
    """
    rate = col("host_failures") / col("host_docs")
    mean, variance, mean_inv_docs = host_stats.agg(
        avg(rate), var_pop(rate), avg(1 / col("host_docs"))
    ).first()
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    if mean in (None, 0, 1) or mean_inv_docs == 1:
        return mean or 0.0, min_strength
    correlation = (variance / (mean * (1 - mean)) - mean_inv_docs) / (1 - mean_inv_docs)
    return mean, max(1 / max(correlation, 1 / (max_strength + 1)) - 1, min_strength)


def judge_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return each row's ``doc_id``, quality metrics and flags. ``host_col`` names a host or URL column.

    ``base_failed`` means too short or too repetitive, and ``failed`` means any rule is violated. A host is
    rejected if both its observed and its smoothed failure rate (``host_failure_rate``) exceed the threshold.
    A document is ``kept`` if it passes every rule and its host is kept. A value equal to a threshold passes.

    Texts are not truncated; null and empty ones have no words and fail. A document without a host is checked
    against the document rules only. Duplicate rows each count, null ids are preserved, empty input returns
    no rows, and other columns are ignored.
    """
    configure_workers(docs.sparkSession)

    @arrow_udf(", ".join(f"{name} long" for name in METRICS))
    def compute_metrics(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(measure, iter_binary_values(texts)),
            pa.struct(dict.fromkeys(METRICS, pa.int64())),
        )

    doc_metrics = docs.select(
        "doc_id",
        extract_domain(col(host_col)).alias("host"),
        compute_metrics(utf8("text")).alias("measures"),
    )
    doc_quality = materialize(
        doc_metrics.select("doc_id", "host", "measures.*")
    ).withColumns({"base_failed": rules.base_failed(), "failed": rules.failed()})
    host_stats = materialize(
        doc_quality.groupBy("host").agg(
            F.count("*").alias("host_docs"), count_if("failed").alias("host_failures")
        )
    )
    prior_mean, prior_strength = fit_beta_prior(host_stats.filter(col("host") != ""))
    smoothed_rate = (col("host_failures") + prior_mean * prior_strength) / (
        col("host_docs") + prior_strength
    )
    observed_rate = col("host_failures") / col("host_docs")
    host_kept = (col("host") == "") | (
        least(smoothed_rate, observed_rate) <= rules.max_host_failure_rate
    )
    host_quality = host_stats.withColumns(
        {"host_failure_rate": smoothed_rate, "host_kept": host_kept}
    )
    return join_summaries(doc_quality, host_quality, "host", "host_docs").select(
        "doc_id",
        *BASE_METRICS,
        "base_failed",
        (~col("failed") & col("host_kept")).alias("kept"),
        "n_capitals",
        "failed",
        "host",
        "host_docs",
        "host_failure_rate",
        "host_kept",
    )
