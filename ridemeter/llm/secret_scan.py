"""Detect credentials in text, using a random forest to filter out false positives.

A high-recall regex extracts candidates: private keys, values assigned to a name such as "password", and
long opaque tokens. Many of these are hashes, identifiers or placeholders. The forest classifies each
candidate by its length, character-class transitions, dictionary-word coverage, document path and
surrounding context.

Candidates are stored in an array column on their document's row, and the scan uses only built-in SQL
functions, so it needs no shuffle and no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    floor,
    get,
    greatest,
    inline,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from ridemeter.llm.forest import Forest, fit_forest

# Keywords that indicate a credential, and keywords that indicate a benign opaque value.
SECRET_KEYWORDS = """
    auth authorization bearer credential credentials key pass passphrase passwd password pwd secret token
"""
BENIGN_KEYWORDS = """
    build checksum commit digest etag hash id integrity md5 order public revision sha sha1 sha256 uuid
"""
# Keywords that indicate sample content, and keywords found in config file paths.
SAMPLE_KEYWORDS = (
    "demo docs dummy example fake fixture mock placeholder readme sample test"
)
CONFIG_KEYWORDS = "conf credential deploy env pem prod properties secret settings"
# Provider-specific credential prefixes.
PROVIDER_PREFIXES = """
    AKIA ASIA AIza eyJ gho_ ghp_ ghr_ ghs_ ghu_ github_pat_ glpat- hf_ npm_ rk_live_ sk_live_ sk- xoxa-
    xoxb- xoxp- xoxr- xoxs- -----BEGIN
"""
# Words that are common in identifiers and placeholders.
DICTIONARY_WORDS = """
    access account admin api app assets base build cache change class client code config content create data
    default dummy env error event example factory fake false file get handler here host image index input
    insert item key list load local main manager model module name new none null number object page pass
    password path placeholder process project read redacted release replace report request required response
    result sample secret server service session set settings source src static string system test the this
    todo token true type update user util value version view word write xxx your
"""

# Patterns for each candidate type.
TOKEN_CHAR_PATTERN = r"[\w+/-]"
ASSIGNMENT_PATTERN = r"[=:]>? ?[\"']?"
PRIVATE_KEY_PATTERN = r"-----BEGIN [A-Z ]*PRIVATE KEY[A-Z ]*-----(?:[^-]++|-(?!----))*+-----END [A-Z ]*-----"
URL_PASSWORD_PATTERN = r"(?<=://[\w.-]{1,40}:)[^\s/@]{4,}+(?=@)"
SECRET_NAME_PATTERN = f"(?i:{'|'.join(SECRET_KEYWORDS.split())})"
OPERATOR_PATTERN = r"[\"']?(?:\h*+[=:]|\h++(?i:is)(?:\h*+[=:]|(?=\h)))"
# The text between a name and its value. It is consumed because a lookbehind cannot span unbounded whitespace.
# A long name also matches as an opaque token, which may already have consumed the equals sign as padding.
ASSIGNMENT_PREFIX_PATTERN = rf"(?:(?={OPERATOR_PATTERN})(?<={SECRET_NAME_PATTERN}){OPERATOR_PATTERN}|(?<==)(?<={SECRET_NAME_PATTERN}=))>?\h*+[\"']?"
ASSIGNED_VALUE_PATTERN = r"(?!Bearer )[^\s\"',;&=>][^\s\"',;&]{5,}+"
OPAQUE_TOKEN_PATTERN = (
    rf"(?={TOKEN_CHAR_PATTERN}{{16}})(?={TOKEN_CHAR_PATTERN}*?(?:[0-9]|[A-Za-z][A-Z]))"
    rf"{TOKEN_CHAR_PATTERN}++(?:\.{TOKEN_CHAR_PATTERN}{{8,}}+)*+(?:==?(?![\w=]))?"
)
# The only capture group is the assignment prefix, if any. The short lookbehinds reject most positions
# before the expensive ones run.
CANDIDATE_PATTERN = (
    rf"(?![a-z])(?<=[A-Za-z=])({ASSIGNMENT_PREFIX_PATTERN})(?:{PRIVATE_KEY_PATTERN}|{URL_PASSWORD_PATTERN}|{ASSIGNED_VALUE_PATTERN})"
    rf"|(?<!{TOKEN_CHAR_PATTERN})(?:{PRIVATE_KEY_PATTERN}|(?<=:){URL_PASSWORD_PATTERN}|{OPAQUE_TOKEN_PATTERN})"
)
CONTEXT_CHARS = 40
REDACTION_MASK = "[REDACTED]"


def _build_keyword_regex(keywords: str) -> str:
    return "(?i:" + "|".join(sorted(keywords.split(), key=len, reverse=True)) + ")"


def features(value: Column, before: Column, after: Column, path: Column) -> Column:
    """Build a candidate's feature vector from its value, surrounding context and document path."""

    def match_ratio(pattern: str) -> Column:
        return 1 - length(regexp_replace(value, pattern, "")) / greatest(
            length(value), lit(1)
        )

    transition_pattern = (
        r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])|[^A-Za-z0-9](?=[A-Za-z0-9])"
    )
    separator_pattern = r"(?:\W+is)?\W*$"
    feature_columns = [
        length(value),
        match_ratio(transition_pattern),
        match_ratio(r"(.)(?=\1)"),
        *map(match_ratio, ("[0-9]", "[A-Z]", "[0-9a-f]", "[^A-Za-z0-9]")),
        match_ratio(_build_keyword_regex(DICTIONARY_WORDS)),
        value.rlike(f"^(?:{'|'.join(PROVIDER_PREFIXES.split())})"),
        value.rlike(r"^[$%<{\[]|[(\[{]"),
        value.rlike(_build_keyword_regex(SAMPLE_KEYWORDS)),
        path.rlike(_build_keyword_regex(SAMPLE_KEYWORDS)),
        path.rlike(_build_keyword_regex(CONFIG_KEYWORDS)),
        before.rlike(_build_keyword_regex(SECRET_KEYWORDS) + separator_pattern),
        before.rlike(
            rf"(?<![A-Za-z]){_build_keyword_regex(BENIGN_KEYWORDS)}(?i:[ _]key)?{separator_pattern}"
        ),
        before.rlike(f"{ASSIGNMENT_PATTERN}$"),
        before.rlike(r"://\S+:$") & after.startswith("@"),
        concat_ws(" ", before, after).rlike(
            rf"\b{_build_keyword_regex(SAMPLE_KEYWORDS)}\b(?!\.\w)"
        ),
    ]
    return array(*(column.cast("double") for column in feature_columns))


def _text(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def fit_secret_forest(
    findings: DataFrame, n_trees: int = 20, max_depth: int = 10, path: str | None = None
) -> Forest:
    """Train a random forest on findings with ``value``, ``before``, ``after``, ``path`` and ``is_secret``.

    Unlabelled findings are ignored, and other nulls are treated as empty strings.
    """
    feature_vector = features(*map(_text, ("value", "before", "after", "path")))
    labelled = findings.filter(col("is_secret").isNotNull())
    return fit_forest(
        labelled.select(
            feature_vector.alias("features"), col("is_secret").alias("label")
        ),
        n_trees,
        max_depth,
        path,
    )


def _prefix_sums(values: Column) -> Column:
    """Compute an array's inclusive prefix sums, doubling the stride on each pass (Hillis-Steele scan)."""

    def add_shifted(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2.0, exponent).cast("int")
        return transform(
            acc, lambda total, index: total + coalesce(get(acc, index - stride), lit(0))
        )

    return aggregate(
        sequence(lit(0), floor(log2(size(values) + 1))), values, add_shifted
    )


def _with_candidates(docs: DataFrame, text_col: str, path_col: str) -> DataFrame:
    """Return each document as a ``row`` struct, with its ``candidates`` and the text around them (``gaps``)."""
    matches = regexp_extract_all(_text(text_col), lit(CANDIDATE_PATTERN), 0)
    matched = docs.select(
        struct("*").alias("row"),
        _text(path_col).alias("path"),
        matches.alias("matches"),
    )
    text = col("row")[text_col]
    has_matches = size("matches") > 0
    prefixes = when(
        has_matches, regexp_extract_all(text, lit(CANDIDATE_PATTERN), 1)
    ).otherwise(col("matches"))
    matched = matched.withColumns(
        {"leads": prefixes, "gaps": when(has_matches, split(text, CANDIDATE_PATTERN))}
    )
    values = zip_with(
        "matches", "leads", lambda match, prefix: substr(match, length(prefix) + 1)
    )

    def add_context(value: Column, index: Column) -> Column:
        # Collapse whitespace so that padding cannot push the name out of the value's context window.
        prefix = regexp_replace(get("leads", index), r"\h+", " ")
        before = concat_ws("", get("values", index - 1), get("gaps", index), prefix)
        return struct(
            value.alias("value"),
            right(before, lit(CONTEXT_CHARS)).alias("before"),
            left(get("gaps", index + 1), lit(CONTEXT_CHARS)).alias("after"),
        )

    with_context = matched.withColumn("values", values).withColumn(
        "candidates", transform("values", add_context)
    )
    gaps = zip_with("gaps", "leads", lambda gap, prefix: concat_ws("", gap, prefix))
    return with_context.withColumn("gaps", gaps)


def list_candidates(
    docs: DataFrame, text_col: str = "text", path_col: str = "source"
) -> DataFrame:
    """Return one row per candidate. Add an ``is_secret`` label to use the rows in ``fit_secret_forest``."""
    return _with_candidates(docs, text_col, path_col).select(
        "row.doc_id", "path", inline("candidates")
    )


def scan_secrets(
    docs: DataFrame,
    forest: Forest,
    text_col: str = "text",
    path_col: str = "source",
    min_score: float = 0.5,
) -> DataFrame:
    """Scan each text in full and replace candidates scoring at least ``min_score`` with ``REDACTION_MASK``.

    Adds ``n_secrets`` and ``findings``. The latter lists each candidate in order, with its ``start`` and
    ``end`` character offsets in the original text, its ``score`` and an ``is_secret`` flag.

    Null and empty texts are unchanged and have no findings, and a null path is treated as empty. Rows are
    processed independently, so duplicates are preserved and empty input returns no rows. Other columns pass
    through, including nulls, but existing ``n_secrets`` and ``findings`` columns are overwritten.
    """

    def score_candidate(candidate: Column) -> Column:
        feature_vector = features(
            candidate["value"], candidate["before"], candidate["after"], col("path")
        )
        # Bind the features to a lambda argument so they are computed once rather than at every tree node.
        return transform(
            array(feature_vector), lambda vector: forest.probability(vector)
        )[0]

    def build_finding(end: Column, index: Column) -> Column:
        score = get("scores", index)
        return struct(
            (end - length(get("values", index))).alias("start"),
            end.alias("end"),
            score.alias("score"),
            (score >= min_score).alias("is_secret"),
        )

    scored = _with_candidates(docs, text_col, path_col).withColumn(
        "scores", transform("candidates", score_candidate)
    )
    masked_values = zip_with(
        "values",
        "scores",
        lambda value, score: when(score >= min_score, REDACTION_MASK).otherwise(value),
    )
    redacted = array_join(
        zip_with("gaps", masked_values, lambda gap, value: concat_ws("", gap, value)),
        "",
    )
    segment_lengths = transform(
        "values", lambda value, index: length(get("gaps", index)) + length(value)
    )
    row = (
        col("row")
        .withField(text_col, coalesce(redacted, col("row")[text_col]))
        .withField(
            "n_secrets",
            size(F.filter("scores", lambda score: score >= min_score)).cast("long"),
        )
        .withField("findings", transform(_prefix_sums(segment_lengths), build_finding))
    )
    return scored.select(inline(array(row)))
