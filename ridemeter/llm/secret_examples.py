"""Synthetic labelled findings for training the secret scanner when no labelled data is available.

All values are generated from hashes of row ids, in the formats of credentials and common false positives.
They can be combined with real findings, extracted by ``secret_scan.list_candidates`` and then labelled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    base64,
    col,
    concat_ws,
    initcap,
    inline,
    lit,
    lower,
    pmod,
    printf,
    regexp_replace,
    sha2,
    size,
    split,
    unhex,
    upper,
)

from ridemeter.functions.lookup import array_literal, rows_literal
from ridemeter.llm.secret_scan import DICTIONARY_WORDS, BENIGN_KEYWORDS, SECRET_KEYWORDS

# printf templates for values. The random arguments are: 1 hexadecimal, 2 base64, 3 alphanumeric,
# 4 uppercase alphanumeric, 5 digits, 6 and 7 dictionary words, 8 a capitalised word, 9 lowercase letters.
PROVIDER_KEY_FORMATS = (
    "AKIA%4$.16s",
    "ASIA%4$.16s",
    "AKIA%9$.16S",
    "AIza%3$.35s",
    "ghp_%3$.36s",
    "glpat-%3$.20s",
    "sk-%3$.48s",
    "sk_live_%3$.24s",
    "xoxb-%5$.12s-%3$.24s",
    "eyJ%3$.30s.eyJ%4$.40s.%9$.43s",
    "-----BEGIN RSA PRIVATE KEY-----\n%2$s\n%3$s\n-----END RSA PRIVATE KEY-----",
)
HEX_FORMATS = (
    *(f"%1$.{length}s" for length in (16, 18, 20, 24, 32, 40, 64)),
    "%1$.8s-%5$.4s-4%1$.3s-a%5$.3s-%1$.12s",
)
MIXED_CHAR_FORMATS = (
    "%2$.22s==",
    "%2$.40s",
    "%2$.43s=",
    "%3$.16s",
    "%3$.24s",
    "%3$.32s",
    "%4$.20s",
)
NUMERIC_FORMATS = ("%5$.16s", "%5$.18s", "%5$.20s")
PASSWORD_FORMATS = (
    "%9$.7s%5$.2s!",
    "%9$.6s%5$.1s",
    "%8$s#%5$.4s",
    "%3$.10s",
    "%3$.5s@%4$.6s",
    "%1$.8s",
    "%1$.12s",
)
PLACEHOLDER_FORMATS = (
    "your_%6$s_here",
    "YOUR_%6$S_%7$S",
    "<%6$s>",
    "${%6$S_%7$S}",
    "os.environ[",
    "get%8$s()",
    "%6$s.%7$s",
    "changeme",
    "required",
    "********",
    "xxxxxxxxxxxxxxxxxxxx",
    "ghp_xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx",
    "AKIA%4$.9sEXAMPLE",
)
IDENTIFIER_FORMATS = (
    "%6$s%8$sHandler%5$.1s",
    "%6$S_%7$S_VERSION_%5$.1s",
    "src/%6$s/%7$s/v%5$.2s",
    "%6$s-%7$s-20%5$.2s-01-15",
    "com/%9$.9s/%5$.6s",
    "%9$.16S",
    "%9$.20S",
    "%9$.9s%8$s%9$.5S",
)
PLAIN_WORD_FORMATS = (
    "%9$.6s",
    "%9$.9s",
    "%9$.12s",
    "%9$.6s.",
    "%9$.9s.",
    "%9$.7s?",
    "%9$.4s-%6$s",
    "%8$s%9$.3s",
)

# Context templates: the text before and after a value, separated by "|".
SECRET_ASSIGNMENT_CONTEXTS = (
    tuple(
        template.format(keyword, keyword.upper())
        for keyword in SECRET_KEYWORDS.split()
        for template in (
            "{0}=|",
            '{0} = "|"',
            "{0}: |",
            '"api_{0}": "|",',
            "export APP_{1}='|'",
        )
    )
    + (
        "Authorization: Bearer |",
        "the password is |",
        "postgres://app:|@db/main",
        "https://ci:|@host/repo",
    )
    * 3
)
SECRET_PROSE_CONTEXTS = tuple(
    f"the {keyword} is |" for keyword in SECRET_KEYWORDS.split()
)
BENIGN_CONTEXTS = tuple(
    template.format(keyword)
    for keyword in (*BENIGN_KEYWORDS.split(), "public_key")
    for template in ("{} |", "{}=|", '"{}": "|",')
)
PROSE_CONTEXTS = (
    "and then | was",
    "see | for",
    "|",
    "as in |.",
    "(|)",
    "for example | or",
)

ORDINARY_PATHS = ("", "forum.town.net", "src/client.py", "notes/2024.txt", "crawl7")
CONFIG_PATHS = (".env", "deploy/prod.yaml", "app/settings.py", ".cloud/credentials")
SAMPLE_PATHS = ("tests/test_login.py", "docs/setup.md", "examples/demo.js")
ALL_PATHS = ORDINARY_PATHS + CONFIG_PATHS + SAMPLE_PATHS

# Each case is (value formats, contexts, file paths, is_secret).
LABELLED_CASES = (
    (PROVIDER_KEY_FORMATS, PROSE_CONTEXTS, ALL_PATHS, True),
    (
        PROVIDER_KEY_FORMATS,
        SECRET_ASSIGNMENT_CONTEXTS + BENIGN_CONTEXTS,
        ALL_PATHS,
        True,
    ),
    (HEX_FORMATS + NUMERIC_FORMATS, SECRET_ASSIGNMENT_CONTEXTS, ALL_PATHS, True),
    (MIXED_CHAR_FORMATS, SECRET_ASSIGNMENT_CONTEXTS, ALL_PATHS, True),
    (MIXED_CHAR_FORMATS, PROSE_CONTEXTS, CONFIG_PATHS, True),
    (PASSWORD_FORMATS, SECRET_ASSIGNMENT_CONTEXTS, ORDINARY_PATHS + CONFIG_PATHS, True),
    (PASSWORD_FORMATS, SECRET_ASSIGNMENT_CONTEXTS, SAMPLE_PATHS, False),
    (
        HEX_FORMATS + MIXED_CHAR_FORMATS + NUMERIC_FORMATS,
        BENIGN_CONTEXTS,
        ALL_PATHS,
        False,
    ),
    (HEX_FORMATS + NUMERIC_FORMATS, PROSE_CONTEXTS, ALL_PATHS, False),
    (MIXED_CHAR_FORMATS, PROSE_CONTEXTS, ORDINARY_PATHS + SAMPLE_PATHS, False),
    (
        PLACEHOLDER_FORMATS,
        SECRET_ASSIGNMENT_CONTEXTS + PROSE_CONTEXTS,
        ALL_PATHS,
        False,
    ),
    (PLAIN_WORD_FORMATS, SECRET_PROSE_CONTEXTS, ALL_PATHS, False),
    (IDENTIFIER_FORMATS, PROSE_CONTEXTS, ALL_PATHS, False),
    (
        IDENTIFIER_FORMATS[:4],
        SECRET_ASSIGNMENT_CONTEXTS + BENIGN_CONTEXTS,
        ALL_PATHS,
        False,
    ),
)
CASE = "shapes array<string>, neighbourhoods array<string>, paths array<string>, is_secret boolean"


def _random_choice(options: Column, salt: str) -> Column:
    return options[pmod(F.hash("id", lit(salt)), size(options))]


def _random_hex(salt: str) -> Column:
    return sha2(concat_ws(" ", "id", lit(salt)), 512)


def _random_string(salt: str, allowed_chars: str) -> Column:
    return regexp_replace(base64(unhex(_random_hex(salt))), f"[^{allowed_chars}]", "")


def generate_synthetic_findings(spark: SparkSession, n_rows: int = 4000) -> DataFrame:
    """Generate ``n_rows`` findings with ``value``, ``before``, ``after``, ``path`` and ``is_secret``."""
    words = array_literal(DICTIONARY_WORDS.split(), "string")
    value = printf(
        _random_choice(col("shapes"), "shape"),
        _random_hex("hexadecimal"),
        _random_string("base64", "A-Za-z0-9+/"),
        _random_string("mixed", "A-Za-z0-9"),
        upper(_random_string("capitals", "A-Za-m0-9")),
        regexp_replace(_random_hex("digits"), "[a-f]", ""),
        _random_choice(words, "first word"),
        _random_choice(words, "second word"),
        initcap(_random_choice(words, "third word")),
        lower(_random_string("letters", "A-Za-z")),
    )
    context_parts = split(_random_choice(col("neighbourhoods"), "neighbourhood"), r"\|")
    cases = spark.range(n_rows).select(
        "id", inline(array(_random_choice(rows_literal(LABELLED_CASES, CASE), "case")))
    )
    return cases.select(
        value.alias("value"),
        context_parts[0].alias("before"),
        context_parts[1].alias("after"),
        _random_choice(col("paths"), "path").alias("path"),
        "is_secret",
    )
