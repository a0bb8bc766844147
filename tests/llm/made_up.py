"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql.functions import lit

from tests.made_up import table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ba ke mi no ru sa te vi lo du ga pé zü".split()


def words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(seed, num_words):
    return " ".join(words(seed, num_words))


def edge_case_rows():
    """Return ``(doc_id, text)`` rows with nulls, blanks, a very long text, a duplicate row and a duplicate ID."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\v\f\r"),
        (903, "Ein\N{NO-BREAK SPACE}Wort\x1cÄÖ 🚕\0"),
        (904, generate_text("long", 70_000)),
        (905, generate_text("twice", 80)),
        (905, generate_text("twice", 80)),
        (905, generate_text("other", 80)),
        (None, generate_text("nameless", 80)),
        (None, None),
    ]


def documents(spark, rows, extra_columns=()):
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)``, plus extra columns."""
    full_rows = [
        (doc_id, text, None, *(source or [None]), text and len(text) or 0)
        for doc_id, text, *source in rows
    ]
    return with_extra_columns(
        table(spark, DOCUMENT_SCHEMA, full_rows).repartition(2), extra_columns
    )


def with_extra_columns(df, column_names):
    return df.withColumns(dict.fromkeys(column_names, lit("extra")))


def to_sorted_tuples(rows):
    """Convert rows to tuples and sort them with a null-safe key."""
    return sorted(map(tuple, rows), key=repr)


def components(num_nodes, edges):
    """Return the connected component of each node, as a set of nodes."""
    component_by_node = [{node} for node in range(num_nodes)]
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            for node in merged:
                component_by_node[node] = merged
    return component_by_node
