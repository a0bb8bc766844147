"""Tests that formatted conversations round-trip losslessly. All chat turns are synthetic."""

import hashlib
import random
from dataclasses import replace
from itertools import groupby, product

import pytest

from ridemeter.llm.chat import (
    SEGMENT_ORDER,
    ChatTemplate,
    format_chats,
    audit_formatted_conversations,
)
from tests.llm.made_up import to_sorted_tuples, generate_text, with_extra_columns
from tests.made_up import table

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def expected_digests(rows):
    """Compute each conversation's expected counts and digests directly from the input turns."""
    normalized_rows = [
        (conv_id, turn is None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
    ]
    for conv_id, group in groupby(
        sorted(normalized_rows, key=lambda row: (repr(row[0]), row[1:])),
        lambda row: row[0],
    ):
        turns = [row[3:] for row in group]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        full_digest, assistant_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (full_text, assistant_text)
        )
        yield conv_id, len(turns), full_digest, len(assistant_text), assistant_digest


def test_loss_applies_only_to_assistant_text(spark):
    turns = table(
        spark,
        TURN_SCHEMA,
        [(1, 1, "assistant", r"a\b </turn>"), (1, 0, "user", "#### Hi")],
    )
    assert format_chats(turns).orderBy(*SEGMENT_ORDER).select(
        "text", "loss"
    ).collect() == [
        ("### user: <turn>", False),
        (r"#\#\## Hi", False),
        ("</turn>\n", False),
        ("### assistant: <turn>", False),
        (r"a\\b <\/turn>", True),
        ("</turn>\n", False),
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|a|>", "<|b|>", "<|c|>", ("<|",))]
)
def test_round_trips_adversarial_and_edge_case_turns(spark, template):
    rng = random.Random(3)
    fragments = [
        "\\",
        "#",
        "### ",
        "<turn>",
        "</turn>",
        "</turn>\n",
        "</tu",
        ": ",
        "<|c|>",
        "\n",
        "$1",
        "🚕",
        "\\E",
    ]
    rows = [
        (
            rng.choice([None, 7, 7, 7, *range(9)]),
            rng.choice([None, *range(-9, 30)]),
            rng.choice(
                [
                    "user",
                    "assistant",
                    "assistant",
                    None,
                    "".join(rng.choices(fragments, k=2)),
                ]
            ),
            rng.choice([None, "", *["".join(rng.choices(fragments, k=6))] * 6]),
        )
        for _ in range(400)
    ]
    rows += [*rows[:20], (99, 0, "assistant", generate_text("long", 70_000))]
    turns = with_extra_columns(
        table(spark, TURN_SCHEMA, rows), ["loss", "position", "state", "chunk"]
    )
    audits = audit_formatted_conversations(
        format_chats(turns, template, chunk_turns=4), template
    ).collect()
    assert to_sorted_tuples(audit[:5] for audit in audits) == to_sorted_tuples(
        expected_digests(rows)
    )


def test_state_machine_accepts_only_valid_role_sequences(spark):
    roles = {"s": "system", "u": "user", "a": "assistant", "x": "stranger"}
    sequences = [
        "".join(seq) for length in range(1, 5) for seq in product(roles, repeat=length)
    ]
    rows = [
        (n, turn, roles[code], "…")
        for n, seq in enumerate(sequences)
        for turn, code in enumerate(seq)
    ]
    audits = audit_formatted_conversations(
        format_chats(table(spark, TURN_SCHEMA, rows), chunk_turns=2)
    ).collect()
    assert {sequences[audit.conv_id] for audit in audits if audit.complete} == {
        "ua",
        "sua",
        "uaua",
    }
    incomplete = {
        sequences[audit.conv_id]
        for audit in audits
        if audit.valid and not audit.complete
    }
    assert incomplete == {"s", "u", "su", "uau", "suau"}


def test_empty_input_returns_no_conversations(spark):
    assert (
        audit_formatted_conversations(
            format_chats(table(spark, TURN_SCHEMA, []))
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "change", [{"closing": "\n\n"}, {"closing": "###"}, {"controls": ("<",)}]
)
def test_rejects_ambiguous_template(change):
    with pytest.raises(ValueError):
        replace(ChatTemplate(), **change)
