"""Format conversations for training using a finite-state machine over roles.

A template defines the delimiters, the allowed role transitions and the roles to train on. The state is the
previous turn's role. Each turn makes one transition and emits three segments: its header, its text and its
closing delimiter. The loss flag is set only on the text of trained roles.

Formatting uses only column expressions. Long conversations are split into chunks of turns, and each chunk gets
its initial state from an aggregate of the previous chunk, so no task has to hold a whole conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    floor,
    inline,
    lag,
    lit,
    regexp_replace,
    row_number,
    struct,
    when,
)

from ridemeter.llm.workers import configure_workers

MAX_TURN_INDEX = 2**63 - 1
SEGMENT_ORDER = ("conv_id", "position", "part")
AUDIT_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
    " formatted_chars long, valid boolean, complete boolean"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``separator``, text and ``closing``.

    Roles and texts are escaped by inserting a backslash after each backslash and after the first character of
    each string in ``controls``. Escaped values contain no control strings, and the escaping is reversible.
    """

    opening: str = "### "
    separator: str = ": <turn>"
    closing: str = "</turn>\n"
    controls: tuple[str, ...] = ("###", "<turn>", "</turn>")
    first_roles: tuple[str, ...] = ("system", "user")
    next_roles: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant", "tool"),
        }
    )
    final_roles: tuple[str, ...] = ("assistant",)
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string needs at least two characters and may hold no backslash."
            )
        for marker in (self.separator, self.closing):
            overlaps_itself = any(
                marker.endswith(marker[:length]) for length in range(1, len(marker))
            )
            if overlaps_itself or not any(
                control in marker for control in self.controls
            ):
                raise ValueError(
                    f"{marker!r} must hold a control string and not end as it begins."
                )

    def allows(self, state: Column, role: Column) -> Column:
        """Check whether ``state`` has a transition to ``role``. The state before the first turn is null."""
        allowed = when(state.isNull(), role.isin(*self.first_roles))
        for prev_role, roles in self.next_roles.items():
            allowed = allowed.when(state == prev_role, role.isin(*roles))
        return allowed.otherwise(False)

    def escape(self, text: Column) -> Column:
        pattern = "|".join([r"\\", *(rf"\Q{control}\E" for control in self.controls)])
        return regexp_replace(text, f"(?s)(?={pattern}).", r"$0\\")

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def parse(self, formatted: str) -> tuple[list[tuple[str, str]], str]:
        """Return the (role, text) pair of each complete turn in ``formatted``, and the unparsed remainder."""
        *turns, remainder = formatted.split(self.closing)
        fields = (
            turn.removeprefix(self.opening).split(self.separator, 1) for turn in turns
        )
        return [
            (self.unescape(role), self.unescape(text)) for role, text in fields
        ], remainder


def _with_turn_states(turns: DataFrame, chunk_turns: int) -> DataFrame:
    """Add each turn's ``position`` in its conversation and its ``state`` (the previous turn's role)."""
    turns = turns.withColumn(
        "chunk", struct("conv_id", floor(col("turn") / chunk_turns).alias("number"))
    )
    chunk_summaries = turns.groupBy("chunk").agg(
        count("*").alias("turns"), F.max(struct("turn", "role")).alias("last")
    )
    conversation_window = Window.partitionBy("chunk.conv_id").orderBy("chunk.number")
    initial_states = chunk_summaries.select(
        "chunk",
        (F.sum("turns").over(conversation_window) - col("turns")).alias("turns_before"),
        lag("last.role").over(conversation_window).alias("entry_state"),
    )
    chunk_window = Window.partitionBy("chunk").orderBy("turn", "role", "text")
    return turns.join(initial_states, "chunk").withColumns(
        {
            "position": col("turns_before") + row_number().over(chunk_window) - 1,
            "state": coalesce(lag("role").over(chunk_window), "entry_state"),
        }
    )


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), chunk_turns: int = 256
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into segments of training text.

    Each segment has ``conv_id``, ``position`` (of the turn), ``part`` (within the turn), ``text`` and a ``loss``
    flag. Concatenating the texts in ``SEGMENT_ORDER`` gives the formatted conversation. ``allowed`` indicates a
    valid role transition, and ``accepting`` that the conversation may end after the turn. A turn with an invalid
    transition is still formatted, and its role becomes the next state.

    Null roles and texts become empty strings, null turn numbers sort last, and null conversation ids form one
    conversation. Ties on turn number are broken by role and text, and duplicate rows count as separate turns.
    Texts are never truncated, empty input returns no segments, and other columns are ignored.
    """
    normalized_turns = turns.select(
        col("conv_id").cast("long"),
        coalesce(col("turn").cast("long"), lit(MAX_TURN_INDEX)).alias("turn"),
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    role = col("role")
    segment_exprs = (
        (
            concat(
                lit(template.opening), template.escape(role), lit(template.separator)
            ),
            lit(False),
        ),
        (template.escape(col("text")), role.isin(*template.trained_roles)),
        (lit(template.closing), lit(False)),
    )
    segments = (
        struct(lit(part).alias("part"), text.alias("text"), loss.alias("loss"))
        for part, (text, loss) in enumerate(segment_exprs)
    )
    return _with_turn_states(normalized_turns, chunk_turns).select(
        "conv_id",
        "position",
        inline(array(*segments)),
        template.allows(col("state"), role).alias("allowed"),
        role.isin(*template.final_roles).alias("accepting"),
    )


def _audit_conversation(
    conv_id: int | None, segments: Iterable[dict], template: ChatTemplate
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    unparsed, valid, complete = "", True, False
    for segment in segments:
        formatted_chars += len(segment["text"])
        valid = valid and segment["allowed"]
        complete = segment["accepting"]
        parsed, unparsed = template.parse(unparsed + segment["text"])
        for role, text in parsed:
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        if segment["loss"]:
            text = template.unescape(segment["text"])
            loss_chars += len(text)
            loss_hash.update(text.encode())
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
        "valid": valid,
        "complete": valid and complete,
    }


def audit_formatted_conversations(
    segments: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and return checksums for reconciliation against the source data.

    ``turns_sha256`` covers each turn's role and text, both newline-terminated. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text of loss-flagged segments. A conversation is ``valid`` if all its
    transitions are allowed, and ``complete`` if it also ends in a final role. Hashing is sequential, so each
    conversation is streamed through a single task, one turn at a time.
    """
    configure_workers(segments.sparkSession)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        audits = (
            _audit_conversation(conv_id, group, template)
            for conv_id, group in groupby(rows, itemgetter("conv_id"))
        )
        for audit_rows in batched(audits, 10_000):
            batch = pa.RecordBatch.from_pylist(list(audit_rows))
            yield batch.set_column(0, "conv_id", batch["conv_id"].cast(pa.int64()))

    return (
        segments.repartition("conv_id")
        .sortWithinPartitions(*SEGMENT_ORDER)
        .mapInArrow(audit_partition, AUDIT_SCHEMA)
    )
