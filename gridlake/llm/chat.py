"""Turn conversations into training text with a loss mask.

A template states which text surrounds a turn of each role, whose words are learned, and
which role may follow which. A finite-state machine walks through the turns of each
conversation, checks their order and emits text segments with a loss flag each.

Conversations are read in order from sorted partitions, one turn at a time, so even a
conversation of any length takes no more memory than its longest turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """``opening`` holds ``{role}`` and ends where the text of a turn begins; ``closing`` ends a
    turn. Both must contain the mark ``<|``, which texts can't contain once escaped."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    learned: frozenset[str] = frozenset({"assistant"})
    followers: dict[str | None, frozenset[str]] = field(default_factory=lambda: {
        None: frozenset({"system", "user"}),
        "system": frozenset({"user"}),
        "user": frozenset({"assistant"}),
        "assistant": frozenset({"user"}),
    })
    final: frozenset[str] = frozenset({"assistant"})

    def turn_pattern(self) -> re.Pattern:
        before, after = map(re.escape, self.opening.split("{role}"))
        return re.compile(f"{before}(?P<role>[^\n]*?){after}(?P<text>.*?){re.escape(self.closing)}", re.DOTALL)


CHATML = ChatTemplate()


def escape(text: str) -> str:
    """Break up control marks: ``<|`` gets a backslash inside, or one more than it has."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def read_turns(formatted: str, template: ChatTemplate = CHATML) -> list[tuple[str, str]]:
    """Roles and texts of the turns in a formatted text."""
    return [(unescape_role(m["role"]), unescape(m["text"])) for m in template.turn_pattern().finditer(formatted)]


SEGMENTS = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))


def format_conversations(conversations: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """One row per turn, in order within each partition: conv_id, position (from 0), allowed
    (whether the role may follow the one before), ends_well (whether the conversation may end
    here) and segments (texts with loss flags, whose concatenation is the formatted turn).

    Turns are ordered by ``turn``; where that is tied or null, by role and text, nulls first.
    Every turn is formatted, also those out of order. Null roles and texts are empty ones.
    Rows without conv_id make up one conversation."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, position = object(), None, 0
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if conv_id != current:
                    current, state, position = conv_id, None, 0
                allowed = role in template.followers.get(state, ())
                segments = [{"text": template.opening.replace("{role}", escape_role(role)), "loss": False},
                            {"text": escape(text), "loss": role in template.learned},
                            {"text": template.closing, "loss": False}]
                rows.append((conv_id, position, allowed, role in template.final, segments))
                state, position = role, position + 1
            types = [pa.int64(), pa.int64(), pa.bool_(), pa.bool_(), SEGMENTS]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)],
                ["conv_id", "position", "allowed", "ends_well", "segments"])

    return (conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn",
                                 F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                                 F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text")
            .mapInArrow(walk, "conv_id long, position long, allowed boolean, ends_well boolean, "
                              "segments array<struct<text: string, loss: boolean>>"))


def summarize_formatted(formatted: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Read formatted conversations back and describe each by sizes and digests.

    Returns conv_id, n_turns, turns_sha256 (of role, newline, text, newline per turn),
    loss_chars and loss_sha256 (of the unescaped text under the loss mask), formatted_chars
    and valid (all turns are allowed and the conversation may end where it does). Rows must
    come in the order in which ``format_conversations`` returns them."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "valid"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]

        def finished(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*((c, n, t.hexdigest(), k, x.hexdigest(), f, v) for c, n, t, k, x, f, v in rows))
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns if rows else [[]] * 7, types)], names)

        open_row = None
        for batch in batches:
            rows = []
            for conv_id, position, allowed, ends_well, segments in zip(*(c.to_pylist() for c in batch.columns)):
                if position == 0:
                    rows += [open_row] if open_row else []
                    open_row = (conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, True)
                _, n_turns, turns, loss_chars, losses, size, orderly = open_row
                text = "".join(s["text"] for s in segments)
                for role, content in read_turns(text, template):
                    turns.update(f"{role}\n{content}\n".encode())
                    n_turns += 1
                learned = "".join(unescape(s["text"]) for s in segments if s["loss"])
                losses.update(learned.encode())
                # The verdict holds for a conversation that ends with this turn.
                orderly = orderly is not None and allowed
                open_row = (conv_id, n_turns, turns, loss_chars + len(learned), losses, size + len(text),
                            ends_well if orderly else None)
            yield finished([(*r[:6], bool(r[6])) for r in rows])
        if open_row:
            yield finished([(*open_row[:6], bool(open_row[6]))])

    return formatted.select("conv_id", "position", "allowed", "ends_well", "segments").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long, valid boolean")
