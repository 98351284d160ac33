"""Conversations as training text, with a loss flag for every piece.

A declarative template names the markers around a turn, the order in which roles may speak
and the roles whose words are learned.  A finite-state machine walks through a conversation
turn by turn, so a conversation of any length needs the memory of one turn.

Control strings inside a role or text are escaped by backslashes after their first character;
one that already has backslashes there gets one more.  So the output can be read back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame

from churnscope.llm.storage import workers_ready


@dataclass(frozen=True)
class Template:
    """``controls`` lists further strings that must not reach the output from a text."""

    begin: str = "<|start|>"
    middle: str = "<|says|>"
    end: str = "<|end|>"
    controls: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]")
    learned: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, frozenset[str]] = field(
        default_factory=lambda: {
            "": frozenset({"system", "user"}),
            "system": frozenset({"user"}),
            "user": frozenset({"assistant"}),
            "assistant": frozenset({"user"}),
        }
    )

    def _pattern(self, least: str) -> re.Pattern[str]:
        words = (self.begin, self.middle, self.end, *self.controls)
        return re.compile("|".join(rf"(?<={re.escape(w[0])})\\{least}(?={re.escape(w[1:])})" for w in words))

    @cached_property
    def _plain(self) -> re.Pattern[str]:
        return self._pattern("*")

    @cached_property
    def _escaped(self) -> re.Pattern[str]:
        return self._pattern("+")

    def escape(self, text: str) -> str:
        return self._plain.sub(lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(lambda m: m[0][1:], text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The pieces of one turn, each with its loss flag."""
        return [(self.begin + self.escape(role) + self.middle, False), (self.escape(text), role in self.learned), (self.end, False)]

    def read(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Role and text of every turn in formatted text."""
        for turn in formatted.split(self.end)[:-1]:
            role, text = turn.removeprefix(self.begin).split(self.middle)
            yield self.unescape(role), self.unescape(text)


def format_chats(rows: DataFrame, template: Template | None = None) -> DataFrame:
    """Format conversations given as rows ``conv_id``, ``turn``, ``role``, ``text``.

    Returns one row per turn, in order within a conversation and with a conversation in one
    partition: ``conv_id``, ``segments`` (array of text and loss flag) and ``in_order`` (whether
    the role may speak after the one before).  Turns out of order are formatted all the same.
    A null role or text counts as empty; turns with equal numbers are ordered by role, then
    text; rows with a null ``conv_id`` are one conversation.  Other columns are not read.
    """
    workers_ready(rows.sparkSession)
    template = template or Template()

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = object(), ""
        for batch in batches:
            segments, in_order = [], []
            for conv, role, text in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3))):
                if conv != now:
                    now, state = conv, ""
                in_order.append(role in template.follows.get(state, ()))
                state = role
                segments.append([{"text": t, "loss": loss} for t, loss in template.segments(role, text)])
            kind = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))
            columns = [batch.column(0), pa.array(segments, kind), pa.array(in_order, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "segments", "in_order"])

    rows = rows.selectExpr("cast(conv_id as long) conv_id", "turn", "coalesce(role, '') role", "coalesce(text, '') text")
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(each, "conv_id long, segments array<struct<text: string, loss: boolean>>, in_order boolean")


def digest_chats(formatted: DataFrame, template: Template | None = None) -> DataFrame:
    """Read formatted conversations back and condense each to counts and digests.

    Takes the rows of ``format_chats``.  ``turns_sha256`` covers role, newline, text, newline of
    every turn; ``loss_sha256`` and ``loss_chars`` the unescaped text under the loss flag;
    ``formatted_chars`` the whole output.  ``in_order`` is true if every turn is.
    """
    import hashlib

    template = template or Template()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, open_, done = None, None, []

        def close() -> None:
            if open_:
                done.append([now, open_[0], open_[1].hexdigest(), open_[2], open_[3].hexdigest(), *open_[4:]])

        def out() -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names)

        for batch in batches:
            for conv, segments, in_order in zip(*(c.to_pylist() for c in batch.columns)):
                if not open_ or conv != now:
                    close()
                    now, open_ = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                whole = "".join(s["text"] for s in segments)
                for role, text in template.read(whole):
                    open_[0] += 1
                    open_[1].update(f"{role}\n{text}\n".encode())
                learned = template.unescape("".join(s["text"] for s in segments if s["loss"]))
                open_[2] += len(learned)
                open_[3].update(learned.encode())
                open_[4] += len(whole)
                open_[5] &= in_order
            if done:
                yield out()
                done = []
        close()
        if done:
            yield out()

    return formatted.mapInArrow(
        each,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long, in_order boolean",
    )
