"""Conversations as marked-up training text that reads back exactly.

A turn is written as ``<|im_start|>role``, a line break, the text and
``<|im_end|>`` with a line break.  Every turn is parsed again when it is
written; if what comes back is not the source, the parts that look like control
strings are escaped and it is written anew.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from subscope.llm.frames import map_rows

START, END, BREAK = "<|im_start|>", "<|im_end|>", "<|line_break|>"
_OPENING = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    """Put a backslash into each ``<|``, and one more where there are some already."""
    return _OPENING.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def parse(written: str) -> list[tuple[str, str]] | None:
    """The turns (role, text) of formatted text; None if it isn't well formed."""
    turns, at = [], 0
    while at < len(written):
        header = written.find("\n", at)
        end = written.find(END + "\n", header + 1)
        if not written.startswith(START, at) or header < 0 or end < 0:
            return None
        role, text = written[at + len(START):header], written[header + 1:end]
        if any(mark in part for mark in (START, END) for part in (role, text)):
            return None
        turns.append((unescape(role.replace(BREAK, "\n")), unescape(text)))
        at = end + len(END) + 1
    return turns


def format_turn(role: str | None, text: str | None) -> str:
    """One turn as marked-up text that :func:`parse` turns back into it."""
    role, text = role or "", text or ""
    plain = f"{START}{role}\n{text}{END}\n"
    if parse(plain) == [(role, text)]:
        return plain
    return f"{START}{escape(role).replace(chr(10), BREAK)}\n{escape(text)}{END}\n"


def format_conversations(rows: DataFrame) -> DataFrame:
    """Each turn as marked-up text; a conversation is its turns joined in order.

    ``rows`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored, and every row gives one row.  Null roles and texts are empty ones.
    Turns stay separate rows, so a conversation of any length is never held in
    one place.  Returns ``conv_id``, ``turn``, ``role`` (for ties) and ``formatted``.
    """
    def make():
        return lambda conv_id, turn, role, text: [(conv_id, turn, role or "", format_turn(role, text))]

    return map_rows(rows.selectExpr("cast(conv_id as long) conv_id", "cast(turn as long) turn", "role", "text"),
                    make, "conv_id long, turn long, role string, formatted string")


class _Digest:
    """What is kept of a conversation while its turns go by."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.turns = self.loss = self.formatted = 0
        self.all, self.trained = sha256(), sha256()

    def add(self, formatted: str) -> None:
        self.formatted += len(formatted)
        for role, text in parse(formatted) or ():
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode("utf-8", "replace"))
            if role == "assistant":
                self.loss += len(text)
                self.trained.update(text.encode("utf-8", "replace"))

    def row(self) -> tuple:
        return (self.conv_id, self.turns, self.all.hexdigest(), self.loss, self.trained.hexdigest(), self.formatted)


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations and digest what they say.

    Takes the result of :func:`format_conversations`.  The loss mask covers the
    texts of the role ``assistant``.  Turns go by in order of ``turn`` (nulls
    first; ties by role and text) and are not gathered: a digest is kept for
    the conversation at hand.  Returns ``conv_id``, ``n_turns``, ``turns_sha256``,
    ``loss_chars``, ``loss_sha256`` and ``formatted_chars``.
    """
    schema = _parse_datatype_string("conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                    "loss_sha256 string, formatted_chars long")
    assert isinstance(schema, StructType)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_: _Digest | None = None
        for batch in batches:
            done = []
            for conv_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if open_ is None or open_.conv_id != conv_id:
                    if open_ is not None:
                        done.append(open_.row())
                    open_ = _Digest(conv_id)
                open_.add(text)
            yield rows(done)
        yield rows([open_.row()] if open_ is not None else [])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([r[k] for r in done], f.type) for k, f in enumerate(arrow)], schema=arrow)

    return (formatted.repartition(F.col("conv_id")).sortWithinPartitions("conv_id", "turn", "role", "formatted")
            .select("conv_id", "formatted").mapInArrow(run, schema))
