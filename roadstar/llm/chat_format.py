"""Rebuild conversations from their event log and render them for training.

A chat service logs what happens, not what a conversation finally says: text
streams in as deltas, users edit their turns, answers are generated anew.
Each event has a conversation, the turn it belongs to, and a sequence number:

* ``open`` starts a turn and names its role in ``text``;
* ``delta`` appends ``text`` to the turn;
* ``edit`` replaces the turn's text by ``text``;
* ``regenerate`` clears the turn, and new deltas follow.

The log is partitioned by conversation and sorted by turn and sequence.  One
pass folds the events into final turns and writes each turn out as soon as it
ends, so a task holds one turn at a time, however long a conversation is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

HEAD, TAIL = "### {role}:\n", "</turn>\n"
_TURN = re.compile(r"### ([^:]*):\n([^<]*)</turn>\n")

# Characters that the markers need, and what stands for them inside texts.
_CODES = {"\\": "\\\\", "#": "\\h", "<": "\\l", ":": "\\c"}
_CHARACTERS = {code: character for character, code in _CODES.items()}


def escape(text: str) -> str:
    """Replace the characters that markers need by two-character codes, so no marker can stand in a text."""
    return re.sub(r"[\\#<:]", lambda found: _CODES[found[0]], text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return re.sub(r"\\.", lambda found: _CHARACTERS[found[0]], text)


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn in the template, and where its text starts and ends."""
    head, body = HEAD.format(role=escape(role)), escape(text)
    return head + body + TAIL, len(head), len(head) + len(body)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a rendered conversation."""
    turns, at = [], 0
    while at < len(formatted):
        if not (found := _TURN.match(formatted, at)):
            raise ValueError(f"no turn at character {at}")
        turns.append((unescape(found[1]), unescape(found[2])))
        at = found.end()
    return turns


def fold(events: Iterator[tuple[str, str]]) -> tuple[str, str]:
    """Final role and text of one turn's events (kind, text), in order."""
    role, parts = "", []
    for kind, text in events:
        if kind == "open":
            role = text
        elif kind == "delta":
            parts.append(text)
        elif kind == "edit":
            parts = [text]
        elif kind == "regenerate":
            parts = []
        else:
            raise ValueError(f"unknown event: {kind}")
    return role, "".join(parts)


def format_conversations(events: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """(conv_id, turn, formatted, loss_start, loss_end): every turn of the log, rendered.

    ``events`` has conv_id, turn, seq, kind and text.  A conversation's output
    is its turns' ``formatted`` texts in order.  Characters from ``loss_start``
    to ``loss_end`` of a turn count for the loss; both are null unless the
    role is ``trained_role``.  A null text is empty, a turn never opened has an
    empty role, and events of equal sequence follow the order of kind and text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        out, size = [], 0
        pack = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()))], names=["conv_id", "turn", "formatted", "loss_start", "loss_end"])
        for (conversation, turn), own in groupby(rows, key=lambda r: r[:2]):
            role, text = fold((kind, text or "") for _, _, kind, text in own)
            formatted, start, end = render_turn(role, text)
            out.append((conversation, turn, formatted, *((start, end) if role == trained_role else (None, None))))
            size += len(formatted)
            if size > 4 << 20:
                yield pack()
                out, size = [], 0
        if out:
            yield pack()

    log = events.select("conv_id", "turn", "kind", "text", "seq").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "seq", "kind", "text")
    return log.drop("seq").mapInArrow(run, "conv_id long, turn long, formatted string, loss_start long, loss_end long")
