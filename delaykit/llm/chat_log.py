"""Rebuilding conversations from an event log and writing them as training text.

A chat service logs what happens and not what remains: a message opens, its
text arrives in deltas, it may be edited or generated anew. The log is dealt
out by conversation, sorted by message and sequence number, and folded into
the final messages while it streams by, so a task holds one message and one
part of the output at a time. Each turn is then written between control
strings, and the text of the assistant is marked for the loss.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
LEARNT_ROLE = "assistant"
#: Characters from which a conversation goes on in a further part, at the next turn.
PART_CHARS = 4_000_000

OPEN, DELTA, EDIT, REGENERATE = "open", "delta", "edit", "regenerate"


def escape(text: str) -> str:
    """``text`` without any ``<|``: one more backslash goes between the two characters."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role).replace("%", "%25").replace("\n", "%0A")


def _unescape_role(role: str) -> str:
    return unescape(role.replace("%0A", "\n").replace("%25", "%"))


def fold(events: Iterable[dict]) -> tuple[str, str]:
    """Role and final text of one message from its events in order.

    Deltas add to the text, an edit replaces it, and a regeneration starts it
    over. Unknown events change nothing.
    """
    role, parts = "", []
    for event in events:
        role = event["role"] or role
        text = event["text"] or ""
        if event["event"] in (OPEN, DELTA):
            parts.append(text)
        elif event["event"] in (EDIT, REGENERATE):
            parts = [text]
    return role, "".join(parts)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    mask = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def row(part: int, turns: int, texts: list[str], loss: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([conversation], pa.int64()), pa.array([part], pa.int32()), pa.array([turns], pa.int64()),
             pa.array(["".join(texts)]), pa.array([loss], mask)], ["conv_id", "part", "n_turns", "formatted", "loss"])

    for conversation, events in groupby(_rows(batches), lambda e: e["conv_id"]):
        part, turns, size, texts, loss = 0, 0, 0, [], []
        for _, own in groupby(events, lambda e: e["message"]):
            role, text = fold(own)
            text, head = escape(text), f"{TURN_START}{_escape_role(role)}\n"
            if role == LEARNT_ROLE:
                loss.append({"start": size + len(head), "end": size + len(head) + len(text)})
            texts += [head, text, TURN_END, "\n"]
            turns, size = turns + 1, size + len(head) + len(text) + len(TURN_END) + 1
            if size >= PART_CHARS:
                yield row(part, turns, texts, loss)
                part, turns, size, texts, loss = part + 1, 0, 0, [], []
        if turns:
            yield row(part, turns, texts, loss)


def format_conversations(events: DataFrame) -> DataFrame:
    """Final conversations as training text.

    ``events`` has conv_id, message (its place in the conversation), seq, event
    (open, delta, edit or regenerate), role and text. Columns of the result:
    conv_id, part, n_turns, formatted, and loss, the stretches of ``formatted``
    to learn from. Nearly every conversation is one part; a very long one goes
    on in further parts, cut between turns.

    Control strings inside texts are escaped and :func:`read_turns` restores
    them. Null texts add nothing, a missing role is empty, and a null conv_id is
    a conversation of its own. Events that share a sequence number are taken in
    the order of event and text. Other columns are not read.
    """
    order = ["conv_id", "message", "seq", "event", "text"]
    return (events.select(*order, "role").repartition("conv_id").sortWithinPartitions(*order)
            .mapInArrow(_render, "conv_id long, part int, n_turns long, formatted string, loss array<struct<start:int,end:int>>"))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn in a formatted conversation."""
    turns = formatted.split(TURN_START)[1:]
    heads = (turn.removesuffix(f"{TURN_END}\n").partition("\n") for turn in turns)
    return [(_unescape_role(role), unescape(text)) for role, _, text in heads]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    for conversation, parts in groupby(_rows(batches), lambda p: p["conv_id"]):
        all_turns, learnt = hashlib.sha256(), hashlib.sha256()
        turns = chars = learnt_chars = 0
        for part in parts:
            for role, text in read_turns(part["formatted"]):
                all_turns.update(f"{role}\n{text}\n".encode())
                turns += 1
            for span in part["loss"]:
                text = unescape(part["formatted"][span["start"]:span["end"]])
                learnt.update(text.encode())
                learnt_chars += len(text)
            chars += len(part["formatted"])
        row = (conversation, turns, all_turns.hexdigest(), learnt_chars, learnt.hexdigest(), chars)
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say when read back: one row for each, with digests of all turns and of the learnt text."""
    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
            .mapInArrow(_digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                  "loss_sha256 string, formatted_chars long"))
