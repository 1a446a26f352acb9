"""Formatting conversations as training text with a loss mask.

Template (texts are escaped, so the marks below never occur inside one):

    system      [SYS] text [/SYS]
    user        [INST] text [/INST]
    assistant   <s>text</s>
    any other   [ROLE name] text [/ROLE]

Escaping doubles each backslash and puts a backslash after the first character
of every mark that a text holds; ``unescape`` reverses it exactly.  The loss mask
covers the texts of the assistant.

Rows are range-partitioned by conversation and turn, so that a conversation with
any number of turns is spread over tasks.  Each task assembles a whole slice of
rows at once: lengths of marks and texts give cumulative offsets, and numpy
scatters all bytes into one buffer that becomes the Arrow column.  A
conversation that spans slices comes out as several parts, ordered by
``first_turn`` and ``part``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.arrays import slices, utf8
from weft.llm.store import keep
from weft.session import ship_package

_MARKS = {"user": ("[INST] ", " [/INST]"), "assistant": ("<s>", "</s>"), "system": ("[SYS] ", " [/SYS]")}
_CONTROL = r"([<\[])(/?(?:s>|INST\]|SYS\]|ROLE))"
_TURN = re.compile(
    rb"\[INST\] (?P<user>.*?) \[/INST\]|<s>(?P<assistant>.*?)</s>|\[SYS\] (?P<system>.*?) \[/SYS\]"
    rb"|\[ROLE (?P<role>(?:[^\\\]]|\\.)*)\] (?P<other>.*?) \[/ROLE\]",
    re.DOTALL,
)
#: Bytes of text assembled at a time.
SLICE_BYTES = 1 << 21

PARTS = "conv_id long, first_turn long, part long, formatted string, loss_starts array<int>, loss_ends array<int>"
DIGESTS = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def escape(texts: pa.Array) -> pa.Array:
    """Texts in which no mark of the template occurs."""
    return pc.replace_substring_regex(pc.replace_substring(texts, "\\", "\\\\"), _CONTROL, r"\1\\\2")


def unescape(text: bytes) -> bytes:
    return re.sub(rb"\\(.)", rb"\1", text, flags=re.DOTALL) if b"\\" in text else text


def _marks(role: str) -> tuple[bytes, bytes]:
    if role in _MARKS:
        return _MARKS[role][0].encode(), _MARKS[role][1].encode()
    name = escape(pa.array([role]))[0].as_py().replace("]", "\\]") if role else ""
    return f"[ROLE {name}] ".encode(), b" [/ROLE]"


def _scatter(out: np.ndarray, at: np.ndarray, text: bytes) -> None:
    out[at[:, None] + np.arange(len(text))] = np.frombuffer(text, np.uint8)


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All turns in one buffer: bytes, where each turn starts (and the last ends), start and end of each text."""
    data, source = utf8(texts)
    coded = pc.dictionary_encode(roles)
    role, marks = coded.indices.to_numpy(), [_marks(x) for x in coded.dictionary.to_pylist()]
    head, tail = (np.array([len(m[k]) for m in marks], np.int64)[role] for k in (0, 1))
    lengths = np.diff(source)
    turns = np.concatenate([[0], np.cumsum(head + lengths + tail)])
    begin = turns[:-1] + head
    end = begin + lengths
    out = np.empty(turns[-1], np.uint8)
    for k, (before, after) in enumerate(marks):
        rows = np.flatnonzero(role == k)
        _scatter(out, turns[rows], before)
        _scatter(out, end[rows], after)
    out[np.arange(len(data)) + np.repeat(begin - source[:-1], lengths)] = data
    return out, turns, begin, end


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part = 0
    for batch in batches:
        texts = escape(batch["text"].fill_null(""))
        roles = batch["role"].fill_null("")
        sizes = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))]).astype(np.int64)
        for a, b in slices(sizes, SLICE_BYTES):
            n = b - a
            out, turns, begin, end = assemble(roles.slice(a, n), texts.slice(a, n))
            conv = batch["conv_id"].slice(a, n)
            ids, null = conv.fill_null(0).to_numpy(), conv.is_null().to_numpy(zero_copy_only=False)
            new = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (null[1:] != null[:-1])]))
            cuts = np.append(new, n)
            spoken = np.flatnonzero(pc.equal(roles.slice(a, n), "assistant").to_numpy(zero_copy_only=False))
            base = turns[cuts[np.searchsorted(cuts, spoken, side="right") - 1]]
            lists = pa.array(np.searchsorted(spoken, cuts).astype(np.int32))
            yield pa.record_batch(
                [
                    conv.take(pa.array(new)),
                    batch["turn"].slice(a, n).take(pa.array(new)),
                    pa.array(np.arange(part, part + len(new))),
                    pa.Array.from_buffers(
                        pa.string(), len(new), [None, pa.py_buffer(turns[cuts].astype(np.int32)), pa.py_buffer(out)]
                    ),
                    pa.ListArray.from_arrays(lists, pa.array((begin[spoken] - base).astype(np.int32))),
                    pa.ListArray.from_arrays(lists, pa.array((end[spoken] - base).astype(np.int32))),
                ],
                names=["conv_id", "first_turn", "part", "formatted", "loss_starts", "loss_ends"],
            )
            part += len(new)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Formatted parts of all conversations, with byte ranges of the assistant's texts.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  A null
    text or role is an empty one, null turns come first, equal turns are ordered
    by role and text, repeated rows stay, and rows without conv_id form one
    conversation.
    """
    ship_package(turns.sparkSession)
    order = ["conv_id", "turn", "role", "text"]
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    return rows.repartitionByRange("conv_id", "turn").sortWithinPartitions(*order).mapInArrow(_format, PARTS)


def turns_of(formatted: bytes) -> Iterator[tuple[bytes, bytes]]:
    """Role and text of each turn of a formatted conversation; fails on text that is not of the template."""
    at = 0
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if not found:
            raise ValueError(f"no turn starts at byte {at}")
        at = found.end()
        kind = found.lastgroup
        role = unescape(found["role"]) if kind == "other" else kind.encode()
        yield role, unescape(found[kind])


class _Digest:
    """Running digests of one conversation; holds one part at a time."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.said, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, starts: list[int], ends: list[int]) -> None:
        raw = formatted.encode()
        self.chars += len(formatted)
        for role, text in turns_of(raw):
            self.turns += 1
            self.said.update(role + b"\n" + text + b"\n")
        for a, b in zip(starts, ends, strict=True):
            text = unescape(raw[a:b])
            self.loss_chars += len(text.decode())
            self.loss.update(text)

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.said.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def out(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        return pa.record_batch([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names=names)

    now, done = None, []
    for batch in batches:
        columns = [batch[c] for c in ("conv_id", "formatted", "loss_starts", "loss_ends")]
        for row in range(len(batch)):
            conv_id, formatted, starts, ends = (c[row].as_py() for c in columns)
            if now is None or now.conv_id != conv_id:
                if now:
                    done.append(now.row())
                now = _Digest(conv_id)
            now.add(formatted, starts, ends)
        yield out(done)
        done = []
    yield out([now.row()] if now else [])


def conversation_digests(parts: DataFrame) -> DataFrame:
    """What formatted parts say, per conversation: turns, text under the loss mask, and length.

    A digest runs over a conversation's parts in order, one part in memory at a time.
    """
    ship_package(parts.sparkSession)
    by_conversation = parts.repartition("conv_id").sortWithinPartitions("conv_id", "first_turn", "part")
    return by_conversation.mapInArrow(_digest, DIGESTS)


def format_and_read_back(turns: DataFrame) -> DataFrame:
    """Formats conversations, stores them, and returns digests of what was stored."""
    return conversation_digests(keep(turns.sparkSession, format_conversations(turns), "chat_parts"))
