"""Packing documents into training sequences of equal length and similar cost.

Attention within a document costs a part in proportion to its length and a part
that grows with the square.  Documents are cut to sequences at most, then, the
longest first, each goes to the cheapest sequence that still has room, so no
sequence holds many of the dear ones.  Where none has room, the document is cut
and fills what is left.

The sequences opened have exactly as much room as there are tokens: all are
full, except that the last documents of a task go to sequences of a power of two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.arrays import slices, utf8
from weft.llm.token_files import tokenizer_path
from weft.llm.tokens import word_tokenizer
from weft.session import read_table, ship_package

LENGTH = 2048
#: Length at which attention costs as much as everything else.
EVEN = 4096
#: Tokens packed together, unless one document has more.
HELD = 1 << 20
#: Bytes of text encoded at a time.
SLICE_BYTES = 1 << 21

SEQUENCES = (
    "sequence_id long, ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, offset: long, doc_tokens: long>>"
)
_PIECE = pa.struct([(c, pa.int64()) for c in ("doc_id", "start", "length", "offset", "doc_tokens")])


def cost(length: np.ndarray | int) -> np.ndarray | float:
    return length + length * length / EVEN


def rooms(tokens: int, length: int, last: bool) -> np.ndarray:
    """Sequences for ``tokens`` without padding: full ones, and if no more tokens come, powers of two for the rest."""
    full, rest = divmod(tokens, length)
    small = [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1] if last else []
    return np.array([length] * full + small, np.int64)


def assign(lengths: np.ndarray, room: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Places documents: (sequence, its offset, document, first token, number of tokens) of each piece.

    Documents that find all sequences full stay out, in part or whole.
    """
    length, left, spent = int(room.max(initial=0)), room.copy(), np.zeros(len(room))
    placed = []

    def put(place: int, document: int, start: int, n: int) -> None:
        placed.append((place, int(room[place] - left[place]), document, start, n))
        left[place] -= n
        spent[place] = spent[place] + cost(n) if left[place] else np.inf

    starts = np.zeros(len(lengths), np.int64)
    full = 0  # whole sequences of long documents come first, so that these are never spread thin
    for document in np.flatnonzero(lengths >= max(1, length)):
        while lengths[document] - starts[document] >= length and full < len(room) and room[full] == length:
            put(full, document, int(starts[document]), length)
            starts[document] += length
            full += 1
    for document in np.argsort(starts - lengths, kind="stable"):
        start, n = int(starts[document]), int(lengths[document] - starts[document])
        while n:
            place = int(np.where(left >= n, spent, np.inf).argmin()) if len(left) else 0
            if not len(left) or left[place] < n:
                place = int(left.argmax()) if len(left) else 0
                if not len(left) or not left[place]:
                    return placed
            size = min(n, int(left[place]))
            put(place, document, start, size)
            start, n = start + size, n - size
    return placed


class _Packer:
    """Documents that wait for a sequence."""

    def __init__(self, length: int, task: int):
        self.length, self.number = length, task << 33
        self.parts: list[tuple[int | None, int, int, np.ndarray]] = []  # doc_id, first token, tokens of the document, ids
        self.held = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.parts.append((doc_id, 0, len(ids), ids))
        self.held += len(ids)

    def pack(self, last: bool) -> Iterator[pa.RecordBatch]:
        room = rooms(self.held, self.length, last)
        pieces = assign(np.array([len(p[3]) for p in self.parts], np.int64), room)
        taken = np.zeros(len(self.parts), np.int64)
        ids, rows = np.zeros(room.sum(), "<u4"), [[] for _ in room]
        begin = np.cumsum(room) - room
        for sequence, offset, k, start, n in pieces:
            doc_id, before, whole, own = self.parts[k]
            ids[begin[sequence] + offset :][:n] = own[start : start + n]
            rows[sequence].append({"doc_id": doc_id, "start": before + start, "length": n, "offset": offset, "doc_tokens": whole})
            taken[k] = start + n
        if len(room):
            numbers = pa.array(np.arange(self.number, self.number + len(room)))
            columns = [numbers, pa.array([ids[a : a + n].tobytes() for a, n in zip(begin, room, strict=True)], pa.binary()), pa.array(rows, pa.list_(_PIECE))]
            yield pa.record_batch(columns, names=["sequence_id", "ids", "pieces"])
        self.number += len(room)
        left = zip(self.parts, taken.tolist(), strict=True)
        self.parts = [(d, before + t, whole, own[t:]) for (d, before, whole, own), t in left if t < len(own)]
        self.held -= int(room.sum())


def _pack(tokenizer: str, end_id: int, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = word_tokenizer(tokenizer), _Packer(length, TaskContext.get().partitionId())
        for batch in batches:
            _, offsets = utf8(batch["text"])
            for a, b in slices(offsets, SLICE_BYTES):
                found = encoder.encode(batch["text"].slice(a, b - a))
                for k, doc_id in enumerate(batch["doc_id"].slice(a, b - a).to_pylist()):
                    packer.add(doc_id, np.append(found.ids[found.first[k] : found.first[k + 1]], np.uint32(end_id)))
                    if packer.held >= HELD:
                        yield from packer.pack(last=False)
        yield from packer.pack(last=True)

    return run


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int = LENGTH) -> DataFrame:
    """Training sequences of ``length`` tokens (a power of two), without padding.

    Each row is a sequence: its ids as little-endian unsigned 32-bit integers, and the
    pieces of documents in it (``start``: ids of the document before the piece,
    ``offset``: ids of the sequence before it).  Every document ends with ``end_id``.
    Null and empty texts have that id alone; repeated rows and null ids are packed
    like others; other columns are ignored; an empty table gives no sequence.
    """
    if length & (length - 1):
        raise ValueError("the length of a sequence must be a power of two")
    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_pack(tokenizer, end_id, length), SEQUENCES)


def pieces(sequences: DataFrame) -> DataFrame:
    """One row per piece, with the checksum of its ids as stored in the sequence."""
    checksum = "crc32(substring(ids, CAST(4 * p.offset + 1 AS INT), CAST(4 * p.length AS INT)))"
    rows = sequences.selectExpr(
        "sequence_id",
        f"inline(transform(pieces, p -> struct(p.doc_id, p.start, p.length, {checksum} AS ids_crc32, p.doc_tokens, p.offset)))",
    )
    return rows.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of all documents lies in sequences of 2048 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    return pieces(pack_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=1))
