"""Repair of conversations with missing, broken or misattributed turns.

A conversation is sound if its roles are: an optional system turn, then user and
assistant in turns.  Each turn can be kept, given another role or deleted, and
empty turns can be inserted.  The cheapest edits are a shortest path through a
lattice whose nodes are (turns passed, role before); two searches, one from each
end, meet in the middle.  All crossings of the least cost are compared, and the
one whose edits spell the least string wins, so equal input gives equal repairs.

Long conversations are searched block by block: for each role that may stand at
a block's edge the best edits up to there are kept, so the work grows with the
number of turns.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from math import inf
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.session import ship_package

#: Initials of the roles that may follow each role; "" is the start.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
#: Where a conversation may end.
DONE = ("", "a")
#: Roles that edits can give.
ROLES = {"u": "user", "a": "assistant"}
DELETE, REROLE, INSERT, CUT_SHORT = 4, 3, 3, 3

#: Turns searched at once.
BLOCK = 128
#: No role at a block's edge is worth more than this many points over another.
MOST_APART = 7
#: Bytes of a conversation kept in memory; longer ones wait in a scratch file of the task.
IN_MEMORY = 1 << 23

BLANKS = " \t\n\r\v\f"
REPAIRED = "conv_id long, place long, role string, text string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"

_INSERTS = [(before, "I", INSERT, after) for before, roles in NEXT.items() for after in roles if after in ROLES]


@lru_cache
def _edits(turn: str) -> list[tuple[str, str, int, str]]:
    """Edits of one turn: role before, initial, cost, role after.

    ``turn`` is its role's initial (x for other roles), in upper case if its text
    is cut short, or - if it must go.
    """
    found = [(role, "D", DELETE, role) for role in NEXT]
    if turn != "-":
        extra = CUT_SHORT if turn.isupper() else 0
        for before, roles in NEXT.items():
            found += [(before, "K", extra, after) for after in roles if after == turn.lower()]
            found += [(before, "R", REROLE + extra, after) for after in roles if after in ROLES]
    return found


@lru_cache(maxsize=50_000)
def cheapest_edits(turns: str, start: str = "", ends: tuple[str, ...] = DONE, last: bool = True) -> tuple[int, str] | None:
    """Least cost, and of the edits that cost so much those that spell the least string.

    ``turns`` holds a letter for each turn, as in ``_edits``.  Turns are inserted
    before one of these, and after them only if no others follow (``last``).
    """
    n = len(turns)
    found = [{(0, start): (0, "")}, {(n, end): (0, "") for end in ends}]
    heaps = [[(0, 0, "", start)], [(0, 0, "", end) for end in ends]]
    least = inf
    while all(heaps) and heaps[0][0][0] + heaps[1][0][0] <= least:
        back = heaps[1][0] < heaps[0][0]
        own, other = found[back], found[not back]
        cost, passed, audit, role = heappop(heaps[back])
        at = n - passed if back else passed
        if own[at, role] != (cost, audit):
            continue
        steps = [(0, s) for s in _INSERTS] if at < n or last else []
        if passed < n:
            steps += [(1, s) for s in _edits(turns[at - 1 if back else at])]
        for taken, (before, edit, price, after) in steps:
            here, there = (after, before) if back else (before, after)
            if here != role:
                continue
            node = (at - taken if back else at + taken, there)
            new = (cost + price, edit + audit if back else audit + edit)
            if node not in own or new < own[node]:
                own[node] = new
                heappush(heaps[back], (new[0], passed + taken, new[1], there))
                if node in other:
                    least = min(least, new[0] + other[node][0])
    return min(
        ((cost + found[1][node][0], audit + found[1][node][1]) for node, (cost, audit) in found[0].items() if node in found[1]),
        default=None,
    )


def repair_edits(turns: str, block: int = BLOCK) -> tuple[int, str]:
    """``cheapest_edits`` of a conversation of any length.

    Edits up to a block's edge end with one of a turn there, so none of them starts
    with another: ``order``, their place in string order, decides between paths.
    """
    paths = {"": (0, 0, None)}  # role at the edge: cost, order, and the edits as a chain of blocks
    for at in range(0, len(turns), block):
        part, last = turns[at : at + block], at + block >= len(turns)
        options = []
        for before, (cost, order, edits) in paths.items():
            for ends in [DONE] if last else [(role,) for role in NEXT]:
                found = cheapest_edits(part, before, ends, last)
                if found:
                    options.append((cost + found[0], order, found[1], ends[0], edits))
        options.sort(key=lambda x: x[:3])
        best = {}
        for option in options:
            best.setdefault(option[3], option)
        near = sorted((x for x in best.values() if x[0] <= options[0][0] + MOST_APART), key=lambda x: x[1:3])
        paths = {role: (cost, k, (edits, audit)) for k, (cost, _, audit, role, edits) in enumerate(near)}
    cost, _, edits = min(paths.values(), key=lambda x: x[:2])
    parts = []
    while edits:
        edits, audit = edits
        parts.append(audit)
    return cost, "".join(reversed(parts))


def apply_edits(turns: Iterator[tuple[str, str]], audit: str) -> Iterator[tuple[str, str]]:
    """Role and text of each repaired turn."""
    before = ""
    for edit in audit:
        role, text = next(turns) if edit != "I" else ("", "")
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES["a" if before == "u" else "u"]
        before = role[0]
        yield role, text


class _Conversation:
    """One conversation's turns as they arrive, and what is wrong with them."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.role = conv_id, bytearray(), None
        self.first, self.last, self.distinct = None, None, 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.seen: set[bytes] = set()
        self.rows = SpooledTemporaryFile(IN_MEMORY)

    def add(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.distinct = turn, self.distinct + 1
        if self.role is not None and self.role[:1] + role[:1] not in ("su", "ua", "au"):
            self.faults["illegal"] += 1
        self.role = role
        name = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        said, code = text.rstrip(BLANKS), role[:1] if role[:1] in ("s", "u", "a") else "x"
        if not said:
            fault, code = "blank", "-"
        elif name in self.seen:
            fault, code = "duplicate", "-"
        else:
            fault = None if said[-1] in ".!?" else "truncated"
            code = code.upper() if fault else code
        if fault:
            self.faults[fault] += 1
        self.seen.add(name)
        self.turns += code.encode()
        pickle.dump((role, text), self.rows)

    def repaired(self) -> Iterator[tuple]:
        cost, audit = repair_edits(self.turns.decode())
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        yield self.conv_id, 0, None, None, gaps, *self.faults.values(), cost, audit
        self.rows.seek(0)
        rows = (pickle.load(self.rows) for _ in self.turns)
        for place, (role, text) in enumerate(apply_edits(rows, audit), 1):
            yield self.conv_id, place, role, text, *[None] * 7
        self.rows.close()


def _repair(schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done, size = None, [], 0

        def rows() -> Iterator[tuple]:
            nonlocal now
            for batch in batches:
                columns = [batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "real")]
                for conv_id, turn, role, text, real in zip(*columns, strict=True):
                    if now is None or now.conv_id != conv_id:
                        if now:
                            yield from now.repaired()
                        now = _Conversation(conv_id)
                    if real:
                        now.add(turn, role or "", text or "")
            if now:
                yield from now.repaired()

        for row in rows():
            done.append(row)
            size += 100 + len(row[3] or "")
            if size > IN_MEMORY:
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in done], schema)
                done, size = [], 0
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in done], schema)

    return run


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Repaired turns of all conversations, and a report on each.

    ``turns`` has conv_id, turn, role and text.  Row 0 of a conversation (``place``)
    is the report: gaps in the turn numbers, turns that are blank, said before or cut
    short (the first that applies), neighbours whose roles do not follow each other,
    and the cost and initials of the edits (Keep, Rerole, Delete, Insert).  Its
    repaired turns follow from place 1.

    Turns are read by number, null ones first, equal ones by role and text.  Null
    roles and texts are empty; a null conv_id is a conversation too; repeated rows
    are duplicates; other columns are ignored.  Conversations named only in
    ``conversations`` (conv_id) have an empty report.

    Texts of one conversation pass through one task, which keeps 100 bytes a turn in memory.
    """
    ship_package(turns.sparkSession)
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text", F.lit(True).alias("real"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long")).distinct()
        rows = rows.union(ids.selectExpr("conv_id", "CAST(NULL AS LONG)", "CAST(NULL AS STRING)", "CAST(NULL AS STRING)", "false"))
    types = {"long": pa.int64(), "string": pa.string()}
    schema = pa.schema([(c.split()[0], types[c.split()[1]]) for c in REPAIRED.split(", ")])
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "real", "turn", "role", "text")
    return ordered.mapInArrow(_repair(schema), REPAIRED)


DIGESTS = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in DIGESTS.split(", ")]
    report, digest = None, None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["place"] == 0:
                if report:
                    done.append({**report, "repaired_sha256": digest.hexdigest()})
                report, digest = {c: row[c] for c in names[:-1]}, hashlib.sha256()
            else:
                digest.update(f"{chr(10) if row['place'] > 1 else ''}{row['role']}:{row['text']}".encode())
        yield from _reports(done, names)
    yield from _reports([{**report, "repaired_sha256": digest.hexdigest()}] if report else [], names)


def _reports(rows: list[dict], names: list[str]) -> Iterator[pa.RecordBatch]:
    if rows:
        schema = pa.schema([(c, pa.string() if c in ("audit", "repaired_sha256") else pa.int64()) for c in names])
        yield pa.RecordBatch.from_pylist(rows, schema)


def repair_reports(repaired: DataFrame) -> DataFrame:
    """The report of each conversation with a digest of its repaired turns (``role:text`` lines).

    ``repaired`` comes straight from ``repair_conversations``, conversation by conversation.
    """
    return repaired.mapInArrow(_digest, DIGESTS)
