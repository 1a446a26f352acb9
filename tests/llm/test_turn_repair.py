"""Conversation repair against trying all edits.  All turns are made up."""

import hashlib
import random

import pytest

from weft.llm.turn_repair import NEXT, ROLES, apply_edits, cheapest_edits, repair_conversations, repair_edits, repair_reports


def by_trial(turns):
    """Least cost and string over all edits, found by trying them in order of cost."""
    best = {(0, ""): (0, "")}
    todo = [(0, "", 0, "")]
    while todo:
        cost, audit, at, role = todo.pop()
        if best.get((at, role)) != (cost, audit):
            continue
        steps = [(3, "I", 0, r) for r in NEXT[role] if r in ROLES]
        if at < len(turns):
            t = turns[at]
            steps.append((4, "D", 1, role))
            if t != "-":
                extra = 3 * t.isupper()
                steps += [(extra, "K", 1, r) for r in NEXT[role] if r == t.lower()]
                steps += [(3 + extra, "R", 1, r) for r in NEXT[role] if r in ROLES]
        for price, edit, taken, after in steps:
            new = (cost + price, audit + edit)
            if new[0] <= 4 * len(turns) + 6 and new < best.get((at + taken, after), (10**9, "")):
                best[at + taken, after] = new
                todo.append((*new, at + taken, after))
    return min(best[len(turns), r] for r in ("", "a") if (len(turns), r) in best)


@pytest.mark.parametrize("seed", range(6))
def test_the_cheapest_least_edits_are_found(seed):
    rng = random.Random(seed)
    for _ in range(150):
        turns = "".join(rng.choice(["suaUAx-", "uaua", "xX-u", "ua"][seed % 4]) for _ in range(rng.randint(0, 14)))
        want = by_trial(turns)
        assert cheapest_edits(turns) == want
        for block in (1, 2, 5):
            assert repair_edits(turns, block) == want, (turns, block)


def test_long_conversations_take_work_in_proportion():
    assert repair_edits("ua" * 20_000) == (0, "KK" * 20_000)
    cost, audit = repair_edits("x" * 5001)
    assert (cost, len(audit)) == (4 + 3 * 5000, 5001)


def test_edits_give_sound_roles():
    turns = iter([("user", "a."), ("user", "b."), ("robot", "c."), ("user", "d.")])
    assert list(apply_edits(turns, "KIKRD")) == [("user", "a."), ("assistant", ""), ("user", "b."), ("assistant", "c.")]


def test_reports_of_odd_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
        (2, 5, "user", "So"), (2, 5, "user", "So"), (2, 9, "assistant", " \n"),
        (3, None, None, None), (None, 1, "user", "x."),
    ]
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn int, role string, text string, place int")
    ids = spark.createDataFrame([(1,), (4,), (4,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair_reports(repair_conversations(turns, ids)).collect()}
    sha = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.", "user:Hi.", "assistant:Hello!")),
        2: (3, 1, 1, 1, 1, 12, "DDD", sha()),
        3: (0, 1, 0, 0, 0, 4, "D", sha()),
        4: (0, 0, 0, 0, 0, 0, "", sha()),
        None: (0, 0, 0, 0, 0, 3, "KI", sha("user:x.", "assistant:")),
    }
    assert repair_reports(repair_conversations(turns.limit(0))).collect() == []


def test_a_conversation_longer_than_memory_comes_back_whole(spark):
    turns = spark.range(20_000).selectExpr(
        "7L AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role", "concat(repeat('long text ', 100), id, '.') AS text"
    )
    repaired = repair_conversations(turns)
    assert repaired.where("place > 0").count() == 20_000
    report = repaired.where("place = 0").first()
    assert (report.cost, report.audit) == (0, "K" * 20_000)
