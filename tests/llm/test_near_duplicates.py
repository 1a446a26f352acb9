"""The similarity join against a comparison of all pairs."""

import random
import re
import tracemalloc

import pyarrow as pa

from weft.llm.components import connected_components
from weft.llm.near_duplicates import _different_sets, keep_one_of_each, near_duplicates, shingle_sets


def brute_force(rows):
    sets = []
    for _, text in rows:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")) if w]
        sets.append({tuple(words[k : k + 5]) for k in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()})
    part = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and part[i] != part[j]:
                part = [part[j] if p == part[i] else p for p in part]
    least = {}
    for p, (doc_id, _) in zip(part, rows, strict=True):
        least[p] = min(least.get(p, doc_id), doc_id)
    return sorted((i, len(s), least[p]) for (i, _), s, p in zip(rows, sets, part, strict=True))


def made_up_documents():
    draw = random.Random(4)
    word = lambda: f"w{draw.randrange(400)}"
    shared = " ".join(word() for _ in range(30))
    rows = []
    for _ in range(12):  # families of edited copies, some with a passage that all families share
        words = [word() for _ in range(draw.randrange(6, 120))]
        for _ in range(draw.randrange(1, 9)):
            copy = [word() if draw.random() < 0.02 else w for w in words]
            rows.append(" ".join(copy) + (" " + shared if draw.random() < 0.3 else ""))
    rows += ["", None, " \t\n", "one", "ONE", "one two three four", "one two three four five", shared, shared, "É é", "é É"]
    return list(enumerate(rows))


def test_components_equal_those_of_all_pairs(spark):
    rows = made_up_documents()
    got = near_duplicates(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, size string")).collect()
    assert sorted(map(tuple, got)) == brute_force(rows)


def test_one_of_each_component_stays_with_its_columns(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, _id int")
    kept = keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, _, c in brute_force(rows)})


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_long_chain_is_one_component(spark):
    edges = [(k, k + 1) for k in range(60)] + [(100, 101)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert got == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_shingling_a_batch_takes_little_memory():
    texts = pa.array([" ".join(f"w{i}x{k}" for i in range(200)) for k in range(3000)])
    tracemalloc.start()
    try:
        n = sum(len(s) for s in shingle_sets(texts, 5))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n == 3000 * 196 and peak < 20_000_000


def test_shingles_leave_a_worker_in_small_parts():
    """Large parts, with the copies made while packing them, would fill the memory of Python workers."""
    texts = pa.array([" ".join(f"{k}.{n}" for n in range(10_000)) for k in range(40)])
    parts = [sum(map(len, sets.values())) for sets in _different_sets(texts, 5)]
    assert sum(parts) == 40 * 9_996 and max(parts) < 300_000
