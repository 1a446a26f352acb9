"""The stages of the corpus pipeline, each on what the one before it kept."""

import os
import random

import pytest

from corpus_pipeline import STAGES, run

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def tables(spark, out_dir):
    """Made-up documents: 400 plain ones, 80 rude ones, copies and near copies, benchmark leaks, and odd rows."""
    rng = random.Random(3)
    words = ["".join(rng.choice(["ka", "mi", "lo", "ter", "vun", "sa", "pe"]) for _ in range(3)) for _ in range(400)]

    def text(n=70):
        return " ".join(rng.choices(words, k=n)) + "."

    docs = {i: text() for i in range(400)}
    rude = range(1000, 1080)
    for i in rude:
        docs[i] = f"{text(15)} You are a zonko and your friends are blarpers, you zonko! {text(15)}"
    original = docs[0].split()
    for i in range(2000, 2005):
        docs[i] = docs[0]
        docs[i + 100] = " ".join([*original[:-2], f"other{i}", "end."])
    asked = [text(30) for _ in range(5)]
    for i, question in enumerate(asked):
        docs[3000 + i] = f"{text(40)} {question} {text(40)}"
    docs |= {4000: None, 4001: ""}
    rows = [(i, t, "en", ["web", "books", None][i % 3], len(t or "")) for i, t in docs.items()]
    labels = [(i, 1, int(i in rude)) for i in docs if i < 2000]
    for name, data, schema in [("documents", rows, COLUMNS), ("labels", labels, "doc_id long, quality int, toxic int"),
                               ("benchmark", list(enumerate(asked)), "item_id long, text string")]:
        spark.createDataFrame(data, schema).write.parquet(os.path.join(out_dir, name + ".parquet"))
    return out_dir


def test_every_stage_takes_effect(spark, tables):
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    kept = []
    for i, (_, stage) in enumerate(STAGES[:3]):
        result = stage(spark, docs, tables)
        assert result.columns == docs.columns
        path = os.path.join(tables, f"stage{i}")
        result.write.parquet(path)
        docs = spark.read.parquet(path)
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    polite, different, clean = kept
    family = {0, *range(2000, 2005), *range(2100, 2105)}
    leaks, plain = set(range(3000, 3005)), set(range(1, 400))
    assert not polite & set(range(1000, 1080)) and polite >= plain | family | leaks
    assert len(different & family) == 1 and different >= plain | leaks
    assert not clean & leaks and clean >= plain
    assert clean == different - leaks

    records = run(spark, tables).orderBy("start").collect()
    assert {r.doc_id for r in records} <= clean
    start = 0
    for r in records:
        assert r.start == start and r.n_tokens > 0
        start += r.n_tokens
    assert start > 0
