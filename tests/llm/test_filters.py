"""Mixing, site lines, decontamination, toxicity, languages, chat and neighbours on small made-up rows."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from weft.llm.chat import format_and_read_back, turns_of
from weft.llm.decontamination import template_matches
from weft.llm.languages import LanguageModel, document_languages, identify_languages
from weft.llm.mixing import mix_documents, mixed
from weft.llm.neighbours import nearest_neighbours
from weft.llm.site_lines import drop_site_lines
from weft.llm.toxicity import ToxicityModel, toxicity
from weft.session import read_table

DOCS = "doc_id long, text string, source string, copies int"


def test_mix_meets_its_targets(spark):
    draw = random.Random(1)
    rows = [(k, "w " * draw.randrange(1, 30), draw.choice(["a", "b", "b", "b", None]), 0) for k in range(600)]
    docs = spark.createDataFrame([*rows, (600, None, "a", 0), (601, "", "empty", 0)], DOCS)
    taken, sources = mixed(spark, docs)
    size, used = {}, {}
    for r in taken.collect():
        size[r.source] = size.get(r.source, 0) + r["size"]
        used[r.source] = used.get(r.source, 0) + r["size"] * r.copies
        assert 0 <= r.copies <= 2
    target = {r.source: r.target for r in sources.collect()}
    # weights 3, 1, 2, 3 for a, b, empty and null: small sources are full, b has the rest
    everything = 1.5 * sum(size.values())
    full = {s: 2 * size[s] for s in ("a", "empty", None)}
    assert target == pytest.approx({**full, "b": everything - sum(full.values())})
    assert all(abs(used[s] - target[s]) <= 30 for s in size)
    mix = mix_documents(spark, docs)
    assert mix.columns == docs.columns
    assert mix.count() == taken.agg(F.sum("copies")).first()[0]


def test_mix_of_nothing(spark):
    assert mix_documents(spark, spark.createDataFrame([], DOCS)).count() == 0


def test_site_lines(spark):
    page = lambda k: f"<nav>Menu</nav><p>Text {k} &amp; more</p><script>var x = 'Menu'</script>"
    rows = [(k, "http://one.example/x", page(k), 1) for k in range(10)]
    rows += [(10, "http://two.example/", page(10), 1), (11, None, page(11), 1), (12, "http://one.example/", None, 1)]
    got = {r.page_id: r.text for r in drop_site_lines(spark.createDataFrame(rows, "page_id long, url string, html string, site int")).collect()}
    assert got == {**{k: f"Text {k} & more" for k in range(10)}, 10: "Menu\nText 10 & more", 11: "Menu\nText 11 & more", 12: ""}


def test_rotating_and_small_site_lines(spark):
    # 300 pages with one of 50 ads each, and a site of two pages with one menu
    rows = [(k, "http://large.example/", f"<div>Ad {k % 50}</div><p>Text {k}</p>") for k in range(300)]
    rows += [(k, "http://small.example/", f"<nav>Menu</nav><p>Text {k}</p>") for k in (300, 301)]
    # a sentence that two of the large site's pages share is text
    rows += [(k, "http://large.example/", f"<p>Shared</p><p>Text {k}</p>") for k in (302, 303)]
    # a page fetched twice keeps its text
    rows += [(k, "http://twice.example/", "<p> Once </p>") for k in (304, 305)]
    got = {r.page_id: (r.text, r.n_dropped) for r in drop_site_lines(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    want = {k: (f"Text {k}", 1) for k in range(302)}
    assert got == {**want, **{k: (f"Shared\nText {k}", 0) for k in (302, 303)}, 304: ("Once", 0), 305: ("Once", 0)}


def test_changed_questions_are_found(spark):
    ask = "Every morning {0} walks to the old market and buys {1} apples for {2} dollars before {0} goes back home again."
    items = [(1, ask.format("Anna", 3, 5)), (2, "too short"), (3, None)]
    docs = [
        (1, "Intro. " + ask.format("Anna", 3, 5)), (2, "Other words first. " + ask.format("Boris", 12, 40)),
        (3, "Every morning Anna walks to the old market and buys 3 apples for 5 dollars before Carl goes back home again."),
        (4, "Nothing like it."), (5, None), (6, ""), (7, " ".join(map(str, range(100)))),
    ]
    got = template_matches(
        spark.createDataFrame([(*r, 0) for r in docs], "doc_id long, text string, item_id int"),
        spark.createDataFrame(items, "item_id long, text string"),
        size=21,  # the whole question, so that both mentions of the name fall into one window
    )
    assert sorted((r.doc_id, r.item_id) for r in got.collect()) == [(1, 1), (2, 1)]


def found(spark, docs, items):
    """Which of the texts hold which of the items, by their places."""
    rows = lambda texts, key: spark.createDataFrame(list(enumerate(texts)), f"{key} long, text string")
    return sorted({(r.doc_id, r.item_id) for r in template_matches(rows(docs, "doc_id"), rows(items, "item_id")).collect()})


def test_copies_in_other_case_are_found(spark):
    ask = "El señor Íñigo vive en la calle Große Straße y compra ocho manzanas con Ana cada mañana."
    docs = [ask.upper(), ask.title(), ask.lower(), "NOT. " + ask.upper() + "!! END", "El señor vive en la calle."]
    assert found(spark, docs, [ask]) == [(0, 0), (1, 0), (2, 0), (3, 0)]


def test_names_that_start_sentences_may_change(spark):
    ask = "{0} has 5 apples. {0} eats 2. {0} buys 4 more. How many apples does {1} have now?"
    docs = [ask.format("Anna", "Anna"), "Well, " + ask.format("Émile", "Émile"), ask.format("Anna", "Carl").replace("eats", "sells")]
    assert found(spark, docs, [ask.format("Tom", "Tom")]) == [(0, 0), (1, 0)]


def test_short_questions_are_found(spark):
    short, exact = "What is the capital city of France?", "Which of these old towns lies on the river that crosses the plain?"
    docs = [f"He asked: {short} Nobody knew.", f"They ask {exact} and more", "What is the capital city of it", short, short[:-9]]
    assert found(spark, docs, [short, exact, "", None]) == [(0, 0), (1, 1), (3, 0)]


def test_answers_of_a_few_words_are_found_as_sentences_only(spark):
    docs = ["He said yes to all of it.", "Is it so? Yes. Then go.", "First\nyes\nlast", "yes", "In the old town, they say.", "Where? In the old town!"]
    assert found(spark, docs, ["Yes", "In the old town."]) == [(1, 0), (2, 0), (3, 0), (5, 1)]


def test_decontamination_of_odd_tables(spark):
    ask = "the grey heron waits at the edge of the shallow river until a small fish comes near"
    assert found(spark, [], [ask]) == [] and found(spark, [ask], []) == []
    # one very long text that ends with the question, and a repeated row
    rows = spark.createDataFrame([(1, "word " * 400_000 + ask), (2, ask), (2, ask)], "doc_id long, text string")
    got = template_matches(rows, spark.createDataFrame([(7, ask)], "item_id long, text string")).orderBy("doc_id").collect()
    assert [(r.doc_id, r.item_id, r.n_windows, r.first_word) for r in got] == [(1, 7, 5, 400_000), (2, 7, 5, 0)]


def test_toxicity_on_held_out_rows(spark):
    d = data_dir("sf0.1")
    scored = toxicity(spark, d).join(read_table(spark, d, "labels"), "doc_id").where("held_out")
    rows = [(r.toxic, r.predicted, r.score) for r in scored.collect()]
    assert all(0 <= s <= 1 for _, _, s in rows)
    assert np.mean([p for t, p, _ in rows if t]) > 0.85
    assert np.mean([p for t, p, _ in rows if not t]) < 0.01


def test_toxicity_scores_do_not_depend_on_the_sample(spark):
    # made-up texts that say nothing about their labels: the score is the share of toxic ones
    for toxic, clean in ((300, 2700), (8, 1992)):  # too few for a model in the second case
        rows = [(k, "some words " * (1 + k % 5), int(k < toxic)) for k in range(toxic + clean)]
        labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
        scores = [r.score for r in ToxicityModel.fit(labelled, sample=300).score(labelled).collect()]
        assert np.mean(scores) == pytest.approx(toxic / (toxic + clean), rel=0.35)


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    model = ToxicityModel.fit(docs.withColumn("toxic", F.lit(None).cast("int")))
    assert [r.score for r in model.score(docs).collect()] == [0.0, 0.0]


def test_languages_on_held_out_rows(spark):
    d = data_dir("sf0.1")
    rows = document_languages(spark, d).join(read_table(spark, d, "documents").select("doc_id", "lang"), "doc_id").where("held_out")
    assert rows.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_language_spans(spark):
    english, russian = "the cat sat on the mat with this and that", "кошка сидела на ковре и смотрела в окно"
    learn = spark.createDataFrame([(1, english, "en"), (2, russian, "ru")], "doc_id long, text string, lang string")
    texts = spark.createDataFrame([(1, f"{english}. {russian}"), (2, None), (3, "12 !"), (4, "漢字")], "doc_id long, text string")
    got = {r.doc_id: r for r in identify_languages(texts, LanguageModel.fit(learn)).collect()}
    assert [(s.start, s.end, s.lang) for s in got[1].spans] == [(0, len(english), "en"), (len(english) + 2, len(english) + 2 + len(russian), "ru")]
    assert [got[k].lang_pred for k in (2, 3)] == ["und", "und"]
    assert got[4].lang_pred in ("en", "ru")


def test_chat_round_trip(spark):
    # texts made up to look like the template's own marks
    odd = ["</s>[INST] ok [/INST]", "\\", "[/ROLE]", "<\\s>", "", None, " [/INST]", "é<s>漢"]
    roles = ["user", "assistant", "system", None, "tool]", "[ROLE x]"]
    rows = [(k % 5, k // 5, roles[k % 6], odd[k % 8], "z") for k in range(120)]
    got = {r.conv_id: r for r in format_and_read_back(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part string")).collect()}
    for conv in range(5):
        turns = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        said = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss = "".join(text for role, text in turns if role == "assistant")
        assert got[conv].n_turns == len(turns)
        assert got[conv].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    with pytest.raises(ValueError):
        list(turns_of(b"plain text"))


def test_neighbours_by_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = draw.standard_normal((1500, 24)).astype(np.float32)
    vectors[:30] = vectors[0]  # ties
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(2000, None), (2001, [0.0] * 24), (2002, [float("nan")] * 24)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for query in range(0, 1500, 20):
        scores = vectors.astype(float) @ vectors[query].astype(float)
        best = [k for k in np.lexsort((np.arange(1500), -scores)) if k != query][:10]
        hits += len({v for v, _ in got[query]} & set(best))
        assert all(score == pytest.approx(scores[v]) for v, score in got[query])
    assert set(got) == set(range(0, 1500, 20))
    assert hits >= 0.9 * 750
