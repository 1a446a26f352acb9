"""Term rules, document ids, dates and printed statistics on small inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from weft.functions.dates import elapsed_seconds, utc_instant
from weft.functions.ids import doc_id_from_trec_id
from weft.functions.terms import is_kept_term, terms
from weft.operators import docs as D
from weft.operators import stats as S
from weft.operators import text as T


def test_terms_follow_the_word_rules(spark):
    text = ("The Cafe's face: 3.14, 1,000 and 1.2.3 at www.Example.com; e-mail bob@x.org "
            "foo_bar 0xFF R2D2 Über über")
    got = spark.createDataFrame([(text,)], "t string").select(terms(F.col("t")).alias("a")).first()["a"]
    assert got == ["cafe's", "1.2.3", "www.example.com", "mail", "bob", "x.org", "foo_bar",
                   "r2d2", "über", "über"]


def test_number_like_words_are_dropped(spark):
    tokens = ["123", "1,000", "3.14", "0xff", "1e5", "face", "de", "0x", "0xg", "1.2.3", "a.5",
              "-5", "r2d2", "___", "the"]
    df = spark.createDataFrame([(t,) for t in tokens], "t string")
    kept = [r["t"] for r in df.where(is_kept_term(F.col("t"))).collect()]
    assert kept == ["0x", "0xg", "1.2.3", "a.5", "-5", "r2d2"]


def test_long_tokens_are_dropped_but_do_not_break_the_regex(spark):
    text = "x" * 200000 + " short " + "y" * 256 + " " + "z" * 255
    got = spark.createDataFrame([(text,)], "t string").select(terms(F.col("t")).alias("a")).first()["a"]
    assert got == ["short", "z" * 255]


def test_doc_ids_keep_leading_zeros(spark):
    df = spark.createDataFrame(
        [("crawl09-en0040-54-00000",), ("crawl09-de0001-02-00003",), ("no-digits",)], "t string"
    )
    got = [r[0] for r in df.select(doc_id_from_trec_id(F.col("t"))).collect()]
    assert got == ["00405400000", "0900010200003", ""]


def test_archive_dates_are_instants(spark):
    df = spark.createDataFrame(
        [("2009-01-05T10:00:00-0800", "2009-01-05T18:00:01Z"),
         ("2008-8-8T8:08:08Z", "2008-08-09T08:08:09Z"),
         ("2009-02-30T00:00:00Z", "2009-03-01T00:00:00Z")],
        "a string, b string",
    )
    rows = df.select(utc_instant(F.col("a")).alias("a"), utc_instant(F.col("b")).alias("b")) \
        .select("a", "b", elapsed_seconds(F.col("a"), F.col("b")).alias("s")).collect()
    assert rows[0]["a"] == dt.datetime(2009, 1, 5, 18, 0, 0) and rows[0]["s"] == 1
    assert rows[1]["s"] == 86401
    assert rows[2]["a"] is None


@pytest.mark.parametrize(
    "values,expected",
    [
        ([2, 4, 4, 4, 5, 5, 7, 9], {"Min": 2, "Max": 9, "Ave": 5, "Std": 2}),
        ([-3, -2, -1], {"Min": -3, "Max": -1, "Ave": -2, "Std": 0.8165}),
        ([1000000001, 1000000002, 1000000003],
         {"Min": 1000000001, "Max": 1000000003, "Ave": 1000000002, "Std": 0.8165}),
        ([0.125], {"Min": 0.125, "Max": 0.125, "Ave": 0.12, "Std": 0}),
        ([2.675], {"Min": 2.675, "Max": 2.675, "Ave": 2.67, "Std": 0}),
    ],
)
def test_printed_statistics(spark, values, expected):
    df = spark.createDataFrame([(float(v),) for v in values], "value double")
    got = {r["stat"]: r["value"] for r in S.summary_stats(df).collect()}
    assert got == pytest.approx(expected)


def test_merged_partials_equal_the_whole(spark):
    rows = [("a", 1e9 + i * 0.5) for i in range(50)] + [("b", -3.0 + i) for i in range(7)] + [("c", 12.5)]
    df = spark.createDataFrame(rows, "file string, value double")
    whole = {r["stat"]: r["value"] for r in S.summary_stats(df.select("value")).collect()}
    merged = {r["stat"]: r["value"] for r in S.summary_rows(S.merge_partials(S.partial_stats(df))).collect()}
    assert merged == pytest.approx(whole)


def test_files_with_a_bad_line_are_rejected(spark):
    # Invented series; "n/a", "1,5" and "NaN" are deliberately bad lines.
    lines = spark.createDataFrame(
        [("good", 1, " 1.5 "), ("good", 2, "2."), ("good", 3, "-.5e1"),
         ("bad", 1, "1"), ("bad", 2, "n/a"), ("bad", 3, "1,5"), ("nan", 1, "NaN")],
        "file string, line_no bigint, line string",
    )
    values = S.number_series(lines).orderBy("line_no").collect()
    assert [(r["file"], r["value"]) for r in values] == [("good", 1.5), ("good", 2.0), ("good", -5.0)]
    rejected = {r["file"]: r["first_bad_line_no"] for r in S.rejected_files(lines).collect()}
    assert rejected == {"bad": 2, "nan": 1}


def test_two_stored_documents(spark):
    docs = spark.createDataFrame(
        [("1", "http://one.example", "maple search"), ("2", "http://two.example", "birch search")],
        "doc_id string, uri string, content string",
    )
    counts = {r["term"]: r["n"] for r in T.word_count(docs).collect()}
    assert counts == {"birch": 1, "maple": 1, "search": 2}
    postings = T.inverted_index(docs).collect()
    assert len(postings) == 4 and {r["tf"] for r in postings} == {1}


def test_an_index_is_counted_document_by_document(spark):
    texts = {"1": "Birch maple birch über birch", "2": "", "3": None, "4": "the of", "5": "maple", None: "oak oak"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, content string")
    index = T.inverted_index(docs)
    assert {(r.term, r.doc_id): r.tf for r in index.collect()} == {
        ("birch", "1"): 3, ("maple", "1"): 1, ("über", "1"): 1, ("maple", "5"): 1, ("oak", None): 2}
    # a task that grouped all its terms would need memory for a whole input split
    plan = index._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "Exchange" not in plan


def test_term_maps_are_made_after_documents_are_dealt_out(spark):
    docs = spark.createDataFrame([("1", "birch maple birch"), ("2", "oak")], "doc_id string, content string")
    maps = T.term_frequencies(T.inverted_index(docs))
    assert {r.doc_id: r.term_counts for r in maps.collect()} == {"1": {"birch": 2, "maple": 1}, "2": {"oak": 1}}
    # plans read from the bottom: no map is begun before the shuffle
    plan = maps._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.rindex("Aggregate") < plan.index("Exchange")


def test_newest_version_wins_and_upserts_are_idempotent(spark):
    t0, t1 = dt.datetime(2009, 1, 1), dt.datetime(2009, 2, 1)
    v = spark.createDataFrame(
        [("1", "u", "new", t1), ("1", "u", "old", t0), ("1", "u", "new", t1), ("2", None, None, t0)],
        "doc_id string, uri string, content string, load_ts timestamp_ntz",
    )
    cur = {r["doc_id"]: r["content"] for r in D.current_docs(v).collect()}
    assert cur == {"1": "new", "2": None}
    table = D.current_docs(v)
    upd = spark.createDataFrame([("2", "x", "text", t1)], table.schema)
    once = D.upsert_rows(table, upd, ["doc_id"])
    twice = D.upsert_rows(once, upd, ["doc_id"])
    assert sorted(once.collect()) == sorted(twice.collect())
    gone = D.delete_rows(twice, spark.createDataFrame([("2",), ("2",), ("9",)], "doc_id string"), ["doc_id"])
    assert [r["doc_id"] for r in gone.collect()] == ["1"]


def test_overflowing_values_do_not_stop_the_statistics(spark):
    # Made-up series: a decimal too large for a double loads as infinity.
    lines = spark.createDataFrame([("big", 1, "1e400"), ("big", 2, "1"), ("ok", 1, "2.5")],
                                  "file string, line_no bigint, line string")
    got = {(r["file"], r["stat"]): r["value"] for r in
           S.summary_rows(S.accepted(S.file_summaries(lines)), ["file"]).collect()}
    assert got[("big", "Max")] == float("inf") and got[("ok", "Ave")] == 2.5


def test_words_of_mixed_scripts_and_joiners(spark):
    # invented text
    text = "abc.def a.b1 x'y' 1,234.5 7:8 _a_ é.ñ cafe\u0301s 日本ひらxy.漢 xy..yz \U00010428b 0xff 12a ___"
    kept, every = spark.createDataFrame([(text,)], "t string").select(terms(F.col("t")), terms(F.col("t"), drop_numbers=False)).first()
    assert kept == ["abc.def", "a.b1", "x'y", "_a_", "é.ñ", "cafe\u0301s", "日", "本", "ひ", "ら", "xy", "漢", "xy", "yz", "\U00010428b"]
    assert set(every) - set(kept) == {"1,234.5", "7", "8", "0xff", "12a"}
    plan = spark.range(1).select(terms(F.lit("a")).alias("t"))._jdf.queryExecution().analyzed().toString()
    assert plan.count("RLIKE") == 1  # one look at each word
