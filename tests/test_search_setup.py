"""Searches for several words, first keys of any table, and search tables published as a set."""

import os

import pytest

from tests.conftest import data_dir
from weft.operators import docs as D
from weft.operators import text as T
from weft.plans import corpus


def test_all_words_must_match(spark):
    rows = [("a", "1", 2), ("b", "1", 3), ("a", "2", 1), ("b", "3", 1), ("c", "1", 9), ("a", "4", 1), ("b", "4", 1)]
    postings = spark.createDataFrame(rows, "term string, doc_id string, tf int")
    assert sorted(map(tuple, T.match_all(postings, ["a", "b"]).collect())) == [("1", 5), ("4", 2)]
    assert sorted(map(tuple, T.match_all(postings, ["c", "a", "b"]).collect())) == [("1", 14)]
    assert T.match_all(postings, ["a", "z"]).isEmpty() and T.match_all(postings, []).isEmpty()


def test_first_keys_of_any_table(spark):
    rows = [("é", 1), ("z", 2), ("a", 3), ("a", 4), ("Z", 5), (None, 6), ("b", 7)]
    table = spark.createDataFrame(rows, "name string, v int").repartition(4)
    assert sorted(map(tuple, T.table_head(table, 3, "name").collect())) == [("Z", 5), ("a", 3), ("a", 4), ("b", 7)]
    assert T.table_head(table.limit(0), 3, "name").count() == 0
    d = data_dir("odd")
    cells = corpus.stored_table_cells(spark, d, n=5).collect()
    everything = corpus.stored_table_cells(spark, d).collect()
    for name in corpus.CELL_TABLES:
        keys = sorted({r.row_key for r in everything if r.table_name == name}, key=str.encode)[:5]
        own = sorted(tuple(r)[:3] for r in cells if r.table_name == name)
        assert own == sorted(tuple(r)[:3] for r in everything if r.table_name == name and r.row_key in keys)


def test_texts_of_single_versions_are_not_shuffled(spark):
    plan = corpus.current_texts(spark, data_dir("sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan
    assert not any("max_by" in line for line in plan.splitlines())
    rows = [("a", "x", 1), ("a", "y", 3), ("a", "y", 3), ("b", None, 2), ("c", "z", None), (None, "w", 1), ("d", "v", 5), ("d", "v", 5)]
    got = D.current_docs(spark.createDataFrame(rows, "doc_id string, content string, load_ts int"))
    assert sorted(map(tuple, got.collect())) == [("a", "y", 3), ("b", None, 2), ("d", "v", 5)]
