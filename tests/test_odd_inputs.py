"""Input that must not stop a job or slip through it.  All of it is made up for the tests."""

import gzip
import os

import pytest
from pyspark.sql import functions as F
from weft.cli import job_arguments
from weft.functions.dates import utc_instant
from weft.functions.numbers import decimal_value, is_decimal
from weft.functions.terms import words
from weft.operators.external import output_lines
from weft.plans import corpus, external
from weft.sources.lines import read_lines
from weft.sources.warc import parse_archives

RECORD = b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: %s\r\n\r\n%s\r\n\r\n"


@pytest.mark.parametrize("length", ["²", "9" * 15, "9" * 30, "9" * 5000])
def test_an_odd_record_length_damages_one_file_only(spark, length):
    good = RECORD % (b"2", b"ok")
    bad = good + RECORD % (length.encode(), b"rest")
    files = [("a.warc", good), ("b.warc", bad), ("c.warc.gz", gzip.compress(bad))]
    rows = parse_archives(spark.createDataFrame(files, "path string, data binary")).collect()
    assert sorted(r.path for r in rows if r.damage_reason is None) == ["a.warc", "b.warc", "c.warc.gz"]
    damage = sorted((r.path, r.damage_offset) for r in rows if r.damage_reason)
    assert damage == [("b.warc", len(good)), ("c.warc.gz", len(good))]


def test_numbers_with_line_separators_are_bad_lines(spark):
    lines = ["1.5", "1.5 ", "2\u0085x", "3 "]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = df.select(is_decimal(F.col("line")), decimal_value(F.col("line"))).collect()
    assert tuple(got[0]) == (True, 1.5)
    assert all(value is None for ok, value in got if not ok)


@pytest.mark.parametrize(
    ("text", "expected"),
    [("Q:質問", ["q", "質", "問"]), ("tokyo.東京", ["tokyo", "東", "京"]), ("漢.abc", ["漢", "abc"]), ("a.b c:d", ["a.b", "c:d"])],
)
def test_punctuation_joins_letters_but_no_ideographs(spark, text, expected):
    assert spark.createDataFrame([(text,)], "t string").select(words(F.col("t"))).first()[0] == expected


def test_impossible_dates_are_ignored(spark):
    stamps = ["2009-01-01T10:59:60Z", "2009-01-01T10:00:00+08:00", "2009-01-01T10:00:00+9999", "2009-1-1T1:0:0+0100"]
    got = spark.createDataFrame([(x,) for x in stamps], "s string").select(utc_instant(F.col("s"))).collect()
    assert [r[0] is None for r in got] == [True, True, True, False]


def test_final_blank_lines_are_lines(spark, out_dir):
    with open(os.path.join(out_dir, "x.txt"), "w") as f:
        f.write("1\n\n")
    assert [r.line for r in read_lines(spark, out_dir).orderBy("line_no").collect()] == ["1", ""]
    outputs = spark.createDataFrame([("f", b"\n\n")], "file_name string, output binary")
    assert output_lines(outputs).count() == 2


def test_file_names_stay_text(spark, out_dir):
    files = spark.createDataFrame([("007", "b\na\n")], "file_name string, content string")
    assert external.run_over_files(spark, files, ["sort", external.X.INPUT_PLACEHOLDER], out_dir).first().file_name == "007"


def test_one_id_on_the_command_line_is_a_list_of_one():
    assert job_arguments(corpus.delete_docs, ["doc_ids=45"]) == {"doc_ids": ["45"]}
    assert job_arguments(external.sequence_search, ["program=blastx"]) == {"program": ["blastx"]}
