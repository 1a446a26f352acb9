"""A crawl turned into ranking input, archives read without payloads, and typed damage."""

import gzip
import os

import pytest

from tests.conftest import data_dir
from weft.plans import archives
from weft.sources import warc
from weft.sources.tables import numbered


def test_numbers_follow_the_order_of_keys(spark, out_dir):
    words = sorted({f"{k * 7919 % 100003:x}é" for k in range(5000)}, key=str.encode)
    df = spark.createDataFrame([(w, 1) for w in reversed(words)], "key string, number_of int").repartition(7)
    got = numbered(df, "key", out_dir + "/keys").orderBy("number").collect()
    assert [(r.number, r.key) for r in got] == list(enumerate(words))
    assert numbered(df.limit(0), "key", out_dir + "/none").count() == 0


def record(body=b"hello", length=None, version=b"WARC/1.0"):
    size = str(len(body)).encode() if length is None else length
    return version + b"\r\nWARC-Type: response\r\nContent-Length: " + size + b"\r\n\r\n" + body + b"\r\n\r\n"


def test_damage_has_a_kind_and_a_place(spark):
    # archives made up for the test, some deliberately broken
    good = record()
    whole = gzip.compress(good) + gzip.compress(record(b"x" * 5000))
    files = {
        "good": good * 2, "none": b"no record here", "length": good + record(length=b"-5"), "missing": record().replace(b"Content-Length", b"Length"),
        "short": good + record(b"abc", length=b"9" * 30), "headers": good + b"WARC/1.0\nWARC-Type: resp", "cut.gz": whole[:-20],
        "junk.gz": gzip.compress(good) + b"junk", "bad.gz": b"\x1f\x8bnothing", "length.gz": gzip.compress(record(length=b"x")) + b"junk",
    }
    df = spark.createDataFrame([(k, bytearray(v)) for k, v in files.items()], "path string, data binary")
    n = len(good)
    want = {
        "length": (n, "length"), "missing": (0, "length"), "short": (n, "truncated"), "headers": (n, "truncated"),
        "cut.gz": (n, "gzip"), "junk.gz": (n, "gzip"), "bad.gz": (0, "gzip"), "length.gz": (0, "length"),
    }
    for payloads in (True, False):
        rows = warc.parse_archives(df, payloads)
        assert {r.path: (r.damage_offset, r.damage_kind) for r in warc.damage(rows).collect()} == want
        assert warc.records(rows).where("path = 'good'").count() == 2


def test_the_damage_report_and_the_inventory_agree(spark):
    d = data_dir("odd")
    report = archives.archive_damage_report(spark, d).collect()
    flagged = {r.path for r in archives.archive_inventory(spark, d).where("damaged").collect()}
    assert {r.path for r in report if r.source == "warc_files"} == flagged
    assert {r.reason for r in report} <= {"length", "truncated", "gzip"} and len({r.source for r in report}) == 2
