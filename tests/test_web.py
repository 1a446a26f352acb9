"""Archive records, response text and links on archives built by the test."""

import gzip

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from weft.operators import web as W
from weft.sources import warc


def record(rtype, payload: bytes, headers=(), version=b"WARC/0.18", eol=b"\n", length=None):
    lines = [version, b"WARC-Type: " + rtype]
    lines += list(headers)
    n = len(payload) if length is None else length
    lines.append(b"Content-Length: " + str(n).encode())
    return eol.join(lines) + eol + eol + payload + eol + eol


def response(trec, uri, html: bytes, **kw):
    http = b"HTTP/1.1 200 OK\nContent-Length: " + str(len(html)).encode() + b"\n\n" + html
    hdrs = [b"WARC-Target-URI: " + uri, b"WARC-TREC-ID: " + trec, b"WARC-Date: 2009-01-05T10:00:00-0800"]
    return record(b"response", http, hdrs, **kw)


# Invented crawl: a warcinfo record, CRLF headers, invalid UTF-8, a page that
# quotes the version line, a header without colon, and a cut-short last record.
INFO = record(b"warcinfo", b"software: test\n")
PAGE1 = response(b"crawl09-en0000-00-00001", b"http://h.example/a/b.html", b"<p>one \xff</p>")
PAGE2 = response(b"crawl09-en0000-00-00002", b"http://h.example/c.html",
                 b"<pre>\nWARC/0.18\nWARC-Type: response\n</pre>", eol=b"\r\n", version=b"WARC/1.0")
ODD = record(b"metadata", b"x", [b"NoColonHere", b"X-Rep: 1", b"X-Rep: 2"])
CUT = response(b"crawl09-en0000-00-00003", b"http://h.example/d.html", b"<p>short</p>", length=999)


@pytest.fixture(scope="module")
def parsed(spark):
    plain = b"stray bytes\n" + INFO + PAGE1 + PAGE2 + ODD + CUT
    gz = b"".join(gzip.compress(r) for r in [INFO, PAGE1, PAGE2]) + gzip.compress(PAGE1)[:30]
    files = spark.createDataFrame(
        [("a.warc", plain), ("b.warc.gz", gz), ("empty.warc", b"")], "path string, data binary"
    )
    return warc.parse_archives(files).cache()


def test_records_are_cut_by_length(parsed):
    recs = warc.records(parsed).orderBy("path", "record_no").collect()
    plain = [r for r in recs if r["path"] == "a.warc"]
    assert [r["warc_type"] for r in plain] == ["warcinfo", "response", "response", "metadata"]
    assert plain[2]["warc_version"] == "1.0"
    assert b"WARC/0.18" in plain[2]["payload"]
    assert [r["record_no"] for r in plain] == [0, 1, 2, 3]
    gz = [r for r in recs if r["path"] == "b.warc.gz"]
    assert len(gz) == 3


def test_damage_keeps_earlier_records(parsed):
    dmg = {r["path"]: r for r in warc.damage(parsed).collect()}
    assert set(dmg) == {"a.warc", "b.warc.gz"}
    assert dmg["a.warc"]["damage_offset"] == len(b"stray bytes\n" + INFO + PAGE1 + PAGE2 + ODD)
    assert "gzip" in dmg["b.warc.gz"]["damage_reason"]


def test_responses_decode_and_strip(parsed):
    resp = W.strip_http_headers(W.responses(warc.records(parsed))).where(F.col("path") == "a.warc")
    rows = resp.orderBy("record_no").collect()
    assert rows[0]["trec_id"] == "crawl09-en0000-00-00001"
    assert rows[0]["html"] == "<p>one �</p>"


@pytest.mark.parametrize("payload,html", [
    ("Content-Length: 8\n\n<p>x</p>", "<p>x</p>"),
    ("Content-Length: 2\n\nhi", ""),
    ("HTTP/1.1 200 OK\n\n<p>x</p>", "HTTP/1.1 200 OK\n\n<p>x</p>"),
])
def test_strip_http_headers(spark, payload, html):
    df = spark.createDataFrame([(payload,)], "payload string")
    assert W.strip_http_headers(df).first()["html"] == html


# A made-up page: one link of each kind on its own line, and a split tag.
LINK_PAGE = "\n".join([
    "HTTP/1.1 200 OK", "", "<html>",
    '<a href="c.html?x=1#f">', "<A HREF='../d'>", '<a href="#top">', '<iframe src="//o.example/z">',
    '<link rel="alternate" href="/rss">', '<a href="b.html">', "<a href=c.html>",
    '<a href="mailto:x@h.example">', '<a href="a b">', '<a\nhref="split.html">',
])


def test_links_resolve_against_the_page(spark):
    resp = spark.createDataFrame([("http://h.example/a/b.html", LINK_PAGE)], "uri string, payload string")
    links = W.resolved_links(resp)
    targets = {r["target"] for r in W.outlinks(links).collect()}
    assert targets == {"http://h.example/a/c.html", "http://h.example/d", "http://h.example/a/b.html#top",
                       "http://o.example/z", "http://h.example/rss"}
    all_targets = {r["href"]: r["target"] for r in links.collect()}
    assert all_targets["mailto:x@h.example"] == "mailto:x@h.example"
    assert "a b" not in all_targets and "split.html" not in all_targets


def test_pages_without_an_absolute_uri_have_no_links(spark):
    resp = spark.createDataFrame([("b.html", LINK_PAGE), (None, LINK_PAGE)], "uri string, payload string")
    assert W.resolved_links(resp).count() == 0


def test_dedupe_keeps_the_last_record_in_file_order(spark):
    rows = [("b", 1, "crawl-en01", "u1", "x"), ("a", 9, "crawl-en01", "u0", "y"), ("b", 0, "crawl-en01", "u2", "z")]
    resp = spark.createDataFrame(rows, "path string, record_no bigint, trec_id string, uri string, payload string")
    got = W.dedupe_responses(resp).collect()
    assert [(r["doc_id"], r["path"], r["record_no"]) for r in got] == [("01", "b", 1)]


BASES = ["http://h.example/a/b.html", "https://h.example:8080/a/", "http://h.example",
         "http://h.example/a/b.html?q=1#top", "HTTP://H.example/a", "ftp://f.example/x"]
REFS = ["http://o.example/x", "http://o.example", "https://o.example/a/../b", "/r/s.html", "/r//s",
        "//o.example/z", "/a/./b", "#frag", "#", "c.html", "../d", "http://o.example/p#a", "/x#f",
        "http://o.example/p#", "mailto:x@h.example", "/", "HTTP://o.example/"]


# The examples of RFC 3986, sections 5.4.1 and 5.4.2, on base http://a/b/c/d;p?q.
RFC_EXAMPLES = """
g:h g:h | g http://a/b/c/g | ./g http://a/b/c/g | g/ http://a/b/c/g/ | /g http://a/g
//g http://g | ?y http://a/b/c/d;p?y | g?y http://a/b/c/g?y | #s http://a/b/c/d;p?q#s
g#s http://a/b/c/g#s | g?y#s http://a/b/c/g?y#s | ;x http://a/b/c/;x | g;x http://a/b/c/g;x
g;x?y#s http://a/b/c/g;x?y#s | . http://a/b/c/ | ./ http://a/b/c/ | .. http://a/b/
../ http://a/b/ | ../g http://a/b/g | ../.. http://a/ | ../../ http://a/ | ../../g http://a/g
../../../g http://a/g | ../../../../g http://a/g | /./g http://a/g | /../g http://a/g
g. http://a/b/c/g. | .g http://a/b/c/.g | g.. http://a/b/c/g.. | ..g http://a/b/c/..g
./../g http://a/b/g | ./g/. http://a/b/c/g/ | g/./h http://a/b/c/g/h | g/../h http://a/b/c/h
g;x=1/./y http://a/b/c/g;x=1/y | g;x=1/../y http://a/b/c/y | g?y/./x http://a/b/c/g?y/./x
g?y/../x http://a/b/c/g?y/../x | g#s/./x http://a/b/c/g#s/./x | g#s/../x http://a/b/c/g#s/../x
http:g http:g
"""


def test_links_are_resolved_once(spark):
    """Not a second time in the task that parses the pages."""
    page = "HTTP/1.1 200 OK\n\n<a href='../b.html'>made up for this test</a>"
    pages = spark.createDataFrame([("http://a.example/x/y.html", page)], "uri string, payload string")
    links = W.outlinks(W.resolved_links(pages))
    assert links._jdf.queryExecution().executedPlan().toString().count("EvalPython") == 1
    assert [tuple(r) for r in links.collect()] == [("http://a.example/x/y.html", "http://a.example/b.html")]


def test_records_leave_the_parser_in_small_batches():
    record = b"WARC/1.0\r\nContent-Length: 3000000\r\n\r\n" + b"x" * 3000000 + b"\r\n\r\n"
    files = pa.record_batch({"path": ["made-up.warc"], "data": [record * 5]})
    batches = list(warc._parse_batches(True)([files]))
    assert sum(b.num_rows for b in batches) == 5 and max(b.num_rows for b in batches) == 2
