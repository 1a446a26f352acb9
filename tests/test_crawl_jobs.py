"""Jobs over a crawl's own links, against plain versions of the same rules."""

import os

import pyarrow.parquet as pq
import pytest
from weft.operators import web as W


def test_addresses_add_up_over_fragments(spark):
    links = spark.createDataFrame(
        [("http://p/1", "http://new/a#x"), ("http://p/1", "http://new/a#y"), ("http://p/2", "http://new/a"),
         ("http://p/2", "http://p/1#top")], "uri string, target string")
    ranks = spark.createDataFrame(
        [("http://p/1", 0.1), ("http://p/2", 0.1), ("http://new/a#x", 0.25), ("http://new/a#y", 0.25),
         ("http://new/a", 0.2), ("http://p/1#top", 0.1)], "uri string, rank double")
    held = spark.createDataFrame([("http://p/1",), ("http://p/2#here",), (None,)], "uri string")
    assert [(r.uri, r.n_pages, round(r["rank"], 9)) for r in W.frontier(links, ranks, held).collect()] == [
        ("http://new/a", 2, 0.7)]


# A made-up page: a tag over two lines, unquoted and encoded values, unclosed links,
# an anchor without href, and a tag inside a comment and a script.
PAGE = """<p><a
 class=x href="/one?q=1">First <b>link</b></a> after
<a href=/two&amp;b>second<a name=here>not a link</a>
<!-- <a href="/no">comment</a> --><script>"<a href='/no'>script</a>"</script>
<a href="#top">Self</a><A HREF='http://other/x y'>bad value</A><a href="//other/z">Über link link"""


def test_anchor_index(spark):
    pages = spark.createDataFrame(
        [("http://h/p", PAGE), ("http://h/p", PAGE), ("http://h/q", "<a href='/one'>LINK the</a>"), (None, PAGE),
         ("http://h/r", None)], "uri string, html string")
    got = {tuple(r) for r in W.anchor_index(W.anchor_texts(pages)).collect()}
    assert got == {
        ("first", "http://h/one", 1), ("link", "http://h/one", 2), ("second", "http://h/two&b", 1),
        ("self", "http://h/p#top", 1), ("über", "http://other/z", 1), ("link", "http://other/z", 1)}
