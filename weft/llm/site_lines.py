"""Removing boilerplate lines of web pages by how common they are on their own site.

A line is boilerplate of a host if more than ``ratio`` of the host's pages
contain it, and at least ``min_pages`` do.  Sites rotate their menus, ads and
footers, so one such line is often on only one or two pages in a hundred, while
text that a site merely repeats is on far fewer; the default ratio lies between.
A menu that fills a third of the web but is on one page of a site stays there; a
footer that only one site uses goes.  Pages of a site with the same lines count
as one, so a page does not lose its text because it was fetched twice.

Lines are counted per host by their hash, once per page and pre-aggregated in
every task, so neither a host with a third of all pages nor a line that is on
all of them meets in one task.  The lines to drop are kept as one array per
host: with L lines on an average page there are at most L / ratio of them,
however many pages the host has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.store import keep
from weft.session import read_table

#: Markup that ends a line of text when it is removed.
_BLOCK_TAGS = (
    r"(?i)</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|footer|form|h[1-6]|head|header|hr|html|li|main|nav"
    r"|ol|option|p|pre|section|table|tbody|td|tfoot|th|thead|title|tr|ul)\b[^>]*>"
)
_HIDDEN = r"(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>"


def host(url: Column) -> Column:
    """Lower-case host of a URL; null if there is none."""
    found = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.when(found != "", F.lower(found))


def page_lines(html: Column) -> Column:
    """Text lines of a page: trimmed, not empty, in order; no lines for null."""
    text = F.regexp_replace(html, _HIDDEN, "")
    text = F.regexp_replace(F.translate(text, "\r", "\n"), _BLOCK_TAGS, "\n")
    text = F.regexp_replace(text, r"<[^>]*>", "")
    for entity, char in (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(char))
    lines = F.transform(F.split(text, "\n"), lambda line: F.trim(line))  # F.trim alone would get each line's index as well
    return F.coalesce(F.filter(lines, lambda line: line != ""), F.array().cast("array<string>"))


def _line_hashes() -> Column:
    return F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line)))


def site_boilerplate(pages: DataFrame, ratio: float, min_pages: int) -> DataFrame:
    """Per site: the hashes of its boilerplate lines.  ``pages`` has site and lines."""
    spark = pages.sparkSession
    known = pages.where(F.col("site").isNotNull()).select("site", _line_hashes().alias("hashes")).distinct()
    known = keep(spark, known, "site_line_hashes")
    totals = keep(spark, known.groupBy("site").agg(F.count(F.lit(1)).alias("pages")), "site_pages")
    return (
        known.select("site", F.explode("hashes").alias("line"))
        .groupBy("site", "line")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_pages)
        .join(totals, "site")
        .where(F.col("n") > F.col("pages") * ratio)
        .groupBy("site")
        .agg(F.collect_list("line").alias("boilerplate"))
    )


def drop_site_lines(pages: DataFrame, ratio: float = 0.01, min_pages: int = 2) -> DataFrame:
    """Pages without their site's boilerplate: page_id, site, text, n_lines, n_dropped.

    ``pages`` has page_id, url and html; other columns are ignored.  A page whose
    URL has no host belongs to no site and keeps all lines; a page without html
    has the empty text; repeated rows all come back.
    """
    spark = pages.sparkSession
    lines = keep(
        spark, pages.select("page_id", host(F.col("url")).alias("site"), page_lines(F.col("html")).alias("lines")), "page_lines"
    )
    common = keep(spark, site_boilerplate(lines, ratio, min_pages), "site_boilerplate")
    # a site's list may be long, so it is read once a page, not once a line
    kept = F.when(F.size("found") > 0, F.filter("lines", lambda line: ~F.array_contains("found", F.xxhash64(line))))
    kept = kept.otherwise(F.col("lines"))
    return (
        lines.join(common, "site", "left")
        .select("page_id", "site", "lines", F.array_intersect("boilerplate", _line_hashes()).alias("found"))
        .select("page_id", "site", F.size("lines").alias("n_lines"), kept.alias("kept"))
        .select(
            "page_id", "site", F.array_join("kept", "\n").alias("text"), "n_lines",
            (F.col("n_lines") - F.size("kept")).alias("n_dropped"),
        )
    )


def clean_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All web pages as text without the boilerplate lines of their sites."""
    return drop_site_lines(read_table(spark, tables_dir, "pages"))
