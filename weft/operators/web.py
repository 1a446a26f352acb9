"""Archived responses: text, ids, links and repeats.

Input is the record table of ``weft.sources.warc`` (one row per record).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.functions import urls
from weft.functions.dates import utc_instant
from weft.functions.html import extract_anchors, extract_text
from weft.functions.ids import doc_id_from_trec_id
from weft.functions.terms import terms
from weft.session import ship_package


def responses(recs: DataFrame) -> DataFrame:
    """Response records: ``path, record_no, trec_id, uri, payload`` with the
    payload decoded as UTF-8 (each invalid sequence becomes U+FFFD).  Records
    read without payloads give responses without them."""
    text = [F.make_valid_utf8(F.col("payload").cast("string")).alias("payload")] if "payload" in recs.columns else []
    return recs.where(F.col("warc_type") == "response").select(
        "path", "record_no", "trec_id", F.col("target_uri").alias("uri"), *text)


def strip_http_headers(resp: DataFrame) -> DataFrame:
    """Adds ``html``: the payload from the first ``<`` after the first
    ``Content-Length`` (empty when no ``<`` follows); payloads without
    ``Content-Length`` are kept whole."""
    at = F.instr(F.col("payload"), "Content-Length")
    lt = F.call_function("locate", F.lit("<"), F.col("payload"), at)
    html = (
        F.when(at == 0, F.col("payload"))
        .when(lt == 0, F.lit(""))
        .otherwise(F.col("payload").substr(lt, F.length("payload")))
    )
    return resp.withColumn("html", html)


def with_doc_ids(resp: DataFrame) -> DataFrame:
    """Responses with a TREC id, keyed by the derived doc_id."""
    return resp.where(F.col("trec_id").isNotNull()).withColumn(
        "doc_id", doc_id_from_trec_id(F.col("trec_id"))
    )


def derive_doc_ids(resp: DataFrame) -> DataFrame:
    """Each distinct TREC id with its doc_id."""
    return with_doc_ids(resp).select("trec_id", "doc_id").distinct()


def dedupe_responses(resp: DataFrame) -> DataFrame:
    """One response per doc_id: the last in file order, by ``(path, record_no)``.

    ``max_by`` pre-aggregates per task, so a document archived many times
    never gathers all its copies in one place.
    """
    keyed = with_doc_ids(resp)
    rest = [c for c in keyed.columns if c != "doc_id"]
    best = F.max_by(F.struct(*rest), F.struct("path", "record_no"))
    return keyed.groupBy("doc_id").agg(best.alias("_r")).select(
        "doc_id", *[F.col("_r")[c].alias(c) for c in rest]
    )


def duplicate_trec_ids(resp: DataFrame) -> DataFrame:
    """TREC ids held by two or more records, with records, files and distinct payloads.

    Payloads are compared by their SHA-256 digest, so the shuffle carries 32
    bytes per record instead of the page.
    """
    return (
        resp.where(F.col("trec_id").isNotNull())
        .groupBy("trec_id")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count_distinct("path").alias("n_files"),
            F.count_distinct(F.sha2(F.col("payload"), 256)).alias("n_payloads"),
        )
        .where(F.col("n_records") >= 2)
    )


def recrawl_intervals(recs: DataFrame) -> DataFrame:
    """Per TREC id with two or more dated responses: first and last crawl (UTC)
    and the whole seconds between them."""
    dated = (
        recs.where((F.col("warc_type") == "response") & F.col("trec_id").isNotNull())
        .select("trec_id", utc_instant(F.col("warc_date")).alias("ts"))
        .where(F.col("ts").isNotNull())
    )
    return (
        dated.groupBy("trec_id")
        .agg(F.count(F.lit(1)).alias("n_records"), F.min("ts").alias("first_date"),
             F.max("ts").alias("last_date"))
        .where(F.col("n_records") >= 2)
        .withColumn("seconds", F.timestamp_diff("SECOND", F.col("first_date"), F.col("last_date")))
    )


def page_texts(html_pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Adds ``content``: the page's text nodes, one per line."""
    ship_package(html_pages.sparkSession)
    return html_pages.withColumn("content", extract_text(F.col(html_col)))


def resolved_links(resp: DataFrame) -> DataFrame:
    """Every link of every response with a uri: ``uri, href, target``.

    Tags and candidate values are found by JVM regexes; only the resolution
    of a value against its page runs in Python, batched through Arrow.
    Pages whose uri is not an absolute URI, and values with characters not
    allowed in a URI reference, give no link.
    """
    ship_package(resp.sparkSession)
    pages = resp.where(F.col("uri").isNotNull() & urls.is_absolute_uri(F.col("uri")))
    tag = pages.select(
        "uri", F.explode(urls.tags(urls.body_lines(F.col("payload")))).alias("tag")
    )
    hrefs = tag.select("uri", F.explode(urls.link_candidates(F.col("tag"))).alias("href")).distinct()
    return with_targets(hrefs).distinct()


def with_targets(hrefs: DataFrame) -> DataFrame:
    """Adds ``target``, the value ``href`` resolved against the page ``uri``; rows whose value gives no link go."""
    cut = hrefs.withColumn("_ref", urls.cut_query(F.col("href"))).where(
        urls.is_uri_reference(F.col("_ref"))
    )
    # Common forms are resolved by built-in string functions; only the rest
    # (relative paths, dot segments) go through Python.
    simple = urls.resolve_simple(F.col("uri"), F.col("_ref"))
    cut = cut.select(*hrefs.columns, simple.alias("_simple"), F.when(simple.isNull(), F.col("_ref")).alias("_rest"))
    target = F.coalesce("_simple", urls.resolve_against(F.col("uri"), F.col("_rest")))
    return cut.select(*hrefs.columns, target.alias("target")).where(F.col("target").isNotNull())


def leads_elsewhere() -> Column:
    """True for links to an http(s) target other than the page itself."""
    web = F.col("target").startswith("http://") | F.col("target").startswith("https://")
    return web & (F.col("target") != F.col("uri"))


def outlinks(links: DataFrame) -> DataFrame:
    """Distinct ``uri, target`` pairs of http(s) targets other than the page itself."""
    return links.where(leads_elsewhere()).select("uri", "target").distinct()


def anchor_texts(html_pages: DataFrame) -> DataFrame:
    """``uri, target, text`` of the links on pages ``uri, html``, as a browser reads
    their ``a`` elements; ``text`` is what stands between the link's tag and the next one."""
    ship_package(html_pages.sparkSession)
    pages = html_pages.where(F.col("uri").isNotNull() & urls.is_absolute_uri(F.col("uri")))
    found = pages.select("uri", F.inline(extract_anchors(F.col("html"))))
    return with_targets(found).where(leads_elsewhere()).select("uri", "target", "text")


def anchor_index(anchors: DataFrame) -> DataFrame:
    """``term, target, n_pages``: on how many pages a link to ``target`` has the term in its text."""
    words = anchors.select("uri", "target", F.explode(F.array_distinct(terms(F.col("text")))).alias("term"))
    return words.distinct().groupBy("term", "target").agg(F.count(F.lit(1)).alias("n_pages"))


def address(uri: Column) -> Column:
    """A URI without its fragment."""
    return F.substring_index(uri, "#", 1)


def frontier(links: DataFrame, ranks: DataFrame, held: DataFrame) -> DataFrame:
    """``uri, n_pages, rank`` of the link targets that nobody holds, without fragments.

    ``links`` has ``uri, target``, ``ranks`` a rank for every ``uri`` of the graph, and
    ``held`` the URIs of pages that exist already; nulls there are ignored.
    """
    known = held.where(F.col("uri").isNotNull()).select(address(F.col("uri")).alias("to")).distinct()
    linking = links.select("uri", address(F.col("target")).alias("to")).distinct()
    n_pages = linking.groupBy("to").agg(F.count(F.lit(1)).alias("n_pages"))
    rank = ranks.groupBy(address(F.col("uri")).alias("to")).agg(F.sum("rank").alias("rank"))
    return n_pages.join(known, "to", "left_anti").join(rank, "to").select(F.col("to").alias("uri"), "n_pages", "rank")


def page_outlink_counts(out: DataFrame) -> DataFrame:
    return out.groupBy("uri").agg(F.count(F.lit(1)).alias("n_targets"))


def link_target_counts(out: DataFrame) -> DataFrame:
    return out.groupBy("target").agg(F.count(F.lit(1)).alias("n_pages"))
