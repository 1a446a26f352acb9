"""Jobs over web-archive files: records, responses, text, links and loading."""

from __future__ import annotations

import datetime as _dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators import docs as D
from weft.operators import graph as G
from weft.operators import text as T
from weft.operators import web as W
from weft.session import output_dir, read_table
from weft.sources import warc
from weft.sources.tables import numbered, save_table, write_key_values

def parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and damage rows of every archive file (lazy, not stored)."""
    return warc.parse_archives(read_table(spark, tables_dir, "warc_files"))


def headers(spark: SparkSession, tables_dir: str, table: str = "warc_files") -> DataFrame:
    """The same rows without payloads, for jobs that need only headers."""
    return warc.parse_archives(read_table(spark, tables_dir, table), payloads=False)


def responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.responses(warc.records(parsed(spark, tables_dir)))


def response_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``path, record_no, trec_id, uri`` of every response."""
    return W.responses(warc.records(headers(spark, tables_dir)))


def parse_archive_records(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Store every record (with exact payload bytes) and the list of damaged
    files with the byte offset of the damage; returns the records.

    The archives are parsed once: both outputs are split from one stored pass.
    """
    out = output_dir(spark, out_dir, "archive_records")
    all_rows = os.path.join(out, "parsed")
    parsed(spark, tables_dir).write.mode("overwrite").parquet(all_rows)
    stored = spark.read.parquet(all_rows)
    warc.damage(stored).write.mode("overwrite").parquet(os.path.join(out, "damaged_files"))
    return warc.records(stored)


def archive_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive file: records by type and whether it is damaged."""
    files = read_table(spark, tables_dir, "warc_files").select("path")
    rows = headers(spark, tables_dir)
    is_rec = F.col("damage_reason").isNull()
    per_file = rows.groupBy("path").agg(
        F.sum(is_rec.cast("long")).alias("n_records"),
        F.sum((is_rec & (F.col("warc_type") == "response")).cast("long")).alias("n_response"),
        F.sum((is_rec & (F.col("warc_type") == "warcinfo")).cast("long")).alias("n_warcinfo"),
        F.bool_or(~is_rec).alias("damaged"),
    )
    return files.join(per_file, "path", "left").select(
        "path",
        F.coalesce("n_records", F.lit(0)).cast("long").alias("n_records"),
        F.coalesce("n_response", F.lit(0)).cast("long").alias("n_response"),
        F.coalesce("n_warcinfo", F.lit(0)).cast("long").alias("n_warcinfo"),
        (F.coalesce("n_records", F.lit(0)) - F.coalesce("n_response", F.lit(0))
         - F.coalesce("n_warcinfo", F.lit(0))).cast("long").alias("n_other"),
        F.coalesce("damaged", F.lit(False)).alias("damaged"),
    )


def archive_damage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Damaged files of both crawls: ``source, path, byte_offset, reason``.

    The offset is where the damaged record starts (in gunzipped bytes); the reason
    is ``length``, ``truncated`` or ``gzip``, as in ``weft.sources.warc.iter_records``.
    """
    reports = [
        warc.damage(headers(spark, tables_dir, table)).select(
            F.lit(table).alias("source"), "path", F.col("damage_offset").alias("byte_offset"), F.col("damage_kind").alias("reason"))
        for table in ("warc_files", "recrawl_files")
    ]
    return reports[0].unionByName(reports[1])


def archive_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses(spark, tables_dir)


def strip_http_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.strip_http_headers(responses(spark, tables_dir)).select(
        "path", "record_no", "trec_id", "html"
    )


def derive_doc_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.derive_doc_ids(response_headers(spark, tables_dir))


def dedupe_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.dedupe_responses(response_headers(spark, tables_dir)).select(
        "doc_id", "trec_id", "uri", "path", "record_no"
    )


def duplicate_trec_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.duplicate_trec_ids(responses(spark, tables_dir))


def recrawl_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.recrawl_intervals(warc.records(headers(spark, tables_dir)))


def extract_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text of every archived page: ``path, record_no, trec_id, uri, content``."""
    pages = W.strip_http_headers(responses(spark, tables_dir))
    return W.page_texts(pages).select("path", "record_no", "trec_id", "uri", "content")


def resolve_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.resolved_links(responses(spark, tables_dir))


def extract_outlinks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.outlinks(W.resolved_links(responses(spark, tables_dir)))


def page_outlink_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.page_outlink_counts(extract_outlinks(spark, tables_dir))


def link_target_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.link_target_counts(extract_outlinks(spark, tables_dir))


def crawl_graph(spark: SparkSession, tables_dir: str, out: str,
                crawls: tuple[str, ...] = ("warc_files",)) -> tuple[DataFrame, DataFrame]:
    """Vertices ``uri`` (all pages and link targets) and links ``uri, target`` of
    one or more crawls, with the links stored under ``out``."""
    path = os.path.join(out, "outlinks")
    files = reduce(DataFrame.unionByName, [read_table(spark, tables_dir, t).select("path", "data") for t in crawls])
    archived = W.responses(warc.records(warc.parse_archives(files)))
    W.outlinks(W.resolved_links(archived)).write.mode("overwrite").parquet(path)
    links = spark.read.parquet(path)
    pages = W.responses(warc.records(warc.parse_archives(files, payloads=False))).where(F.col("uri").isNotNull())
    return pages.select("uri").unionByName(links.select(F.col("target").alias("uri"))).distinct(), links


def rank_crawl(spark: SparkSession, verts: DataFrame, links: DataFrame, iterations: int, out: str) -> DataFrame:
    """PageRank ``uri, rank`` of a crawl's graph, with its rounds kept under ``out``."""
    edge_list = links.select(F.col("uri").alias("src"), F.col("target").alias("dst"))
    run = G.PageRankRun(spark, verts.select(F.col("uri").alias("node_id")), edge_list, os.path.join(out, "rounds"))
    try:
        state, _ = run.run(iterations)
        return state.select(F.col("node_id").alias("uri"), "rank")
    finally:
        run.close()


def crawl_pagerank(spark: SparkSession, tables_dir: str, iterations: int = 10,
                   out_dir: str | None = None) -> DataFrame:
    """PageRank over the archived pages' own links, with URIs as vertices."""
    out = output_dir(spark, out_dir, "crawl_pagerank")
    return rank_crawl(spark, *crawl_graph(spark, tables_dir, out), iterations, out)


def crawl_graph_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The crawl as input files of the ranking jobs: ``node_id, uri, line`` of every vertex.

    Vertices are numbered from 0 in byte order of their URIs.  ``link_lines/`` gets
    the adjacency lines (``node_id target target ...``) as text, ``doc_node_lines/``
    the ``trec_id<TAB>node_id`` line of each document's last response.
    """
    out = output_dir(spark, out_dir, "crawl_graph_files")
    verts, links = crawl_graph(spark, tables_dir, out)
    nodes = numbered(verts, "uri", os.path.join(out, "vertices")).withColumnRenamed("number", "node_id")
    ends = nodes.select(F.col("uri").alias("target"), F.col("node_id").alias("to"))
    targets = links.join(ends, "target").groupBy("uri").agg(F.sort_array(F.collect_list("to")).alias("to"))
    line = F.concat_ws(" ", F.col("node_id").cast("string"), F.col("to").cast("array<string>"))
    rows = save_table(nodes.join(targets, "uri", "left").select("node_id", "uri", line.alias("line")),
                      os.path.join(out, "nodes"), ["node_id"])
    rows.orderBy("node_id").select("line").write.mode("overwrite").text(os.path.join(out, "link_lines"))
    kept = W.dedupe_responses(response_headers(spark, tables_dir)).join(nodes, "uri")
    write_key_values(kept, "trec_id", "node_id", os.path.join(out, "doc_node_lines"))
    return rows


def archived_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One document per doc_id from the archives: ``doc_id, uri, content``.

    The last response per doc_id (by path and record number) is kept before
    any HTML is parsed, so each document is parsed once.
    """
    latest = W.dedupe_responses(responses(spark, tables_dir))
    pages = W.page_texts(W.strip_http_headers(latest))
    return pages.select("doc_id", "uri", "content")


def load_archives(spark: SparkSession, tables_dir: str, load_ts: _dt.datetime | None = None,
                  out_dir: str | None = None) -> DataFrame:
    """Load archives into the stored document table: archived documents replace
    the current version of the same doc_id; the result is stored keyed by doc_id
    in a new folder.  ``load_ts`` stamps the loaded versions (default: now)."""
    out = output_dir(spark, out_dir, "load_archives")
    ts = load_ts or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    loaded = archived_docs(spark, tables_dir).withColumn(
        "load_ts", F.lit(ts).cast("timestamp_ntz")
    )
    current = D.current_docs(read_table(spark, tables_dir, "web_docs").select(
        "doc_id", "uri", "content", "load_ts"))
    table = D.upsert_rows(current, loaded.where(F.col("content").isNotNull()), ["doc_id"])
    return save_table(table, os.path.join(out, "docs"), ["doc_id"])


def archive_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over the text of archived pages (one version per doc_id)."""
    return T.word_count(archived_docs(spark, tables_dir))


def archive_inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inverted index over the text of archived pages (one version per doc_id)."""
    return T.inverted_index(archived_docs(spark, tables_dir))
