"""Jobs over the stored document table: current versions, word counts and the index."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.terms import keyword_term
from weft.operators import docs as D
from weft.operators import ranks as R
from weft.operators import stats as S
from weft.operators import text as T
from weft.plans.ranks import DOC_NODES_SQL, LOAD_DOC_RANKS_SQL, doc_ranks, parsed_doc_nodes
from weft.session import output_dir, read_table
from weft.sources import fs
from weft.sources.tables import save_table

DEFAULT_KEYWORD = "snapshot"


def versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "web_docs").select("doc_id", "uri", "content", "load_ts")


def current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current document table (newest version per doc_id), not stored."""
    return D.current_docs(versions(spark, tables_dir))


def current_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, content`` of current documents; uri is never read."""
    v = read_table(spark, tables_dir, "web_docs").select("doc_id", "content", "load_ts")
    return D.current_docs(v).select("doc_id", "content")


def keyword_postings(spark: SparkSession, tables_dir: str, keyword: str) -> DataFrame:
    """Postings ``doc_id, tf`` of one keyword, computed without indexing the corpus.

    A document can hold the term only if its lower-cased text contains the
    keyword, so only those current documents are tokenized.
    """
    kw = keyword_term(keyword)
    v = read_table(spark, tables_dir, "web_docs").select("doc_id", "content", "load_ts")
    cand = D.latest_versions_containing(v, F.call_function("instr", F.lower("content"), kw) > 0)
    occ = T.term_occurrences(cand.select("doc_id", "content"))
    return (
        occ.where(F.col("term") == kw)
        .groupBy("doc_id")
        .agg(F.count(F.lit(1)).cast("int").alias("tf"))
    )


def postings_of(spark: SparkSession, tables_dir: str, words: list[str]) -> DataFrame:
    """Postings ``term, doc_id, tf`` of these terms in the current documents that may hold all of them."""
    v = read_table(spark, tables_dir, "web_docs").select("doc_id", "content", "load_ts")
    text, holds = F.lower("content"), F.lit(bool(words))
    for word in words:
        holds = holds & (F.call_function("instr", text, F.lit(word)) > 0)
    docs = D.latest_versions_containing(v, holds).select("doc_id", "content")
    found = T.term_occurrences(docs).where(F.col("term").isin(words))
    return found.groupBy("term", "doc_id").agg(F.count(F.lit(1)).cast("int").alias("tf"))


# -- stored tables --------------------------------------------------------


def current_docs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Resolve stored versions into the current table and store it keyed by doc_id
    in a new folder (never over its input)."""
    out = output_dir(spark, out_dir, "current_docs")
    return save_table(current(spark, tables_dir), os.path.join(out, "docs"), ["doc_id"])


def delete_docs(spark: SparkSession, tables_dir: str, doc_ids: list[str] | None = None,
                out_dir: str | None = None) -> DataFrame:
    """The current table without the listed doc_ids, stored in a new folder.

    Without a list, the documents whose current text is null or empty are
    deleted.  Ids that are absent or listed twice change nothing.
    """
    docs = current(spark, tables_dir)
    if doc_ids is None:
        kept = docs.where(F.length("content") > 0)
    else:
        kept = D.delete_rows(docs, D.ids_frame(spark, doc_ids), ["doc_id"])
    out = output_dir(spark, out_dir, "delete_docs")
    return save_table(kept, os.path.join(out, "docs"), ["doc_id"])


def page_snapshot(spark: SparkSession, tables_dir: str, doc_ids: list[str] | None = None) -> DataFrame:
    """Stored uri and content of the requested current documents.

    Without a list, those of every document that the doc-to-node files list.
    """
    if doc_ids is None:
        ids = R.doc_nodes(parsed_doc_nodes(spark, tables_dir)).select("doc_id")
    else:
        ids = D.ids_frame(spark, doc_ids)
    v = versions(spark, tables_dir).join(ids, "doc_id", "left_semi")
    return D.page_snapshot(D.current_docs(v), ids)


def word_count(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Occurrences of every term in the current documents, stored keyed by term."""
    out = output_dir(spark, out_dir, "word_count")
    counts = T.word_count(current_texts(spark, tables_dir))
    return save_table(counts, os.path.join(out, "word_counts"), ["term"])


def store_index(docs: DataFrame, path: str) -> DataFrame:
    """The inverted index of ``docs``, stored by term.

    Postings are read twice, to find the ranges of terms and to deal them out, and so wait beside the index.
    """
    unsorted = f"{path}_{uuid.uuid4().hex}"
    T.inverted_index(docs).write.parquet(unsorted)
    stored = save_table(docs.sparkSession.read.parquet(unsorted), path, ["term", "doc_id"])
    fs.delete(docs.sparkSession, unsorted)
    return stored


def build_inverted_index(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Postings ``term, doc_id, tf`` of the current documents, stored laid out by
    term (replacing an earlier index in the same folder)."""
    out = output_dir(spark, out_dir, "inverted_index")
    return store_index(current_texts(spark, tables_dir), os.path.join(out, "postings"))


#: Search tables as cells: row key, and for each qualifier a column of text or a number.
CELL_TABLES = ("documents", "index", "word_counts", "ranks")


def _cells(table: DataFrame, name: str, key: str, qualifier: Column, value: str) -> DataFrame:
    """One row per value that is not null."""
    text = table.schema[value].dataType.typeName() == "string"
    return table.where(F.col(value).isNotNull()).select(
        F.lit(name).alias("table_name"), F.col(key).alias("row_key"), qualifier.alias("qualifier"),
        (F.col(value) if text else F.lit(None).cast("string")).alias("text_value"),
        (F.lit(None) if text else F.col(value)).cast("double").alias("number_value"),
    )


def stored_table_cells(spark: SparkSession, tables_dir: str, tables: Iterable[str] = CELL_TABLES,
                       n: int | None = None) -> DataFrame:
    """Search tables as cells ``table_name, row_key, qualifier, text_value, number_value``.

    With ``n``, only the cells of each table's first ``n`` row keys.
    """
    cells = None
    for name in tables:
        if name == "documents":
            table, key = current(spark, tables_dir), "doc_id"
            parts = [(F.lit("URI"), "uri"), (F.lit("content"), "content")]
        elif name == "index":
            table, key = T.inverted_index(current_texts(spark, tables_dir)), "term"
            parts = [(F.col("doc_id"), "tf")]
        elif name == "word_counts":
            table, key, parts = T.word_count(current_texts(spark, tables_dir)), "term", [(F.lit("count"), "n")]
        elif name == "ranks":
            table, key, parts = doc_ranks(spark, tables_dir), "doc_id", [(F.lit("pagerank"), "rank")]
        else:
            raise ValueError(f"unknown table {name!r}")
        if n is not None:
            table = T.table_head(table, n, key)
        for qualifier, value in parts:
            own = _cells(table, name, key, qualifier, value)
            cells = own if cells is None else cells.unionByName(own)
    return cells


def tokenize_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every kept term occurrence ``doc_id, pos, term`` in text order."""
    return T.tokenize(current_texts(spark, tables_dir))


def term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current document, the map term -> occurrences."""
    return T.term_frequencies(T.inverted_index(current_texts(spark, tables_dir)))


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term, the number of current documents holding it."""
    return T.document_frequency(T.inverted_index(current_texts(spark, tables_dir)))


def top_terms(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent terms with their counts and positions."""
    return T.top_terms(T.word_count(current_texts(spark, tables_dir)), k).select(
        "term", "n", F.col("pos").cast("int").alias("pos")
    )


def lookup_term(spark: SparkSession, tables_dir: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """All postings ``doc_id, tf`` of one keyword."""
    return keyword_postings(spark, tables_dir, keyword)


def keyword_hit_count(spark: SparkSession, tables_dir: str,
                      keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """``keyword, n_pages``: current documents containing the keyword (0 if none)."""
    n = keyword_postings(spark, tables_dir, keyword).agg(F.count(F.lit(1)).alias("n_pages"))
    return n.select(F.lit(keyword).alias("keyword"), "n_pages")


def table_head(spark: SparkSession, tables_dir: str, n: int = 30) -> DataFrame:
    """Postings of the first ``n`` terms of the index in byte order."""
    return T.table_head(T.inverted_index(current_texts(spark, tables_dir)), n)


def doc_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min, Max, Ave, Std of document lengths in kept terms."""
    lengths = T.doc_lengths(current_texts(spark, tables_dir))
    return S.summary_stats(lengths.select(F.col("length").cast("double").alias("value")))


def approx_distinct_terms(spark: SparkSession, tables_dir: str,
                          rsd: float = 0.005) -> DataFrame:
    """Estimated vocabulary size from a HyperLogLog++ sketch (deterministic).

    Each task sketches its own terms; only fixed-size sketches are merged,
    so no shuffle of terms takes place.
    """
    occ = T.term_occurrences(current_texts(spark, tables_dir))
    return occ.agg(F.approx_count_distinct("term", rsd).cast("long").alias("n_terms"))


def approx_top_terms(spark: SparkSession, tables_dir: str, support: float = 0.001,
                     ) -> DataFrame:
    """Heavy-hitter terms: every term with at least ``support`` of all
    occurrences, with its count.

    Counts come from the pre-aggregated word count (partial counts per task,
    one shuffle of distinct terms), which meets the error bound exactly; the
    threshold is applied against the total without collecting any term.
    """
    counts = T.word_count(current_texts(spark, tables_dir))
    total = counts.agg(F.sum("n").alias("_total"))
    # ``total`` is a global aggregate: one row.
    return (
        counts.crossJoin(F.broadcast(total))
        .where(F.col("n") >= F.lit(support) * F.col("_total"))
        .select("term", F.col("n").alias("n_est"))
    )


# -- expected results as DuckDB SQL over the input tables, used by the tests --

# Current documents: the newest version of each doc_id.
CURRENT_DOCS_SQL = """
select doc_id, uri, content, load_ts from web_docs
where doc_id is not null and load_ts is not null
qualify row_number() over (partition by doc_id order by load_ts desc) = 1
"""

DELETE_DOCS_SQL = "select * from (" + CURRENT_DOCS_SQL + ") where content <> ''"

PAGE_SNAPSHOT_SQL = (
    "select doc_id, uri, content from (" + CURRENT_DOCS_SQL + ") "
    "where doc_id in (select doc_id from (" + DOC_NODES_SQL + "))"
)

# Kept term occurrences of current documents.  Han and Hiragana characters
# are spaced out first so that each stands alone; RE2 has no look-behind.
TERM_OCCURRENCES_SQL = """
with cur as (""" + CURRENT_DOCS_SQL + """),
w as (
  select doc_id, unnest(regexp_extract_all(
    regexp_replace(lower(content), '([\\p{Han}\\p{Hiragana}])', ' \\1 ', 'g'),
    '(?:\\p{L}(?:[.:''’·]\\p{L})*|\\p{Nd}(?:[.,;''’]\\p{Nd})*|[\\p{M}_])+', 0)) as term
  from cur where content is not null
)
select doc_id, term from w
where length(term) <= 255
  and term not in ('a','an','and','are','as','at','be','but','by','for','if','in','into','is','it',
                   'no','not','of','on','or','such','that','the','their','then','there','these',
                   'they','this','to','was','will','with')
  and not regexp_matches(term, '^_+$')
  and not regexp_matches(term, '^(0x[0-9a-f]+|[0-9a-f,]*|[0-9,]*\\.[0-9,]*)$')
"""

WORD_COUNT_SQL = (
    "with t as (" + TERM_OCCURRENCES_SQL + ") select term, count(*)::bigint as n from t group by term"
)

INVERTED_INDEX_SQL = (
    "with t as (" + TERM_OCCURRENCES_SQL + ") "
    "select term, doc_id, count(*)::int as tf from t group by term, doc_id"
)

DOCUMENT_FREQUENCY_SQL = (
    "with t as (" + TERM_OCCURRENCES_SQL + ") "
    "select term, count(distinct doc_id)::bigint as n_docs from t group by term"
)

TOP_TERMS_SQL = (
    "with c as (" + WORD_COUNT_SQL + ") "
    "select term, n, row_number() over (order by n desc, term)::int as pos "
    "from c order by n desc, term limit 100"
)

LOOKUP_TERM_SQL = (
    "with i as (" + INVERTED_INDEX_SQL + ") select doc_id, tf from i where term = 'snapshot'"
)

KEYWORD_HIT_COUNT_SQL = (
    "with i as (" + INVERTED_INDEX_SQL + ") "
    "select 'snapshot' as keyword, count(*)::bigint as n_pages from i where term = 'snapshot'"
)

TABLE_HEAD_SQL = (
    "with i as (" + INVERTED_INDEX_SQL + "), "
    "f as (select distinct term from i order by term limit 30) "
    "select term, doc_id, tf from i where term in (select term from f)"
)

DOC_LENGTH_STATS_SQL = """
with cur as (""" + CURRENT_DOCS_SQL + """),
t as (""" + TERM_OCCURRENCES_SQL + """),
l as (
  select c.doc_id, count(t.term)::double as len
  from cur c left join t on c.doc_id = t.doc_id
  where c.content is not null group by c.doc_id
)
select 'Min' as stat, min(len) as value from l
union all select 'Max', max(len) from l
union all select 'Ave', printf('%.2f', avg(len))::double from l
union all select 'Std', printf('%.4f', stddev_pop(len))::double from l
"""

STORED_TABLE_CELLS_SQL = """
with cur as (""" + CURRENT_DOCS_SQL + """), i as (""" + INVERTED_INDEX_SQL + """),
w as (""" + WORD_COUNT_SQL + """), r as (""" + LOAD_DOC_RANKS_SQL + """)
select 'documents' as table_name, doc_id as row_key, 'URI' as qualifier, uri as text_value, null::double as number_value
from cur where uri is not null
union all select 'documents', doc_id, 'content', content, null from cur where content is not null
union all select 'index', term, doc_id, null, tf::double from i
union all select 'word_counts', term, 'count', null, n::double from w
union all select 'ranks', doc_id, 'pagerank', null, rank from r
"""
