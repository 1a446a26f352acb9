"""Word counts, the inverted index and the statistics derived from them.

Everything is computed from a frame of current documents
``(doc_id, content)``.  Terms are extracted by a JVM regex
(``weft.functions.terms``), so the whole pipeline runs in whole-stage
generated code; the only shuffles are the groupings by term or document.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weft.functions.terms import keyword_term, term_counts, terms


def tokenize(docs: DataFrame, drop_numbers: bool = True) -> DataFrame:
    """One row per kept term occurrence: ``doc_id, pos, term`` (pos is 1-based
    among the document's kept terms, in text order)."""
    return (
        docs.where(F.col("content").isNotNull())
        .select("doc_id", F.posexplode(terms(F.col("content"), drop_numbers)))
        .select("doc_id", (F.col("pos") + 1).cast("int").alias("pos"), F.col("col").alias("term"))
    )


def term_occurrences(docs: DataFrame, drop_numbers: bool = True) -> DataFrame:
    """One row per kept term occurrence: ``doc_id, term`` (no positions)."""
    return docs.where(F.col("content").isNotNull()).select(
        "doc_id", F.explode(terms(F.col("content"), drop_numbers)).alias("term")
    )


def inverted_index(docs: DataFrame, drop_numbers: bool = True) -> DataFrame:
    """Postings ``term, doc_id, tf``: how often each term occurs in each document.

    Terms are counted document by document, so a task never holds more than one
    document's, and nothing is shuffled.  Each doc_id must come once.
    """
    found = docs.where(F.col("content").isNotNull()).select(
        "doc_id", F.inline(term_counts(terms(F.col("content"), drop_numbers)))
    )
    return found.select("term", "doc_id", "tf")


def word_count(docs: DataFrame, drop_numbers: bool = True) -> DataFrame:
    """Total occurrences of each term across the corpus: ``term, n``.

    The map side pre-aggregates per partition, so a very frequent term sends
    one partial count per task through the shuffle, not one row per occurrence.
    """
    return (
        term_occurrences(docs, drop_numbers)
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def word_count_from_index(postings: DataFrame) -> DataFrame:
    """Word counts from a stored index: the sum of ``tf`` per term."""
    return postings.groupBy("term").agg(F.sum("tf").cast("long").alias("n"))


def term_frequencies(postings: DataFrame) -> DataFrame:
    """Per document, the map from each of its terms to its count.

    One map per document is bounded by the document's vocabulary; maps per
    term would not be, so the index itself stays as rows.  Postings are dealt out by
    document first: maps are then made in parts of a bounded size, not in whole input splits.
    """
    return postings.repartition("doc_id").groupBy("doc_id").agg(
        F.map_from_entries(F.collect_list(F.struct("term", "tf"))).alias("term_counts")
    )


def document_frequency(postings: DataFrame) -> DataFrame:
    """Number of documents holding each term: ``term, n_docs``."""
    return postings.groupBy("term").agg(F.count(F.lit(1)).alias("n_docs"))


def top_terms(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent terms, ties by term in byte order, with 1-based ``pos``.

    ``orderBy().limit()`` plans as a top-k (TakeOrderedAndProject) that keeps
    only ``k`` rows per task; numbering the k survivors is then a tiny window.
    """
    order = [F.desc("n"), F.col("term").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.withColumn("pos", F.row_number().over(Window.orderBy(*order)))


def lookup_term(postings: DataFrame, keyword: str) -> DataFrame:
    """Postings ``doc_id, tf`` of one keyword: lower-cased, neither trimmed nor split."""
    return postings.where(F.col("term") == keyword_term(keyword)).select("doc_id", "tf")


def hit_count(postings: DataFrame, keyword: str) -> DataFrame:
    """One row ``keyword, n_pages``: documents holding the keyword (0 when none)."""
    n = lookup_term(postings, keyword).agg(F.count(F.lit(1)).alias("n_pages"))
    return n.select(F.lit(keyword).alias("keyword"), "n_pages")


def match_all(postings: DataFrame, words: list[str]) -> DataFrame:
    """``doc_id, tf`` of the documents that hold every one of ``words`` (different terms); ``tf`` adds up theirs.

    Posting lists are intersected one after another, the rarest term's first, so
    what is carried along is never longer than the shortest list.
    """
    found = postings.where(F.col("term").isin(words))
    n = dict(found.groupBy("term").count().collect())  # a row for each word asked for
    if not words or len(n) < len(words):
        return postings.where(F.lit(False)).select("doc_id", F.col("tf").cast("long"))
    first, *others = sorted(words, key=lambda w: (n[w], w))
    match = found.where(F.col("term") == first).select("doc_id", F.col("tf").cast("long"))
    for word in others:
        more = found.where(F.col("term") == word).select("doc_id", F.col("tf").alias("_more"))
        match = match.join(more, "doc_id").select("doc_id", (F.col("tf") + F.col("_more")).alias("tf"))
    return match


def _smallest(n: int, batch_names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.array([], pa.string())
        for batch in batches:
            held = pc.unique(pa.concat_arrays([held, batch.column(0).cast(pa.string())]))
            held = held.take(pc.sort_indices(held)[:n])
        yield pa.record_batch([held], names=batch_names)

    return run


def first_keys(table: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` smallest different values of a text column in UTF-8 byte order.

    Each task sends on at most ``n``.
    """
    keys = table.where(F.col(key).isNotNull()).select(key).mapInArrow(_smallest(n, [key]), f"{key} string")
    return keys.distinct().orderBy(key).limit(n)


def table_head(table: DataFrame, n: int = 30, key: str = "term") -> DataFrame:
    """All rows of the ``n`` smallest row keys of a table; a frequent key brings all its rows."""
    return table.join(first_keys(table, key, n), key, "left_semi").select(table.columns)


def doc_lengths(docs: DataFrame, drop_numbers: bool = True) -> DataFrame:
    """Number of kept term occurrences per document with content (0 allowed)."""
    return docs.where(F.col("content").isNotNull()).select(
        "doc_id", F.size(terms(F.col("content"), drop_numbers)).cast("long").alias("length")
    )
