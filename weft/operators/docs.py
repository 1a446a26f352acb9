"""The stored document table: versions, the current table, keyed upserts and deletes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def current_docs(
    versions: DataFrame, key: str = "doc_id", version: str = "load_ts"
) -> DataFrame:
    """One row per ``key``: the version with the greatest ``version`` value.

    Rows equal in (key, version) are copies, so any of them may be kept.  The
    order in which versions arrive does not matter.

    Keys with several rows are found from the two narrow columns alone.  All
    other rows, most of them, pass through a join that Spark broadcasts while
    those keys are few, so their texts are neither shuffled nor sorted.
    """
    rows = versions.where(F.col(key).isNotNull() & F.col(version).isNotNull())
    repeated = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.max(version).alias(version)).where("_n > 1")
    single = rows.join(repeated.select(key), key, "left_anti")
    newest = rows.join(repeated.select(key, version), [key, version], "left_semi").dropDuplicates([key, version])
    return single.unionByName(newest).select(key, *[c for c in versions.columns if c != key])


def upsert_rows(table: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Apply a batch of keyed writes: rows of ``updates`` replace rows with the same keys.

    ``updates`` must be unique on ``keys``.  Rows of ``table`` whose keys are
    not updated are kept as they are.
    """
    kept = table.join(updates.select(*keys), keys, "left_anti")
    return kept.unionByName(updates.select(*table.columns))


def delete_rows(table: DataFrame, doomed: DataFrame, keys: list[str]) -> DataFrame:
    """Remove every row whose keys appear in ``doomed`` (repeats in ``doomed`` are harmless)."""
    return table.join(doomed.select(*keys), keys, "left_anti")


def ids_frame(spark, ids: Iterable[str], name: str = "doc_id") -> DataFrame:
    """A one-column frame of distinct ids, for semi and anti joins."""
    rows = sorted({(i,) for i in ids})
    return spark.createDataFrame(rows, f"{name} string")


def page_snapshot(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Stored uri and content of the requested ids that have a document.

    A semi join: repeated ids give one row, unknown ids give none.
    """
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_semi").select(
        "doc_id", "uri", "content"
    )


def latest_versions_containing(
    versions: DataFrame, needle: Column
) -> DataFrame:
    """Current versions restricted to those whose content satisfies ``needle``.

    Equivalent to ``current_docs(versions).where(needle)``, but the content
    column is scanned only through the filter: the newest ``load_ts`` per id
    is computed from the narrow (doc_id, load_ts) columns and joined back.
    """
    newest = versions.groupBy("doc_id").agg(F.max("load_ts").alias("load_ts"))
    hits = versions.where(needle).dropDuplicates(["doc_id", "load_ts"])
    return hits.join(newest, ["doc_id", "load_ts"], "left_semi")
