"""Archive files ingested as they land.

Each micro-batch parses only its new files and merges, per doc_id, its best
response (greatest path and record number) into a stored table in place, so the
result does not depend on arrival order.  Damaged files are noted as found.  The
ingest job also keeps each winner's page text, and the document table is the
current ``web_docs`` table with those pages upserted.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators import docs as D
from weft.operators import web as W
from weft.session import output_dir, read_table, table_path
from weft.sources import warc
from weft.sources.keyed import KeyedTable, best, newest
from weft.streaming.files import file_stream, run_until_caught_up

FILES_SCHEMA = "path string, data binary"
LATEST_COLS = ["trec_id", "uri", "path", "record_no"]


def _tables(spark: SparkSession, root: str, ingest: bool) -> dict[str, KeyedTable]:
    table = lambda name, schema, key, merge: KeyedTable(spark, os.path.join(root, name), schema, [key], merge)
    tables = {
        "latest": table("latest", "doc_id string, trec_id string, uri string, path string, record_no bigint", "doc_id",
                        best(["doc_id"], LATEST_COLS, ["path", "record_no"])),
        "damaged": table("damaged", "path string, damage_offset bigint, damage_reason string, damage_kind string", "path",
                         newest(["path"], ["damage_offset", "damage_reason", "damage_kind"])),
    }
    if ingest:
        tables["pages"] = table(
            "pages", "doc_id string, uri string, content string, path string, record_no bigint, load_ts timestamp_ntz", "doc_id",
            best(["doc_id"], ["uri", "content", "path", "record_no", "load_ts"], ["path", "record_no"]))
    return tables


def apply_files(tables: dict[str, KeyedTable], files: DataFrame, batch: int) -> None:
    parsed = warc.parse_archives(files).persist(StorageLevel.DISK_ONLY)
    kept = W.dedupe_responses(W.responses(warc.records(parsed)))
    tables["latest"].update(kept.select("doc_id", *LATEST_COLS), batch)
    tables["damaged"].update(warc.damage(parsed), batch)
    if "pages" in tables:
        pages = W.page_texts(W.strip_http_headers(kept))
        tables["pages"].update(pages.withColumn("load_ts", F.localtimestamp()), batch)
    parsed.unpersist()


def _run(spark, tables_dir, out_dir, job, ingest, source, max_files_per_trigger) -> dict[str, KeyedTable]:
    out = output_dir(spark, out_dir, job)
    tables = _tables(spark, os.path.join(out, "tables"), ingest)
    files = file_stream(spark, source or table_path(tables_dir, "warc_files"), FILES_SCHEMA,
                        max_files_per_trigger)
    run_until_caught_up(files, lambda b, batch: apply_files(tables, b, batch), os.path.join(out, "checkpoint"))
    return tables


def stream_response_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            source: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest archived response per doc_id after every available file is ingested."""
    tables = _run(spark, tables_dir, out_dir, "stream_response_records", False, source,
                max_files_per_trigger)
    return tables["latest"].read().select("doc_id", *LATEST_COLS)


def stream_archive_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          source: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored document table after every available archive file is loaded:
    archived page text replaces the stored version of the same doc_id, stamped
    with the time its batch was loaded.  Pages without text replace nothing."""
    tables = _run(spark, tables_dir, out_dir, "stream_archive_ingest", True, source,
                max_files_per_trigger)
    current = D.current_docs(read_table(spark, tables_dir, "web_docs").select(
        "doc_id", "uri", "content", "load_ts"))
    pages = tables["pages"].read().where(F.col("content").isNotNull())
    return D.upsert_rows(current, pages, ["doc_id"])
