"""Sources and sinks: what is written reads back as the same rows."""

import gzip
import os

from pyspark.sql import functions as F

from tests.conftest import data_dir
from weft.plans import numbers
from weft.sources import warc
from weft.sources.files import read_archive_files
from weft.sources.lines import read_lines
from weft.sources.tables import save_table, scan_table, write_key_values


def test_key_value_text_reads_back_in_key_order(spark, out_dir):
    df = spark.createDataFrame([(3, 0.5), (1, 0.25), (2, 1e-7)], "node_id bigint, rank double")
    write_key_values(df, "node_id", "rank", out_dir + "/kv")
    lines = [r[0] for r in spark.read.text(out_dir + "/kv").collect()]
    assert lines == ["1\t0.25", "2\t1.0E-7", "3\t0.5"]


def test_saved_table_is_laid_out_by_key(spark, out_dir):
    d = data_dir("sf0.01")
    values = numbers.values(spark, d)
    stored = save_table(values, out_dir + "/t", ["file", "line_no"])
    assert sorted(stored.collect()) == sorted(values.collect())
    # Each file of the table covers its own key range.
    files = (
        scan_table(spark, out_dir + "/t", ["file"]).withColumn("part", F.input_file_name())
        .groupBy("part").agg(F.min("file").alias("lo"), F.max("file").alias("hi")).orderBy("lo").collect()
    )
    for a, b in zip(files, files[1:]):
        assert a["hi"] <= b["lo"]


def test_line_tables_from_text_files(spark, out_dir):
    os.makedirs(out_dir + "/txt")
    # Made-up text files: CRLF, a blank line, a final line without LF.
    texts = {"a.txt": "1 2 3\r\n\n4\n", "b.txt": "x\ny"}
    for name, text in texts.items():
        with open(os.path.join(out_dir, "txt", name), "w", newline="") as f:
            f.write(text)
    rows = read_lines(spark, out_dir + "/txt").collect()
    got = {(os.path.basename(r["file"]), r["line_no"], r["line"]) for r in rows}
    assert got == {("a.txt", 1, "1 2 3\r"), ("a.txt", 2, ""), ("a.txt", 3, "4"),
                   ("b.txt", 1, "x"), ("b.txt", 2, "y")}


def _record(uri: str, trec: str, html: bytes) -> bytes:
    http = b"HTTP/1.1 200 OK\r\nContent-Length: " + str(len(html)).encode() + b"\r\n\r\n" + html
    head = [b"WARC/0.18", b"WARC-Type: response", b"WARC-Target-URI: " + uri.encode(),
            b"WARC-TREC-ID: " + trec.encode(), b"Content-Length: " + str(len(http)).encode()]
    return b"\n".join(head) + b"\n\n" + http + b"\n\n"


def _as_text_files(spark, tables_dir, name, folder):
    """Write a line table back out as one text file per ``file`` value."""
    rows = spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet")).dropDuplicates(
        ["file", "line_no"]).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file"], []).append((r["line_no"], r["line"]))
    for i, (f, lines) in enumerate(sorted(by_file.items())):
        path = os.path.join(folder, f.replace("/", "__"))
        os.makedirs(folder, exist_ok=True)
        # Line numbers may have gaps; text files cannot, so only the order is kept.
        with open(path, "w", newline="") as out:
            out.write("".join(line + "\n" for _, line in sorted(lines)))
    return by_file


def test_archive_data_source_streams_files(spark, out_dir):
    from weft.sources.warc_source import read_archives

    pages = spark.read.parquet(os.path.join(data_dir("sf0.01"), "pages.parquet")).collect()[:40]
    os.makedirs(out_dir + "/crawl/sub")
    for part in range(2):
        members = [gzip.compress(_record(p["url"], f"crawl-en0000-00-{p['page_id']:05d}",
                                         p["html"].encode("utf-8"))) for p in pages[part::2]]
        blob = b"".join(members)
        if part == 1:
            blob = blob[:-40]  # a cut-short last member
        with open(os.path.join(out_dir, "crawl", "sub" if part else "", f"{part:02d}.warc.gz"), "wb") as f:
            f.write(blob)
    streamed = read_archives(spark, out_dir + "/crawl")
    whole = warc.parse_archives(read_archive_files(spark, out_dir + "/crawl"))
    cols = ["path", "record_no", "trec_id", "content_length", "damage_offset", "damage_reason"]

    def rows(df):
        out = [tuple(r[c] for c in cols[1:]) + (os.path.basename(r["path"]), r["payload"] and bytes(r["payload"]))
               for r in df.collect()]
        return sorted(out, key=repr)

    got = rows(streamed)
    assert got == rows(whole)
    assert rows(read_archives(spark, "file://" + out_dir + "/crawl")) == got
    assert sum(1 for g in got if g[4] is not None) == 1
