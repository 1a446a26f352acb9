"""Per-file programs and keyword search on inputs built by the test."""

import sys

import pytest
from pyspark.sql import functions as F

from weft.operators import external as X
from weft.operators import text as T
from weft.plans import external

# Made-up query files: CRLF, no final newline, an empty file, non-ASCII.
FILES = [("one.fa", "b\r\nA\na\n"), ("two.fa", "z\ny"), ("empty.fa", ""), ("three.fa", "é\ne\n\n")]


def test_sort_runs_once_per_file_to_stdout(spark):
    files = spark.createDataFrame(FILES, "file_name string, content string")
    out = X.output_lines(X.map_files(files, ["sort", X.INPUT_PLACEHOLDER], env={"LC_ALL": "C"}))
    got = {}
    for r in out.orderBy("file_name", "line_no").collect():
        got.setdefault(r["file_name"], []).append(r["line"])
    assert got == {"one.fa": ["A", "a", "b\r"], "two.fa": ["y", "z"], "three.fa": ["", "e", "é"]}


def test_output_file_placeholder(spark):
    files = spark.createDataFrame(FILES[:2], "file_name string, content string")
    argv = ["sort", "-o", X.OUTPUT_PLACEHOLDER, X.INPUT_PLACEHOLDER]
    out = X.output_lines(X.map_files(files, argv, env={"LC_ALL": "C"}))
    assert out.where(F.col("file_name") == "two.fa").orderBy("line_no").select("line").collect()[0][0] == "y"


def test_a_failing_program_fails_with_its_error_output(spark):
    files = spark.createDataFrame(FILES[:1], "file_name string, content string")
    argv = [sys.executable, "-c", "import sys; sys.stderr.write('no database given'); sys.exit(3)"]
    with pytest.raises(Exception, match="no database given"):
        X.map_files(files, argv).collect()


def test_hits_parse_from_tabular_output(spark):
    lines = spark.createDataFrame(
        [("f", 1, "q1\tdb|P1\t98.5\t30\t1\t0\t1\t90\t5\t34\t1e-10\t55.1"), ("f", 2, "")],
        "file_name string, line_no int, line string",
    )
    h = X.parse_hits(lines).collect()
    assert len(h) == 1 and h[0]["sseqid"] == "db|P1" and h[0]["evalue"] == 1e-10 and h[0]["send"] == 34


def test_listing_and_reading_files_from_a_folder(spark, out_dir):
    import os

    from weft.sources.files import list_files, read_archive_files

    os.makedirs(os.path.join(out_dir, "in", "sub"))
    for name, body in [("a.fa", b">x\nAC\n"), ("sub/b.fa", b">y\n"), ("sub/e f%.fa", b""), ("c.txt", b"n"),
                       ("d.warc", b"WARC/1.0\n")]:
        with open(os.path.join(out_dir, "in", name), "wb") as f:
            f.write(body)
    names = sorted(r["file_name"] for r in list_files(spark, os.path.join(out_dir, "in"), "*.fa").collect())
    assert names == ["a.fa", "b.fa", "e f%.fa"]
    assert "content" not in list_files(spark, os.path.join(out_dir, "in")).columns
    data = read_archive_files(spark, os.path.join(out_dir, "in")).collect()
    assert [bytes(r["data"]) for r in data] == [b"WARC/1.0\n"]


def test_program_and_database_shipped_as_an_archive(spark, out_dir):
    import os
    import shutil

    # A made-up "aligner" that prints one hit line naming its database file.
    pkg = os.path.join(out_dir, "pkg")
    os.makedirs(os.path.join(pkg, "db"))
    with open(os.path.join(pkg, "db", "prot.fa"), "w") as f:
        f.write(">p1\nMKV\n")
    with open(os.path.join(pkg, "fake_aligner.py"), "w") as f:
        f.write("import sys, os\n"
                "db = sys.argv[sys.argv.index('-db') + 1]\n"
                "print('\\t'.join(['q', os.path.basename(db), '100', '3', '0', '0', '1', '3', '1', '3', '0', '6']))\n")
    archive = shutil.make_archive(os.path.join(out_dir, "bundle"), "zip", pkg)
    tables = os.path.join(out_dir, "tables")
    spark.createDataFrame([("q1.fa", "p", ">q\nMKV\n")], "file_name string, path string, content string") \
        .write.parquet(os.path.join(tables, "query_seqs.parquet"))
    hits = external.sequence_search(
        spark, tables, [sys.executable, "archive:fake_aligner.py", X.INPUT_PLACEHOLDER],
        out_dir=os.path.join(out_dir, "run"), archive=archive, db_in_archive="db/prot.fa",
    ).collect()
    assert [(h["file_name"], h["sseqid"]) for h in hits] == [("q1.fa", "prot.fa")]


def test_many_query_files_share_a_run_and_keep_their_own_hits(spark, out_dir):
    # A made-up "aligner": a hit for every query record, with the number of records in its run as bitscore.
    program = ("import sys; names = [l[1:].split()[0] for l in open(sys.argv[1]) if l[0] == '>']; "
               "[print(n, 'p', 100, 3, 0, 0, 1, 3, 1, 3, 0, len(names), sep='\\t') for n in names]")
    # One name in two files, a file without records, text before the first record.
    files = spark.createDataFrame([("a.fa", ">q1 x\nMKV"), ("b.fa", "\n>q1\nMKV\n>2_q\nMKV\n"), ("c.fa", ""), ("d.fa", "MKV\n>q3\nMK\n")],
                                  "file_name string, content string").coalesce(1)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        outputs = X.map_files(files, [sys.executable, "-c", program, X.INPUT_PLACEHOLDER], together=X.FASTA_TO_HITS)
        hits = X.parse_hits(X.output_lines(outputs)).collect()
        assert sorted(r.file_name for r in outputs.collect()) == ["a.fa", "b.fa", "c.fa", "d.fa"]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert sorted((h.file_name, h.qseqid, h.bitscore) for h in hits) == [
        ("a.fa", "q1", 3.0), ("b.fa", "2_q", 3.0), ("b.fa", "q1", 3.0), ("d.fa", "q3", 1.0)]


def test_a_program_finds_its_input_where_the_temp_folder_depends_on_the_working_folder(tmp_path, monkeypatch):
    monkeypatch.chdir(tmp_path)
    monkeypatch.setattr("tempfile.tempdir", "/proc/self/cwd")
    assert X.run_once(["sort", X.INPUT_PLACEHOLDER], "f", b"b\na\n") == b"a\nb\n"


def test_outputs_are_stored_by_name_and_read_from_one_table(spark, out_dir):
    names = [f"f{i}.txt" for i in range(40)] + ["a b=c", "f0.txt", ""]  # invented files, one name twice
    files = spark.createDataFrame([(n, f"{n}\nA\n".encode() if n != "f1.txt" else None) for n in names], "file_name string, content binary")
    stored = external.run_over_files(spark, files, ["sort", X.INPUT_PLACEHOLDER], out_dir, {"LC_ALL": "C"})
    rows = lambda df: sorted((r.file_name or "", bytes(r.output)) for r in df.select("file_name", "output").collect())
    assert rows(stored) == sorted((n, b"" if n == "f1.txt" else b"".join(sorted([f"{n}\n".encode(), b"A\n"]))) for n in names)
    by_name = spark.read.schema("output binary, file_name string").parquet(out_dir + "/outputs")
    assert rows(by_name) == rows(stored) and by_name.where("file_name IS NULL").count() == stored.where("file_name IS NULL").count() == 1
    assert len(by_name.inputFiles()) >= 42 > len(stored.inputFiles())
