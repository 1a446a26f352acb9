"""Batch runs of external programs over many input files."""

from __future__ import annotations

import os

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators import external as X
from weft.session import output_dir, read_table
from weft.sources import fs


def list_input_files(spark: SparkSession, tables_dir: str, suffix: str = ".fa") -> DataFrame:
    """Input files whose name ends with ``suffix`` (all when empty); contents are
    not read."""
    files = read_table(spark, tables_dir, "query_seqs").select("file_name", "path")
    return files.where(F.col("file_name").endswith(suffix)) if suffix else files


def run_over_files(spark: SparkSession, files: DataFrame, argv: list[str], out_dir: str,
                   env: dict[str, str] | None = None, resolve=None, together: X.Together | None = None) -> DataFrame:
    """Run ``argv`` once per file (or for many files ``together``) and store each output under
    its input's name (``outputs/file_name=<name>/``); returns the stored outputs.

    They are also kept in one table, ``runs``.  It is what later steps read: opening a
    folder for every input takes far longer than reading what is in it.
    """
    runs = os.path.join(out_dir, "runs")
    X.map_files(files, argv, env, resolve, together).write.mode("overwrite").parquet(runs)
    stored = spark.read.schema(X.OUTPUT_SCHEMA).parquet(runs)
    stored.write.mode("overwrite").partitionBy("file_name").parquet(os.path.join(out_dir, "outputs"))
    # an empty name has no folder of its own and counts as null
    return stored.select("output", F.nullif(F.col("file_name"), F.lit("")).alias("file_name"))


def sort_query_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Byte-order ``sort`` of every query file, run in parallel; its output lines
    per file with 1-based line numbers."""
    out = output_dir(spark, out_dir, "sort_query_files")
    files = read_table(spark, tables_dir, "query_seqs").select("file_name", "content")
    outputs = run_over_files(spark, files, ["sort", X.INPUT_PLACEHOLDER], out, env={"LC_ALL": "C"})
    return X.output_lines(outputs)


def _fasta_database(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Write the sequence database as one FASTA file (the database is a fixed
    reference set, bounded in size, so one task writes it)."""
    db = read_table(spark, tables_dir, "seq_db")
    fasta = db.select(
        F.concat(F.lit(">"), "seq_id", F.lit(" "), "description", F.lit("\n"), "residues").alias("value")
    )
    fasta.coalesce(1).write.mode("overwrite").text(path)


def sequence_search(spark: SparkSession, tables_dir: str, program: list[str],
                    out_dir: str | None = None, archive: str | None = None,
                    db_in_archive: str | None = None) -> DataFrame:
    """Search every query file against the sequence database with an external
    aligner producing tabular (``-outfmt 6``) hits.

    By default the database is written from ``seq_db`` once, shipped to every
    executor with ``addFile`` and appended to the call as ``-db <local path>``.
    With ``archive`` (a .zip/.tar.gz holding program and database), the
    archive is shipped with ``addArchive`` and unpacked on each executor;
    ``db_in_archive`` is the database path inside it, and a program path
    starting with ``archive:`` is taken from the archive too.  Returns the
    typed hits with the query file name.

    One run takes the records of many query files, so the database is read once
    for megabytes of queries and not once for every file.
    """
    out = output_dir(spark, out_dir, "sequence_search")
    if archive:
        spark.sparkContext.addArchive(archive)
        unpacked = os.path.basename(archive)

        def locate_db(args: list[str]) -> list[str]:
            root = SparkFiles.get(unpacked)
            args = [os.path.join(root, a[len("archive:"):]) if a.startswith("archive:") else a
                    for a in args]
            return args + ["-db", os.path.join(root, db_in_archive or "")]
    else:
        db_dir = os.path.join(out, "database")
        _fasta_database(spark, tables_dir, db_dir)
        db_name = [n for n in fs.list_children(spark, db_dir) if n.startswith("part-")][0]
        spark.sparkContext.addFile(os.path.join(db_dir, db_name))

        def locate_db(args: list[str]) -> list[str]:
            return args + ["-db", SparkFiles.get(db_name)]

    files = read_table(spark, tables_dir, "query_seqs").select("file_name", "content")
    outputs = run_over_files(spark, files, list(program), out, resolve=locate_db, together=X.FASTA_TO_HITS)
    return X.parse_hits(X.output_lines(outputs))


# -- expected results as DuckDB SQL over the input tables, used by the tests --

LIST_INPUT_FILES_SQL = "select file_name, path from query_seqs where suffix(file_name, '.fa')"

# Byte-order sort of each file's lines (a final LF does not start a line).
SORT_QUERY_FILES_SQL = """
with f as (
  select file_name,
         string_split(case when suffix(content, chr(10)) then content[1:-2] else content end, chr(10)) as lines
  from query_seqs where content <> ''
),
l as (select file_name, unnest(lines) as line from f)
select file_name, row_number() over (partition by file_name order by encode(line))::int as line_no, line from l
"""
