"""Running an external program once per input file, across the cluster.

A work item is one file ``(file_name, content)``.  In its task the file is
written to a fresh scratch folder (a new one per attempt, so retries never
see each other's output), the program runs with ``#_INPUTFILE_#`` and
``#_OUTPUTFILE_#`` in its argument list replaced by the two local paths, and
the result is the output file, or stdout when no output placeholder is given.
A non-zero exit fails the task with the program's error output.  No shell is
involved: arguments are passed as a list.

A program that reads a large database on every start, such as a sequence
aligner, can take many files in one run (see ``Together``).
"""

from __future__ import annotations

import os
import re
import shutil
import subprocess
import tempfile
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INPUT_PLACEHOLDER = "#_INPUTFILE_#"
OUTPUT_PLACEHOLDER = "#_OUTPUTFILE_#"

OUTPUT_SCHEMA = "file_name string, output binary"


class ProgramFailed(RuntimeError):
    pass


def run_once(argv: list[str], file_name: str, content: bytes,
             env: dict[str, str] | None = None, resolve=None) -> bytes:
    """Run ``argv`` on one file in a fresh scratch folder and return its output."""
    # the program runs in this folder, where a path relative to ours would lead elsewhere
    work = os.path.realpath(tempfile.mkdtemp(prefix="weft-run-"))
    try:
        src = os.path.join(work, "in", os.path.basename(file_name) or "input")
        os.makedirs(os.path.dirname(src))
        with open(src, "wb") as f:
            f.write(content)
        dst = os.path.join(work, "out", os.path.basename(file_name) or "output")
        os.makedirs(os.path.dirname(dst))
        uses_output = any(OUTPUT_PLACEHOLDER in a for a in argv)
        args = [
            a.replace(INPUT_PLACEHOLDER, src).replace(OUTPUT_PLACEHOLDER, dst) for a in argv
        ]
        if resolve:
            args = resolve(args)
        full_env = dict(os.environ)
        full_env.update(env or {})
        done = subprocess.run(args, cwd=work, env=full_env, capture_output=True)
        if done.returncode != 0:
            raise ProgramFailed(
                f"{args[0]} exited with {done.returncode} on {file_name}: "
                + done.stderr.decode("utf-8", "replace")
            )
        if uses_output:
            with open(dst, "rb") as f:
                return f.read()
        return done.stdout
    finally:
        shutil.rmtree(work, ignore_errors=True)


class Together(NamedTuple):
    """How several files go through one run of a program."""

    #: Whether a file's content can be joined with others.
    fits: Callable[[bytes], bool]
    #: The contents of several files -> one input.
    join: Callable[[list[bytes]], bytes]
    #: Its output and the number of files -> the output of each.
    split: Callable[[bytes, int], list[bytes]]
    #: Most bytes of input for one run, unless a single file is larger.
    max_bytes: int = 8 << 20


_RECORD_START = re.compile(rb"^([^\S\n]*>[^\S\n]*)", re.M)


def _join_fasta(contents: list[bytes]) -> bytes:
    """All records, each named ``<place of its file>_<name>``."""
    return b"\n".join(_RECORD_START.sub(rb"\g<1>%d_" % i, c) for i, c in enumerate(contents))


def _split_hits(output: bytes, n: int) -> list[bytes]:
    """Tabular hits of each file, with the records' own names."""
    hits: list[list[bytes]] = [[] for _ in range(n)]
    for line in output.split(b"\n"):
        if line.strip():
            place, sep, hit = line.partition(b"_")
            if not sep or not place.isdigit() or int(place) >= n:
                raise ProgramFailed(f"a hit does not begin with the name of a query: {line[:200]!r}")
            hits[int(place)].append(hit + b"\n")
    return [b"".join(h) for h in hits]


#: Query files of an aligner that prints tabular hits, the query's name first.
FASTA_TO_HITS = Together(lambda c: c.lstrip().startswith(b">"), _join_fasta, _split_hits)


def _runs(contents: list[bytes], together: Together | None) -> Iterator[list[int]]:
    """Which files go into each run."""
    held, size = [], 0
    for i, content in enumerate(contents):
        if together is None or not together.fits(content):
            yield [i]
            continue
        if held and size + len(content) > together.max_bytes:
            yield held
            held, size = [], 0
        held.append(i)
        size += len(content)
    if held:
        yield held


def map_files(files: DataFrame, argv: list[str], env: dict[str, str] | None = None,
              resolve=None, together: Together | None = None) -> DataFrame:
    """``files(file_name, content)`` -> ``file_name, output`` (one program run per file,
    or for many files at once with ``together``).

    Files are spread over tasks by a shuffle on the file name; ``content``
    may be a string or binary column.  ``resolve`` may rewrite the final
    argument list inside the task (for example to locate shipped files).
    """
    from weft.session import ship_package

    ship_package(files.sparkSession)
    data = files.select("file_name", F.col("content").cast("binary").alias("content"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            names = list(pdf["file_name"])
            contents = [bytes(content) if content is not None else b"" for content in pdf["content"]]
            for run_of in _runs(contents, together):
                if len(run_of) == 1:
                    outs = [run_once(argv, names[run_of[0]], contents[run_of[0]], env, resolve)]
                else:
                    joined = together.join([contents[i] for i in run_of])
                    outs = together.split(run_once(argv, names[run_of[0]], joined, env, resolve), len(run_of))
                yield pd.DataFrame({"file_name": [names[i] for i in run_of], "output": outs})

    return data.repartition("file_name").mapInPandas(run, OUTPUT_SCHEMA)


def output_lines(outputs: DataFrame) -> DataFrame:
    """``file_name, line_no, line``: each output split on LF (a final LF does not
    start a line), decoded as UTF-8 with invalid bytes replaced."""
    text = F.make_valid_utf8(F.col("output").cast("string"))
    body = F.regexp_replace(text, r"\n\z", "")
    return (
        outputs.where(F.length("output") > 0)
        .select("file_name", F.posexplode(F.split(body, "\n", -1)).alias("i", "line"))
        .select("file_name", (F.col("i") + 1).cast("int").alias("line_no"), "line")
    )


# Tabular hit columns of a sequence aligner's ``-outfmt 6`` output.
HIT_SCHEMA = (
    "qseqid string, sseqid string, pident double, length int, mismatch int, gapopen int, "
    "qstart int, qend int, sstart int, send int, evalue double, bitscore double"
)


def parse_hits(lines: DataFrame) -> DataFrame:
    """Typed hit rows from tab-separated aligner output lines."""
    parsed = F.from_csv(F.col("line"), HIT_SCHEMA, {"sep": "\t", "mode": "PERMISSIVE"})
    return lines.where(F.col("line") != "").select("file_name", parsed.alias("h")).select(
        "file_name", "h.*"
    )
