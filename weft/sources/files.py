"""Files in a folder as rows: a listing, or whole archive files for parsing."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """One row per file under ``path``, empty ones included: ``file_name, path``.

    ``glob`` filters by file name (for example ``*.fa``).  The rows come from
    Spark's own listing of the folder; no file is opened.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    # written as in the path column of a scan: decoded, and one slash where there is no host
    paths = [re.sub("^([^:/]+):///", r"\1:/", unquote(uri)) for uri in reader.load(path).inputFiles()]
    return spark.createDataFrame([(p.rsplit("/", 1)[-1], p) for p in paths], "file_name string, path string")


def read_archive_files(spark: SparkSession, path: str, glob: str = "*.warc*") -> DataFrame:
    """``path, data`` for every archive file under ``path``: one row per file,
    read by one task (a single file must fit in task memory; files are not split)."""
    reader = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
    )
    return reader.load(path).select("path", F.col("content").alias("data"))
