"""``spark.read.format("warc")``: archive files read as a stream, one task per file.

Unlike reading whole files into a binary column, each task opens its file
and gunzips it while parsing, so file size is not bounded by task memory.
Files are listed on the driver; their paths must be readable from every
executor (a shared mount).  Rows have the record schema of
``weft.sources.warc`` (records and damage rows).

    register(spark)
    parsed = spark.read.format("warc").option("pathGlobFilter", "*.warc*").load("/data/crawl")
"""

from __future__ import annotations

import fnmatch
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from weft.sources.warc import RECORD_SCHEMA, file_rows

_COLUMNS = [c.strip().split(" ")[0] for c in RECORD_SCHEMA.split(",")]


class _File(InputPartition):
    def __init__(self, path: str):
        super().__init__(path)
        self.path = path


class _WarcReader(DataSourceReader):
    def __init__(self, options):
        root = options.get("path")
        # A local or shared-mount path, given plainly or as a file: URI.
        if root.startswith("file://"):
            root = root[len("file://"):]
        elif root.startswith("file:"):
            root = root[len("file:"):]
        self.root = root
        self.glob = options.get("pathGlobFilter", "*")

    def partitions(self):
        if os.path.isfile(self.root):
            return [_File(self.root)]
        found = []
        for folder, _dirs, files in os.walk(self.root):
            for name in files:
                if fnmatch.fnmatch(name, self.glob) and not name.startswith((".", "_")):
                    found.append(os.path.join(folder, name))
        return [_File(p) for p in sorted(found)]

    def read(self, partition):
        with open(partition.path, "rb") as f:
            for row in file_rows(partition.path, f):
                yield tuple(row.get(c) for c in _COLUMNS)


class WarcDataSource(DataSource):
    """Web-archive files as rows of records (see the module docstring)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD_SCHEMA

    def reader(self, schema):
        return _WarcReader(self.options)


def register(spark: SparkSession) -> None:
    """Register the ``warc`` format on this session (and ship the package)."""
    from weft.session import ship_package

    ship_package(spark)
    spark.dataSource.register(WarcDataSource)


def read_archives(spark: SparkSession, path: str, glob: str = "*.warc*") -> DataFrame:
    """Records and damage rows of every archive file under ``path``."""
    register(spark)
    return spark.read.format("warc").option("pathGlobFilter", glob).load(path)
