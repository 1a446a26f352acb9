"""Folder checks through Hadoop's FileSystem, so they work on any cluster store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Create (or replace) a small file."""
    fs, p = _path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create (or replace) a small marker file."""
    write_bytes(spark, path, text.encode("utf-8"))


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def delete(spark: SparkSession, path: str) -> None:
    """Remove a folder (recursively) or file.  Callers pass only paths they created."""
    fs, p = _path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
