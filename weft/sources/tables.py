"""Stored tables: keyed Parquet tables and ``key<TAB>value`` text output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def save_table(df: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Create or replace a Parquet table laid out by ``keys``.

    Rows are range-partitioned and sorted by key, so each file covers one key
    range and Parquet min/max statistics let a key lookup skip the rest.
    Returns the stored table as read back.  ``path`` must not be read by the
    plan being written.
    """
    (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .write.mode("overwrite")
        .parquet(path)
    )
    return df.sparkSession.read.parquet(path)


def numbered(df: DataFrame, key: str, path: str) -> DataFrame:
    """Adds ``number``: 0 to N-1 in order of ``key``, whose values must differ.

    The rows are stored under ``path`` in ranges of the key, each sorted by one
    task; a row's number is its place there plus the sizes of the ranges before.
    """
    spark = df.sparkSession
    placed = df.repartitionByRange(key).sortWithinPartitions(key).select("*", F.monotonically_increasing_id().alias("_place"))
    placed.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path).withColumn("_range", F.shiftright("_place", 33))
    sizes = stored.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    # one row per range
    before = sizes.select("_range", (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_before"))
    number = F.col("_before") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return stored.join(F.broadcast(before), "_range").select(*df.columns, number.alias("number"))


def scan_table(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read chosen columns of a stored table (only those columns are read)."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def write_key_values(df: DataFrame, key: str, value: str, path: str,
                     partition_by: str | None = None) -> None:
    """Write ``key<TAB>value`` lines in key order, replacing earlier output.

    With ``partition_by``, one folder per value of that column (for example
    one output per input file).
    """
    line = F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string")).alias("value")
    cols = [line] + ([F.col(partition_by)] if partition_by else [])
    ordered = df.orderBy(*([partition_by] if partition_by else []), key).select(*cols)
    writer = ordered.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.text(path)
