"""Per-file statistics maintained as numeric lines stream in.

Each batch is reduced to mergeable per-file partials, ``n, min, max, sum, m2``
plus the count and first position of bad lines, and merged into the stored table
with the pooled-variance rule.  A file that ever had a bad line stays rejected.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators import stats as S
from weft.session import output_dir, table_path
from weft.sources.keyed import KeyedTable
from weft.streaming.files import file_stream, run_until_caught_up

LINES_SCHEMA = "file string, line_no bigint, line string"
PARTIALS_SCHEMA = (
    "file string, n bigint, min double, max double, sum double, m2 double, "
    "n_bad bigint, first_bad_line_no bigint"
)


def merge_partials_by_file(df: DataFrame) -> DataFrame:
    """Pairwise-mergeable combination of per-file partials (Chan et al.)."""
    pooled = df.groupBy("file").agg(F.sum("n").alias("_n"), F.sum("sum").alias("_sum"))
    mean_i = F.col("sum") / F.col("n")
    dev = F.when(F.col("n") > 0, F.col("n") * F.pow(mean_i - F.col("_sum") / F.col("_n"), 2)).otherwise(0.0)
    return df.join(pooled, "file").groupBy("file").agg(
        F.first("_n").alias("n"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        F.first("_sum").alias("sum"),
        (F.sum("m2") + F.sum(dev)).alias("m2"),
        F.sum("n_bad").alias("n_bad"),
        F.min("first_bad_line_no").alias("first_bad_line_no"),
    )


def stream_number_stats(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        source: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Running per-file Min, Max, Ave, Std; returns the statistics of the files
    without bad lines once everything available has been applied."""
    out = output_dir(spark, out_dir, "stream_number_stats")
    table = KeyedTable(spark, os.path.join(out, "partials"), PARTIALS_SCHEMA, ["file"], merge_partials_by_file)
    lines = file_stream(spark, source or table_path(tables_dir, "number_lines"), LINES_SCHEMA,
                        max_files_per_trigger)
    run_until_caught_up(lines, lambda b, batch: table.update(S.file_summaries(b), batch), os.path.join(out, "checkpoint"))
    return S.summary_rows(S.accepted(table.read()), ["file"])
