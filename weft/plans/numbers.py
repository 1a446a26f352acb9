"""Jobs over numeric series files: typed loading, quarantine and statistics."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators import stats as S
from weft.session import output_dir, read_table
from weft.sources.tables import save_table, write_key_values

log = logging.getLogger(__name__)


def number_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "number_lines")


def values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed values of the accepted files (not stored)."""
    return S.number_series(number_lines(spark, tables_dir))


def summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file summaries with bad-line counts (not stored)."""
    return S.file_summaries(number_lines(spark, tables_dir))


def _write_rejected(lines: DataFrame, out: str) -> None:
    S.rejected_files(lines).write.mode("overwrite").parquet(os.path.join(out, "rejected_files"))


def load_number_series(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store ``file, line_no, value`` of accepted files and list rejected files
    with their first bad line."""
    out = output_dir(spark, out_dir, "number_series")
    lines = number_lines(spark, tables_dir)
    _write_rejected(lines, out)
    return save_table(S.number_series(lines), os.path.join(out, "values"), ["file", "line_no"])


def invalid_number_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line that is not a decimal number, where it is and as stored."""
    return S.invalid_lines(number_lines(spark, tables_dir))


def basic_statistics(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per accepted file: Min, Max, Ave, Std.  Rejected files (with their first
    bad line) go to ``rejected_files/``; ``stat<TAB>value`` text per file goes
    to ``text/file=<name>/``, replacing earlier output."""
    out = output_dir(spark, out_dir, "basic_statistics")
    per_file = os.path.join(out, "summaries")
    summaries(spark, tables_dir).write.mode("overwrite").parquet(per_file)
    per_file = spark.read.parquet(per_file)
    per_file.where(F.col("n_bad") > 0).select("file", "first_bad_line_no").write.mode(
        "overwrite").parquet(os.path.join(out, "rejected_files"))
    stats = S.summary_rows(S.accepted(per_file), ["file"])
    stored = save_table(stats, os.path.join(out, "stats"), ["file", "stat"])
    write_key_values(stored, "stat", "value", os.path.join(out, "text"), partition_by="file")
    return stored


def min_max_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact smallest and largest value of each accepted file."""
    return S.accepted(summaries(spark, tables_dir)).select("file", "min", "max")


def partial_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A mergeable summary ``n, min, max, sum, m2`` per accepted file."""
    return S.accepted(summaries(spark, tables_dir)).select("file", "n", "min", "max", "sum", "m2")


def merged_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One Min, Max, Ave, Std over all accepted files, merged from per-file partials."""
    per_file = S.accepted(summaries(spark, tables_dir)).select("file", "n", "min", "max", "sum", "m2")
    return S.summary_rows(S.merge_partials(per_file))


def approx_number_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of each accepted file."""
    return S.file_quantiles(number_lines(spark, tables_dir))


# -- expected results as DuckDB SQL over the input tables, used by the tests --

_LINES_SQL = """
with l as (
  select distinct file, line_no, line,
    regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') as t
  from number_lines
),
c as (
  select file, line_no, line,
         regexp_matches(t, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') as ok,
         try_cast(t as double) as value
  from l
),
good as (select file from c group by file having bool_and(ok)),
v as (select file, line_no, value from c where file in (select file from good))
"""

INVALID_NUMBER_LINES_SQL = _LINES_SQL + "select file, line_no, line from c where not ok"

LOAD_NUMBER_SERIES_SQL = _LINES_SQL + "select file, line_no, value from v"

# Moments by two passes: the mean first, then squared deviations from it.
_MOMENTS_SQL = """,
a as (select file, count(*) as n, min(value) as mn, max(value) as mx, avg(value) as c from v group by file),
m as (select v.file, sum(value - c) as s1, sum((value - c) * (value - c)) as s2
      from v join a using (file) group by v.file),
p as (select file, n, mn, mx, n * c + s1 as s, greatest(s2 - s1 * s1 / n, 0) as m2 from a join m using (file))
"""

BASIC_STATISTICS_SQL = _LINES_SQL + _MOMENTS_SQL + """
select file, 'Min' as stat, mn as value from p
union all select file, 'Max', mx from p
union all select file, 'Ave', printf('%.2f', s / n)::double from p
union all select file, 'Std', printf('%.4f', sqrt(m2 / n))::double from p
"""

MIN_MAX_STATISTICS_SQL = _LINES_SQL + "select file, min(value) as min, max(value) as max from v group by file"

PARTIAL_STATISTICS_SQL = _LINES_SQL + _MOMENTS_SQL + """
select file, n::bigint as n, mn as min, mx as max, s as sum, m2 from p
"""

MERGED_STATISTICS_SQL = _LINES_SQL + """,
a as (select count(*) as n, min(value) as mn, max(value) as mx, avg(value) as c from v),
m as (select sum(value - c) as s1, sum((value - c) * (value - c)) as s2 from v, a),
p as (select n, mn, mx, n * c + s1 as s, greatest(s2 - s1 * s1 / n, 0) as m2 from a, m)
select 'Min' as stat, mn as value from p
union all select 'Max', mx from p
union all select 'Ave', printf('%.2f', s / n)::double from p
union all select 'Std', printf('%.4f', sqrt(m2 / n))::double from p
"""
