"""Summary statistics of numeric series: min, max, mean and population deviation.

Series arrive as line tables ``(file, line_no, line)``.  A file with any line
that is not a decimal number is rejected whole.  Per-file partial summaries
``(n, min, max, sum, m2)`` merge exactly into the summary of their union, so
the same code serves one file, many files, or a stream of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.functions.numbers import decimal_value, is_decimal, round_half_even

STAT_NAMES = ("Min", "Max", "Ave", "Std")

#: Lines of a file that meet its mean in one task.
LINES_PER_BLOCK = 1_000_000


def classify_lines(lines: DataFrame) -> DataFrame:
    """Adds ``valid`` and ``value`` to a line table."""
    return lines.withColumn("valid", is_decimal(F.col("line"))).withColumn(
        "value", decimal_value(F.col("line"))
    )


def invalid_lines(lines: DataFrame) -> DataFrame:
    """Every line that is not a valid number: ``file, line_no, line`` as stored."""
    return lines.where(~is_decimal(F.col("line"))).select("file", "line_no", "line")


def rejected_files(lines: DataFrame) -> DataFrame:
    """Files holding at least one bad line, with the first bad ``line_no``."""
    return (
        invalid_lines(lines)
        .groupBy("file")
        .agg(F.min("line_no").alias("first_bad_line_no"), F.count(F.lit(1)).alias("n_bad"))
    )


def moments(values: DataFrame, keys: list[str], extra=()) -> DataFrame:
    """``n, min, max, sum, m2`` of ``value`` per group (plus ``extra`` aggregates),
    right to rounding even for large values with a tiny spread.

    The first pass finds each group's mean ``c``, the second adds up ``value - c``
    and its square, so large, nearly equal numbers are never subtracted.  Both
    are pre-aggregated per task.  Where rows have a ``line_no``, the means are
    joined by blocks of lines, so a group of any size is spread over tasks.
    """
    v, n = F.col("value"), F.col("n")
    block = F.floor(F.col("line_no") / LINES_PER_BLOCK) if "line_no" in values.columns else F.lit(0)
    placed = values.withColumn("_block", block.cast("long"))
    first = placed.groupBy(*keys).agg(
        F.count(v).alias("n"), F.min(v).alias("min"), F.max(v).alias("max"), F.avg(v).alias("_c"),
        F.min("_block").alias("_from"), F.max("_block").alias("_to"), *extra,
    )
    means = first.where(n > 0).select(*keys, "_c", F.explode(F.sequence("_from", "_to")).alias("_block"))
    d = v - F.col("_c")
    second = placed.where(v.isNotNull()).join(means, [*keys, "_block"]).groupBy(*keys).agg(
        F.sum(d).alias("_s1"), F.sum(d * d).alias("_s2"))
    m2 = F.greatest(F.col("_s2") - F.col("_s1") * F.col("_s1") / n, F.lit(0.0))
    return (
        first.join(second, keys, "left")
        .withColumn("sum", F.when(n > 0, n * F.col("_c") + F.col("_s1")).otherwise(0.0))
        .withColumn("m2", F.when(n > 0, m2).otherwise(0.0))
        .drop("_c", "_from", "_to", "_s1", "_s2")
    )


def file_summaries(lines: DataFrame) -> DataFrame:
    """One mergeable summary per file from its lines: ``n, min, max, sum, m2``
    over the valid values, plus ``n_bad`` and ``first_bad_line_no``.  Files
    with ``n_bad > 0`` are rejected.

    Every aggregate is partial per task before the shuffle, so a file holding
    a large share of all lines is summarized in parallel.
    """
    ok = is_decimal(F.col("line"))
    typed = lines.select("file", "line_no", ok.alias("_ok"),
                         F.when(ok, decimal_value(F.col("line"))).alias("value"))
    return moments(typed, ["file"], extra=(
        F.sum((~F.col("_ok")).cast("long")).alias("n_bad"),
        F.min(F.when(~F.col("_ok"), F.col("line_no"))).alias("first_bad_line_no"),
    )).select("file", "n", "min", "max", "sum", "m2", "n_bad", "first_bad_line_no")


def accepted(summaries: DataFrame) -> DataFrame:
    """Summaries of files without bad lines."""
    return summaries.where(F.col("n_bad") == 0)


def file_quantiles(
    lines: DataFrame,
    probabilities=(0.5, 0.9, 0.99),
    names=("p50", "p90", "p99"),
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles of each file without bad lines, in one aggregation.

    ``percentile_approx`` keeps a bounded, mergeable sketch per file; partial
    sketches are merged across tasks, so a large file is not gathered in one
    place.  Rank error is at most ``n / accuracy``.
    """
    ok = is_decimal(F.col("line"))
    v = F.when(ok, decimal_value(F.col("line")))
    out = lines.groupBy("file").agg(
        F.percentile_approx(v, list(probabilities), accuracy).alias("_q"),
        F.sum((~ok).cast("long")).alias("_bad"),
    )
    return out.where(F.col("_bad") == 0).select(
        "file", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)]
    )


def number_series(lines: DataFrame) -> DataFrame:
    """Typed values of accepted files: ``file, line_no, value``.

    Each file's validity is an aggregate over its lines (one row per file);
    the lines are then semi-joined to the accepted files.  The file list is
    small, so adaptive execution broadcasts it once its real size is known,
    and the lines of a large file are never gathered in one task.
    """
    typed = classify_lines(lines)
    good = typed.groupBy("file").agg(F.bool_and("valid").alias("ok")).where("ok")
    return typed.join(good.select("file"), "file", "left_semi").select(
        "file", "line_no", "value"
    )


def partial_stats(values: DataFrame, by: str | list[str] = "file") -> DataFrame:
    """One mergeable summary per group: ``n, min, max, sum, m2``.

    ``m2`` is the sum of squared deviations from the group's mean, computed
    by ``moments`` so values near 1e9 with a tiny spread keep their true
    deviation.
    """
    by = [by] if isinstance(by, str) else list(by)
    return moments(values, by).select(*by, "n", "min", "max", "sum", "m2")


def merge_partials(partials: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Combine summaries without the raw rows (Chan, Golub and LeVeque).

    ``m2 = sum(m2_i) + sum(n_i * (mean_i - mean)^2)``.  Two aggregations: the
    pooled mean, then the pooled squared deviation around it.
    """
    by = list(by or [])
    totals = partials.groupBy(*by).agg(
        F.sum("n").alias("_n"),
        F.min("min").alias("_min"),
        F.max("max").alias("_max"),
        F.sum("sum").alias("_sum"),
    )
    if by:
        joined = partials.join(totals, by)
    else:
        # ``totals`` is a global aggregate: exactly one row, safe to broadcast.
        joined = partials.crossJoin(F.broadcast(totals))
    pooled = joined.withColumn("_mean", F.col("_sum") / F.col("_n"))
    return pooled.groupBy(*by).agg(
        F.first("_n").alias("n"),
        F.first("_min").alias("min"),
        F.first("_max").alias("max"),
        F.first("_sum").alias("sum"),
        (F.sum("m2") + F.sum(F.col("n") * F.pow(F.col("sum") / F.col("n") - F.col("_mean"), 2))).alias("m2"),
    )


def summary_rows(partials: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Four rows per group, ``stat`` in Min, Max, Ave, Std, rounded for print.

    Min and Max are exact; the mean is rounded half-even to 2 decimals and
    the population deviation ``sqrt(m2 / n)`` to 4, on their binary values.
    """
    by = list(by or [])
    mean = F.col("sum") / F.col("n")
    std = F.sqrt(F.col("m2") / F.col("n"))
    wide = partials.where(F.col("n") > 0).select(
        *by,
        F.col("min").alias("Min"),
        F.col("max").alias("Max"),
        round_half_even(mean, 2).alias("Ave"),
        round_half_even(std, 4).alias("Std"),
    )
    return wide.unpivot(by, list(STAT_NAMES), "stat", "value")


def summary_stats(values: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Min, Max, Ave, Std of ``value`` (per group when ``by`` is given)."""
    by = list(by or [])
    if by:
        return summary_rows(partial_stats(values, by), by)
    one = values.withColumn("_all", F.lit(0))
    return summary_rows(partial_stats(one, ["_all"]).drop("_all"))


def min_max(values: DataFrame, by: str = "file") -> DataFrame:
    """Exact extremes per group."""
    return values.groupBy(by).agg(F.min("value").alias("min"), F.max("value").alias("max"))


def approx_quantiles(
    values: DataFrame,
    probabilities=(0.5, 0.9, 0.99),
    names=("p50", "p90", "p99"),
    by: str = "file",
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles per group from a mergeable sketch.

    ``percentile_approx`` keeps a bounded summary per group and merges
    partial summaries across tasks, so a group holding a large share of
    all rows is still aggregated in parallel.  Rank error is at most
    ``n / accuracy``.
    """
    q = F.percentile_approx("value", list(probabilities), accuracy)
    out = values.groupBy(by).agg(q.alias("_q"))
    return out.select(by, *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])
