"""Approximate answers stay within their stated error against exact DuckDB answers."""

import math

import pytest

from tests.conftest import data_dir
from tests.oracle import duckdb_over
from weft.plans import corpus, numbers


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_distinct_terms_within_two_percent(spark, tables):
    d = data_dir(tables)
    exact = duckdb_over(d).execute(f"select count(*) from ({corpus.WORD_COUNT_SQL})").fetchone()[0]
    est = corpus.approx_distinct_terms(spark, d).first()["n_terms"]
    assert abs(est - exact) <= 0.02 * exact
    assert corpus.approx_distinct_terms(spark, d).first()["n_terms"] == est


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_heavy_hitters(spark, tables):
    d = data_dir(tables)
    counts = dict(duckdb_over(d).execute(corpus.WORD_COUNT_SQL).fetchall())
    total = sum(counts.values())
    got = {r["term"]: r["n_est"] for r in corpus.approx_top_terms(spark, d).collect()}
    for term, n in counts.items():
        if n >= 0.001 * total:
            assert term in got
        if n < 0.0005 * total:
            assert term not in got
    for term, est in got.items():
        assert abs(est - counts[term]) <= 0.0005 * total


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_quantile_ranks(spark, tables):
    d = data_dir(tables)
    con = duckdb_over(d)
    values = {}
    for f, v in con.execute(f"select file, value from ({numbers.LOAD_NUMBER_SERIES_SQL})").fetchall():
        values.setdefault(f, []).append(v)
    got = {r["file"]: r for r in numbers.approx_number_quantiles(spark, d).collect()}
    assert set(got) == set(values)
    for f, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == got[f][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n
