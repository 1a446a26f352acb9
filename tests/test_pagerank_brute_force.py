"""PageRank jobs against a numpy power iteration over the same graphs."""

import numpy as np
import pytest

from tests.conftest import data_dir
from weft.plans import archives


def power_iteration(vertices, edges, rounds, start=None):
    idx = {v: i for i, v in enumerate(vertices)}
    n = len(vertices)
    src = np.array([idx[s] for s, _ in edges], dtype=int)
    dst = np.array([idx[d] for _, d in edges], dtype=int)
    outdeg = np.bincount(src, minlength=n).astype(float)
    r = np.full(n, 1.0 / n) if start is None else np.array([start.get(v, 0.0) for v in vertices])
    for _ in range(rounds):
        share = np.where(outdeg > 0, r / np.maximum(outdeg, 1), 0.0)
        inflow = np.bincount(dst, weights=share[src], minlength=n)
        r = 0.15 / n + 0.85 * (inflow + r[outdeg == 0].sum() / n)
    return dict(zip(vertices, r))


def close(got, want, rel):
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=rel), k


def test_crawl_pagerank(spark, out_dir):
    d = data_dir("sf0.01")
    links = [tuple(r) for r in archives.extract_outlinks(spark, d).collect()]
    uris = {r["uri"] for r in archives.archive_responses(spark, d).select("uri").collect() if r["uri"]}
    verts = sorted(uris | {t for _, t in links})
    got = {r["uri"]: r["rank"] for r in archives.crawl_pagerank(spark, d, out_dir=out_dir).collect()}
    close(got, power_iteration(verts, links, 10), 1e-9)
