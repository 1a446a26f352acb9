"""Bounded samples of labelled rows, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hashed_share(purpose: str, key: str, share: float) -> F.Column:
    """About ``share`` of all rows, however small: those with the lowest 64-bit hashes of ``key``."""
    if share >= 1:
        return F.lit(True)
    return F.xxhash64(F.lit(purpose), F.col(key)) < F.lit(round(share * 2**64) - 2**63)


def class_counts(rows: DataFrame, label: str) -> dict:
    """Rows of each class; rows without one are left out."""
    return dict(rows.where(F.col(label).isNotNull()).groupBy(label).count().collect())


def sample_by_class(
    rows: DataFrame, label: str, per_class: int, key: str = "doc_id", counts: dict | None = None
) -> DataFrame:
    """About ``per_class`` rows of each class at most, chosen by a hash of ``key``.

    The classes are counted over all rows first, if ``counts`` does not have that; the same rows give the same
    sample.  The number of classes must be small (languages, yes and no).
    """
    counts = class_counts(rows, label) if counts is None else counts
    chosen = F.lit(False)
    for value, n in counts.items():
        chosen = chosen | ((F.col(label) == F.lit(value)) & hashed_share("sample", key, per_class / n))
    return rows.where(chosen)
