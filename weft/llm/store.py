"""Intermediate tables of this subpackage, and membership filters of a fixed size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.session import output_dir

#: Bits of a membership filter: 2 MB, whatever the number of keys.
FILTER_BITS = 1 << 24


def keep(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the cluster's shared folder and read back.

    Cuts the lineage, survives lost executors, and lets Spark know the table's
    real size when it chooses a join.
    """
    path = output_dir(spark, None, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def key_filter(keys: DataFrame, column: str) -> np.ndarray:
    """A bitmap telling which values of a long column may occur in ``keys``.

    Always FILTER_BITS long, so it may be sent to every task.  It never misses a
    key; with very many keys it lets more others through, and the exact join
    that follows drops them.
    """
    bit = F.col(column).bitwiseAND(F.lit(FILTER_BITS - 1))
    words = (
        keys.where(F.col(column).isNotNull())
        .groupBy(F.shiftright(bit, 5).alias("word"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, CAST({column} & 31 AS INT))")).alias("bits"))
        .collect()
    )
    out = np.zeros(FILTER_BITS // 32, np.uint32)
    for word, bits in words:
        out[word] = bits
    return out


def may_hold(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For int64 keys: False where the key is certainly not in the filter."""
    bit = keys & (FILTER_BITS - 1)
    return (bitmap[bit >> 5] >> (bit & 31).astype(np.uint32)) & np.uint32(1) == 1
