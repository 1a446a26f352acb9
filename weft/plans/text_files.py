"""The same inputs read from folders of plain text files instead of line tables.

Each reader builds the line table with ``read_lines`` (file, line number,
line) and applies the parser the table-based jobs use, so results agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weft.operators import graph as G
from weft.operators import ranks as R
from weft.operators import stats as S
from weft.sources.lines import read_lines


def read_numbers(spark: SparkSession, path: str) -> DataFrame:
    """``file, line_no, value`` of every numeric file without bad lines."""
    return S.number_series(read_lines(spark, path))


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """``src, targets``: one kept target list per source from ``src dst dst ...`` lines."""
    return G.adjacency(G.parse_adjacency(read_lines(spark, path)))


def read_doc_nodes(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, node_id`` from ``trec_id<TAB>node_id`` lines (smallest node per document)."""
    return R.doc_nodes(R.parse_doc_node_lines(read_lines(spark, path)))


def read_ranks(spark: SparkSession, path: str) -> DataFrame:
    """``node_id, rank`` from rank files (count lines ignored, last line per node wins).

    Files keep their full paths, so "last" compares path, then line number.
    """
    return R.node_ranks(R.parse_rank_lines(read_lines(spark, path)))
