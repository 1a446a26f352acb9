"""Token counts of a text's sections from one encoding of the whole text.

Encoding sections on their own would cut words at their edges and count
differently from training.  Here each text is encoded once, every token keeps
its character span, and spans are joined with the sections' intervals.  A token
that crosses an edge counts for the section that holds most of its characters,
the first of those that hold equally many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from weft.llm.arrays import utf8
from weft.llm.token_files import tokenizer_path
from weft.llm.tokens import word_tokenizer
from weft.session import read_table, ship_package

COUNTS = "doc_id long, section int, start long, end long, n_tokens long"


def attribute(first: np.ndarray, last: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The section of each token [first, last), where section k is [edges[k], edges[k + 1])."""
    section = np.searchsorted(edges, first, side="right") - 1
    across = np.flatnonzero(np.searchsorted(edges, last - 1, side="right") - 1 > section)
    for k in across[last[across] > first[across]]:
        top = np.searchsorted(edges, last[k] - 1, side="right")
        cuts = np.clip(edges[section[k] : top + 1], first[k], last[k])
        section[k] += np.diff(cuts).argmax()
    return section


def _batch(doc_ids: pa.Array, *columns: np.ndarray) -> pa.RecordBatch:
    section, *others = columns
    return pa.record_batch(
        [doc_ids, pa.array(section.astype(np.int32)), *(pa.array(x.astype(np.int64)) for x in others)],
        names=["doc_id", "section", "start", "end", "n_tokens"],
    )


def _count_lines(tokenizer: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        for batch in batches:
            filled = pc.greater(pc.fill_null(pc.utf8_length(batch["text"]), 0), 0)
            empty = batch["doc_id"].filter(pc.invert(filled))
            yield _batch(empty, *np.zeros((4, len(empty)), np.int64))
            whole = batch.filter(filled)
            for start in range(0, len(whole), 500):
                rows = whole.slice(start, 500)
                data, _ = utf8(rows["text"])
                rank = np.cumsum((data & 0xC0) != 0x80)  # characters up to each byte
                begin = np.concatenate([[0], np.cumsum(pc.utf8_length(rows["text"]).to_numpy(zero_copy_only=False))])
                edges = np.union1d(begin, rank[data == 10])  # a line ends with its line feed
                tokens = np.bincount(attribute(*encoder.encode(rows["text"]).spans(), edges), minlength=len(edges) - 1)
                row = np.searchsorted(begin, edges[:-1], side="right") - 1
                section = np.arange(len(row)) - np.searchsorted(edges, begin)[row]
                yield _batch(rows["doc_id"].take(pa.array(row)), section, edges[:-1] - begin[row], edges[1:] - begin[row], tokens)

    return run


def line_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Tokens of each line of every text: doc_id, section (from 0), start and end character, n_tokens.

    A line includes its line feed.  Null and empty texts have one empty section;
    repeated rows are counted each; columns other than doc_id and text are ignored.
    """
    ship_package(docs.sparkSession)
    return docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text").mapInArrow(_count_lines(tokenizer), COUNTS)


def document_line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all lines of all documents."""
    return line_tokens(read_table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
