"""Document ranks kept current as doc-to-node and rank files arrive.

Both line streams are read as one union.  Each batch updates two stored tables,
the smallest node of each document and the last line of each node, and then the
rank of every document that either change touches, in place by doc_id.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators import ranks as R
from weft.session import output_dir, table_path
from weft.sources.keyed import KeyedTable, best, newest
from weft.streaming.files import file_stream, run_until_caught_up

LINES_SCHEMA = "file string, line_no bigint, line string"


class DocRanks:
    """The stored document ranks under ``root`` and what they are made of."""

    def __init__(self, spark: SparkSession, root: str):
        table = lambda name, schema, keys, merge: KeyedTable(spark, os.path.join(root, name), schema, keys, merge)
        self.doc_nodes = table("doc_nodes", "doc_id string, node_id bigint", ["doc_id"],
                               best(["doc_id"], ["node_id"], ["node_id"], smallest=True))
        self.node_ranks = table("node_ranks", "node_id bigint, rank double, file string, line_no bigint", ["node_id"],
                                best(["node_id"], ["rank", "file", "line_no"], ["file", "line_no"]))
        self.doc_ranks = table("doc_ranks", "doc_id string, node_id bigint, rank double", ["doc_id"],
                               newest(["doc_id"], ["node_id", "rank"]))
        self.bad_lines = table("bad_lines", LINES_SCHEMA, ["file", "line_no"], newest(["file", "line_no"], ["line"]))

    def apply(self, lines: DataFrame, batch: int) -> None:
        """Applies a batch of lines.  Several tables are made from them, so they are parsed
        once and wait on disk."""
        dn = R.parse_doc_node_lines(lines.where(F.col("input") == "doc_node_lines").drop("input"))
        rl = R.parse_rank_lines(lines.where(F.col("input") == "rank_lines").drop("input"))
        dn, rl = dn.persist(StorageLevel.DISK_ONLY), rl.persist(StorageLevel.DISK_ONLY)
        try:
            self._update(dn, rl, batch)
        finally:
            dn.unpersist()
            rl.unpersist()

    def _update(self, dn: DataFrame, rl: DataFrame, batch: int) -> None:
        docs, ranked = R.doc_nodes(dn), rl.where(F.col("kind") == "rank")
        last = F.max_by(F.struct("rank", "file", "line_no"), F.struct("file", "line_no")).alias("w")
        self.doc_nodes.update(docs, batch)
        self.node_ranks.update(ranked.groupBy("node_id").agg(last).select("node_id", "w.*"), batch)
        nodes = self.doc_nodes.read()
        touched = nodes.join(docs.select("doc_id"), "doc_id", "left_semi").union(
            nodes.join(ranked.select("node_id"), "node_id", "left_semi").select(*nodes.columns)).distinct()
        self.doc_ranks.update(R.attach_ranks(touched, self.node_ranks.read()), batch)
        bad = dn.where(~F.col("ok")).select("file", "line_no", "line")
        self.bad_lines.update(bad.unionByName(rl.where(F.col("kind") == "bad").select("file", "line_no", "line")), batch)


def stream_doc_ranks(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     doc_node_source: str | None = None, rank_source: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Document ranks once every available doc-to-node and rank line is applied."""
    out = output_dir(spark, out_dir, "stream_doc_ranks")
    tables = DocRanks(spark, os.path.join(out, "tables"))
    a = file_stream(spark, doc_node_source or table_path(tables_dir, "doc_node_lines"), LINES_SCHEMA,
                    max_files_per_trigger).withColumn("input", F.lit("doc_node_lines"))
    b = file_stream(spark, rank_source or table_path(tables_dir, "rank_lines"), LINES_SCHEMA,
                    max_files_per_trigger).withColumn("input", F.lit("rank_lines"))
    run_until_caught_up(a.unionByName(b), tables.apply, os.path.join(out, "checkpoint"))
    return tables.doc_ranks.read()
