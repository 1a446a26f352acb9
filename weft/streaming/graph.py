"""In-degrees of the link graph maintained as adjacency lines stream in.

A stored table keeps each source's smallest target list.  When a smaller list
arrives, the replaced list's links are withdrawn (-1 per target occurrence) and
the new ones added (+1); each batch adds the differences to the stored
in-degrees in place.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators import graph as G
from weft.session import output_dir, table_path
from weft.sources.keyed import KeyedTable, best, sum_up
from weft.streaming.files import file_stream, run_until_caught_up

LINES_SCHEMA = "file string, line_no bigint, line string"


def degree_changes(lists: DataFrame, kept: DataFrame) -> DataFrame:
    """``node_id, in_degree``: what the new target lists ``src, targets`` add to the
    in-degrees, given the ``kept`` ones; only a smaller list replaces a kept one."""
    old = kept.select("src", F.col("targets").alias("_old"))
    changed = lists.join(old, "src", "left").where(F.col("_old").isNull() | (F.col("targets") < F.col("_old")))
    added = changed.select(F.explode("targets").alias("node_id"), F.lit(1).cast("long").alias("d"))
    withdrawn = changed.select(F.explode("_old").alias("node_id"), F.lit(-1).cast("long").alias("d"))
    return added.unionByName(withdrawn).groupBy("node_id").agg(F.sum("d").alias("in_degree"))


def apply_lines(lists: KeyedTable, degrees: KeyedTable, lines: DataFrame, batch: int) -> None:
    """Applies a batch of lines.  The lists are stored last: a batch that failed in
    between finds the same changes again, and the in-degrees know what they have."""
    new = G.adjacency(G.parse_adjacency(lines))
    degrees.update(degree_changes(new, lists.read()), batch)
    lists.update(new, batch)


def stream_in_degrees(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      source: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """In-degree of every linked-to vertex once everything available is applied."""
    out = output_dir(spark, out_dir, "stream_in_degrees")
    lists = KeyedTable(spark, os.path.join(out, "target_lists"), "src bigint, targets array<bigint>", ["src"],
                       best(["src"], ["targets"], ["targets"], smallest=True))
    table = KeyedTable(spark, os.path.join(out, "in_degrees"), "node_id bigint, in_degree bigint", ["node_id"],
                       sum_up(["node_id"], ["in_degree"]), gone="in_degree = 0")
    lines = file_stream(spark, source or table_path(tables_dir, "link_lines"), LINES_SCHEMA,
                        max_files_per_trigger)
    run_until_caught_up(lines, lambda rows, batch: apply_lines(lists, table, rows, batch), os.path.join(out, "checkpoint"))
    return table.read()
