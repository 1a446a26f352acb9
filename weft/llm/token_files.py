"""Token-id files: all texts as ids in document order, range-coded in checksummed blocks.

Texts are range-partitioned and sorted by doc_id, encoded, and packed into blocks
of whole documents.  A file set is a Parquet table with one row per block: its
place (``shard``, ``block``), the documents in it, and the coded ids
(:mod:`weft.llm.coder`).  Spark's committed writes keep it whole when executors
are lost, and any block can be read alone.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.llm.coder import decode_block, encode_block
from weft.llm.tokens import word_tokenizer
from weft.session import output_dir, read_table, ship_package

#: Ids in a block, unless one document has more.
BLOCK_TOKENS = 1 << 20

BLOCKS = "shard int, block int, n_tokens long, doc_ids array<long>, lengths array<long>, coded binary"
RECORDS = "doc_id long, shard int, block int, place int, before long, n_tokens long, ids_crc32 long"


def _pack(tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, block = word_tokenizer(tokenizer), TaskContext.get().partitionId(), 0
        parts, docs, lengths, held = [], [], [], 0

        def out() -> pa.RecordBatch:
            columns = [
                pa.array([shard], pa.int32()), pa.array([block], pa.int32()), pa.array([held]),
                pa.array([docs], pa.list_(pa.int64())), pa.array([lengths], pa.list_(pa.int64())),
                pa.array([encode_block(np.concatenate(parts))], pa.binary()),
            ]
            return pa.record_batch(columns, names=["shard", "block", "n_tokens", "doc_ids", "lengths", "coded"])

        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = batch.slice(start, 500)
                found = encoder.encode(rows["text"])
                for k, doc_id in enumerate(rows["doc_id"].to_pylist()):
                    ids = np.append(found.ids[found.first[k] : found.first[k + 1]], np.uint32(end_id))
                    if held and held + len(ids) > BLOCK_TOKENS:
                        yield out()
                        parts, docs, lengths, held, block = [], [], [], 0, block + 1
                    parts.append(ids)
                    docs.append(doc_id)
                    lengths.append(len(ids))
                    held += len(ids)
        if docs:
            yield out()

    return run


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> str:
    """Writes the ids of every row of ``docs`` (doc_id, text), each followed by ``end_id``, in doc_id order.

    Null texts are empty, null ids come first, and rows with equal ids stay
    neighbours, ordered by text.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    packed = rows.sortWithinPartitions("doc_id", "text").mapInArrow(_pack(tokenizer, end_id), BLOCKS)
    packed.write.option("compression", "none").parquet(path)
    return path


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(len(batch)):
            ids = decode_block(batch["coded"][k].as_py())
            lengths = np.array(batch["lengths"][k].as_py(), np.int64)
            ends = np.cumsum(lengths)
            raw = memoryview(ids.astype("<u4").tobytes())
            sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(ends - lengths, ends, strict=True)]
            n = len(lengths)
            yield pa.record_batch(
                [
                    batch["doc_ids"][k].values, pa.array([batch["shard"][k].as_py()] * n, pa.int32()),
                    pa.array([batch["block"][k].as_py()] * n, pa.int32()), pa.array(np.arange(n, dtype=np.int32)),
                    pa.array(ends - lengths), pa.array(lengths), pa.array(sums, pa.int64()),
                ],
                names=["doc_id", "shard", "block", "place", "before", "n_tokens", "ids_crc32"],
            )


def read_token_records(spark: SparkSession, path: str) -> DataFrame:
    """Decodes a file set: doc_id, start (ids of all documents before it), n_tokens and ids_crc32."""
    ship_package(spark)
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # one row per shard meets in one task, then a shard's blocks
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    shards = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("shard_start"))
    upto = F.sum("n_tokens").over(Window.partitionBy("shard").orderBy("block"))
    starts = blocks.select("shard", "block", (upto - F.col("n_tokens")).alias("block_start")).join(shards, "shard")
    records = blocks.select("shard", "block", "doc_ids", "lengths", "coded").mapInArrow(_unpack, RECORDS)
    start = F.col("shard_start") + F.col("block_start") + F.col("before")
    return records.join(starts, ["shard", "block"]).select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_records(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Writes token files of ``docs`` in the shared folder and reads them back."""
    path = output_dir(spark, None, "token_files")
    write_token_files(docs, tokenizer or tokenizer_path("word_bpe_49k.json"), end_id, path)
    return read_token_records(spark, path)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document lies in the token files of all documents, as read back from them."""
    return token_records(spark, read_table(spark, tables_dir, "documents"))
