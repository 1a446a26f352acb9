"""Preparation of a training corpus from raw documents, stage by stage.

    python corpus_pipeline.py TABLES_DIR

Every stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.  All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from weft.llm.decontamination import drop_contaminated
from weft.llm.mixing import mix_documents
from weft.llm.near_duplicates import keep_one_of_each
from weft.llm.store import keep
from weft.llm.token_files import token_records
from weft.llm.toxicity import drop_toxic
from weft.session import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model rejects go."""
    return drop_toxic(spark, docs, tables_dir)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group stays."""
    return keep_one_of_each(spark, docs, tables_dir)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark questions go."""
    return drop_contaminated(spark, docs, tables_dir)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sources are repeated or thinned out to their shares of the mix."""
    return mix_documents(spark, docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token files of the mix; returns where each document lies in them."""
    return token_records(spark, docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages on the documents of ``tables_dir``; returns the last one's result."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = keep(spark, stage(spark, docs, tables_dir), "corpus_" + name.replace(" ", "_"))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).show()
