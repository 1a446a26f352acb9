"""Line tables ``(file, line_no, line)`` from text files.

Jobs take line tables, so inputs can come from any store.  ``read_lines``
builds one from a folder of text files; each file is read whole by one task,
which bounds a single file (not the folder) by task memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file, line_no (1-based), line`` for every line of the text files at ``path``.

    Lines end at LF; a CR before it stays part of the line; a final LF does
    not start a line.
    """
    whole = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("text")
    )
    body = F.regexp_replace("text", r"\n\z", "")
    return (
        whole.where(F.col("text") != "")
        .select("file", F.posexplode(F.split(body, "\n")).alias("i", "line"))
        .select("file", (F.col("i") + 1).cast("long").alias("line_no"), "line")
    )
