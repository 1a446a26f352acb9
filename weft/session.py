"""Where jobs keep their output and state.

Jobs write results, quarantines and iteration state under a folder that the
caller passes in.  When none is given they use the folder the cluster names
in ``spark.checkpoint.dir`` (a shared file system on a cluster), under a new
sub-folder per run so that no run overwrites its own input.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "no output folder given and spark.checkpoint.dir is not set; "
            "pass out_dir= or configure a shared checkpoint folder"
        )
    return d


def output_dir(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """``out_dir`` if given, else a fresh run folder for ``job`` in the shared folder."""
    if out_dir:
        return out_dir
    return os.path.join(shared_dir(spark), "weft", job, uuid.uuid4().hex)


def table_path(tables_dir: str, name: str) -> str:
    """Path of an input table stored as ``<tables_dir>/<name>.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def ship_package(spark: SparkSession) -> None:
    """Make ``weft`` importable by Python workers on every executor.

    The package is zipped in memory once per SparkContext, written to the
    shared folder (``spark.checkpoint.dir``) and added with ``addPyFile``, so
    every executor fetches it from shared storage.  Called by every operator
    that runs Python code in tasks.
    """
    sc = spark.sparkContext
    if getattr(sc, "_weft_shipped", False):
        return
    import io
    import zipfile

    import weft
    from weft.sources import fs

    pkg_dir = os.path.dirname(os.path.abspath(weft.__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    target = os.path.join(shared_dir(spark), "weft", "pyfiles", uuid.uuid4().hex, "weft.zip")
    fs.write_bytes(spark, target, buf.getvalue())
    sc.addPyFile(target)
    sc._weft_shipped = True
