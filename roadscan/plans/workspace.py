"""Where jobs put intermediate tables and outputs when the caller gives no path.

The shared folder is the one the cluster names in ``spark.checkpoint.dir``.  Only
when a local session has none is a fresh temporary folder created and registered.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (see module notes)."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        folder = tempfile.mkdtemp(prefix="run-")
        spark.conf.set("spark.checkpoint.dir", folder)
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the work folder for one run of ``name``."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    Cuts the lineage: later actions read the written table instead of recomputing
    (and a lost executor costs a re-read, not a re-run of the whole plan).
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
