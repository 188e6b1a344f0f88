"""Where jobs write their tables, checkpoints and streaming state.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir``, a shared
location every executor can reach.  When it is unset, a session running in one process
gets a fresh temporary folder; any other session fails with a clear message, because a
machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: ``spark.checkpoint.dir``, else the context's checkpoint folder."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder (for example on HDFS or S3)")
    # The session setting can't change once the session runs; the context's folder can.
    context.setCheckpointDir(tempfile.mkdtemp(prefix="canvass-"))
    return context.getCheckpointDir()


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder ``<shared root>/canvass/<name>/<random id>`` for one run."""
    return f"{shared_root(spark).rstrip('/')}/canvass/{name}/{uuid.uuid4().hex}"


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` as a Parquet table at ``path``, read back: later plans start from the stored rows."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there yet.  Other read errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
