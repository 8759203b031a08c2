"""Where jobs keep what they write when the caller names no folder: under the shared folder
the cluster names in ``spark.checkpoint.dir``, reachable by every executor."""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def shared_folder(spark: SparkSession, *parts: str) -> str:
    """``spark.checkpoint.dir`` joined with ``parts``; fails if the session names no such folder."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        # A folder named through SparkContext.setCheckpointDir only (it adds a per-application
        # subfolder, which serves as well).
        try:
            base = spark.sparkContext.getCheckpointDir()
        except Exception:  # no SparkContext behind a remote session
            base = None
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder every executor can reach "
            "(HDFS, S3, a shared mount) or pass output folders explicitly"
        )
    return "/".join([base.rstrip("/"), *parts])


def source_tag(*sources: str) -> str:
    """A short stable tag naming the input, so state kept for one input never serves another."""
    return hashlib.sha1("\n".join(sources).encode("utf-8")).hexdigest()[:12]


def read_parquet_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty frame of ``schema`` if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err.getCondition() or "") or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
