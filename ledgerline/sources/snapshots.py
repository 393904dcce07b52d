"""Whole-table snapshots in a folder, for tables that a job replaces.

A job never overwrites a table it reads (on Parquet that fails and can destroy
the data). It writes a complete new snapshot next to the old ones, and readers
take the newest snapshot whose write committed (it has a ``_SUCCESS`` marker).
"""

from __future__ import annotations

import time

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path as that names it."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = file_system(spark, path)
    return fs.exists(jpath)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, jpath = file_system(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path`` (empty when it does not exist)."""
    fs, jpath = file_system(spark, path)
    try:
        return sorted(s.getPath().getName() for s in fs.listStatus(jpath))
    except Py4JJavaError as exc:
        if "FileNotFoundException" not in str(exc.java_exception):
            raise
        return []


def make_dir(spark: SparkSession, path: str) -> str:
    """Create a folder unless it exists; returns its path."""
    fs, jpath = file_system(spark, path)
    fs.mkdirs(jpath)
    return path


def finished_batches(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders ``batch_id=...`` below ``path`` whose write committed."""
    return [d for d in list_dirs(spark, path) if d.startswith("batch_id=") and exists(spark, f"{path}/{d}/_SUCCESS")]


def latest(spark: SparkSession, base: str) -> str | None:
    """Path of the newest committed snapshot below ``base``, or None."""
    for name in reversed(list_dirs(spark, base)):
        if name.startswith("snapshot=") and exists(spark, f"{base}/{name}/_SUCCESS"):
            return f"{base}/{name}"
    return None


def write(df: DataFrame, base: str) -> str:
    """Write ``df`` as a new snapshot below ``base`` and return its path."""
    path = f"{base.rstrip('/')}/snapshot={time.time_ns():020d}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_latest(spark: SparkSession, base: str, initial: str | None = None) -> DataFrame:
    """The newest snapshot below ``base``; ``initial`` (a table path) when none exists yet."""
    path = latest(spark, base)
    if path is None:
        if initial is None:
            raise FileNotFoundError(f"no snapshot below {base}")
        path = initial
    return spark.read.parquet(path)
