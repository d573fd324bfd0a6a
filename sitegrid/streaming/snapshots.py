"""Versioned tables: every version is a folder of its own, and the highest complete one counts.

A job that failed writes its version again with ``overwrite``, so nothing is applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitegrid.session import path_exists

_DONE = "_SUCCESS"


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:012d}"


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The highest committed version under ``root`` (optionally below ``before``)."""
    if not path_exists(spark, root):
        return None
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    best = None
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        if not name.startswith("v="):
            continue
        v = int(name[2:])
        if before is not None and v >= before:
            continue
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), _DONE)):
            continue
        if best is None or v > best:
            best = v
    return best


def write_version(df: DataFrame, root: str, version: int) -> None:
    df.write.mode("overwrite").parquet(version_path(root, version))
