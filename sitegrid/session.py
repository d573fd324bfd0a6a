"""Session-level helpers: checkpoint folder, bounded broadcasts and scratch folders."""

from __future__ import annotations

import os
import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest dimension (in rows) that is ever shipped whole to every executor.
BROADCAST_MAX_ROWS = 1_000_000


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster it is the folder named by ``spark.checkpoint.dir``; it is never
    replaced. Only a local session without one gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sitegrid-ckpt-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder, for intermediate tables."""
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def bounded_broadcast(df: DataFrame, upper_bound_rows: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when its proven row bound is small enough.

    ``upper_bound_rows`` must be a bound on the rows of ``df`` that was established
    without computing ``df`` itself (for example the count of a cheap projection
    it is derived from). Beyond ``max_rows`` the planner keeps a shuffle join.
    """
    if upper_bound_rows <= max_rows:
        return F.broadcast(df)
    return df


def row_bound(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> int:
    """Rows of ``df`` as they are now, counted only up to ``max_rows + 1``."""
    return df.limit(max_rows + 1).count()


def hadoop_files(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and a function that makes its paths."""
    make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return make(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), make


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the Hadoop file system of the session."""
    fs, make = hadoop_files(spark, path)
    return fs.exists(make(path))


_SHIPPED: "weakref.WeakKeyDictionary[SparkSession, set[str]]" = weakref.WeakKeyDictionary()


def ship_package(spark: SparkSession, package) -> None:
    """Make ``package`` importable by a local session's Python workers.

    On a cluster the library is installed on every executor; a local session started
    from a source checkout gets a zip of the package added with ``addPyFile`` once.
    """
    if not is_local(spark):
        return
    done = _SHIPPED.setdefault(spark, set())
    name = package.__name__.split(".")[0]
    if name in done:
        return
    import importlib
    import zipfile

    root = os.path.dirname(os.path.abspath(importlib.import_module(name).__file__))
    zpath = os.path.join(tempfile.mkdtemp(prefix="sitegrid-pyfiles-"), f"{name}.zip")
    with zipfile.ZipFile(zpath, "w") as z:
        for base, _dirs, files in os.walk(root):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.join(name, os.path.relpath(full, root)))
    spark.sparkContext.addPyFile(zpath)
    done.add(name)
