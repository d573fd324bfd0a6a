"""Upload manifest: catalogue a landing folder of vendor sheets named ``<epoch ms>_<name>``.

Only the folder is listed, no sheet is read; empty uploads are catalogued like others.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegrid.session import path_exists

MANIFEST_COLUMNS = [
    "stored_filename",
    "original_filename",
    "upload_timestamp",
    "file_format",
    "uploaded_at",
    "storage_path",
    "status",
]


def list_landing(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` as a manifest row."""
    root_uri = root.rstrip("/")
    # The scan itself would skip empty files; its listing has them.
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root_uri).inputFiles()
    files = spark.createDataFrame([(unquote(f),) for f in found], "path string")
    name = F.substring_index("path", "/", -1)
    ts = F.substring_index(name, "_", 1)
    rel = F.regexp_replace(
        F.col("path"), r"^.*?" + _escape(_local_part(root_uri)) + "/", ""
    )
    upload_ms = ts.try_cast("long")
    return files.select(
        name.alias("stored_filename"),
        F.expr("substr(substring_index(path, '/', -1), instr(substring_index(path, '/', -1), '_') + 1)").alias(
            "original_filename"
        ),
        upload_ms.alias("upload_timestamp"),
        F.lower(F.substring_index(name, ".", -1)).alias("file_format"),
        _epoch_seconds_ntz(F.floor(upload_ms / 1000)).alias("uploaded_at"),
        rel.alias("storage_path"),
        F.lit("uploaded").alias("status"),
    )


def _epoch_seconds_ntz(seconds) -> Column:
    """UTC wall-clock time of epoch ``seconds``, as a zone-free timestamp (session zone ignored)."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def _local_part(path: str) -> str:
    """The path without scheme and host, which listings may write in another form."""
    return re.sub(r"^[A-Za-z][\w+.-]*:(//[^/]*)?", "", path)


def _escape(s: str) -> str:
    return "".join("\\" + c if c in r".^$*+?()[]{}|\\" else c for c in s)


def ingest_manifest(spark: SparkSession, root: str, manifest_path: str) -> DataFrame:
    """Add the landing folder's new files to the manifest table; return the whole manifest.

    A file already catalogued (same ``storage_path``) is not added again, so a rerun lists
    each file once.
    """
    found = list_landing(spark, root)
    if path_exists(spark, manifest_path):
        known = spark.read.parquet(manifest_path).select("storage_path")
        found = found.join(known, "storage_path", "left_anti")
    found.select(*MANIFEST_COLUMNS).write.mode("append").parquet(manifest_path)
    return spark.read.parquet(manifest_path).select(*MANIFEST_COLUMNS)
