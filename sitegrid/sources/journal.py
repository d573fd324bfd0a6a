"""A journal of finished batches, to which tasks add each batch as soon as it ends.

Spark puts a task's output in place when the task ends. Where a batch costs a call to an outside
service, that is late, and a task for every batch is slow. So each attempt of a task has a
file of its own in the journal's folder and appends one line a batch: when it was stored and
its result rows, in JSON, and an end mark, without which a line was cut off and does not count.
"""

from __future__ import annotations

import json
import time
from urllib.parse import quote

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitegrid.session import hadoop_files, path_exists

SUFFIX = ".batches"
_END = "\tend"


def full_path(spark: SparkSession, folder: str) -> str:
    """``folder`` with its file system, as executors need it."""
    files, path = hadoop_files(spark, folder)
    return files.makeQualified(path(folder)).toString()


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    scheme, rest = folder.split(":", 1)
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}")


class TaskLog:
    """The lines of one task attempt; ``stored`` has the batches that earlier attempts of the task added."""

    def __init__(self, folder: str, run: str):
        task = TaskContext.get()
        self.files, self.folder = _file_system(folder)
        self.files.create_dir(self.folder, recursive=True)
        mine = f"{run}-{task.partitionId()}-"
        self.name, self.count, self.stored = f"{self.folder}/{mine}{task.taskAttemptId()}", 0, set()
        for found in self.files.get_file_info(fs.FileSelector(self.folder)):
            if found.base_name.startswith(mine):
                with self.files.open_input_stream(found.path) as f:
                    lines = f.read().decode().split("\n")
                self.stored |= {tuple(json.loads(line.removesuffix(_END))["batch"]) for line in lines if line.endswith(_END)}

    def add(self, batch: tuple[int, int], results: list[dict]) -> None:
        line = json.dumps({"batch": batch, "stored_at": time.time(), "results": results}) + _END + "\n"
        try:
            out = self.files.open_append_stream(f"{self.name}-0{SUFFIX}")
        except NotImplementedError:  # object stores cannot append: every batch is an object
            self.count += 1
            out = self.files.open_output_stream(f"{self.name}-{self.count}{SUFFIX}")
        with out:
            out.write(line.encode())


def read(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All results under ``folder``, with ``stored_at`` and the ``file_path`` that holds them.

    Parquet files there count as well, such as results written by a job of another kind.
    """
    columns = [*schema.fieldNames(), "stored_at", "file_path"]
    if not path_exists(spark, folder):
        return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("stored_at", T.TimestampNTZType()), T.StructField("file_path", T.StringType())]))
    reader = spark.read.option("recursiveFileLookup", True)
    whole = reader.schema(schema).option("pathGlobFilter", "*.parquet").parquet(folder)
    whole = whole.withColumn("stored_at", F.col("_metadata.file_modification_time").cast("timestamp_ntz")).withColumn("file_path", F.col("_metadata.file_path"))
    lines = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", f"*{SUFFIX}").text(folder)
    form = T.StructType([T.StructField("batch", T.ArrayType(T.LongType())), T.StructField("stored_at", T.DoubleType()), T.StructField("results", T.ArrayType(schema))])
    added = lines.where(F.endswith("value", F.lit(_END))).select(
        F.from_json(F.substring_index("value", "\t", 1), form).alias("line"), F.col("_metadata.file_path").alias("file_path")
    )
    attempts = {name.rsplit("-", 1)[0] for name in lines.inputFiles()}
    if len({name.rsplit("-", 1)[0] for name in attempts}) < len(attempts):
        # Two attempts of a task may have run at once and both have stored a batch: the first counts.
        task = F.regexp_extract("file_path", r"([^/]*)-[0-9]+-[0-9]+\.[a-z]+$", 1)
        first = added.groupBy(task, "line.batch").agg(F.min_by(F.struct("line", "file_path"), "line.stored_at").alias("first"))
        added = first.select("first.*")
    rows = added.select(F.timestamp_seconds("line.stored_at").cast("timestamp_ntz").alias("stored_at"), "file_path", F.inline("line.results"))
    return whole.select(*columns).unionByName(rows.select(*columns))
