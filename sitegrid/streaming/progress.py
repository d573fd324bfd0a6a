"""Live enrichment progress from run output arriving as a stream.

Lines may arrive in any order and split, and repeats may arrive in different
micro-batches. The stream drops repeats with state keyed by ``(run_id, line_no)`` and keeps
one aggregate per run in state: the latest PROGRESS line by ``line_no`` (not by arrival),
summed BATCH outcomes, the first FLOW_RUN_ID line and a completion flag. The checkpoint
holds both states, so a restart neither loses nor double-counts lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sitegrid.operators import runlogs

LINE_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def progress_state(lines: DataFrame) -> DataFrame:
    """The per-run aggregate of a (streaming or static) line table, before formatting."""
    line = F.col("line")
    is_prog = line.contains("PROGRESS >>>")
    is_batch = line.contains("BATCH >>>")
    is_id = line.contains("FLOW_RUN_ID >>>")
    is_done = line.contains("PIPELINE_COMPLETE >>>")
    unique = lines.select("run_id", "line_no", "line").dropDuplicates(["run_id", "line_no"])
    relevant = unique.filter(is_prog | is_batch | is_id | is_done)
    return relevant.groupBy("run_id").agg(
        F.max(F.when(is_prog, F.struct("line_no", "line"))).alias("_prog"),
        F.sum(F.when(is_batch, runlogs._num(line, r"success: (\d+)", "bigint"))).alias("_succ"),
        F.sum(F.when(is_batch, runlogs._num(line, r"errors: (\d+)", "bigint"))).alias("_err"),
        F.min(F.when(is_id, F.struct("line_no", "line"))).alias("_id"),
        F.max(is_done.cast("int")).alias("_done"),
    )


def format_progress(state: DataFrame) -> DataFrame:
    p = F.col("_prog.line")
    zero = F.lit(0).cast("bigint")
    return state.select(
        "run_id",
        runlogs.ustrip(runlogs.text_after(F.col("_id.line"), "FLOW_RUN_ID >>> ")).alias("flow_run_id"),
        runlogs._num(p, r"Batch (\d+)/\d+", "int").alias("current_batch"),
        runlogs._num(p, r"Batch \d+/(\d+)", "int").alias("total_batches"),
        runlogs._num(p, r"processed: (\d+)", "bigint").alias("processed"),
        runlogs._num(p, r"remaining: (\d+)", "bigint").alias("remaining"),
        F.coalesce(F.col("_succ"), zero).alias("success"),
        F.coalesce(F.col("_err"), zero).alias("errors"),
        (F.col("_done") == 1).alias("completed"),
    )


def start_run_progress(
    spark: SparkSession, source_dir: str, out_path: str, checkpoint: str, files_per_trigger: int = 1
) -> StreamingQuery:
    """Follow Parquet files of run output landing in ``source_dir``; keep ``out_path`` current.

    Each micro-batch rewrites the small per-run progress table (complete output mode),
    so readers always see the whole, current result.
    """
    stream = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)
    state = progress_state(stream)

    def write(batch: DataFrame, batch_id: int) -> None:
        format_progress(batch).write.mode("overwrite").parquet(out_path)

    return (
        state.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
