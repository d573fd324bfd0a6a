"""Export of enrichment runs: per-record results and one summary record per run, as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESULT_COLUMNS = ["run_id", "seq", "billboard_id", "status", "profile", "error", "message", "input"]
BATCH_SIZE = 10
ROWS_PER_FILE = 1_000_000


def run_records(results: DataFrame) -> DataFrame:
    """Per-record results with repeated (run_id, seq) copies collapsed."""
    return results.select(*RESULT_COLUMNS).distinct()


def run_summaries(records: DataFrame, runs: DataFrame, summary: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Run summary fields plus start time, input records, batch size and count, elapsed seconds."""
    meta = runs.select(
        "run_id",
        "start_time",
        "input_records",
        F.lit(batch_size).alias("batch_size"),
        F.ceil(F.col("input_records") / F.lit(batch_size)).cast("int").alias("total_batches"),
        F.expr("timestampdiff(MICROSECOND, start_time, end_time)").alias("_us"),
    )
    meta = meta.withColumn("elapsed_seconds", (F.col("_us") / 1_000_000).cast("double")).drop("_us")
    return summary.join(meta, "run_id", "left")


def export_run_results(records: DataFrame, summaries: DataFrame, out_dir: str) -> None:
    """Write ``<out_dir>/results/run_id=<id>/*.json`` and ``<out_dir>/summaries/*.json``.

    A run's results are one file, or several of ``ROWS_PER_FILE`` sequence numbers each.
    """
    together = records.repartition("run_id", F.floor(F.col("seq") / ROWS_PER_FILE))
    together.write.mode("overwrite").partitionBy("run_id").json(f"{out_dir}/results")
    summaries.write.mode("overwrite").json(f"{out_dir}/summaries")
