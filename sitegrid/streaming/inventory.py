"""Clean vendor files incrementally as they land, each file once, restartable.

Vendor rows arrive as Parquet files that each hold whole vendor files. Every micro-batch is
cleaned as its own stage A (statistics are per file, so a file's result never depends on
files in other batches) and written with dynamic partition overwrite by ``file_id``: a
replayed micro-batch rewrites the same partitions, and the checkpoint keeps a restart from
reading committed files again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sitegrid.operators.inventory import RAW_FIELDS
from sitegrid.plans.inventory import StageA
from sitegrid.sources.csv_files import ROWS_PER_PART

ROW_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("row_no", T.LongType())]
    + [T.StructField(f, T.StringType()) for f in RAW_FIELDS]
)


def _write_by_file(df: DataFrame, path: str) -> None:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.write.mode("overwrite").partitionBy("file_id").parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def start_clean_inventory(
    spark: SparkSession,
    rows_dir: str,
    files: DataFrame,
    out_dir: str,
    checkpoint: str,
    files_per_trigger: int = 1,
) -> StreamingQuery:
    """Clean vendor rows landing in ``rows_dir``; write ``inventory`` and ``validation`` per file."""
    stream = spark.readStream.schema(ROW_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(rows_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        stage = StageA(batch, files)
        # A file's rows go to one task, or to one for every ROWS_PER_PART, not a few to each.
        clean = stage.clean(["row_no"]).repartition("file_id", F.floor(F.col("row_no") / ROWS_PER_PART)).drop("row_no")
        _write_by_file(clean, f"{out_dir}/inventory")
        _write_by_file(stage.validation_report().repartition("file_id"), f"{out_dir}/validation")

    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(process)
        .trigger(availableNow=True)
        .start()
    )


def read_clean_inventory(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/inventory")
