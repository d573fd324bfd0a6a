"""Incremental maintenance of the profile store from streams of results and listings.

Winners per key live in the streaming aggregation state (checkpointed), so the order and
split in which records arrive do not matter: the state always holds the winner over
everything seen. Each micro-batch writes a new version of those parts of the store that hold
the keys it touched (see ``parts``); the micro-batch time comes from the stream's own batch
timestamp, so replaying a micro-batch rewrites the same version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sitegrid.operators.merge import STORE_COLUMNS
from sitegrid.session import hadoop_files
from sitegrid.streaming.parts import PARTS, PartedTable

APPLIED = "_applied"


def _with_applied(store: DataFrame) -> DataFrame:
    key = T.StructType(
        [
            T.StructField("returned_at", T.TimestampNTZType()),
            T.StructField("run_id", T.StringType()),
            T.StructField("seq", T.IntegerType()),
        ]
    )
    return store.select(*STORE_COLUMNS, F.lit(None).cast(key).alias(APPLIED))


def read_store(spark: SparkSession, root: str, initial: DataFrame) -> DataFrame:
    """The current store: the latest version under ``root``, else ``initial``."""
    stored = PartedTable(root, "_id", initial.select(*STORE_COLUMNS))
    return stored.read().select(*STORE_COLUMNS)


def _each_batch(store: PartedTable, key: str, merge):
    """The streaming sink that merges every micro-batch into ``store`` as the version of its number."""

    def write(batch: DataFrame, batch_id: int) -> None:
        # Read twice below (for the parts it touches and for the merge), so aggregated only once.
        changes = f"{store.root}/changes-{uuid.uuid4().hex}"
        batch.write.parquet(changes)
        store.apply(batch_id, store.spark.read.schema(batch.schema).parquet(changes), key, merge)
        fs, path = hadoop_files(store.spark, changes)
        fs.delete(path(changes), True)

    return write


def start_profile_upsert(
    spark: SparkSession,
    results_dir: str,
    results_schema: T.StructType,
    initial_store: DataFrame,
    out_root: str,
    checkpoint: str,
    files_per_trigger: int = 1,
    parts: int = PARTS,
) -> StreamingQuery:
    """Upsert successful results landing in ``results_dir`` into the store at ``out_root``."""
    stream = spark.readStream.schema(results_schema).option("maxFilesPerTrigger", files_per_trigger).parquet(results_dir)
    ok = stream.filter((F.col("status") == "success") & F.col("billboard_id").isNotNull())
    winners = ok.groupBy("billboard_id").agg(F.max(F.struct("returned_at", "run_id", "seq", "profile")).alias("_w"))
    winners = winners.withColumn("_batch_ts", F.current_timestamp().cast("timestamp_ntz"))

    def merge(prev: DataFrame, batch: DataFrame) -> DataFrame:
        w = batch.select(
            F.col("billboard_id").alias("_wid"),
            F.col("_w.profile").alias("_wprofile"),
            F.struct(F.col("_w.returned_at"), F.col("_w.run_id"), F.col("_w.seq")).alias("_wkey"),
            "_batch_ts",
        )
        j = prev.join(w, prev["_id"] == w["_wid"], "full_outer")
        newer = F.col("_wid").isNotNull() & (F.col(APPLIED).isNull() | (F.col("_wkey") > F.col(APPLIED)))
        return j.select(
            F.coalesce("_id", "_wid").alias("_id"),
            F.when(newer, F.col("_wprofile")).otherwise(F.col("profile")).alias("profile"),
            F.when(newer, F.col("_batch_ts")).otherwise(F.col("computed_at")).alias("computed_at"),
            "market_id",
            "organization_id",
            "synced_at",
            F.when(newer, F.col("_wkey")).otherwise(F.col(APPLIED)).alias(APPLIED),
        )

    store = PartedTable(out_root, "_id", _with_applied(initial_store), parts)
    return (
        winners.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_each_batch(store, "billboard_id", merge))
        .trigger(availableNow=True)
        .start()
    )


def start_listing_sync(
    spark: SparkSession,
    listings_dir: str,
    listings_schema: T.StructType,
    initial_store: DataFrame,
    out_root: str,
    checkpoint: str,
    files_per_trigger: int = 1,
    parts: int = PARTS,
) -> StreamingQuery:
    """Apply listings landing in ``listings_dir`` to the store at ``out_root``; never insert."""
    stream = spark.readStream.schema(listings_schema).option("maxFilesPerTrigger", files_per_trigger).parquet(listings_dir)
    keyed = stream.filter(F.col("source_iid").isNotNull() & (F.col("source_iid") != ""))
    has_org = F.col("organization_id").isNotNull() & (F.col("organization_id") != "")
    last = keyed.groupBy("source_iid").agg(
        F.max("id").alias("last_id"),
        F.max(F.when(has_org, F.struct("id", "organization_id"))).alias("_org"),
    )
    last = last.withColumn("_batch_ts", F.current_timestamp().cast("timestamp_ntz"))

    def merge(prev: DataFrame, batch: DataFrame) -> DataFrame:
        b = batch.select("source_iid", "last_id", F.col("_org.organization_id").alias("last_org"), "_batch_ts")
        j = prev.join(b, prev["_id"] == b["source_iid"], "left")
        hit = F.col("source_iid").isNotNull()
        return j.select(
            "_id",
            "profile",
            "computed_at",
            F.when(hit, F.col("last_id")).otherwise(F.col("market_id")).alias("market_id"),
            F.when(hit, F.coalesce("last_org", "organization_id")).otherwise(F.col("organization_id")).alias(
                "organization_id"
            ),
            F.when(hit, F.col("_batch_ts")).otherwise(F.col("synced_at")).alias("synced_at"),
        )

    store = PartedTable(out_root, "_id", initial_store.select(*STORE_COLUMNS), parts)
    return (
        last.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_each_batch(store, "source_iid", merge))
        .trigger(availableNow=True)
        .start()
    )
