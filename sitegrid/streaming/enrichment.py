"""Enrich new sites as vendor files arrive, and store each batch of profiles at once.

The profile store is the table it started from and a journal of results. A micro-batch cleans
the files that arrived, leaves out sites that have a profile, and sends the others in batches
of ten; every batch is added to the journal when it ends. Nothing is ever rewritten. A
replayed micro-batch sends only what the journal lacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sitegrid.operators import enrichment as enr
from sitegrid.operators.inventory import CLEAN_COLUMNS
from sitegrid.operators.merge import STORE_COLUMNS
from sitegrid.plans.inventory import StageA
from sitegrid.sources import journal
from sitegrid.streaming.inventory import ROW_SCHEMA


def read_journal(spark: SparkSession, out_dir: str) -> DataFrame:
    """All results so far, with the micro-batch they belong to (``arrival``) and when they were stored."""
    results = journal.read(spark, f"{out_dir}/journal", enr.RESULT_SCHEMA)
    arrival = F.regexp_extract("file_path", "/arrival=([0-9]+)/[^/]*$", 1).cast("bigint")
    return results.select(*enr.RESULT_SCHEMA.fieldNames(), arrival.alias("arrival"), "stored_at")


def read_store(spark: SparkSession, initial: DataFrame, out_dir: str) -> DataFrame:
    """The profile store as it is now: the rows of ``initial`` and one for each site profiled since."""
    found = read_journal(spark, out_dir).where("status = 'success' and billboard_id is not null")
    first = found.groupBy("billboard_id").agg(F.min(F.struct("stored_at", "profile")).alias("_first"))
    null = F.lit(None).cast("string")
    new = first.select(
        F.col("billboard_id").alias("_id"), "_first.profile", F.col("_first.stored_at").alias("computed_at"),
        null.alias("market_id"), null.alias("organization_id"), F.lit(None).cast("timestamp_ntz").alias("synced_at"),
    )
    return initial.select(*STORE_COLUMNS).unionByName(new)


def start_profile_enrichment(
    spark: SparkSession,
    rows_dir: str,
    files: DataFrame,
    initial_store: DataFrame,
    fn: enr.ProfileService,
    out_dir: str,
    checkpoint: str,
    parallel: int = enr.PARALLEL_CALLS,
    retries: int = enr.RETRIES,
    files_per_trigger: int = 1,
) -> StreamingQuery:
    """Profile the sites of vendor rows landing in ``rows_dir``, those without a profile only.

    A site that several files offer is sent once, with its first row. One that got no answer has
    an error result in the journal and is sent again only when a later file brings it. ``fn`` and
    ``parallel`` are as in ``store_batches``. Read the outcome with ``read_store``.
    """
    stream = spark.readStream.schema(ROW_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(rows_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        sites = StageA(batch, files).clean(["row_no"])
        others = [c for c in sites.columns if c not in ("file_id", "row_no", "billboard_id")]
        first = sites.groupBy("billboard_id").agg(F.min(F.struct("file_id", "row_no", *others)).alias("_s")).select("billboard_id", "_s.*")
        results = read_journal(spark, out_dir).where((F.col("status") == "success") | (F.col("arrival") == batch_id))
        known = initial_store.select(F.col("_id").alias("billboard_id")).union(results.select("billboard_id"))
        todo = enr.assign_batches(first.join(known, "billboard_id", "left_anti"))
        enr.store_batches(todo, fn, ["file_id", *CLEAN_COLUMNS[1:]], f"{out_dir}/journal/arrival={batch_id}", parallel, retries)

    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process).trigger(availableNow=True).start()
