"""Profile enrichment jobs (stage C): skip stored sites, batch, enrich, upsert, summarize."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegrid.operators import enrichment as enr
from sitegrid.operators import inventory as inv
from sitegrid.operators import merge
from sitegrid.operators.ordering import consecutive_index
from sitegrid.plans.inventory import ordered_clean_rows
from sitegrid.plans.profiles import DEFAULT_NOW, run_summary_of
from sitegrid.session import path_exists
from sitegrid.sources import journal
from sitegrid.tables import Tables, tables

# Columns sent to the profile service for each site: the clean inventory record.
PROFILE_INPUT = [c for c in inv.CLEAN_COLUMNS if c != "file_id"]


def flagged_input(t: Tables) -> DataFrame:
    """The clean inventory, each row marked ``skipped`` when its id is already stored."""
    return t.memo("flagged_input", lambda: enr.skip_existing(ordered_clean_rows(t), t.profiles))


def batched_input(t: Tables, size: int = enr.BATCH_SIZE) -> DataFrame:
    """Sites to enrich, numbered into consecutive batches per file."""
    todo = flagged_input(t).filter(~F.col("skipped"))
    return t.memo(f"batched:{size}", lambda: enr.assign_batches(todo, size))


def skip_existing(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean site, and whether it is already in the profile store."""
    return flagged_input(tables(spark, folder)).select("file_id", "billboard_id", "skipped")


def skipped_results(spark: SparkSession, folder: str) -> DataFrame:
    """One 'skipped' result per already-profiled id and file."""
    return enr.skipped_results(flagged_input(tables(spark, folder)))


def assign_batches(spark: SparkSession, folder: str, size: int = enr.BATCH_SIZE) -> DataFrame:
    """Batch and position of each site to enrich."""
    return batched_input(tables(spark, folder), size).select("file_id", "billboard_id", "batch_id", "position")


def batch_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """One request body per batch holding all input columns of its sites."""
    return enr.batch_payloads(batched_input(tables(spark, folder)), PROFILE_INPUT)


def enrich(spark: SparkSession, folder: str, fn: enr.ProfileService, retries: int = enr.RETRIES) -> DataFrame:
    """Results of the profile service for every batch (lazy: each action calls the service)."""
    return enr.enrich_batches(batched_input(tables(spark, folder)), fn, ["file_id", *PROFILE_INPUT], retries)


def run_results(skipped: DataFrame, returned: DataFrame, run_id: str) -> DataFrame:
    """The run's results: skipped rows then returned and failed rows, numbered by ``seq``."""
    s = skipped.select(
        "file_id",
        F.lit(None).cast("int").alias("batch_id"),
        F.lit(None).cast("int").alias("position"),
        "billboard_id",
        "status",
        F.lit(None).cast("string").alias("profile"),
        F.lit(None).cast("string").alias("error"),
        "message",
        F.lit(None).cast("string").alias("input"),
    )
    allr = s.unionByName(returned)
    order = [F.col("batch_id").isNotNull(), "file_id", "batch_id", "position", "billboard_id"]
    indexed = consecutive_index(allr, order, "_seq")
    return indexed.select(F.lit(run_id).alias("run_id"), F.col("_seq").cast("int").alias("seq"), *returned.columns)


def profile_enrichment_run(
    spark: SparkSession,
    folder: str,
    fn: enr.ProfileService,
    out_dir: str,
    run_id: str,
    now: dt.datetime = DEFAULT_NOW,
    retries: int = enr.RETRIES,
    parallel: int = enr.PARALLEL_CALLS,
) -> dict:
    """Stage C end to end; every output is written once and read back before reuse.

    A run that stopped is finished by calling it again with the same ``out_dir``: batches whose
    results are in ``returned`` are not sent again.

    Writes ``results`` (one row per skipped, returned or failed record), ``store`` (the
    profile store after the upsert of successes) and ``summary`` (one JSON record).
    """
    t = tables(spark, folder)
    returned = resume_enrichment(spark, folder, fn, f"{out_dir}/returned", retries, parallel)
    skipped = enr.skipped_results(flagged_input(t))
    results = run_results(skipped, returned, run_id)
    results.write.mode("overwrite").parquet(f"{out_dir}/results")
    results = spark.read.parquet(f"{out_dir}/results")
    store = merge.upsert_profiles(t.profiles, results.withColumn("returned_at", F.lit(now).cast("timestamp_ntz")), now)
    store.write.mode("overwrite").parquet(f"{out_dir}/store")
    summary = run_summary_of(results)
    summary.coalesce(1).write.mode("overwrite").json(f"{out_dir}/summary")
    return {"results": f"{out_dir}/results", "store": f"{out_dir}/store", "summary": f"{out_dir}/summary"}


def resume_enrichment(
    spark: SparkSession,
    folder: str,
    fn: enr.ProfileService,
    results_dir: str,
    retries: int = enr.RETRIES,
    parallel: int = enr.PARALLEL_CALLS,
) -> DataFrame:
    """Enrich only sites without results in ``results_dir``, add them batch by batch, return all results.

    The results folder is the journal of finished batches: each is stored when it ends, so a
    restart repeats none of them, also when the profile store has grown since.
    """
    todo = batched_input(tables(spark, folder))
    if path_exists(spark, results_dir):
        todo = enr.pending_sites(todo, journal.read(spark, results_dir, enr.RESULT_SCHEMA))
    enr.store_batches(todo, fn, ["file_id", *PROFILE_INPUT], results_dir, parallel, retries)
    return journal.read(spark, results_dir, enr.RESULT_SCHEMA).select(*enr.RESULT_SCHEMA.fieldNames())
