"""Profile store and marketplace sync jobs (stages C and D) over a folder of tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegrid.operators import merge
from sitegrid.sources.keyed import LISTING_COLUMNS, scan_keyed_table as read_keyed
from sitegrid.tables import tables

# Time stamped onto merged records when the caller gives none: a fixed instant keeps
# reruns identical (the merges are idempotent for a fixed ``now``).
DEFAULT_NOW = dt.datetime(2026, 7, 1, 0, 0, 0)


def _nonempty(c: str):
    return F.col(c).isNotNull() & (F.col(c) != "")


def unique_results(results: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of the enrichment results, repeated copies of one (run_id, seq) collapsed."""
    return results.select("run_id", "seq", *columns).distinct()


def upsert_profiles(spark: SparkSession, folder: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """The profile store after merging every run's successful results."""
    t = tables(spark, folder)
    return merge.upsert_profiles(t.profiles, t.profile_results, now)


def stale_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Stored profiles that a newer successful result would replace."""
    t = tables(spark, folder)
    return merge.stale_profiles(t.profiles, t.profile_results)


def profile_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Title of each stored profile from its JSON document, and whether it is listed."""
    p = tables(spark, folder).profiles
    v = F.try_parse_json("profile")
    title = F.try_variant_get(v, "$.title", "variant")
    is_obj = F.schema_of_variant(v).startswith("OBJECT")
    is_str = F.schema_of_variant(title) == "STRING"
    title_text = F.when(is_obj & is_str, F.try_variant_get(v, "$.title", "string"))
    return p.select("_id", title_text.alias("title"), _nonempty("market_id").alias("has_market"))


def sync_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored profile: has a profile, its marketplace and organization ids or 'Not Set'."""
    p = tables(spark, folder).profiles
    return p.select(
        "_id",
        F.col("profile").isNotNull().alias("has_profile"),
        F.when(_nonempty("market_id"), F.col("market_id")).otherwise("Not Set").alias("market_id"),
        F.when(_nonempty("organization_id"), F.col("organization_id")).otherwise("Not Set").alias("organization_id"),
        (_nonempty("market_id") & _nonempty("organization_id")).alias("synced"),
    )


def sync_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-store counts: profiles, with a profile document, synced."""
    p = tables(spark, folder).profiles
    return p.agg(
        F.count(F.lit(1)).alias("profiles"),
        F.count_if(F.col("profile").isNotNull()).alias("with_profile"),
        F.count_if(_nonempty("market_id") & _nonempty("organization_id")).alias("synced"),
    )


def sync_listings(spark: SparkSession, folder: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """The profile store after writing marketplace listing ids and organizations onto it."""
    t = tables(spark, folder)
    return merge.sync_listings(t.profiles, t.market_listings, now)


def sync_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    """Listings whose non-empty source id has no stored profile."""
    t = tables(spark, folder)
    return merge.sync_unmatched(t.profiles, t.market_listings)


def sync_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Listing counts: total, matched, updated, not found."""
    t = tables(spark, folder)
    return merge.sync_summary(t.profiles, t.market_listings)


def listing_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Sites listed more than once, with their listing ids and the one sync keeps."""
    listings = merge.keyed_listings(tables(spark, folder).market_listings)
    g = listings.groupBy("source_iid").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.array_sort(F.collect_list("id")).alias("listing_ids"),
        F.max("id").alias("last_id"),
    )
    return g.filter(F.col("n_listings") >= 2)


def batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per enrichment batch: successes, errors and the first three error messages."""
    r = unique_results(tables(spark, folder).profile_results, "batch_id", "status", "error").filter(F.col("batch_id").isNotNull())
    ok = F.col("status") == "success"
    msg = F.struct("seq", F.coalesce(F.col("error"), F.lit("Unknown error")).alias("msg"))
    g = r.groupBy("run_id", "batch_id").agg(
        F.count_if(ok).alias("successes"),
        F.count_if(~ok).alias("errors"),
        F.array_sort(F.collect_list(F.when(~ok, msg))).alias("_msgs"),
    )
    return g.select(
        "run_id",
        "batch_id",
        "successes",
        "errors",
        F.slice(F.transform("_msgs", lambda m: m["msg"]), 1, 3).alias("messages"),
    )


def run_summary_of(results: DataFrame) -> DataFrame:
    """Per run: processed, success, error, skipped and the success rate over non-skipped rows."""
    r = results.select("run_id", "seq", "status").distinct()
    g = r.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if(F.col("status") == "success").alias("success"),
        F.count_if(~F.col("status").isin("success", "skipped")).alias("error"),
        F.count_if(F.col("status") == "skipped").alias("skipped"),
    )
    denom = F.col("processed") - F.col("skipped")
    rate = F.when(denom == 0, F.lit(100.0)).otherwise(F.round(F.col("success") * 100.0 / denom, 2))
    return g.select("run_id", "processed", "success", "error", "skipped", rate.cast("double").alias("success_rate"))


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per enrichment run: totals and success rate."""
    return run_summary_of(tables(spark, folder).profile_results)


def error_message_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each enrichment error message occurs, across runs and ids."""
    r = unique_results(tables(spark, folder).profile_results, "billboard_id", "status", "error")
    errs = r.filter(~F.col("status").isin("success", "skipped")).withColumn(
        "message", F.coalesce(F.col("error"), F.lit("Unknown error"))
    )
    return errs.groupBy("message").agg(
        F.count(F.lit(1)).alias("n_results"),
        F.count_distinct("run_id").alias("n_runs"),
        F.count_distinct("billboard_id").alias("n_ids"),
    )


def upsert_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The category catalogue after applying every entry in order."""
    return merge.upsert_categories(tables(spark, folder).format_categories)


def scan_keyed_table(spark: SparkSession, folder: str) -> DataFrame:
    """Projected full read of the marketplace listings for sync."""
    return read_keyed(spark, tables(spark, folder).path("market_listings"), LISTING_COLUMNS)
