"""Keyed merges into stored tables: profile upsert, listing sync and category upsert.

Each merge reduces the incoming records to one winner per key with an aggregation
(map-side combined, so a key repeated across many records costs one partial per task)
and applies the winners with one join, producing a complete new snapshot of the store.
Nothing is updated in place, so a rerun with the same inputs and ``now`` gives the same
snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitegrid.functions.text import ustrip

STORE_COLUMNS = ["_id", "profile", "computed_at", "market_id", "organization_id", "synced_at"]


def now_literal(now: dt.datetime):
    """``now`` as a zone-free timestamp literal."""
    return F.lit(now).cast("timestamp_ntz")


def latest_success(results: DataFrame) -> DataFrame:
    """Per billboard id, the winning success: latest returned_at, then run_id, then seq."""
    ok = results.filter((F.col("status") == "success") & F.col("billboard_id").isNotNull())
    win = ok.groupBy("billboard_id").agg(
        F.max(F.struct("returned_at", "run_id", "seq", "profile")).alias("_w")
    )
    return win.select(
        "billboard_id",
        F.col("_w.returned_at").alias("returned_at"),
        F.col("_w.profile").alias("profile"),
    )


def upsert_profiles(store: DataFrame, results: DataFrame, now: dt.datetime) -> DataFrame:
    """Apply the last success per id: set profile and computed_at, insert unknown ids."""
    win = latest_success(results).select(F.col("billboard_id").alias("_wid"), F.col("profile").alias("_wprofile"))
    j = store.join(win, store["_id"] == win["_wid"], "full_outer")
    has_win = F.col("_wid").isNotNull()
    return j.select(
        F.coalesce(F.col("_id"), F.col("_wid")).alias("_id"),
        F.when(has_win, F.col("_wprofile")).otherwise(F.col("profile")).alias("profile"),
        F.when(has_win, now_literal(now)).otherwise(F.col("computed_at")).alias("computed_at"),
        F.col("market_id"),
        F.col("organization_id"),
        F.col("synced_at"),
    )


def stale_profiles(store: DataFrame, results: DataFrame) -> DataFrame:
    """Stored profiles that a newer winning success would replace."""
    win = latest_success(results).select(F.col("billboard_id").alias("_id"), F.col("returned_at").alias("latest_result_at"))
    j = store.select("_id", "computed_at").join(win, "_id", "inner")
    return j.filter(F.col("computed_at").isNull() | (F.col("latest_result_at") > F.col("computed_at")))


def keyed_listings(listings: DataFrame) -> DataFrame:
    """Listings with a non-null, non-empty source id."""
    return listings.filter(F.col("source_iid").isNotNull() & (F.col("source_iid") != ""))


def last_listing(listings: DataFrame) -> DataFrame:
    """Per source id: the greatest listing id and the organization of the last listing that has one."""
    has_org = F.col("organization_id").isNotNull() & (F.col("organization_id") != "")
    agg = keyed_listings(listings).groupBy("source_iid").agg(
        F.max("id").alias("last_id"),
        F.max(F.when(has_org, F.struct("id", "organization_id"))).alias("_org"),
    )
    return agg.select("source_iid", "last_id", F.col("_org.organization_id").alias("last_org"))


def sync_listings(store: DataFrame, listings: DataFrame, now: dt.datetime) -> DataFrame:
    """Write each profile's last listing id, organization and sync time; never insert."""
    last = last_listing(listings)
    j = store.join(last, store["_id"] == last["source_iid"], "left")
    hit = F.col("source_iid").isNotNull()
    return j.select(
        "_id",
        "profile",
        "computed_at",
        F.when(hit, F.col("last_id")).otherwise(F.col("market_id")).alias("market_id"),
        F.when(hit, F.coalesce(F.col("last_org"), F.col("organization_id")))
        .otherwise(F.col("organization_id"))
        .alias("organization_id"),
        F.when(hit, now_literal(now)).otherwise(F.col("synced_at")).alias("synced_at"),
    )


def sync_unmatched(store: DataFrame, listings: DataFrame) -> DataFrame:
    """Listings whose non-empty source id has no stored profile (each listing once)."""
    ids = store.select(F.col("_id").alias("source_iid"))
    return keyed_listings(listings).join(ids, "source_iid", "left_anti").select("id", "source_iid")


def sync_summary(store: DataFrame, listings: DataFrame) -> DataFrame:
    """Per-listing counts: total, matched, updated and not found."""
    ids = store.select(F.col("_id").alias("_sid"), F.lit(True).alias("_known"))
    j = listings.join(ids, listings["source_iid"] == ids["_sid"], "left")
    keyed = F.col("source_iid").isNotNull() & (F.col("source_iid") != "")
    matched = keyed & F.col("_known").isNotNull()
    return j.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(matched).alias("matched"),
        F.count_if(matched).alias("updated"),
        F.count_if(keyed & F.col("_known").isNull()).alias("not_found"),
    )


def upsert_categories(entries: DataFrame) -> DataFrame:
    """Apply catalogue entries in seq order: the last non-blank id per exact name wins."""
    e = entries.withColumn("_cid", ustrip("category_id")).filter(F.col("_cid").isNotNull() & (F.col("_cid") != ""))
    g = e.groupBy("name").agg(F.max(F.struct("seq", "_cid")).alias("_w"))
    return g.select("name", F.col("_w._cid").alias("category_id"))
