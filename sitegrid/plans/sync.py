"""Marketplace sync as one job: the new profile store and what became of each listing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegrid.operators import merge
from sitegrid.operators.joins import lookup
from sitegrid.session import scratch_path
from sitegrid.tables import tables


def listing_sync_run(spark: SparkSession, folder: str, now: dt.datetime | None = None, out_dir: str | None = None) -> DataFrame:
    """Write the listings' ids and organizations onto the stored profiles; say what became of each listing.

    ``outcome`` is ``no_key`` for a listing without a source id, ``updated`` where a profile has
    exactly that id, else ``not_found``. ``current`` marks the listing whose id its profile now
    holds; of several listings for one profile that is the one with the greatest id.

    Writes to ``out_dir`` (a new folder if none is given): ``store``, the new snapshot of the
    profile store, stamped with ``now`` (default: the current time in UTC); ``summary``, one row
    of counts; and ``unmatched``, the listings without a profile. The tables of ``folder`` stay
    as they are, so a second run gives the same result.
    """
    t, out = tables(spark, folder), out_dir or scratch_path(spark, "listing-sync")
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    merge.sync_listings(t.profiles, t.market_listings, now).write.mode("overwrite").parquet(f"{out}/store")
    store = spark.read.parquet(f"{out}/store").select(F.col("_id").alias("_key"), "market_id", F.lit(True).alias("known"))
    keyed = t.market_listings.select("id", "source_iid", F.when(F.col("source_iid") != "", F.col("source_iid")).alias("_key"))
    found = lookup(keyed, store, ["_key"])
    outcome = F.when(F.col("_key").isNull(), "no_key").when(F.col("known"), "updated").otherwise("not_found")
    current = F.col("known") & F.col("id").eqNullSafe(F.col("market_id"))
    found.select("id", "source_iid", outcome.alias("outcome"), F.coalesce(current, F.lit(False)).alias("current")).write.mode("overwrite").parquet(f"{out}/outcomes")
    outcomes = spark.read.parquet(f"{out}/outcomes")
    matched = F.count_if(F.col("outcome") == "updated")
    counts = outcomes.agg(F.count("*").alias("total"), matched.alias("matched"), matched.alias("updated"), F.count_if(F.col("outcome") == "not_found").alias("not_found"))
    counts.write.mode("overwrite").parquet(f"{out}/summary")
    outcomes.where("outcome = 'not_found'").select("id", "source_iid").write.mode("overwrite").parquet(f"{out}/unmatched")
    return outcomes
