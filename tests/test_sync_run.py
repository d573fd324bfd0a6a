"""The marketplace sync job and the written geocode lookup."""

import datetime as dt

from helpers import assert_same_rows
from sitegrid.plans import listings, profiles
from sitegrid.plans.sync import listing_sync_run

rows = lambda df: [tuple(r) for r in df.collect()]


def test_listing_sync_run(spark, folder, scratch):
    now = dt.datetime(2026, 7, 1)
    got = listing_sync_run(spark, folder, now, scratch)
    read = lambda name: spark.read.parquet(f"{scratch}/{name}")
    assert_same_rows(rows(read("store")), rows(profiles.sync_listings(spark, folder, now)))
    assert_same_rows(rows(read("summary")), rows(profiles.sync_summary(spark, folder)))
    unmatched = profiles.sync_unmatched(spark, folder)
    assert_same_rows(rows(read("unmatched").select(*unmatched.columns)), rows(unmatched))
    greatest = {}
    for r in got.collect():
        if r.outcome == "updated":
            greatest[r.source_iid] = max(r.id, greatest.get(r.source_iid, ""))
        assert (r.outcome == "no_key") == (not r.source_iid)
    assert {(r.source_iid, r.id) for r in got.where("current").collect()} == set(greatest.items())


def test_geocode_lookup_snapshot(spark, folder, scratch):
    for _ in range(2):
        got = listings.geocode_lookup_snapshot(spark, folder, f"{scratch}/lookup")
    assert_same_rows(rows(got), rows(listings.geocode_cache_refresh(spark, folder)))
