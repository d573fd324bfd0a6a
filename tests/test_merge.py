"""Profile store merges and listing sync on hand-built rows, and on the test tables."""

import datetime as dt

from pyspark.sql import functions as F

from helpers import assert_same_rows
from sitegrid.operators import merge
from sitegrid.plans import profiles

STORE = "_id string, profile string, computed_at timestamp_ntz, market_id string, organization_id string, synced_at timestamp_ntz"
LISTINGS = "id string, source_iid string, organization_id string, updated_at timestamp_ntz"
NOW = dt.datetime(2026, 7, 1)
T0 = dt.datetime(2025, 1, 1)


def test_sync_listings_example(spark):
    store = spark.createDataFrame([("A", "{}", T0, None, "old-org", None), ("B", None, None, None, None, None)], STORE)
    listings = spark.createDataFrame(
        [("1", "A", "org1", T0), ("2", "A", None, T0), ("3", "Z", "org2", T0), ("4", None, "org3", T0), ("5", "", "x", T0)],
        LISTINGS,
    )
    out = {r["_id"]: r for r in merge.sync_listings(store, listings, NOW).collect()}
    assert (out["A"]["market_id"], out["A"]["organization_id"], out["A"]["synced_at"]) == ("2", "org1", NOW)
    assert out["A"]["profile"] == "{}" and out["A"]["computed_at"] == T0
    assert (out["B"]["market_id"], out["B"]["organization_id"], out["B"]["synced_at"]) == (None, None, None)
    summary = [tuple(r) for r in merge.sync_summary(store, listings).collect()]
    assert summary == [(5, 2, 2, 1)]
    unmatched = [tuple(r) for r in merge.sync_unmatched(store, listings).collect()]
    assert unmatched == [("3", "Z")]


def test_sync_keeps_stored_org_when_no_listing_has_one(spark):
    store = spark.createDataFrame([("A", "{}", T0, None, "kept", None)], STORE)
    listings = spark.createDataFrame([("7", "A", "", T0), ("8", "A", None, T0)], LISTINGS)
    r = merge.sync_listings(store, listings, NOW).collect()[0]
    assert (r["market_id"], r["organization_id"]) == ("8", "kept")


RESULTS = (
    "run_id string, seq int, batch_id int, billboard_id string, status string, profile string, error string, "
    "message string, input string, returned_at timestamp_ntz"
)


def test_upsert_profiles_last_success_wins_and_is_idempotent(spark):
    store = spark.createDataFrame([("A", "old", T0, "m1", "o1", T0)], STORE)
    t1, t2 = dt.datetime(2025, 2, 1), dt.datetime(2025, 3, 1)
    results = spark.createDataFrame(
        [
            ("r1", 1, 1, "A", "success", "p-early", None, None, None, t1),
            ("r2", 1, 1, "A", "success", "p-late", None, None, None, t2),
            ("r2", 1, 1, "A", "success", "p-late", None, None, None, t2),
            ("r3", 1, 1, "A", "error", None, "boom", None, "{}", dt.datetime(2025, 4, 1)),
            ("r1", 2, 1, "N", "success", "p-new", None, None, None, t1),
            ("r1", 3, 1, None, "success", "p-none", None, None, None, t1),
            ("r1", 4, 1, "Q", "skipped", None, None, "Already exists in database", None, t1),
        ],
        RESULTS,
    )
    once = merge.upsert_profiles(store, results, NOW)
    got = {r["_id"]: tuple(r) for r in once.collect()}
    assert got == {
        "A": ("A", "p-late", NOW, "m1", "o1", T0),
        "N": ("N", "p-new", NOW, None, None, None),
    }
    twice = merge.upsert_profiles(once, results, NOW)
    assert_same_rows([tuple(r) for r in twice.collect()], list(got.values()))


def test_upsert_categories_applies_in_order(spark):
    entries = spark.createDataFrame(
        [(1, "Hoarding", "h1"), (2, "Hoarding", " h2 "), (3, "Mall Panel", "  "), (4, "Bus Shelter", "b")],
        "seq int, name string, category_id string",
    )
    got = {r["name"]: r["category_id"] for r in merge.upsert_categories(entries).collect()}
    assert got == {"Hoarding": "h2", "Bus Shelter": "b"}


def test_sync_and_upsert_on_tables_are_idempotent(spark, folder):
    once = profiles.sync_listings(spark, folder)
    t = profiles.tables(spark, folder)
    twice = merge.sync_listings(once, t.market_listings, profiles.DEFAULT_NOW)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.count() == t.profiles.count()


def test_sync_totals_match_status(spark, folder):
    totals = profiles.sync_totals(spark, folder).collect()[0]
    status = profiles.sync_status(spark, folder)
    assert totals["profiles"] == status.count()
    assert totals["synced"] == status.filter(F.col("synced")).count()
    assert totals["with_profile"] == status.filter(F.col("has_profile")).count()
