"""Streaming jobs drain to the same result as their batch jobs, across a restart."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import assert_same_rows
from sitegrid.operators import merge
from sitegrid.plans import inventory as inv_plans
from sitegrid.plans import profiles
from sitegrid.streaming import inventory as s_inv
from sitegrid.streaming import store
from sitegrid.streaming.parts import PartedTable
from sitegrid.tables import tables


@pytest.fixture(params=["sf0.001", "odd"])
def small_folder(request):
    return data_dir(request.param)


def land(df, folder, parts, start):
    """Write ``df`` as ``parts`` files named after ``start`` (arrival order follows names)."""
    pieces = df.withColumn("_p", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for i in range(parts):
        pieces.filter(F.col("_p") == i).drop("_p").coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"tmp-{start + i:03d}")
        )
        for f in os.listdir(os.path.join(folder, f"tmp-{start + i:03d}")):
            if f.endswith(".parquet"):
                os.rename(os.path.join(folder, f"tmp-{start + i:03d}", f), os.path.join(folder, "in", f"{start + i:03d}.parquet"))


def arrivals(df, scratch, parts=4):
    os.makedirs(os.path.join(scratch, "in"), exist_ok=True)
    first = df.filter(F.pmod(F.xxhash64(*df.columns), F.lit(2)) == 0)
    second = df.filter(F.pmod(F.xxhash64(*df.columns), F.lit(2)) == 1)
    return first, second, os.path.join(scratch, "in")


def test_profile_upsert_stream_equals_batch(spark, small_folder, scratch):
    t = tables(spark, small_folder)
    results = t.profile_results
    first, second, src = arrivals(results, scratch)
    root, ckpt = os.path.join(scratch, "store"), os.path.join(scratch, "ckpt")
    land(first, scratch, 2, 0)
    store.start_profile_upsert(spark, src, results.schema, t.profiles, root, ckpt, parts=8).awaitTermination()
    land(second, scratch, 2, 10)
    store.start_profile_upsert(spark, src, results.schema, t.profiles, root, ckpt, parts=8).awaitTermination()
    got = store.read_store(spark, root, t.profiles).drop("computed_at")
    expected = merge.upsert_profiles(t.profiles, results, profiles.DEFAULT_NOW).drop("computed_at")
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])


def test_listing_sync_stream_equals_batch(spark, small_folder, scratch):
    t = tables(spark, small_folder)
    listings = t.market_listings
    first, second, src = arrivals(listings, scratch)
    root, ckpt = os.path.join(scratch, "store"), os.path.join(scratch, "ckpt")
    land(second, scratch, 2, 0)
    store.start_listing_sync(spark, src, listings.schema, t.profiles, root, ckpt, parts=8).awaitTermination()
    land(first, scratch, 2, 10)
    store.start_listing_sync(spark, src, listings.schema, t.profiles, root, ckpt, parts=8).awaitTermination()
    got = store.read_store(spark, root, t.profiles).drop("synced_at")
    expected = merge.sync_listings(t.profiles, listings, profiles.DEFAULT_NOW).drop("synced_at")
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])


def test_clean_inventory_stream_equals_batch(spark, small_folder, scratch):
    t = tables(spark, small_folder)
    rows = t.vendor_rows.select(*s_inv.ROW_SCHEMA.fieldNames())
    os.makedirs(os.path.join(scratch, "in"), exist_ok=True)
    ids = sorted(r[0] for r in rows.select("file_id").distinct().collect())
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    half = len(ids) // 2
    for n, group in enumerate([ids[:half], ids[half:]]):
        if group:
            d = os.path.join(scratch, f"tmp-{n}")
            rows.filter(F.col("file_id").isin(group)).repartition(2, "file_id").write.parquet(d)
            for f in os.listdir(d):
                if f.endswith(".parquet"):
                    os.rename(os.path.join(d, f), os.path.join(scratch, "in", f"{n}-{f}"))
        s_inv.start_clean_inventory(spark, os.path.join(scratch, "in"), t.vendor_files, out, ckpt).awaitTermination()
    cols = [c for c in inv_plans.inv.CLEAN_COLUMNS]
    got = s_inv.read_clean_inventory(spark, out).select(*cols)
    expected = inv_plans.clean_rows(t)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])


def test_clean_inventory_stream_writes_one_part_a_file(spark, scratch):
    t = tables(spark, data_dir("sf0.01"))
    t.vendor_rows.select(*s_inv.ROW_SCHEMA.fieldNames()).coalesce(1).write.parquet(f"{scratch}/rows")
    s_inv.start_clean_inventory(spark, f"{scratch}/rows", t.vendor_files, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    parts = [[n for n in names if n.endswith(".parquet")] for _, _, names in os.walk(f"{scratch}/out/inventory")]
    assert {len(p) for p in parts if p} == {1}


def test_a_change_writes_only_the_parts_it_touches(spark, scratch):
    start = spark.range(200).selectExpr("cast(id AS string) AS k", "id AS v")
    table = PartedTable(scratch, "k", start, parts=8)
    assert table.read().count() == 200
    put = lambda rows, new: rows.join(new.selectExpr("k AS _k", "v AS _v"), F.col("k") == F.col("_k"), "full").selectExpr("coalesce(k, _k) AS k", "coalesce(_v, v) AS v")
    change = lambda *pairs: spark.createDataFrame(pairs, "k string, v bigint")
    data = lambda version: sorted(n for n in os.listdir(f"{scratch}/data/v={version:012d}") if n.startswith("part="))
    table.apply(0, change(("1", -1)), "k", put)
    before = table.read()
    assert len(data(0)) == 8
    table.apply(1, change(("1", -2), ("new", 5)), "k", put)
    assert len(data(1)) <= 2 and len(data(0)) == 8  # readers of the version before go on
    assert before.where("k = '1'").first()["v"] == -1 and before.count() == 200
    table.apply(1, change(("1", -3), ("new", 5)), "k", put)  # the same version once more
    table.apply(2, change(), "k", put)
    assert len(data(0)) == 8 - len(data(1))
    expected = {str(i): i for i in range(200)} | {"1": -3, "new": 5}
    assert {r["k"]: r["v"] for r in PartedTable(scratch, "k", start, parts=8).read().collect()} == expected
    # A version without a manifest, as a stopped job leaves it, doesn't count.
    change(("1", 9)).write.parquet(f"{scratch}/data/v={3:012d}/part=0")
    assert table.read().where("k = '1'").first()["v"] == -3
