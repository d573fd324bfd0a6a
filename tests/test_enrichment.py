"""Batching, executor-side enrichment, resume and numbering, checked against brute force."""

import json
import os
import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir
from sitegrid.operators import enrichment as enr
from sitegrid.operators.ordering import consecutive_index
from sitegrid.plans import enrichment as plans
from sitegrid.plans.inventory import clean_inventory
from sitegrid.sources import journal
from sitegrid.streaming.enrichment import read_journal, read_store, start_profile_enrichment
from sitegrid.streaming.inventory import ROW_SCHEMA
from sitegrid.tables import tables


def test_assign_batches_matches_row_number(spark, folder):
    t = tables(spark, folder)
    todo = plans.flagged_input(t).filter(~F.col("skipped"))
    got = enr.assign_batches(todo, 10).select("file_id", "billboard_id", "batch_id", "position")
    rn = F.row_number().over(Window.partitionBy("file_id").orderBy("row_no")) - 1
    brute = todo.select(
        "file_id",
        "billboard_id",
        (F.floor(rn / 10) + 1).cast("int").alias("batch_id"),
        (rn % 10 + 1).cast("int").alias("position"),
    )
    assert got.exceptAll(brute).count() == 0 and brute.exceptAll(got).count() == 0


def test_consecutive_rank_crosses_blocks(spark):
    df = spark.createDataFrame([(g, n) for g in (1, 2) for n in range(0, 50, 3)], "g long, n long")
    got = enr.consecutive_rank(df, "g", "n", block=4).select("g", "n", "_rank")
    brute = df.select("g", "n", F.row_number().over(Window.partitionBy("g").orderBy("n")).cast("long").alias("_rank"))
    assert got.exceptAll(brute).count() == 0 and brute.exceptAll(got).count() == 0


def test_consecutive_index(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("k")).repartition(7)
    got = consecutive_index(df, ["k"], "i").select("k", "i").collect()
    assert sorted((r["k"], r["i"]) for r in got) == [(k, k + 1) for k in range(500)]


def _batched(spark):
    rows = [(1, f"S{i}", i, (i - 1) // 3 + 1, (i - 1) % 3 + 1, "Pune") for i in range(1, 10)]
    return spark.createDataFrame(rows, "file_id long, billboard_id string, row_no long, batch_id int, position int, city string")


def test_failed_batch_yields_error_rows(spark):
    def service(records):
        # Made-up profile service for the test: ids ending in 7 fail the whole batch.
        if any(str(r["billboard_id"]).endswith("7") for r in records):
            raise RuntimeError("HTTP 502 from profile service")
        return [{"billboard_id": r["billboard_id"], "status": "success", "profile": {"title": r["billboard_id"]}} for r in records]

    out = enr.enrich_batches(_batched(spark), service, ["file_id", "billboard_id", "city"], retries=2).collect()
    by_id = {r["billboard_id"]: r for r in out}
    assert len(out) == 9
    assert {by_id[f"S{i}"]["status"] for i in (7, 8, 9)} == {"error"}
    assert json.loads(by_id["S8"]["input"])["city"] == "Pune"
    assert by_id["S1"]["status"] == "success" and json.loads(by_id["S1"]["profile"]) == {"title": "S1"}
    assert {r["batch_id"] for r in out if r["status"] == "error"} == {3}


def test_sites_left_out_of_an_answer_yield_error_rows(spark):
    def service(records):
        # Made-up profile service for the test: answers the first site of a batch, and nothing for batch S7-S9.
        return [{"billboard_id": r["billboard_id"], "status": "success", "profile": "{}"} for r in records[:1] if r["billboard_id"] != "S7"]

    out = enr.enrich_batches(_batched(spark), service, ["file_id", "billboard_id", "city"]).collect()
    assert sorted((r["billboard_id"], r["status"]) for r in out) == [(f"S{i}", "success" if i in (1, 4) else "error") for i in range(1, 10)]
    assert {r["error"] for r in out if r["status"] == "error"} == {enr.NO_ANSWER}


def test_whole_numbers_stay_whole_beside_nulls(spark):
    def service(records):
        # Made-up profile service for the test: answers with the record it was sent.
        return [{"billboard_id": r["billboard_id"], "status": "success", "profile": r} for r in records]

    batched = _batched(spark).withColumn("quantity", F.expr("if(row_no % 3 = 0, null, int(row_no))"))
    out = enr.enrich_batches(batched, service, ["billboard_id", "quantity"]).collect()
    assert {r.billboard_id: json.dumps(json.loads(r.profile)["quantity"]) for r in out} == {
        f"S{i}": "null" if i % 3 == 0 else str(i) for i in range(1, 10)
    }


def test_one_job_sends_all_batches_and_cut_lines_do_not_count(spark, scratch):
    def service(records):
        # Made-up profile service for the test.
        return [{"billboard_id": r["billboard_id"], "status": "success", "profile": "p"} for r in records]

    rows = [(i % 3, f"S{i}", i // 3 + 1, 1) for i in range(60)]
    batched = spark.createDataFrame(rows, "file_id long, billboard_id string, batch_id int, position int")
    spark.sparkContext.setJobGroup(scratch, "60 batches")
    enr.store_batches(batched, service, ["file_id", "billboard_id"], f"{scratch}/journal", parallel=2)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup(scratch)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) < 5
    read = lambda: sorted(r.billboard_id for r in journal.read(spark, f"{scratch}/journal", enr.RESULT_SCHEMA).collect())
    assert read() == sorted(f"S{i}" for i in range(60))
    files = [f"{scratch}/journal/{n}" for n in os.listdir(f"{scratch}/journal") if n.endswith(journal.SUFFIX)]
    with open(files[0], "r+b") as f:  # as if the task had been stopped while it wrote its last line
        f.truncate(os.path.getsize(files[0]) - 2)
    assert len(read()) == 59


def test_pending_sites_after_batch_numbers_shift(spark):
    batched = _batched(spark)
    done = batched.where("batch_id = 1").select("file_id", "batch_id", "billboard_id")
    # The first batch is stored by now, so the remaining sites are numbered from 1 again.
    again = enr.assign_batches(batched.where("batch_id > 1").drop("batch_id", "position"), 3)
    assert sorted(r["billboard_id"] for r in enr.pending_sites(again, done).collect()) == [f"S{i}" for i in range(4, 10)]
    assert enr.pending_sites(batched, done).count() == 6


def test_batch_payloads_hold_records_in_order(spark):
    out = enr.batch_payloads(_batched(spark), ["billboard_id", "city"]).orderBy("batch_id").collect()
    body = json.loads(out[0]["payload"])
    assert body == {"batch_id": 1, "billboards": [{"billboard_id": f"S{i}", "city": "Pune"} for i in (1, 2, 3)]}
    assert [r["n_sites"] for r in out] == [3, 3, 3]


def test_resume_repeats_no_finished_batch(spark, folder, scratch):
    calls = spark.sparkContext.accumulator(0)

    def counting(records):
        calls.add(1)
        return [{"billboard_id": r["billboard_id"], "status": "success", "profile": "{}"} for r in records]

    t = tables(spark, folder)
    batched = plans.batched_input(t)
    first = batched.filter(F.col("batch_id") == 1)
    n_first = first.select("file_id", "batch_id").distinct().count()
    results_dir = f"{scratch}/results"
    enr.enrich_batches(first, counting, ["file_id", *plans.PROFILE_INPUT]).write.parquet(results_dir)
    done = plans.resume_enrichment(spark, folder, counting, results_dir)
    n_batches = batched.select("file_id", "batch_id").distinct().count()
    assert calls.value == n_batches
    assert done.count() == batched.count()
    assert done.groupBy("file_id", "billboard_id").count().filter("count > 1").count() == 0
    again = plans.resume_enrichment(spark, folder, counting, results_dir)
    assert calls.value == n_batches and again.count() == batched.count()
    assert n_first > 0


def test_a_stop_midway_repeats_no_stored_batch(spark, scratch):
    folder = data_dir("sf0.001")
    t, calls = tables(spark, folder), f"{scratch}/calls"
    os.makedirs(calls)
    rows = t.vendor_rows.select(*ROW_SCHEMA.fieldNames())
    rows.repartition(2, "file_id").write.parquet(f"{scratch}/rows")

    def service(records):
        # Made-up profile service for the test: notes its calls, and takes its worker down at the fifth until told not to.
        open(f"{calls}/{uuid.uuid4().hex}-{len(records)}", "w").close()
        if len(os.listdir(calls)) >= 5 and not os.path.exists(f"{scratch}/mended"):
            os._exit(1)
        return [{"billboard_id": r["billboard_id"], "status": "success", "profile": "p"} for r in records if not r["billboard_id"].endswith("7")]

    def run():
        query = start_profile_enrichment(spark, f"{scratch}/rows", t.vendor_files, t.profiles, service, f"{scratch}/out", f"{scratch}/checkpoint", parallel=2)
        query.awaitTermination()

    with pytest.raises(Exception):
        run()
    stored = {r.billboard_id for r in read_journal(spark, f"{scratch}/out").collect()}
    assert 30 <= len(stored) < 60
    before = len(os.listdir(calls))
    open(f"{scratch}/mended", "w").close()
    run()
    results = read_journal(spark, f"{scratch}/out").collect()
    sent = sum(int(n.rsplit("-", 1)[1]) for n in os.listdir(calls))
    assert len(results) == len({(r.arrival, r.billboard_id) for r in results}) and stored < {r.billboard_id for r in results}
    assert len(results) <= sent <= len(results) + 20 and len(os.listdir(calls)) > before  # at most two calls were under way
    new = {r.billboard_id for r in clean_inventory(spark, folder).collect()} - {r._id for r in t.profiles.collect()}
    assert {r.billboard_id for r in results} == new
    assert all(r.error == enr.NO_ANSWER and r.input for r in results if r.status == "error") and {r.status for r in results} <= {"success", "error"}
    store = read_store(spark, t.profiles, f"{scratch}/out")
    assert store.count() == t.profiles.count() + sum(not i.endswith("7") for i in new) == store.select("_id").distinct().count()
    run()
    assert len(read_journal(spark, f"{scratch}/out").collect()) == len(results)
