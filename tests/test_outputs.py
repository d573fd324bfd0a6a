"""Jobs that write files: the cleaning job's side outputs, run exports and the enrichment run."""

import json
import os

from pyspark.sql import functions as F

from helpers import assert_same_rows
from sitegrid.plans import enrichment, inventory, mapping, outputs, profiles
from sitegrid.sources import run_export
from sitegrid.tables import tables


def test_clean_inventory_job_writes_every_output(spark, folder, scratch):
    paths = outputs.clean_inventory_job(spark, folder, os.path.join(scratch, "job"))
    blocked = {r["file_id"] for r in mapping.check_required_fields(spark, folder).collect()}
    assert {r["file_id"] for r in spark.read.parquet(paths["blocked_files"]).collect()} == blocked
    ready = lambda df: [tuple(r) for r in df.collect() if r["file_id"] not in blocked]
    written = lambda name: [tuple(r) for r in spark.read.parquet(paths[name]).collect()]
    report = inventory.validation_report(spark, folder)
    assert_same_rows(written("validation_report"), ready(report))
    assert_same_rows(written("stage_metrics"), ready(inventory.stage_metrics(spark, folder)))
    assert_same_rows([r[:-1] for r in written("clean_inventory")], ready(inventory.clean_inventory(spark, folder)))
    quarantine = spark.read.parquet(paths["quarantine"])
    rejected = sum(r["dropped_images"] + r["dropped_coords"] for r in report.collect() if r["file_id"] not in blocked)
    assert quarantine.count() == rejected
    assert quarantine.filter(F.col("reject_reason").isNull()).count() == 0
    outputs_there = [n for n in os.listdir(paths["processed"]) if not n.startswith(("_", "."))]
    cleaned = {r["file_id"] for r in spark.read.parquet(paths["clean_inventory"]).select("file_id").distinct().collect()}
    names = {r["original_filename"].rsplit(".", 1)[0] for r in tables(spark, folder).vendor_files.collect() if r["file_id"] in cleaned}
    assert sorted(outputs_there) == sorted(f"processed_{n}" for n in names)


def test_export_run_results_round_trip(spark, folder, scratch):
    out = os.path.join(scratch, "runs")
    back = outputs.export_run_results(spark, folder, out)
    records = run_export.run_records(tables(spark, folder).profile_results)
    assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in records.collect()])
    summaries = spark.read.json(os.path.join(out, "summaries")).collect()
    by_run = {r["run_id"]: r for r in summaries}
    for s in profiles.run_summary(spark, folder).collect():
        got = by_run[s["run_id"]]
        assert (got["processed"], got["success"], got["error"], got["skipped"]) == tuple(s)[1:5]
        assert got["batch_size"] == 10
        if got["input_records"] is not None:
            assert got["total_batches"] == -(-got["input_records"] // 10)


def test_a_run_is_exported_as_one_file(spark, scratch):
    null = F.lit(None).cast("string")
    records = spark.range(0, 400, 1, 8).select(
        F.concat(F.lit("r"), F.col("id") % 5).alias("run_id"), F.col("id").cast("int").alias("seq"),
        *(null.alias(c) for c in run_export.RESULT_COLUMNS[2:]),
    )
    run_export.export_run_results(records, records.select("run_id").distinct(), scratch)
    files = [n for _, _, names in os.walk(f"{scratch}/results") for n in names if n.endswith(".json")]
    assert len(files) == 5 and spark.read.json(f"{scratch}/results").count() == 400


def test_profile_enrichment_run(spark, folder, scratch):
    def service(records):
        # Made-up profile service for the test: every third id gets an error result.
        out = []
        for i, r in enumerate(records):
            if i % 3 == 2:
                out.append({"billboard_id": r["billboard_id"], "status": "error", "error": "Invalid response shape"})
            else:
                out.append({"billboard_id": r["billboard_id"], "status": "success", "profile": json.dumps({"title": "t"})})
        return out

    t = tables(spark, folder)
    paths = enrichment.profile_enrichment_run(spark, folder, service, os.path.join(scratch, "run"), run_id="r-test")
    results = spark.read.parquet(paths["results"])
    flagged = enrichment.flagged_input(t)
    assert results.count() == flagged.count()
    assert results.select("seq").distinct().count() == results.count()
    assert sorted(r["seq"] for r in results.select("seq").collect()) == list(range(1, results.count() + 1))
    assert results.filter(F.col("status") == "skipped").count() == flagged.filter("skipped").count()
    store = spark.read.parquet(paths["store"])
    ok_ids = {r["billboard_id"] for r in results.filter(F.col("status") == "success").collect()}
    stored = {r["_id"] for r in store.collect()}
    assert ok_ids <= stored
    assert store.count() == len(stored)
    summary = spark.read.json(paths["summary"]).collect()[0]
    assert summary["processed"] == results.count()
