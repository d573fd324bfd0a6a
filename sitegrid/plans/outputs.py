"""Jobs that write files: processed CSVs per vendor file, the cleaning run's side outputs,
and exported enrichment runs.

Each takes an output folder; without one it writes to a new folder under the session's
checkpoint folder (``spark.checkpoint.dir``), which on a cluster is shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitegrid.operators.mapping import check_required_fields
from sitegrid.plans import inventory as inv_plans
from sitegrid.plans.profiles import run_summary_of
from sitegrid.session import bounded_broadcast, row_bound, scratch_path
from sitegrid.sources import csv_files, run_export
from sitegrid.tables import tables


def sink_csv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write each file's clean inventory as ``processed_<stem>`` CSV; one row per output."""
    t = tables(spark, folder)
    out_dir = out_dir or scratch_path(spark, "processed")
    clean = scratch_path(spark, "clean")  # cleaned once, then counted and written
    inv_plans.ordered_clean_rows(t).write.parquet(clean)
    return csv_files.sink_csv(spark.read.parquet(clean), t.vendor_files, out_dir, order="row_no")


def clean_inventory_job(spark: SparkSession, folder: str, out_dir: str) -> dict:
    """Stage A with all its outputs: clean inventory, processed CSVs, validation report, stage metrics, quarantine.

    Files whose mapping leaves a required field out are blocked: ``blocked_files`` lists them
    with the missing fields, and no other output has anything of them.
    """
    t = tables(spark, folder)
    to = {name: f"{out_dir}/{name}" for name in ["blocked_files", "clean_inventory", "processed", "validation_report", "stage_metrics", "quarantine"]}
    check_required_fields(t.vendor_files, t.field_aliases).write.mode("overwrite").parquet(to["blocked_files"])
    ready = t.vendor_files.join(spark.read.parquet(to["blocked_files"]), "file_id", "left_anti")
    ids = bounded_broadcast(ready.select("file_id"), row_bound(t.vendor_files.select("file_id")))
    stage = inv_plans.StageA(t.vendor_rows.join(ids, "file_id", "left_semi"), ready)
    stage.clean(["row_no"]).write.mode("overwrite").parquet(to["clean_inventory"])
    csv_files.sink_csv(spark.read.parquet(to["clean_inventory"]), ready, to["processed"], order="row_no")
    stage.validation_report().write.mode("overwrite").parquet(to["validation_report"])
    inv_plans.step_metrics(stage.file_counts()).write.mode("overwrite").parquet(to["stage_metrics"])
    stage.rejected().write.mode("overwrite").parquet(to["quarantine"])
    return to


def export_run_results(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write every run's results and summary as JSON; return the per-record results."""
    t = tables(spark, folder)
    out_dir = out_dir or scratch_path(spark, "runs")
    records = run_export.run_records(t.profile_results)
    summaries = run_export.run_summaries(records, t.flow_runs, run_summary_of(records))
    run_export.export_run_results(records, summaries, out_dir)
    return spark.read.json(f"{out_dir}/results", schema=_record_schema(records)).select(*run_export.RESULT_COLUMNS)


def _record_schema(records: DataFrame):
    from pyspark.sql import types as T

    fields = [f for f in records.schema.fields if f.name != "run_id"]
    return T.StructType([*fields, T.StructField("run_id", T.StringType())])
