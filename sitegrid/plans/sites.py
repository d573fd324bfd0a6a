"""Every site once, over all vendor files: the current inventory and the history of its rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitegrid.operators.history import latest_rows, unchanged_periods
from sitegrid.operators.inventory import CLEAN_COLUMNS
from sitegrid.plans.inventory import clean_rows
from sitegrid.session import bounded_broadcast, hadoop_files, row_bound, scratch_path
from sitegrid.sources.csv_files import processed_name
from sitegrid.streaming import snapshots
from sitegrid.tables import tables

RATES = ["base_rate_per_month", "card_rate_per_month"]


def standing_files(clean: DataFrame, files: DataFrame) -> DataFrame:
    """``file_id`` and ``uploaded_at`` of the files whose processed output stands.

    Of files with clean rows that share an output name, that is the latest upload.
    """
    named = files.select("file_id", "uploaded_at", processed_name(F.col("original_filename")).alias("output_name"))
    cleaned = named.join(clean.select("file_id").distinct(), "file_id", "left_semi")
    return latest_rows(cleaned, "output_name", ["uploaded_at", "file_id"]).drop("output_name")


def current_inventory(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One inventory over all vendor files, each site id once.

    Files that a later upload of the same sheet replaced don't count. A site in several files is
    taken whole from the latest upload (then the greatest file id); ids match exactly and a
    blank id is an id like any other.

    Each run writes a new version of the table at ``out_dir`` (a new folder if none is given),
    so a reader finds the earlier inventory or this one, each whole.
    """
    t = tables(spark, folder)
    cleaned, out_dir = scratch_path(spark, "cleaned-sites"), out_dir or scratch_path(spark, "current-inventory")
    clean_rows(t).write.parquet(cleaned)  # read twice below; cleaning is the dear part
    clean = spark.read.parquet(cleaned)
    standing = bounded_broadcast(standing_files(clean, t.vendor_files), row_bound(t.vendor_files.select("file_id")))
    sites = latest_rows(clean.join(standing, "file_id"), "billboard_id", ["uploaded_at", "file_id"])
    columns = ["billboard_id", "file_id", *(c for c in CLEAN_COLUMNS if c not in ("billboard_id", "file_id"))]
    version = (snapshots.latest_version(spark, out_dir) or 0) + 1
    snapshots.write_version(sites.select(*columns), out_dir, version)
    fs, path = hadoop_files(spark, cleaned)
    fs.delete(path(cleaned), True)
    return spark.read.parquet(snapshots.version_path(out_dir, version))


def site_rate_history(spark: SparkSession, folder: str) -> DataFrame:
    """How each site's monthly rates changed from upload to upload, and when each pair held.

    Replaced uploads count too. A version is a stretch of uploads with the same two rates;
    ``valid_to`` is when the next one begins and ``uploads`` how many files confirm it. A site
    has at most one row for each file.
    """
    t = tables(spark, folder)
    dates = bounded_broadcast(t.vendor_files.select("file_id", "uploaded_at"), row_bound(t.vendor_files.select("file_id")))
    rated = clean_rows(t).select("file_id", "billboard_id", *RATES).join(dates, "file_id")
    periods = unchanged_periods(rated, "billboard_id", ["uploaded_at", "file_id"], RATES)
    until = F.lead("uploaded_at").over(Window.partitionBy("billboard_id").orderBy("version"))
    return periods.select("billboard_id", "version", F.col("uploaded_at").alias("valid_from"), until.alias("valid_to"), *RATES, "file_id", F.col("n_rows").alias("uploads"))
