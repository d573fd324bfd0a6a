"""Inventory reports over a folder of tables: sizes, distributions, vendor quality, pricing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegrid.functions import numbers
from sitegrid.operators import inventory as inv
from sitegrid.operators import reports as rep
from sitegrid.plans.inventory import clean_rows, kept_rows, raw_rows, stage_a
from sitegrid.tables import Tables, tables


def valid_rows(t: Tables) -> DataFrame:
    """Kept, valid rows with every derived column and the raw locality."""
    return stage_a(t).valid()


def inventory_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: clean rows, distinct localities, mean width and height."""
    return rep.inventory_stats(valid_rows(tables(spark, folder)))


def approx_distinct_localities(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: approximate distinct localities of the clean inventory."""
    return rep.approx_distinct_localities(valid_rows(tables(spark, folder)))


def approx_median_price(spark: SparkSession, folder: str) -> DataFrame:
    """Per file with vendor rows: approximate median of the kept rows' parsed minimal prices."""
    t = tables(spark, folder)
    kept = inv.dedup_first(raw_rows(t), ["minimal_price"])
    prices = kept.select("file_id", numbers.parse_price("minimal_price").alias("minimal_price"))
    med = rep.approx_median(prices, "minimal_price")
    files = t.vendor_rows.select("file_id").distinct()
    out = files.join(med, "file_id", "left")
    return out.select("file_id", F.coalesce("n", F.lit(0).cast("bigint")).alias("n"), "approx_median")


def value_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sites per format and per lighting type."""
    return rep.value_distribution(clean_rows(tables(spark, folder)), ["format_type", "lighting_type"])


def cross_file_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Ids in the clean inventory of several files, with how many distinct points they carry."""
    return rep.cross_file_duplicates(clean_rows(tables(spark, folder)))


def duplicate_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Ids repeated within a file whose copies disagree."""
    t = tables(spark, folder)
    values = [c for c in inv.RAW_FIELDS if c != "billboard_id"]
    return rep.duplicate_id_conflicts(raw_rows(t), values)


def price_by_city_format(spark: SparkSession, folder: str) -> DataFrame:
    """Median monthly base rate, site count and mean card rate per city and format."""
    return rep.price_by_city_format(clean_rows(tables(spark, folder)))


def vendor_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per vendor: rows, null ids, duplicates and validation rejects of its sheets."""
    t = tables(spark, folder)
    raw = raw_rows(t)
    per_file_raw = raw.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("billboard_id").isNull()).alias("null_ids")
    )
    checked = inv.reject_reason(inv.coordinates(kept_rows(t, ["latitude", "longitude", "coordinates", "image_urls"])))
    per_file_kept = checked.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("kept"),
        F.count_if(F.col("reject_reason").isNull()).alias("validated"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
    )
    files = t.vendor_files.select("file_id", "vendor_name")
    per_file = per_file_raw.join(per_file_kept, "file_id", "left").join(files, "file_id", "inner")
    zero = F.lit(0).cast("bigint")
    g = per_file.groupBy("vendor_name").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("rows").alias("rows"),
        F.sum("null_ids").alias("null_ids"),
        F.sum(F.coalesce("kept", zero)).alias("kept"),
        F.sum(F.coalesce("validated", zero)).alias("validated"),
        F.sum(F.coalesce("rejected", zero)).alias("rejected"),
    )
    return g.select(
        "vendor_name",
        "files",
        "rows",
        "null_ids",
        (F.col("rows") - F.col("null_ids") - F.col("kept")).alias("duplicate_rows"),
        "validated",
        "rejected",
        F.when(F.col("kept") > 0, F.col("rejected") / F.col("kept")).alias("reject_rate"),
    )


def map_points(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates of clean sites for plotting; (0, 0) is kept."""
    clean = clean_rows(tables(spark, folder))
    pts = clean.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return pts.select("file_id", "billboard_id", F.col("lat").alias("latitude"), F.col("lon").alias("longitude"))


def sites_without_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sites that no marketplace listing refers to, with how many files hold them."""
    t = tables(spark, folder)
    per_id = clean_rows(t).groupBy("billboard_id").agg(F.count_distinct("file_id").alias("n_files"))
    listed = t.market_listings.select(F.col("source_iid").alias("billboard_id")).where(F.col("billboard_id").isNotNull())
    return per_id.join(listed.distinct(), "billboard_id", "left_anti")


def price_unit_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sites priced far below their city-and-format median (likely unit errors)."""
    return rep.price_unit_outliers(clean_rows(tables(spark, folder)))
