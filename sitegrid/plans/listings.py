"""Geocode lookup and marketplace listing jobs (stage B) over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegrid.operators import geocoding as geo
from sitegrid.operators import listings as lst
from sitegrid.plans.inventory import clean_rows
from sitegrid.session import scratch_path
from sitegrid.tables import Tables, tables

# Tenant ids stamped on listings when the caller gives none.
DEFAULT_ORGANIZATION_ID = "org-default"
DEFAULT_OWNER_ID = "owner-default"


def lookup(t: Tables) -> DataFrame:
    return geo.lookup_table(t.geocode_responses)


def parse_geocode_response(spark: SparkSession, folder: str) -> DataFrame:
    """Every geocoder reply parsed into formatted address, city, area and street."""
    p = geo.parse_replies(tables(spark, folder).geocode_responses)
    return p.select("lat", "lon", "fetched_at", "ok", "formatted_address", "city", "area", "street")


def geocode_cache_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The geocode lookup: one record per queried point."""
    return lookup(tables(spark, folder))


def geocode_retry_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Points that never got a usable reply, with attempts and the last status."""
    return geo.retry_queue(tables(spark, folder).geocode_responses)


def geocoded_inventory(t: Tables) -> DataFrame:
    """Clean inventory with blank locations filled from the lookup (with report flags)."""
    return geo.fill_locations(clean_rows(t), lookup(t))


def clean_inventory_geocoded(spark: SparkSession, folder: str) -> DataFrame:
    """Clean inventory locations filled from the latest resolved address of their point."""
    return geocoded_inventory(tables(spark, folder)).select("file_id", "billboard_id", "lat", "lon", "location")


def geocode_fill_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: rows eligible for a location lookup, resolved and failed."""
    return geo.fill_report(geocoded_inventory(tables(spark, folder)))


def listing_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Category id of each clean inventory format."""
    t = tables(spark, folder)
    return lst.listing_categories(clean_rows(t), t.format_categories)


def missing_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Clean inventory formats without a category; they block the listing export."""
    t = tables(spark, folder)
    return lst.missing_categories(clean_rows(t), t.format_categories)


def listing_text(spark: SparkSession, folder: str) -> DataFrame:
    """Lighting code, price label, title and description of each clean site."""
    t = tables(spark, folder)
    return lst.listing_text(clean_rows(t), lookup(t))


def build_listings(
    spark: SparkSession,
    folder: str,
    organization_id: str = DEFAULT_ORGANIZATION_ID,
    owner_id: str = DEFAULT_OWNER_ID,
) -> DataFrame:
    """Marketplace listings of the clean inventory."""
    t = tables(spark, folder)
    return lst.build_listings(clean_rows(t), t.format_categories, lookup(t), organization_id, owner_id)


def split_image_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Image URL lists of the clean sites."""
    return lst.split_image_urls(clean_rows(tables(spark, folder)))


def export_listings(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    organization_id: str,
    owner_id: str,
) -> dict:
    """Write the listings table, unless some clean format has no category.

    The lookup is rebuilt from the replies first. Unknown formats are written to
    ``<out_dir>/missing_categories`` and block the export; the return value says which.
    """
    t = tables(spark, folder)
    return _export(spark, clean_rows(t), t, out_dir, organization_id, owner_id)


def _export(spark: SparkSession, sites: DataFrame, t: Tables, out_dir: str, organization_id: str, owner_id: str, keep: tuple[str, ...] = ()) -> dict:
    missing = lst.missing_categories(sites, t.format_categories)
    missing.write.mode("overwrite").parquet(f"{out_dir}/missing_categories")
    blocked = spark.read.parquet(f"{out_dir}/missing_categories").limit(1).count() > 0
    if blocked:
        return {"exported": False, "missing_categories": f"{out_dir}/missing_categories"}
    listings = lst.build_listings(sites, t.format_categories, lookup(t), organization_id, owner_id, keep)
    listings.write.mode("overwrite").parquet(f"{out_dir}/listings")
    return {"exported": True, "listings": f"{out_dir}/listings"}


def sheet_listings(
    spark: SparkSession,
    folder: str,
    organization_id: str = DEFAULT_ORGANIZATION_ID,
    owner_id: str = DEFAULT_OWNER_ID,
) -> DataFrame:
    """Marketplace listings straight from the rows of sheets uploaded by hand, without cleaning."""
    t = tables(spark, folder)
    sites = lst.sheet_inventory(t.vendor_rows, t.vendor_files)
    made = lst.build_listings(sites, t.format_categories, lookup(t), organization_id, owner_id, ("row_no",))
    return made.select("file_id", "row_no", *(c for c in lst.LISTING_COLUMNS if c != "file_id"))


def export_sheet_listings(spark: SparkSession, folder: str, out_dir: str, organization_id: str, owner_id: str) -> dict:
    """Write the listings of sheets uploaded by hand, unless some format has no category.

    As :func:`export_listings`; sheets that can't tell where their sites are go to
    ``<out_dir>/refused_files`` and have no listings.
    """
    t = tables(spark, folder)
    lst.refused_sheets(t.vendor_files).write.mode("overwrite").parquet(f"{out_dir}/refused_files")
    sites = lst.sheet_inventory(t.vendor_rows, t.vendor_files)
    done = _export(spark, sites, t, out_dir, organization_id, owner_id, ("row_no",))
    return done | {"refused_files": f"{out_dir}/refused_files"}


def geocode_lookup_snapshot(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the lookup as a table keyed by point (failed points kept for retry) and read it back.

    Without ``out_path`` the table goes to a new folder under the session's checkpoint folder.
    """
    out_path = out_path or scratch_path(spark, "geocode-lookup")
    lookup(tables(spark, folder)).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path).select(*geo.LOOKUP_COLUMNS)


def listing_export_gate(spark: SparkSession, folder: str) -> DataFrame:
    """One row: whether unknown formats block the listing export, which ones, and their sites."""
    t = tables(spark, folder)
    missing = lst.missing_categories(clean_rows(t), t.format_categories)
    return missing.agg(
        (F.count(F.lit(1)) > 0).alias("blocked"),
        F.array_sort(F.collect_list("format_type")).alias("missing_formats"),
        F.coalesce(F.sum("n_sites"), F.lit(0)).cast("bigint").alias("blocked_sites"),
    )
